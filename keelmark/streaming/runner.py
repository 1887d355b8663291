"""Streaming sources, and the sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from keelmark.prices import Prices
from keelmark.schemas import PRICE_TABLES, Table
from keelmark.sources.store import Draft, Snapshot, Store
from keelmark.sources.tables import Inputs

# Keeps the state of stateful operators on executors' disks rather than on their heaps.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    inputs: Inputs, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of the existing and new Parquet files at its path."""
    reader = inputs.spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Using a glob lets the path be either a single file or a directory.
    return reader.parquet(f"{inputs.folder}/{{{table.name}}}.parquet")


def read_price_streams(inputs: Inputs, files_per_batch: int | None = None) -> Prices:
    """Read the three price tables as separate streams."""
    return Prices(
        *(
            read_stream(inputs, table, files_per_batch)
            for table in PRICE_TABLES.values()
        )
    )


def build_store_writer(
    stream: DataFrame, store: Store, process_batch: Callable[[Draft, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` on each micro-batch in a ``store`` transaction and commits it.

    On restart, Spark replays the last batch. If that batch was already committed it is skipped; otherwise its
    uncommitted files are ignored. The checkpoint is kept in the store, so each store supports only one stream.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.draft()
        if batch_id < txn.manifest.batch_id:
            raise RuntimeError(
                f"{store.root} is ahead of its checkpoint, which is only at batch {batch_id}"
            )
        if batch_id == txn.manifest.batch_id:
            batch_df.write.format("noop").mode(
                "append"
            ).save()  # stateful operators still have to commit
            return
        process_batch(txn, batch_df)
        txn.manifest.batch_id = batch_id
        txn.publish()

    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/checkpoint"
    ).foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter, store: Store) -> Snapshot:
    """Process all available data, stop, and return the store's current snapshot."""
    writer.trigger(availableNow=True).start().awaitTermination()
    return store.current()
