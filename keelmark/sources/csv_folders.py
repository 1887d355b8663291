"""Read folders of downloaded CSV files into the ``price_files`` schema.

Spark's built-in readers return no row for an empty file, skip names that start with a dot or an underscore, and
fail on names with a colon. Validation must cover every file, so executors list and open them through Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws

from keelmark.conventions import FILE_SUFFIX, MARKETS
from keelmark.errors import NoInput
from keelmark.frames import with_columns, shuffle_partitions
from keelmark.schemas import PRICE_FILES
from keelmark.sources.filesystem import HadoopFolder
from keelmark.sources.scratch import materialize

_FILES_PER_BATCH = 256


def _list_csv_files(spark: SparkSession, uri: str, markets: Sequence[str]) -> DataFrame:
    """List the CSV files in each market's folder non-recursively, using one task per folder."""
    row_type = pa.struct(
        {
            "folder": pa.string(),
            "file_name": pa.string(),
            "landed_at": pa.timestamp("us", "UTC"),
        }
    )

    def list_files(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        for market in (
            markets[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            file_infos = (
                info
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{market}")
                )
                if info.is_file
            )
            rows = [
                (market, info.base_name, info.mtime)
                for info in file_infos
                if info.base_name.endswith(FILE_SUFFIX)
            ]
            yield from pa.Table.from_struct_array(pa.array(rows, row_type)).to_batches(
                _FILES_PER_BATCH
            )

    market_indices = spark.range(len(markets), numPartitions=len(markets))
    return market_indices.mapInArrow(
        list_files, "folder string, file_name string, landed_at timestamp"
    )


def read_folders(
    spark: SparkSession, root: str, markets: Sequence[str] = MARKETS
) -> DataFrame:
    """Return one row per CSV file in the download folders under ``root``, including its full contents.

    Files are listed eagerly, so every step of a job sees the same set, and their contents are read lazily.
    Subfolders are ignored and source files are never modified.
    """
    for market in markets:
        if not HadoopFolder(spark, f"{root}/{market}").exists():
            raise NoInput(f"the folder {root}/{market} is missing")
    uri = HadoopFolder(spark, root).arrow_uri()

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()

        for paths in batches:
            for offset in range(0, len(paths), _FILES_PER_BATCH):
                yield pa.array(
                    map(read_bytes, paths.slice(offset, _FILES_PER_BATCH).to_pylist()),
                    pa.binary(),
                )

    listing = materialize(_list_csv_files(spark, uri, markets)).repartition(
        shuffle_partitions(spark), "file_name"
    )
    files = listing.withColumn(
        "body", read_files(concat_ws("/", "folder", "file_name")).cast("string")
    )
    return PRICE_FILES.conform(
        with_columns(files, file_id="xxhash64(folder, file_name, landed_at, body)")
    )
