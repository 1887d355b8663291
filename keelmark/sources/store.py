"""A versioned store of Parquet tables, updated atomically using write-audit-publish.

Data files are immutable and written to new folders under ``<root>/<table>/``. A numbered JSON manifest in
``<root>/versions`` lists each table's folders, and readers use the latest version. Publishing creates the next
manifest, so a job that fails validation or is interrupted leaves the store unchanged and is safe to rerun.
Nothing is overwritten or deleted. Concurrent writers are not supported.

The manifest maps each day of a date-partitioned table to a folder. An update rewrites only the affected days, and
all other days stay in their existing files.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property, partial
from posixpath import basename, dirname
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keelmark.errors import ConstraintViolationError
from keelmark.frames import (
    run_concurrently,
    date_in,
    with_columns,
    distinct_dates,
    session_with,
)
from keelmark.operators import gates
from keelmark.prices import Prices
from keelmark.schemas import PRICE_TABLES, Table
from keelmark.sources.filesystem import HadoopFolder

# Maps each partition granularity to the length of the ISO date prefix used as the partition value.
PARTITION_GRAINS = {"year": 4, "month": 7, "day": 10}

# Concurrent file writers per task before Spark sorts the remaining rows; enough for a month of daily partitions.
MAX_OPEN_PARTITIONS = 32
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class ManifestEntry:
    """One day's row count and folder, relative to the store root. The folder was written with ``folder_days`` days.

    ``day`` is an ISO date, or empty for an unpartitioned table.
    """

    path: str
    day: str
    rows: int
    folder_days: int


@dataclass
class Manifest:
    """Metadata for one store version: its contents, panel assumptions and last streaming batch ID."""

    version: int = 0
    grain: str = "month"
    tables: dict[str, list[ManifestEntry]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    assumptions: dict[str, float] = field(default_factory=dict)
    batch_id: int = -1

    @classmethod
    def parse(cls, text: str) -> Manifest:
        fields = json.loads(text)
        tables = {
            name: [ManifestEntry(**entry) for entry in entries]
            for name, entries in fields.pop("tables").items()
        }
        return cls(tables=tables, **fields)


@dataclass(frozen=True)
class Store:
    """A versioned table store at ``root``. The partition ``grain`` applies on the first write or a rebuild.

    Coarse partitions produce fewer files. Fine ones are faster to read by date and reclaimable sooner after updates.
    """

    spark: SparkSession
    root: str
    grain: str = "month"

    def __post_init__(self) -> None:
        if self.grain not in PARTITION_GRAINS:
            raise ValueError(
                f"grain must be one of {', '.join(PARTITION_GRAINS)}, not {self.grain!r}"
            )

    @property
    def versions(self) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.root}/versions")

    @cached_property
    def write_session(self) -> SparkSession:
        """A copy of ``spark``, created on first write, that uses concurrent file writers to avoid a sort."""
        return session_with(
            self.spark,
            {
                _MAX_WRITERS_SETTING: self.spark.conf.get(_MAX_WRITERS_SETTING, None)
                or str(MAX_OPEN_PARTITIONS)
            },
        )

    def _manifests(self, count: int) -> list[Manifest]:
        names = self.versions.file_names("[0-9]*.json")[-count:]
        return [Manifest.parse(self.versions.read_text(name)) for name in names]

    def _newest(self) -> Manifest:
        return next(iter(self._manifests(1)), Manifest(grain=self.grain))

    def current(self) -> Snapshot:
        """Return a snapshot of the latest published version, isolated from later changes."""
        return Snapshot(self, self._newest())

    def draft(self, *, from_scratch: bool = False) -> Draft:
        """Begin a transaction from the current version, or from an empty state if ``from_scratch`` is set."""
        latest = self._newest()
        return Draft(
            self, Manifest(latest.version, self.grain) if from_scratch else latest
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data folders not referenced by any of the last ``keep_versions`` versions.

        This includes data from unpublished transactions, so a retention job must only run when no writer is active.
        """
        if keep_versions < 1:
            raise ValueError(f"keep_versions must be at least 1, not {keep_versions}")
        table_entries = (
            entries
            for manifest in self._manifests(keep_versions)
            for entries in manifest.tables.values()
        )
        live_paths = {entry.path for entries in table_entries for entry in entries}
        live_writes = {path.partition("/period=")[0] for path in live_paths}
        root = HadoopFolder(self.spark, self.root)
        write_glob = "*/" + "[0-9a-f]" * 32
        unused_partitions = (
            path
            for path in root.folder_names(f"{write_glob}/period=*")
            if path not in live_paths
        )
        unused = {
            *root.folder_names(write_glob),
            *(path for path in unused_partitions if dirname(path) in live_writes),
        }
        return [f"{self.root}/{path}" for path in sorted(unused - live_writes)]


class Snapshot:
    """Read access to one version of a store. A table that was never written reads as empty."""

    def __init__(self, store: Store, manifest: Manifest) -> None:
        self.store = store
        self.spark = store.spark
        self.manifest = manifest

    def parts(
        self, table: Table, dates: Collection[date] | None = None
    ) -> list[ManifestEntry]:
        entries = self.manifest.tables.get(table.name, [])
        if dates is None or table.dated_by is None:
            return entries
        days = {day.isoformat() for day in dates}
        return [entry for entry in entries if entry.day in days]

    def dates(self, table: Table) -> set[date]:
        """Return the dates present in a date-partitioned table, using only the manifest."""
        return {date.fromisoformat(entry.day) for entry in self.parts(table)}

    def _folders(self, table: Table, entries: Iterable[ManifestEntry]) -> DataFrame:
        paths = sorted({f"{self.store.root}/{entry.path}" for entry in entries})
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``dates``."""
        entries = self.parts(table, dates)
        day_counts = Counter(entry.path for entry in entries)
        full_scan = self._folders(
            table,
            (entry for entry in entries if day_counts[entry.path] == entry.folder_days),
        )
        if not (
            partial_entries := [
                entry for entry in entries if day_counts[entry.path] < entry.folder_days
            ]
        ):
            return full_scan
        # These folders also contain days that were not requested or were superseded by a later write.
        write_id_sql = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1)"
        )
        entry_keys = ", ".join(
            f"'{basename(dirname(entry.path))}{entry.day}'" for entry in partial_entries
        )
        date_filter = date_in(
            table.dated_by, (date.fromisoformat(entry.day) for entry in partial_entries)
        )
        manifest_filter = expr(
            f"concat({write_id_sql}, string({table.dated_by})) IN ({entry_keys})"
        )
        return full_scan.union(
            self._folders(table, partial_entries).filter(date_filter & manifest_filter)
        )

    def prices(self, dates: Collection[date] | None = None) -> Prices:
        return Prices(*(self.read(table, dates) for table in PRICE_TABLES.values()))

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, each read with the schema it was last written with."""
        return {
            name: self.read(Table(name, ddl, key=()))
            for name, ddl in self.manifest.schemas.items()
        }

    def row_counts(self) -> dict[str, int]:
        return {
            name: sum(entry.rows for entry in entries)
            for name, entries in sorted(self.manifest.tables.items())
        }


class Draft(Snapshot):
    """A pending version of a store. It reads its own writes, which are invisible to other readers until ``publish``.

    Any write with nulls in required columns or with duplicate keys raises ``ConstraintViolationError``.
    """

    def replace(
        self, table: Table, df: DataFrame, dates: Collection[date] | None = None
    ) -> None:
        """Overwrite the whole table with ``df``, or only its rows on ``dates`` if given."""
        retained = (
            [] if dates is None else self.parts(table, self.dates(table) - set(dates))
        )
        staged = self._stage(table, df) if dates is None or dates else []
        if {entry.day for entry in staged} & {entry.day for entry in retained}:
            raise ConstraintViolationError(
                f"{table.name}: the change has rows outside the dates it was declared for"
            )
        self._record(table, [*retained, *staged])

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose key is not already in the table. A key must always map to the same date."""
        dates = (
            distinct_dates(df, expr(table.dated_by))
            if table.dated_by and self.parts(table)
            else None
        )
        new_rows = df.join(self.read(table, dates), list(table.key), "left_anti")
        self._record(table, [*self.parts(table), *self._stage(table, new_rows)])

    def rewrite(
        self,
        table: Table,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the rows on ``dates`` by applying ``transform``. Other dates are left untouched."""
        self.replace(table, transform(self.read(table, dates)), dates)

    def upsert(self, table: Table, dates: Collection[date], df: DataFrame) -> None:
        """Upsert ``df`` by the table's key. All of its rows must fall on ``dates``."""
        updates = table.conform(df)
        self.rewrite(
            table,
            dates,
            lambda stored: updates.unionByName(
                stored.join(updates, list(table.key), "left_anti")
            ),
        )

    def publish(self) -> Snapshot:
        self.manifest.version += 1
        manifest_json = json.dumps(asdict(self.manifest), sort_keys=True)
        self.store.versions.create_text(
            f"{self.manifest.version:012d}.json", manifest_json
        )
        return Snapshot(self.store, Manifest.parse(manifest_json))

    def _record(self, table: Table, entries: list[ManifestEntry]) -> None:
        self.manifest.tables[table.name], self.manifest.schemas[table.name] = (
            entries,
            table.ddl,
        )

    def _stage(self, table: Table, df: DataFrame) -> list[ManifestEntry]:
        """Write ``df`` to a new folder, check the output for duplicate keys, and return its manifest entries."""
        folder = f"{table.name}/{uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        self._write(table, df, path)
        staged = self.spark.read.schema(table.ddl).parquet(path)
        key_counts = sorted(gates.count_keys(staged, table).collect())
        if duplicate_count := sum(row.surplus for row in key_counts):
            raise ConstraintViolationError(
                f"{table.name}: {duplicate_count} rows have a duplicate ({', '.join(table.key)})"
            )
        paths = [
            (
                f"{folder}/period={day[: PARTITION_GRAINS[self.manifest.grain]]}"
                if day
                else folder
            )
            for day, _, _ in key_counts
        ]
        folder_days = Counter(paths)
        return [
            ManifestEntry(path, row.day, row.keys, folder_days[path])
            for path, row in zip(paths, key_counts, strict=True)
        ]

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        validated = gates.enforce_not_null(df, table)
        writer = validated.write
        if table.dated_by:
            # Switch to the write session: a union runs in the session of its left operand.
            validated = table.empty(self.store.write_session).union(validated)
            with_period = with_columns(
                validated,
                period=f"left(string({table.dated_by}), {PARTITION_GRAINS[self.manifest.grain]})",
            )
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            writer = (
                with_period
                if table.pregrouped
                else with_period.hint("rebalance", "period")
            ).write.partitionBy("period")
        try:
            writer.parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            if null_error_match := re.search(
                rf"USER_RAISED_EXCEPTION\] ({gates.NULL_ERROR_MESSAGE} \w+)", str(error)
            ):
                raise ConstraintViolationError(
                    f"{table.name}: {null_error_match[1]}"
                ) from error
            raise
