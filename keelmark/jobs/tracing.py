"""Stores netback lineage and provides upstream and downstream lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.operators import lineage
from keelmark.schemas import Table
from keelmark.sources.scratch import materialize
from keelmark.sources.store import Snapshot, Store

NETBACK_LINEAGE = Table(
    "netback_lineage",
    "route string, trade_date date, leg string, series string, price_date date, price double, file_id bigint, "
    "line_no int, landed_at timestamp, disputed boolean, netback_usd_mmbtu double",
    key=("route", "trade_date", "leg"),
    dated_by="trade_date",
    pregrouped=True,
)


def build_netback_lineage(
    store: Store,
    files: DataFrame,
    products: DataFrame,
    routes: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> Snapshot:
    """Overwrite the store's lineage table with the lineage of a panel rebuilt from ``files``."""
    draft = store.draft()
    prints_with_lineage = materialize(lineage.get_prints_with_lineage(files, products))
    draft.replace(
        NETBACK_LINEAGE,
        lineage.netback_lineage(routes, prints_with_lineage, assumptions),
    )
    return draft.publish()


def get_source_lines(snapshot: Snapshot, route: str, trade_date: date) -> DataFrame:
    """Return the source file lines a netback was computed from. Reads only the data for ``trade_date``."""
    return snapshot.read(NETBACK_LINEAGE, [trade_date]).filter(col("route") == route)


def get_dependent_netbacks(snapshot: Snapshot, file_id: int) -> DataFrame:
    """Return every netback that uses a price from the given file."""
    return snapshot.read(NETBACK_LINEAGE).filter(col("file_id") == file_id)
