"""SQL access to a store's tables and arbitrage views."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from keelmark.conventions import ROTTERDAM_ROUTE, TOKYO_ROUTE
from keelmark.errors import NoInput
from keelmark.frames import session_with
from keelmark.schemas import PANEL, ROUTE_PAIRS
from keelmark.sources.store import Snapshot, Store

# Salt the skewed join: hash a hot route's pairs into shards sized for at least four, and replicate its panel rows.
# Each route gets a proportional share of 16,384 shards, so the broadcast of hot routes stays below that many rows.
ARB_SPREAD_VIEW = """
WITH sides AS (
    SELECT pair_id, stack(2, true, asia_route, false, europe_route) AS (to_asia, route) FROM {route_pairs}
), shards AS (
    SELECT route, ceil(sides / greatest((SELECT count(*) FROM sides) / 16384, 4)) AS shards
    FROM (SELECT route, count(*) AS sides FROM sides GROUP BY route)
), hot AS (
    SELECT * FROM shards WHERE shards > 1
), dealt AS (
    SELECT /*+ BROADCAST(hot) */ pair_id, to_asia, route, pmod(hash(pair_id), coalesce(shards, 1)) AS shard
    FROM sides LEFT JOIN hot USING (route)
), copied AS (
    SELECT /*+ BROADCAST(hot) */ route, trade_date, netback_usd_mmbtu,
        explode(sequence(0, coalesce(shards, 1) - 1)) AS shard
    FROM {netback_panel} LEFT JOIN hot USING (route)
)
SELECT pair_id, trade_date, netback_asia, netback_europe, netback_asia - netback_europe AS arb_usd_mmbtu
FROM (
    SELECT pair_id, trade_date,
        max(IF(to_asia, netback_usd_mmbtu, NULL)) AS netback_asia,
        max(IF(to_asia, NULL, netback_usd_mmbtu)) AS netback_europe
    FROM dealt JOIN copied USING (route, shard)
    GROUP BY pair_id, trade_date
)
"""

BENCHMARK_ARB_VIEW = f"""
SELECT trade_date, netback_tokyo, netback_rotterdam, netback_tokyo - netback_rotterdam AS arb_usd_mmbtu
FROM (
    SELECT trade_date,
        max(netback_usd_mmbtu) FILTER (WHERE route = '{TOKYO_ROUTE}') AS netback_tokyo,
        max(netback_usd_mmbtu) FILTER (WHERE route = '{ROTTERDAM_ROUTE}') AS netback_rotterdam
    FROM {{netback_panel}}
    WHERE route IN ('{TOKYO_ROUTE}', '{ROTTERDAM_ROUTE}')
    GROUP BY trade_date
)
"""

# Published with every store that has a panel and pairs. The first compares every pair, the second the benchmarks.
ARB_VIEWS = {"arb_spread": ARB_SPREAD_VIEW, "v_netback_arb": BENCHMARK_ARB_VIEW}


def create_view(name: str, query: str, panel: DataFrame, pairs: DataFrame) -> DataFrame:
    """Register one of the ``ARB_VIEWS`` as a temporary view in the panel's session and return it."""
    spark = panel.sparkSession
    spark.sql(query, netback_panel=panel, route_pairs=pairs).createOrReplaceTempView(
        name
    )
    return spark.table(name)


def attach_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Register the views published with ``snapshot`` as temporary views in its session."""
    panel = snapshot.read(PANEL)
    pairs = snapshot.read(ROUTE_PAIRS)
    return {
        name: create_view(name, query, panel, pairs)
        for name, query in snapshot.manifest.views.items()
    }


class ReadOnlySqlSession:
    """Read-only SQL session, pinned to the store version that is current when it is opened.

    Queries run in an isolated Spark session that uses UTC and whose temporary views do not leak to the caller's.
    """

    def __init__(self, store: Store) -> None:
        self._session: SparkSession = session_with(
            store.spark, {"spark.sql.session.timeZone": "UTC"}
        )
        snapshot = replace(store, spark=self._session).current()
        if not snapshot.manifest.version:
            raise NoInput(f"no store has been published at {store.root}")
        for name, df in snapshot.tables().items():
            df.createTempView(name)
        attach_views(snapshot)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run one query, with ``:name`` markers bound to ``parameters``.

        The query is wrapped in a subquery, so Spark's parser rejects DDL, DML and other commands.
        """
        return self._session.sql(
            f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)", args=parameters
        )
