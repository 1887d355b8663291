"""Schemas, primary keys and required columns of the input and stored tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from keelmark.conventions import FREIGHT, FX, LNG
from keelmark.functions.clock import utc_date_sql


@dataclass(frozen=True)
class Table:
    """Definition of a flat table. ``key`` is unique and only the ``optional`` columns are nullable.

    If ``dated_by`` is set, a store partitions the table by that date column or expression. Rows are rebalanced by
    period before writing, unless ``pregrouped`` indicates that each task always holds only a few periods.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    dated_by: str | None = None
    pregrouped: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame, *key: str) -> Table:
        """Create a table definition from the schema of ``df``, with all non-key columns nullable."""
        ddl = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        return cls(
            name, ddl, key, tuple(column for column in df.columns if column not in key)
        )

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    def extended(self, ddl: str) -> Table:
        """Return a copy of this table with the columns in ``ddl`` appended as required columns."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


PRICE_FILES = Table(
    "price_files",
    "file_id bigint, folder string, file_name string, landed_at timestamp, body string",
    key=("file_id",),
    optional=("body",),
)

MARKET_PRODUCTS = Table(
    "market_products",
    "product string, folder string, unit string, settle_zone string, settle_minute int, "
    "cutoff_months int, cutoff_days int",
    key=("product",),
)

ROUTES = Table(
    "routes",
    "route string, dest_product string, freight_product string, laden_days int, canal_usd double, "
    "regas_usd_mmbtu double, needs_fx boolean, origin string, basin string",
    key=("route",),
    optional=("origin", "basin"),
)

ROUTE_PAIRS = Table(
    "route_pairs",
    "pair_id bigint, asia_route string, europe_route string",
    key=("pair_id",),
)

SCENARIOS = Table(
    "scenarios",
    "scenario string, cargo_mmbtu double, boil_off_per_day double, round_trip double, port_days double, "
    "port_cost_usd double, canal_factor double, regas_factor double, detour_days int, load_day int, "
    "tolerance_days int",
    key=("scenario",),
)

# ``settle`` is in the product's own unit, so it must never be summed across products.
LNG_FUTURES = Table(
    "lng_futures_daily",
    "product string, contract string, delivery_month date, trade_date date, "
    "settle_timestamp_utc timestamp, settle double",
    key=("contract", "trade_date"),
    dated_by="trade_date",
)

FREIGHT_FUTURES = replace(LNG_FUTURES, name="freight_futures_daily")

FX_RATES = Table(
    "fx_daily",
    "trade_date date, available_timestamp_utc timestamp, eurusd double",
    key=("trade_date",),
    dated_by="trade_date",
)

PRICE_TABLES = {LNG: LNG_FUTURES, FREIGHT: FREIGHT_FUTURES, FX: FX_RATES}

PANEL = Table(
    "netback_panel",
    "trade_date date, asof_timestamp_utc timestamp, route string, dest_contract string, "
    "freight_contract string, dest_price_usd_mmbtu double, eurusd double, freight_rate_usd_day double, "
    "freight_cost_usd_mmbtu double, boiloff_cost_usd_mmbtu double, canal_cost_usd_mmbtu double, "
    "port_cost_usd_mmbtu double, regas_cost_usd_mmbtu double, max_staleness_days int, "
    "netback_usd_mmbtu double",
    key=("route", "trade_date"),
    optional=("eurusd",),
    dated_by="trade_date",
    pregrouped=True,
)

STORE_TABLES = (LNG_FUTURES, FREIGHT_FUTURES, FX_RATES, PANEL)

REJECTED_FILES = replace(
    PRICE_FILES.extended("verdict string"),
    name="refused_files",
    dated_by=utc_date_sql("landed_at"),
)

LOOKAHEAD_PRICES = Table(
    "lookahead_prices",
    "route string, trade_date date, leg string, price_date date, knowable_at timestamp, "
    "asof_timestamp_utc timestamp, reason string",
    key=("route", "trade_date", "leg"),
    dated_by="trade_date",
)
