"""Read input tables from a folder of Parquet data using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keelmark import schemas
from keelmark.conventions import (
    BENCHMARK_PRODUCTS,
    BENCHMARK_ROUTES,
    ROTTERDAM_ROUTE,
    TOKYO_ROUTE,
)
from keelmark.frames import create_local_dataframe
from keelmark.prices import Prices, union_futures
from keelmark.schemas import Table

# Equal-sized input splits contain different amounts of text. This many splits per core evens out the skew.
_SPLITS_PER_CORE = 2


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``folder``, each a file or a directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    @property
    def prices(self) -> Prices:
        return Prices(*map(self.read, schemas.PRICE_TABLES.values()))

    @property
    def lng(self) -> DataFrame:
        return self.read(schemas.LNG_FUTURES)

    @property
    def fx(self) -> DataFrame:
        return self.read(schemas.FX_RATES)

    @property
    def futures(self) -> DataFrame:
        return union_futures(self.lng, self.read(schemas.FREIGHT_FUTURES))

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.MARKET_PRODUCTS)

    @property
    def routes(self) -> DataFrame:
        return self.read(schemas.ROUTES)

    @property
    def pairs(self) -> DataFrame:
        return self.read(schemas.ROUTE_PAIRS)

    @property
    def file_listing(self) -> DataFrame:
        """Metadata of the downloaded files, without their contents."""
        return self.read(schemas.PRICE_FILES).drop("body")

    @property
    def files(self) -> DataFrame:
        """The downloaded files, with enough partitions to parse them on all cores."""
        return ensure_min_parallelism(self.read(schemas.PRICE_FILES), "file_id")

    @property
    def scenarios(self) -> DataFrame:
        return self.read(schemas.SCENARIOS)


def ensure_min_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to keep all cores busy. Otherwise skip the shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= _SPLITS_PER_CORE * cores
        else df.repartition(cores, partition_key)
    )


def benchmark_products(spark: SparkSession) -> DataFrame:
    """Return conventions for JKM, TTF, BLNG2 and BLNG3, for desks without their own product table."""
    return create_local_dataframe(
        spark, BENCHMARK_PRODUCTS, schemas.MARKET_PRODUCTS.ddl
    )


def benchmark_routes(spark: SparkSession) -> DataFrame:
    """Return the benchmark routes: US Gulf to Tokyo and US Gulf to Rotterdam."""
    return create_local_dataframe(spark, BENCHMARK_ROUTES, schemas.ROUTES.ddl)


def benchmark_pairs(spark: SparkSession) -> DataFrame:
    """Return the single route pair that compares the two benchmark routes."""
    return create_local_dataframe(
        spark, [(1, TOKYO_ROUTE, ROTTERDAM_ROUTE)], schemas.ROUTE_PAIRS.ddl
    )
