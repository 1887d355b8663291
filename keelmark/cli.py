"""Command-line interface. See ``python -m keelmark --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelmark.conventions import Assumptions
from keelmark.errors import NoInput, Refused
from keelmark.jobs.building import get_panel_config, rebuild_store
from keelmark.jobs.refreshing import refresh_panel
from keelmark.jobs.reviews import review_data, review_routing
from keelmark.plans import (
    audits,
    history,
    loading,
    modelling,
    pricing,
    routing,
    streams,
)
from keelmark.schemas import PANEL, ROUTE_PAIRS
from keelmark.session import build_session
from keelmark.sources.csv_folders import read_folders
from keelmark.sources.store import PARTITION_GRAINS, Snapshot, Store
from keelmark.sources.tables import (
    Inputs,
    benchmark_pairs,
    benchmark_products,
    benchmark_routes,
)
from keelmark.sources.views import ReadOnlySqlSession

log = logging.getLogger(__name__)


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: plan
        for module in (loading, pricing, routing, history, audits, streams, modelling)
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, plan in plans().items():
        print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    plan = plans()[options.plan]
    plan_kwargs = (
        {"target": options.target}
        if "target" in inspect.signature(plan).parameters
        else {}
    )
    _write_or_show(plan(build_session(), options.tables, **plan_kwargs), options)


def _sql(options: argparse.Namespace) -> None:
    _write_or_show(
        ReadOnlySqlSession(Store(build_session(), options.store)).sql(options.query),
        options,
    )


def _unused(options: argparse.Namespace) -> None:
    for folder in Store(build_session(), options.store).unused_folders(options.keep):
        print(folder)


def _print_row_counts(snapshot: Snapshot) -> None:
    for name, row_count in snapshot.row_counts().items():
        print(f"{name:28}{row_count:>15,}")


def _read_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not (options.downloads or options.tables):
        raise NoInput("name the downloads with --downloads or --tables")
    return (
        read_folders(spark, options.downloads)
        if options.downloads
        else Inputs(spark, options.tables).files
    )


def _read_products(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        Inputs(spark, options.tables).products
        if options.tables
        else benchmark_products(spark)
    )


def _rebuild(options: argparse.Namespace) -> None:
    spark = build_session()
    store = Store(spark, options.store, options.grain)
    files = _read_files(spark, options)
    products = _read_products(spark, options)
    routes = (
        Inputs(spark, options.tables).routes
        if options.tables
        else benchmark_routes(spark)
    )
    pairs = (
        Inputs(spark, options.tables).pairs
        if options.tables
        else benchmark_pairs(spark)
    )
    assumptions = Assumptions(
        **{field.name: getattr(options, field.name) for field in fields(Assumptions)}
    )
    _print_row_counts(
        rebuild_store(
            store, files, products, routes, pairs, assumptions, strict=options.strict
        )
    )


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    files = _read_files(spark, options)
    products = _read_products(spark, options)
    _print_row_counts(
        refresh_panel(
            Store(spark, options.store), files, products, strict=options.strict
        )
    )


def _review(options: argparse.Namespace) -> None:
    spark = build_session()
    snapshot = Store(spark, options.store).current()
    report_store = Store(spark, options.reports)
    _, assumptions = get_panel_config(snapshot)
    panel = snapshot.read(PANEL)
    products = _read_products(spark, options)
    review_data(
        report_store,
        snapshot.prices(),
        panel,
        products,
        options.dates,
        assumptions.tolerance_days,
    )
    review_routing(report_store, panel, snapshot.read(ROUTE_PAIRS))
    _print_row_counts(report_store.current())


def _parser() -> argparse.ArgumentParser:
    store_parser, input_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    store_parser.add_argument("--store", required=True, help="the store's root folder")
    input_parser.add_argument(
        "--downloads", help="a folder with lng, freight and fx folders of CSV files"
    )
    input_parser.add_argument(
        "--tables",
        help="a folder of Parquet input tables; without it only benchmarks are known",
    )
    input_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on bad input instead of quarantining it",
    )
    output_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="keelmark", description="Point-in-time LNG cargo economics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=summary)
        subparser.set_defaults(act=handler)
        return subparser

    rebuild = add_command(
        "rebuild",
        _rebuild,
        "replace a store from downloads",
        store_parser,
        input_parser,
    )
    rebuild.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default="month",
        help="how the store is partitioned",
    )
    assumptions_group = rebuild.add_argument_group("voyage assumptions")
    for field in fields(Assumptions):
        flag = f"--{field.name.replace('_', '-')}"
        assumptions_group.add_argument(
            flag,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )
    add_command(
        "refresh",
        _refresh,
        "merge new downloads into a store",
        store_parser,
        input_parser,
    )
    review = add_command(
        "review", _review, "write the data and routing reviews of a store", store_parser
    )
    review.add_argument(
        "--reports",
        required=True,
        help="the root of a second store, for the reviews' tables",
    )
    review.add_argument(
        "--tables",
        help="a folder with market_products; without it only benchmarks have a unit",
    )
    review.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        required=True,
        help="dates whose stamps to show",
    )
    add_command(
        "sql", _sql, "run a read-only query on a store", store_parser, output_parser
    ).add_argument("query")
    unused = add_command(
        "unused",
        _unused,
        "list the folders of a store that can be removed",
        store_parser,
    )
    unused.add_argument(
        "--keep", type=int, default=1, help="how many versions must stay readable"
    )
    add_command("list", _list, "list the ready-made queries")
    run = add_command("run", _run, "run a ready-made query", output_parser)
    run.add_argument("plan", choices=plans(), metavar="name")
    run.add_argument("--tables", required=True, help="a folder of Parquet input tables")
    run.add_argument(
        "--target",
        help="where a query that writes tables keeps them; by default a scratch folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if its input is missing or fails a data quality check."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("keelmark.plans").setLevel(logging.INFO)
    try:
        options.act(options)
    except (NoInput, Refused) as error:
        log.error("%s", error)
        return 1
    return 0
