"""Command-line interface: ``python -m skyledger COMMAND``, or ``skyledger COMMAND`` once the package is installed."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from skyledger import tables
from skyledger.functions.clock import DateRange
from skyledger.plans import elt, metrics
from skyledger.plans.compaction import compact
from skyledger.plans.extract import extract, latest_documents
from skyledger.plans.load import clear_raw, load
from skyledger.plans.restore import RESTORABLE_TABLES, restore
from skyledger.plans.retention import apply_retention
from skyledger.plans.rollups import build_hourly_rollup
from skyledger.plans.transform import rebuild, transform
from skyledger.queries.catalog import all_queries
from skyledger.session import build_session
from skyledger.sources.database import Database
from skyledger.sources.service import Client, LiveService, RecordedService, Service
from skyledger.sources.snapshot import read_table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import follow_landing_area

Arguments = argparse.Namespace
_PUBLISHABLE_TABLES = {spec.name: spec for spec in tables.DIMENSIONS + tables.FACTS}


def _resolve_service_and_networks(
    spark: SparkSession, args: Arguments
) -> tuple[Service, DataFrame]:
    """Return the live or recorded service and a DataFrame of the network IDs to fetch."""
    networks = spark.createDataFrame(
        [(network_id,) for network_id in set(args.networks)], "network_id bigint"
    )
    if args.replay:
        return RecordedService(read_table(spark, args.replay, "api_pages")), networks
    return (
        LiveService(Client(args.url), args.requests_per_minute, args.connections),
        networks,
    )


def _get_date_range(args: Arguments) -> DateRange:
    return DateRange(args.start, args.end)


def _run(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Extract, load and transform; by default the eight days up to yesterday."""
    return elt.run_elt(
        warehouse,
        *_resolve_service_and_networks(warehouse.spark, args),
        args.start,
        args.end,
        args.feeds
    )


def _backfill(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Download the past year and load every landing file."""
    return elt.backfill(
        warehouse, *_resolve_service_and_networks(warehouse.spark, args)
    )


def _extract(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Download feed-days into the landing area."""
    date_range = elt.recent_days(args.start, args.end)
    results = extract(
        warehouse,
        *_resolve_service_and_networks(warehouse.spark, args),
        date_range,
        args.feeds,
        args.force
    )
    return metrics.record_metrics(
        warehouse, "extract", metrics.download_totals(results)
    )


def _load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load new and changed landing files into the raw table."""
    return metrics.record_metrics(
        warehouse,
        "load",
        metrics.load_totals(load(warehouse, _get_date_range(args), args.feeds)),
    )


def _transform(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Turn pending days of the raw table into dimensions and facts."""
    statuses = (rebuild if args.rebuild else transform)(
        warehouse, _get_date_range(args), strict=args.strict
    )
    totals = metrics.day_totals(statuses), metrics.fact_totals(
        warehouse, _get_date_range(args)
    )
    return metrics.record_metrics(warehouse, "transform", *totals)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Load and transform the landing files that arrived or changed since the last such run."""
    follow_landing_area(warehouse)
    while args.every:
        time.sleep(args.every.total_seconds())
        follow_landing_area(warehouse)


def _count(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Count the rows of the fact tables."""
    return metrics.fact_totals(warehouse, _get_date_range(args))


def _clear_raw(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Empty the raw table and its ledger."""
    clear_raw(warehouse)
    cleared_specs = tables.RAW_DOCUMENTS, tables.LOAD_LEDGER
    return metrics.count_rows(
        {spec.name: warehouse[spec].read() for spec in cleared_specs}, "rows_left"
    )


def _restore(warehouse: Warehouse, args: Arguments) -> None:
    """Fill a new warehouse from a snapshot of an existing installation."""
    restore(warehouse, args.snapshot, *args.tables)


def _roll_up(warehouse: Warehouse, args: Arguments) -> None:
    """Store hourly statistics of the measurements."""
    build_hourly_rollup(
        warehouse,
        warehouse[tables.WEATHER_MEASUREMENTS].read(_get_date_range(args)),
        _get_date_range(args),
    )


def _apply_retention(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the measurements before a day by daily summaries."""
    apply_retention(warehouse, args.cutoff)


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite the fragmented days of the fact tables before a day as few, compressed files."""
    for spec in tables.FACTS:
        compact(warehouse[spec], args.cutoff)


def _publish(warehouse: Warehouse, args: Arguments) -> None:
    """Upsert tables into the database that spark.skyledger.database.url names."""
    database = Database.from_settings(warehouse.spark)
    for spec in map(_PUBLISHABLE_TABLES.get, args.tables):
        database.publish(
            warehouse[spec].content(_get_date_range(args)), spec.name, spec.key
        )


def _fetch_latest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch the latest readings of some feeds, without storing them in a warehouse."""
    return latest_documents(*_resolve_service_and_networks(spark, args), args.feeds)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a snapshot."""
    return all_queries()[args.name](spark, args.snapshot)


def _build_parser() -> argparse.ArgumentParser:
    common_opts, warehouse_opts, date_opts, feed_opts, service_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common_opts.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    common_opts.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_opts.add_argument(
        "--output",
        help="a new folder to write the whole result to, instead of showing its start",
    )
    warehouse_opts.add_argument(
        "warehouse", help="the warehouse folder, on storage that all executors share"
    )
    warehouse_opts.add_argument(
        "--landing", help="the landing area, if it is not inside the warehouse"
    )
    date_opts.add_argument(
        "--start", type=date.fromisoformat, help="the first day, as YYYY-MM-DD"
    )
    date_opts.add_argument(
        "--end", type=date.fromisoformat, help="the last day, as YYYY-MM-DD"
    )
    feed_opts.add_argument("--feeds", nargs="+", metavar="FEED")
    source_group = service_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="the service's base URL, which may contain {network_id}"
    )
    source_group.add_argument(
        "--replay",
        metavar="SNAPSHOT",
        help="answer from a snapshot's response log instead",
    )
    service_opts.add_argument(
        "--networks", nargs="+", type=int, default=[1], metavar="ID"
    )
    service_opts.add_argument(
        "--requests-per-minute", type=float, default=LiveService.requests_per_minute
    )
    service_opts.add_argument(
        "--connections", type=int, default=LiveService.connections
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather and air-quality data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, common_opts],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, warehouse_opts, service_opts, date_opts, feed_opts)
    add_command("backfill", _backfill, warehouse_opts, service_opts)
    extract_parser = add_command(
        "extract", _extract, warehouse_opts, service_opts, date_opts, feed_opts
    )
    extract_parser.add_argument(
        "--force", action="store_true", help="download again what the ledger lists"
    )
    add_command("load", _load, warehouse_opts, date_opts, feed_opts)
    transform_parser = add_command("transform", _transform, warehouse_opts, date_opts)
    transform_parser.add_argument(
        "--strict", action="store_true", help="fail a day whose document repeats a key"
    )
    transform_parser.add_argument(
        "--rebuild", action="store_true", help="empty all transformed tables first"
    )
    stream_parser = add_command("stream", _stream, warehouse_opts)
    stream_parser.add_argument(
        "--every",
        type=pd.Timedelta,
        help="keep running with this pause, e.g. '5 minutes'",
    )
    add_command("count", _count, warehouse_opts, date_opts)
    add_command("clear-raw", _clear_raw, warehouse_opts)
    restore_parser = add_command("restore", _restore, warehouse_opts)
    restore_parser.add_argument("snapshot")
    restore_parser.add_argument(
        "--tables", nargs="+", choices=RESTORABLE_TABLES, default=RESTORABLE_TABLES
    )
    add_command("roll-up", _roll_up, warehouse_opts, date_opts)
    add_command("retain", _apply_retention, warehouse_opts).add_argument(
        "cutoff", type=date.fromisoformat
    )
    add_command("compact", _compact, warehouse_opts).add_argument(
        "cutoff", type=date.fromisoformat
    )
    publish_parser = add_command("publish", _publish, warehouse_opts, date_opts)
    publish_parser.add_argument(
        "--tables",
        nargs="+",
        choices=_PUBLISHABLE_TABLES,
        default=list(_PUBLISHABLE_TABLES),
    )
    add_command("latest", _fetch_latest, service_opts, feed_opts)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("snapshot")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.action(
        (
            Warehouse(spark, args.warehouse, args.landing)
            if "warehouse" in args
            else spark
        ),
        args,
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)
