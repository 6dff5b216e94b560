"""Collect, clean, load and report on air quality. Every command is safe to run again after a stop.

The provider's address and key come from AEROSTRATA_PROVIDER_URL and AEROSTRATA_ACCESS_KEY, and a
database login from AEROSTRATA_DB_USER and AEROSTRATA_DB_PASSWORD, so that none shows in a process list.
"""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from aerostrata.frames import checkpoint
from aerostrata.operators.flatten import parse_archive_readings
from aerostrata.operators.requests import DEFAULT_MONTHS
from aerostrata.plans import consolidate as consolidation
from aerostrata.plans.collect import Collector
from aerostrata.plans.etl import RETRY_DELAY_SECONDS, Etl
from aerostrata.plans.extract import extract_tables
from aerostrata.plans.identities import repair_identities
from aerostrata.plans.load import Delivery, LoadRefused, load_delivery, load_strict
from aerostrata.plans.maintenance import apply_revisions, upsert_database_revisions
from aerostrata.plans.migrate import copy_warehouse
from aerostrata.plans.repair import backfill_gaps
from aerostrata.plans.site import Site
from aerostrata.queries.catalogue import all_queries
from aerostrata.schemas import API_CALLS_SCHEMA
from aerostrata.session import build_session
from aerostrata.sources.clean_csv import locate_csv
from aerostrata.sources.database import Database, SqlWarehouse
from aerostrata.sources.live import ApiClient, LiveProvider
from aerostrata.sources.provider import Provider, RecordedProvider, call_log
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.registry import InvalidRegistry, UnknownCity, read_registry
from aerostrata.sources.warehouse import ParquetWarehouse, Warehouse
from aerostrata.streaming.feed import MAX_BATCH_BYTES
from aerostrata.streaming.ingest import WarehouseStream
from aerostrata.streaming.job import run_periodically
from aerostrata.streaming.watch import CleanTableWatcher

log = logging.getLogger(__name__)


class NotConfigured(RuntimeError):
    """A command lacks a setting that it needs."""


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_provider(spark: SparkSession, site: Site, options: Namespace) -> Provider:
    if options.recorded_calls:
        return RecordedProvider(
            spark.read.schema(API_CALLS_SCHEMA).parquet(options.recorded_calls)
        )
    url, key = (
        os.environ.get(name, "")
        for name in ("AEROSTRATA_PROVIDER_URL", "AEROSTRATA_ACCESS_KEY")
    )
    return LiveProvider(
        ApiClient(url, key, options.calls_per_second, options.workers),
        call_log(spark, site.calls),
    )


def _build_warehouse(spark: SparkSession, site: Site, options: Namespace) -> Warehouse:
    if not options.jdbc_url:
        return ParquetWarehouse(spark, site.warehouse, options.legacy_weekdays)
    variables = {"user": "AEROSTRATA_DB_USER", "password": "AEROSTRATA_DB_PASSWORD"}
    login = {
        name: os.environ[variable]
        for name, variable in variables.items()
        if variable in os.environ
    }
    return SqlWarehouse(
        Database(spark, options.jdbc_url, login), options.legacy_weekdays
    )


def _build_etl(options: Namespace, fetching: bool = False) -> Etl:
    spark = _get_session()
    site = Site(options.root, options.csv)
    registry = read_registry(spark, options.registry)
    collector = Collector(
        registry, _build_provider(spark, site, options), RawZone(spark, site.raw)
    )
    if fetching and not collector.provider.ready:
        raise NotConfigured(
            "set AEROSTRATA_PROVIDER_URL and AEROSTRATA_ACCESS_KEY, or give --recorded-calls"
        )
    return Etl(
        site, collector, _build_warehouse(spark, site, options), options.retry_delay
    )


def _print_outputs(etl: Etl) -> None:
    for name, location in etl.outputs().items():
        print(f"{name}: {location}")


def _run_check(options: Namespace, check: Callable[[], object]) -> None:
    if options.every:
        run_periodically(
            _get_session(), options.every, lambda: print(check())
        ).awaitTermination()
    else:
        print(check())


def hourly(options: Namespace) -> None:
    """Collect an hour, rebuild the clean CSV, export it by city and load what is new."""
    etl = _build_etl(options, fetching=True)
    print(*etl.hourly(options.hour), sep="\n")
    _print_outputs(etl)


def snapshot(options: Namespace) -> None:
    """Collect the current readings, clean, load, and write the nine reports."""
    etl = _build_etl(options, fetching=not options.reports_only)
    for name, report in etl.snapshot(options.at, options.reports_only).tables.items():
        print(name)
        report.show(truncate=False)
    _print_outputs(etl)


def bootstrap(options: Namespace) -> None:
    """Complete the raw history, rebuild the clean CSV, and load it if it has changed."""
    etl = _build_etl(options, fetching=True)
    print(etl.bootstrap(options.as_of, options.months))
    _print_outputs(etl)


def collect(options: Namespace) -> None:
    """Only fetch and land: the current readings, or those of an hour."""
    collector = _build_etl(options, fetching=True).collector
    print(
        collector.hour(options.hour) if options.hour else collector.snapshot(options.at)
    )


def backfill(options: Namespace) -> None:
    """Only fetch and land: whole months of history."""
    collector = _build_etl(options, fetching=True).collector
    print(
        collector.backfill(options.as_of, options.months, options.force, options.city)
    )


def refetch(options: Namespace) -> None:
    """Fetch the files that the last cleaning rejected again."""
    etl = _build_etl(options, fetching=True)
    print(
        etl.collector.refetch(etl.quarantine.files.read().select("doc_path").distinct())
    )


def fill(options: Namespace) -> None:
    """Fetch the hours that are missing between each city's readings."""
    collector = _build_etl(options, fetching=True).collector
    print(
        backfill_gaps(collector, parse_archive_readings(collector.raw.files())).counts
    )


def clean(options: Namespace) -> None:
    """Rebuild the clean CSV from the whole raw folder, and print where it lies."""
    print(_build_etl(options).clean())


def consolidate(options: Namespace) -> None:
    """Replace the clean CSV by the merger of other CSV files, of which later ones win."""
    etl = _build_etl(options)
    spark = etl.warehouse.spark
    csv_path = etl.site.clean_csv
    print(
        consolidation.consolidate(
            spark, options.files, csv_path, etl.quarantine, options.fallback_encoding
        )
    )


def identify(options: Namespace) -> None:
    """Rebuild the clean CSV and the exports with every reading under its registered city."""
    etl = _build_etl(options)
    readings = checkpoint(parse_archive_readings(etl.collector.raw.files()))
    print(
        repair_identities(
            readings,
            etl.collector.registry,
            etl.site.clean_csv,
            etl.site.exports,
            etl.quarantine,
        )
    )


def export(options: Namespace) -> None:
    """Split the clean CSV into one export per city."""
    print(_build_etl(options).export())


def load(options: Namespace) -> None:
    """Load the clean CSV into the warehouse."""
    etl = _build_etl(options)
    if locate_csv(etl.warehouse.spark, etl.site.clean_csv) is None:
        raise FileNotFoundError(f"there is no CSV at {etl.site.clean_csv}")
    delivery = Delivery.read(etl.warehouse.spark, etl.site.clean_csv)
    if options.strict:
        print(*load_strict(etl.warehouse, delivery, options.reset), sep="\n")
    else:
        print(
            *load_delivery(etl.warehouse, delivery, etl.quarantine, options.reset),
            sep="\n",
        )


def sync(options: Namespace) -> None:
    """Load the dates of the clean CSV whose content has changed since the last load."""
    _run_check(options, _build_etl(options).sync)


def revise(options: Namespace) -> None:
    """Update the stored facts that the provider has revised, keeping all ids."""
    etl = _build_etl(options)
    readings = checkpoint(parse_archive_readings(etl.collector.raw.files()))
    if options.jdbc_url:
        updated = upsert_database_revisions(etl.warehouse, readings).updated
    else:
        updated = apply_revisions(etl.warehouse, readings).count()
    print(f"{updated} facts were updated")


def stream(options: Namespace) -> None:
    """Clean and load only the documents that have landed since the last time."""
    etl = _build_etl(options)
    folder = f"{etl.site.streams}/warehouse-{etl.warehouse.target}"
    job = WarehouseStream(etl.warehouse.spark, folder, etl.warehouse, etl.quarantine)
    job.follow(etl.collector.raw, options.every, options.batch_bytes).awaitTermination()


def watch(options: Namespace) -> None:
    """Bring the clean table and its change log up to date with the raw files that have changed."""
    etl = _build_etl(options)
    _run_check(
        options,
        CleanTableWatcher(etl.collector.raw, etl.site.watch, etl.quarantine).check,
    )


def catalog(options: Namespace) -> None:
    """Name the warehouse's tables and view in a database of Spark's catalog, which loads then keep current."""
    if options.jdbc_url:
        raise NotConfigured("a database has these names already; leave out --jdbc-url")
    _build_etl(options).warehouse.register(options.database)


def migrate(options: Namespace) -> None:
    """Copy the Parquet warehouse into the database at --jdbc-url, keeping what that holds."""
    if not options.jdbc_url:
        raise NotConfigured("name the database with --jdbc-url")
    etl = _build_etl(options)
    print(
        copy_warehouse(
            ParquetWarehouse(etl.warehouse.spark, etl.site.warehouse),
            etl.warehouse,
            etl.quarantine,
        )
    )


def outputs(options: Namespace) -> None:
    """Print where the present clean CSV, exports and reports lie."""
    _print_outputs(_build_etl(options))


def compact(options: Namespace) -> None:
    """Pack small files into large ones, and list the paths that may then be removed."""
    etl = _build_etl(options)
    for path in (
        etl.compact()
        + CleanTableWatcher(etl.collector.raw, etl.site.watch, etl.quarantine).compact()
    ):
        print(path)


def extract(options: Namespace) -> None:
    """Copy all layers to a folder of plain Parquet tables, on which the ready-made queries run."""
    extract_tables(_build_etl(options), options.data_dir)


def query(options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[options.name](_get_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "root", help="the folder that holds raw, clean, exports, warehouse and the rest"
    )
    parser.add_argument(
        "--registry",
        help="the cities, as Parquet or a .json array (default: the five built in)",
    )
    parser.add_argument("--csv", help="the clean CSV, if it is not under the root")
    parser.add_argument(
        "--jdbc-url", help="keep the warehouse in this database instead of Parquet"
    )
    parser.add_argument(
        "--legacy-weekdays",
        action="store_true",
        help="name new dates a day early, like old data",
    )
    parser.add_argument(
        "--recorded-calls",
        help="answer requests from this Parquet call log instead of the network",
    )
    parser.add_argument(
        "--calls-per-second",
        type=float,
        default=1.0,
        help="the rate limit of the whole run",
    )
    parser.add_argument(
        "--workers", type=int, default=4, help="the number of tasks that send requests"
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a stage's retry",
    )
    return parser


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``run`` to the function that carries it out."""
    parser = ArgumentParser(prog="aerostrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    installation = _build_common_parser()
    now = datetime.now(UTC)

    def add(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        command.set_defaults(run=run)
        return command

    whole_runs = (hourly, snapshot, bootstrap)
    steps = (
        collect,
        backfill,
        refetch,
        fill,
        clean,
        consolidate,
        identify,
        export,
        load,
        sync,
        revise,
        stream,
        watch,
    )
    steps += (catalog, migrate, outputs, compact, extract)
    of = {run: add(run, installation) for run in (*whole_runs, *steps)} | {
        query: add(query),
        queries: add(queries),
    }
    instant = datetime.fromisoformat
    last_hour = now - timedelta(hours=1)
    of[hourly].add_argument(
        "--hour",
        type=instant,
        default=last_hour,
        help="any instant in it (default: the last)",
    )
    of[collect].add_argument(
        "--hour", type=instant, help="fetch the hour that holds this instant"
    )
    of[snapshot].add_argument(
        "--reports-only", action="store_true", help="neither collect nor load"
    )
    for run in (snapshot, collect):
        of[run].add_argument(
            "--at", type=instant, default=now, help="the run stamp (default: now)"
        )
    for run in (bootstrap, backfill):
        of[run].add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=now.date(),
            help="history ends the day before",
        )
        of[run].add_argument(
            "--months",
            type=int,
            default=DEFAULT_MONTHS,
            help="calendar months to cover",
        )
    of[backfill].add_argument("--city", help="only the city with this code")
    of[backfill].add_argument(
        "--force", action="store_true", help="fetch landed months again"
    )
    of[load].add_argument(
        "--reset",
        action="store_true",
        help="empty the warehouse first, so revisions take effect",
    )
    of[load].add_argument(
        "--strict",
        action="store_true",
        help="refuse a CSV with any invalid row or known key",
    )
    of[consolidate].add_argument(
        "files", nargs="+", help="CSV files or folders of them, oldest first"
    )
    of[consolidate].add_argument(
        "--fallback-encoding", help="for records that are not UTF-8, such as cp1252"
    )
    for run in (stream, watch, sync):
        of[run].add_argument(
            "--every",
            help='keep running, and look again at this interval, such as "1 hour"',
        )
    of[stream].add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="compressed input per batch",
    )
    of[catalog].add_argument("database", help="the database to hold the five names")
    of[extract].add_argument("data_dir", help="the new folder of tables")
    of[query].add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    of[query].add_argument("data_dir", help="the folder of tables")
    of[query].add_argument(
        "--output",
        help="write all rows to this new folder instead of showing the first",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerostrata").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        NotConfigured,
        InvalidRegistry,
        UnknownCity,
        LoadRefused,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
