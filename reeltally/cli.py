"""Command-line interface for running jobs and queries against a warehouse."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally import queries
from reeltally.functions.periods import DateRange
from reeltally.operators.lookup import LookupService
from reeltally.plans import batches, daily, ingest, maintenance, marts, registration
from reeltally.session import build_session
from reeltally.settings import DEFAULT_LIMITS, Limits, get_session_credential
from reeltally.sources import tables
from reeltally.sources.http_client import http_transport
from reeltally.sources.live_service import LiveService
from reeltally.sources.warehouse import Warehouse

CREDENTIAL_ENV_VAR = "REELTALLY_LOOKUP_SECRET"

# Options of the ``query`` command that are forwarded to the query function when set.
_QUERY_OPTIONS = ("start", "end", "top", "grain", "movie_key", "now")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and other settings come from spark-submit or its defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest files, enrich movies and rebuild the marts; resumes under the same run id."""
    warehouse = _open_warehouse(spark, args)
    limits = Limits(args.batch_size, args.daily_budget, args.run_budget)
    service = _create_lookup_service(warehouse, args)
    daily.run_steps(warehouse, service, args.run_id, args.now, limits, args.inbox)
    run_filter = f"run_id = '{args.run_id}'"
    warehouse.read(tables.INGEST_RUNS).filter(run_filter).show(truncate=False)
    _show_rejections(warehouse.read(tables.DELIVERY_LOG).filter(run_filter))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the staged deliveries and register their movies."""
    warehouse = _open_warehouse(spark, args)
    pending = ingest.Deliveries.waiting_in(warehouse)
    if args.quarantine:
        ingest.merge_with_quarantine(warehouse, pending).show(truncate=False)
    else:
        ingest.merge_deliveries(warehouse, pending)
        _show_rejections(warehouse.read(tables.DELIVERY_LOG))
    registration.register_movies(warehouse)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume all unfinished lookup batches and list those that need manual intervention."""
    warehouse = _open_warehouse(spark, args)
    batches.resume_batches(warehouse, _create_lookup_service(warehouse, args), args.now)
    warehouse.read(tables.BATCH_PROBLEMS).show(truncate=False)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release stuck movies that no batch can complete; use only when no run is in progress."""
    findings = batches.release_stuck_movies(_open_warehouse(spark, args), args.now)
    findings.filter("finding IS NOT NULL").groupBy("finding", "status").count().show()


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the cleaned tables and the star schema."""
    marts.build_marts(_open_warehouse(spark, args))


def _migrate_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate revenue and logged attempts to each title's current key."""
    maintenance.migrate_movie_keys(_open_warehouse(spark, args)).filter(
        "old_keys > 0"
    ).show()


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List old table versions that are safe to delete when no job is running."""
    for folder in Warehouse.existing(spark, args.warehouse).unused_folders():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a read-only query such as movie_ranking."""
    kwargs = {
        key: value
        for key in _QUERY_OPTIONS
        if (value := getattr(args, key)) is not None
    }
    _write_or_show(args.query(spark, args.warehouse, **kwargs), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the three report views, optionally limited to a range of revenue dates."""
    date_range = DateRange(args.start, args.end)
    marts.Marts(Warehouse.existing(spark, args.warehouse), date_range).register_views()
    _write_or_show(spark.sql(args.text), args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    base = Warehouse.existing(spark, args.input) if args.input else None
    return Warehouse(spark, args.warehouse, base)


def _create_lookup_service(
    warehouse: Warehouse, args: argparse.Namespace
) -> LookupService:
    credential = get_session_credential(
        warehouse.spark, os.environ.get(CREDENTIAL_ENV_VAR)
    )
    if args.endpoint:
        transport = http_transport(args.endpoint, credential)
        return LiveService(transport, credential, args.connections)
    return daily.load_recorded_responses(warehouse, credential)


def _show_rejections(delivery_log: DataFrame) -> None:
    rejected = delivery_log.filter("error IS NOT NULL").select(
        "source_file", "delivered_at", "error"
    )
    if not rejected.isEmpty():
        rejected.show(truncate=False)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _named_query(name: str) -> Callable[..., DataFrame]:
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        query = getattr(importlib.import_module(module_info.name), name, None)
        if inspect.isfunction(query) and query.__module__ == module_info.name:
            return query
    raise argparse.ArgumentTypeError(f"there is no query named {name!r}")


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Daily movie revenue on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_options = argparse.ArgumentParser(add_help=False)
    job_options.add_argument(
        "--input", help="folder with the tables that the warehouse does not have"
    )

    lookup_options = argparse.ArgumentParser(add_help=False)
    lookup_options.add_argument(
        "--endpoint", help="URL of the metadata service; else lookup_responses"
    )
    lookup_options.add_argument(
        "--connections", type=int, default=LiveService.connections
    )
    lookup_options.add_argument(
        "--now", type=_moment, default=datetime.now(UTC), help="ISO 8601 time"
    )

    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--start", type=date.fromisoformat, help="first revenue date"
    )
    result_options.add_argument(
        "--end", type=date.fromisoformat, help="last revenue date"
    )
    result_options.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    result_options.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.add_argument("warehouse", help="folder of the warehouse")
        subparser.set_defaults(command=handler)
        return subparser

    daily_parser = add_command("daily", _daily, job_options, lookup_options)
    daily_parser.add_argument("--run-id", required=True)
    daily_parser.add_argument(
        "--inbox", help="folder of CSV files, or a pattern in one; else revenue_files"
    )
    daily_parser.add_argument(
        "--batch-size", type=int, default=DEFAULT_LIMITS.batch_size
    )
    daily_parser.add_argument(
        "--daily-budget", type=int, default=DEFAULT_LIMITS.daily_budget
    )
    daily_parser.add_argument(
        "--run-budget", type=int, default=DEFAULT_LIMITS.run_budget
    )

    add_command("merge", _merge, job_options).add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of rejecting",
    )
    add_command("recover", _recover, job_options, lookup_options)
    add_command("release", _release, job_options).add_argument(
        "--now", type=_moment, default=datetime.now(UTC)
    )
    add_command("build-marts", _build_marts, job_options)
    add_command("migrate-keys", _migrate_keys, job_options)
    add_command("unused", _unused)
    add_command("sql", _sql, result_options).add_argument("text")

    query_parser = add_command("query", _query, result_options)
    query_parser.add_argument(
        "query", type=_named_query, help="its name, as listed in the README"
    )
    query_parser.add_argument("--top", type=int)
    query_parser.add_argument("--grain")
    query_parser.add_argument("--movie-key", type=int)
    query_parser.add_argument("--now", type=_moment)
    return parser
