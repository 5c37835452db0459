"""Reconcile a JSON feed of people with a relational roster."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollmatch.job import Source, reconcile
from rollmatch.operators.profiles import PAIR_TOKENS, VALID_JSON
from rollmatch.plans import find_jobs
from rollmatch.schema import SIDES
from rollmatch.sources.database import DEFAULT_FETCH_SIZE, Database, extract_table
from rollmatch.sources.feed import ingest_feed
from rollmatch.sources.profile_csv import ProfileExport
from rollmatch.sources.profile_table import ProfileTable
from rollmatch.sources.single_response import ingest_response
from rollmatch.sources.tables import Store, Table

_CONNECTION_HELP = (
    "JSON file with the JDBC url and properties such as user and password"
)

log = logging.getLogger("rollmatch")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that schedulers see a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", filename=args.log_file
    )
    log.setLevel(args.log_level)
    start_time = time.monotonic()
    args.command(args)
    log.info("Finished in %.1f s", time.monotonic() - start_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollmatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    subparsers = parser.add_subparsers(required=True)
    _add_reconcile_arguments(
        subparsers.add_parser(
            "reconcile", help="match both sources, report, and export the profiles"
        )
    )
    _add_load_arguments(
        subparsers.add_parser(
            "load", help="load exported profiles into the relational profile table"
        )
    )
    _add_run_arguments(
        subparsers.add_parser(
            "run", help="run a ready-made job over a folder of input tables"
        )
    )
    _add_jobs_arguments(
        subparsers.add_parser("jobs", help="list the ready-made jobs, or describe one")
    )
    _add_superseded_arguments(
        subparsers.add_parser(
            "superseded", help="list the old table versions that may be removed"
        )
    )
    return parser


def _add_reconcile_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_reconcile)
    feed_group = parser.add_mutually_exclusive_group()
    feed_group.add_argument(
        "--feed-pages", metavar="PATH", help="Parquet table of landed responses"
    )
    feed_group.add_argument(
        "--feed-response", metavar="PATH", help="one JSON response, of any size"
    )
    roster_group = parser.add_mutually_exclusive_group()
    roster_group.add_argument(
        "--roster", metavar="PATH", help="Parquet table of the roster"
    )
    roster_group.add_argument(
        "--connection", metavar="FILE", type=Path, help=_CONNECTION_HELP
    )
    parser.add_argument(
        "--table", default="roster", help="the roster's table in the database"
    )
    parser.add_argument(
        "--split-by",
        help="integer or hash column that divides it among readers; default: id or key",
    )
    parser.add_argument(
        "--readers", type=int, default=8, help="parallel database connections"
    )
    parser.add_argument(
        "--fetch-size",
        type=int,
        default=DEFAULT_FETCH_SIZE,
        help="rows per request to the database",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the report, the profile CSV and the snapshots",
    )
    parser.add_argument(
        "--cache",
        action="store_true",
        help="use the sources' snapshots, and save missing ones",
    )
    parser.add_argument(
        "--refresh", action="store_true", help="with --cache, save the snapshots anew"
    )
    parser.add_argument(
        "--publish-in",
        metavar="DATABASE",
        help="with --cache, name the snapshots in Spark's catalog",
    )
    parser.add_argument(
        "--limit",
        type=int,
        default=0,
        help="take only this many rows of each source; 0 for all",
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write the CSV as one file"
    )
    parser.add_argument(
        "--valid-json",
        action="store_true",
        help="escape the profiles, and list each row's post once",
    )


def _run_reconcile(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    store = Store(spark, args.output)
    feed_table, roster_table = (
        f"{side}_snapshot" if args.cache else side for side in SIDES
    )

    def load_feed() -> DataFrame:
        if args.feed_pages:
            return ingest_feed(spark.read.parquet(args.feed_pages), store, feed_table)
        return ingest_response(
            spark, args.feed_response, store.table(feed_table), prefix=""
        )

    def load_roster() -> DataFrame:
        if args.roster:
            return spark.read.parquet(args.roster)
        database = _load_database_config(spark, args.connection)
        target_table = store.table(roster_table)
        return extract_table(
            database,
            args.table,
            target_table,
            args.split_by,
            args.readers,
            args.fetch_size,
        )

    def build_source(loader: Callable[[], DataFrame] | None, table_name: str) -> Source:
        return Source(
            loader,
            store.path_of(table_name),
            f"{args.publish_in}.{table_name}" if args.publish_in else None,
        )

    result = reconcile(
        spark,
        build_source(
            load_feed if args.feed_pages or args.feed_response else None, feed_table
        ),
        build_source(
            load_roster if args.roster or args.connection else None, roster_table
        ),
        args.output,
        cache=args.cache,
        limit=args.limit,
        refresh=args.refresh,
        single_file=args.single_file,
        style=VALID_JSON if args.valid_json else PAIR_TOKENS,
    )
    result.report.show()
    print(f"Profiles: {result.export.folder()}")


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_load)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--export", metavar="FOLDER", help="the output folder of a reconciliation"
    )
    source_group.add_argument(
        "--records", metavar="PATH", help="Parquet table of record_id and csv_text"
    )
    parser.add_argument(
        "--delivery",
        default="",
        help="with --records, a name that sets their ids apart from others",
    )
    parser.add_argument(
        "--connection", metavar="FILE", type=Path, required=True, help=_CONNECTION_HELP
    )
    parser.add_argument(
        "--table",
        default="profiles",
        help="the table to load; it is created if it is missing",
    )
    parser.add_argument(
        "--writers", type=int, default=8, help="parallel database connections"
    )
    parser.add_argument(
        "--quarantine", required=True, help="folder for the rejected records"
    )


def _run_load(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    profile_table = ProfileTable(
        _load_database_config(spark, args.connection), args.table, args.writers
    )
    quarantine = Table(spark, args.quarantine)
    if args.export:
        profile_table.load_export(ProfileExport(spark, args.export), quarantine)
    else:
        profile_table.load_records(
            spark.read.parquet(args.records), quarantine, args.delivery
        )
    log.info("Rejected records: %d", quarantine.read().count())


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_job)
    parser.add_argument(
        "job",
        choices=sorted(find_jobs()),
        metavar="job",
        help="a name from the list of jobs",
    )
    parser.add_argument(
        "data_dir", help="folder with the input tables, each as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    parser.add_argument(
        "--folder", help="where a job that stores tables keeps them from run to run"
    )


def _run_job(args: argparse.Namespace) -> None:
    job = find_jobs()[args.job]
    if args.folder:
        if "folder" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} stores no tables, so it takes no --folder")
        job = partial(job, folder=args.folder)
    result_df = job(_get_spark_session(args), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _add_jobs_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_describe_jobs)
    parser.add_argument(
        "job",
        nargs="?",
        choices=sorted(find_jobs()),
        metavar="job",
        help="the job to describe",
    )


def _describe_jobs(args: argparse.Namespace) -> None:
    if args.job:
        print(inspect.getdoc(find_jobs()[args.job]))
        return
    for name, job in sorted(find_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _add_superseded_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_list_superseded)
    parser.add_argument("folder", help="the folder of a job that is not running")


def _list_superseded(args: argparse.Namespace) -> None:
    for path in Store(_get_spark_session(args), args.folder).superseded():
        print(path)


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("rollmatch")
    return (builder.master(args.master) if args.master else builder).getOrCreate()


def _load_database_config(spark: SparkSession, connection_file: Path) -> Database:
    """Load the JDBC settings from a file, which keeps credentials out of the process list."""
    properties = json.loads(connection_file.read_text())
    return Database(spark, properties.pop("url"), properties)
