"""The command line: one subcommand per job, each of which can be scheduled on its own."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salesmart.catalog import QUERIES, STREAMS
from salesmart.functions.rules import EXPECTED_RECORDS
from salesmart.operators.checks import RowCheck
from salesmart.plans import audit, end_to_end, validation
from salesmart.reports import publishing, sharing
from salesmart.reports.selection import Selection
from salesmart.reports.views import register_views
from salesmart.session import build_session
from salesmart.sources import synthetic, tables
from salesmart.sources.star import Star
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import read_stream


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to `--output`."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is not None:
        _output_result(result, options)


def generate(spark: SparkSession, options: Namespace) -> None:
    """Land a batch of made-up transactions, some of them faulty."""
    batch = synthetic.generate_transactions(spark, options.count, options.batch_at)
    path = Warehouse(spark, options.landing).plain_path(tables.RAW_TRANSACTIONS)
    synthetic.inject_anomalies(batch, options.fault_share).write.mode("append").parquet(
        path
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stage the batches and feed responses that are new."""
    warehouse = _open_warehouse(spark, options)
    landing = Warehouse.open(spark, options.landing)
    ingested = end_to_end.ingest_pending(warehouse, landing)
    _output_result(ingested.log, options, ingested.errors)


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score every ingested batch not yet checked, with the standard checks and your own."""
    warehouse = _open_warehouse(spark, options)
    own = (
        json.loads(options.checks.read_text(encoding="utf-8")) if options.checks else []
    )
    suite = [*validation.standard_checks(), *(RowCheck(**check) for check in own)]
    return end_to_end.validate_pending_batches(warehouse, suite)


def load(spark: SparkSession, options: Namespace) -> None:
    """Load every ingested batch not yet loaded into the star schema."""
    outcome = end_to_end.load_pending_batches(
        _open_warehouse(spark, options), options.user
    )
    _output_result(outcome.report, options, outcome.errors)


def run(spark: SparkSession, options: Namespace) -> None:
    """Ingest, validate and load, in that order."""
    landing = Warehouse.open(spark, options.landing)
    outcome = end_to_end.run_pending_batches(_open_warehouse(spark, options), landing)
    _output_result(outcome.report, options, outcome.errors)


def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the tables that the dashboard reads, and the views' SQL for other tools."""
    warehouse = _open_warehouse(spark, options)
    sharing.publish_mart(warehouse)
    publishing.refresh_cube(warehouse)
    return publishing.refresh_dashboard(warehouse, options.today).where("panel = 'kpi'")


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming where it last stopped."""
    table, start = STREAMS[options.job]
    arriving = read_stream(
        Warehouse.open(spark, options.landing), table, options.max_files
    )
    start(_open_warehouse(spark, options), arriving, options.every).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query. It changes nothing in the folder that it reads."""
    function = QUERIES[options.name]
    given = {
        "selection": Selection(
            **{f.name: getattr(options, f.name) for f in fields(Selection)}
        ),
        "today": options.today,
        "cutoff": options.today,
    }
    accepted = inspect.signature(function).parameters
    keywords = {name: value for name, value in given.items() if name in accepted}
    return function(spark, options.folder, **keywords)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL on the staging and mart tables and the four reporting views."""
    warehouse = Warehouse.open(spark, options.folder)
    for table in tables.STORED_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    register_views(Star(warehouse.read))
    return spark.sql(options.statement)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of some tables."""
    warehouse = _open_warehouse(spark, options)
    for table in tables.STORED_TABLES:
        if table.name in options.tables and warehouse.exists(table):
            warehouse.compact(table)


def _output_result(
    result: DataFrame, options: Namespace, errors: Sequence[str] = ()
) -> None:
    """Show or write the result. Errors then end the process with a status that a scheduler sees."""
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    if errors:
        raise SystemExit("\n".join(errors))


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    seed = Warehouse.open(spark, options.start_from) if options.start_from else None
    warehouse = Warehouse(spark, options.warehouse, seed)
    warehouse.recover()
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, landing: bool = False, writes: bool = True) -> Callable:
        """Add a subcommand, which may read a landing folder and may write a warehouse."""
        subparser = commands.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        option = subparser.add_argument
        if landing:
            option("--landing", required=True, help="folder of the delivered tables")
        if writes:
            option(
                "--warehouse",
                required=True,
                help="folder of the staging and mart tables",
            )
            option("--start-from", help="folder of existing tables to take over")
        option(
            "--output", help="write the result to this new folder instead of showing it"
        )
        option(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        return option

    option = add(generate, landing=True, writes=False)
    option("--count", type=int, default=EXPECTED_RECORDS)
    option("--batch-at", type=datetime.fromisoformat, default=datetime.now())
    option("--fault-share", type=float, default=synthetic.ANOMALY_RATE)

    add(ingest, landing=True)
    add(run, landing=True)
    add(validate)("--checks", type=Path, help="JSON list of {name, fails, applies}")
    add(load)("--user", default=audit.LOAD_USER, help="name for the audit log")
    add(publish)("--today", type=date.fromisoformat, default=date.today())

    names = [table.name for table in tables.STORED_TABLES]
    appended = [table.name for table in tables.STORED_TABLES if not table.partition]
    add(compact)(
        "--tables", nargs="*", choices=names, default=appended, metavar="TABLE"
    )

    option = add(stream, landing=True)
    option("job", choices=STREAMS)
    option(
        "--every",
        help='keep running and look for files at this interval, such as "1 minute"',
    )
    option("--max-files", type=int, help="the most files to take into one micro-batch")

    option = add(query, writes=False)
    option("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s")
    option("folder", help="a warehouse, or a folder of plain Parquet tables")
    option(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="also the models' cutoff",
    )
    option("--start", type=date.fromisoformat)
    option("--end", type=date.fromisoformat)
    for values in ("--regions", "--categories", "--channels"):
        option(values, nargs="*")

    option = add(sql, writes=False)
    option("statement")
    option("folder", help="a warehouse, or a folder of plain Parquet tables")
    return parser
