"""Run plantlake's jobs and named queries."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from plantlake.catalog import QUERIES
from plantlake.ingestion.outcomes import summarize
from plantlake.models.star import LAYERS
from plantlake.plans.daily import run_daily
from plantlake.plans.gold import RefreshMode, read_model, refresh_gold
from plantlake.plans.ingest import LoadOptions, ingest
from plantlake.plans.live import LIVE_TABLES, run_live
from plantlake.plans.migrate import copy_to_extract
from plantlake.plans.quality import (
    check_quality,
    read_logged_oee_anomalies,
    release_repaired,
)
from plantlake.quality.repair import build_stop_corrections
from plantlake.quality.rules import DEFAULT_THRESHOLDS, OeeThresholds
from plantlake.runs import DEFAULT_CUTOFF, Run
from plantlake.schemas import STOPS
from plantlake.session import build_session, release_scratch
from plantlake.sources.database import Database
from plantlake.sources.folders import Folder
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming import intake
from plantlake.upkeep.compaction import TARGET_FILE_BYTES, compact
from plantlake.upkeep.expiry import expire_unreferenced_folders
from plantlake.upkeep.retraction import retract


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantlake").setLevel(logging.INFO)
    spark = build_session()
    while True:
        try:
            options.command(spark, options)
        finally:
            release_scratch()
        if options.every is None:
            return
        time.sleep(options.every)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantlake", description=__doc__)
    parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="repeat until interrupted"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_args, run_args, source_args, threshold_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_args.add_argument(
        "--history", help="an extract with earlier Bronze rows, read in place"
    )
    warehouse_args.add_argument(
        "--catalog-prefix", help="name Gold in the catalog, as <prefix>gold.*"
    )
    run_args.add_argument(
        "--run-id", help="reuse an id to retry that run (default: from the time)"
    )
    run_args.add_argument(
        "--now", type=datetime.fromisoformat, help="in UTC (default: the clock)"
    )
    source_args.add_argument(
        "--drop-folder", required=True, help="where the workbooks arrive"
    )
    for name, default in vars(DEFAULT_THRESHOLDS).items():
        threshold_args.add_argument(
            f"--oee-{name}", type=float, default=default, metavar="PERCENT"
        )

    def add_command(
        name: str, command: Callable, *parents, **kwargs
    ) -> argparse.ArgumentParser:
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparser = subparsers.add_parser(
            name, parents=parents, **help_kwargs, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    modes = [mode.value for mode in RefreshMode]
    daily_parser = add_command(
        "daily", _daily, warehouse_args, run_args, source_args, threshold_args
    )
    daily_parser.add_argument("--mode", choices=modes, default=RefreshMode.FULL.value)
    ingest_parser = add_command(
        "ingest", _ingest, warehouse_args, run_args, source_args
    )
    ingest_parser.add_argument("--allow-missing-sheets", action="store_true")
    add_command("quality", _quality, warehouse_args, run_args, threshold_args)
    add_command("anomalies", _anomalies, warehouse_args).add_argument(
        "run_id", help="the id of a quality run"
    )
    add_command("repair", _repair, warehouse_args, run_args)
    gold_parser = add_command("gold", _gold, warehouse_args)
    gold_parser.add_argument(
        "--mode", choices=modes, default=RefreshMode.INCREMENTAL.value
    )
    gold_parser.add_argument("--stop-on-failed-check", action="store_true")
    add_command("watch", _watch, warehouse_args, run_args, source_args)
    add_command("stream", _stream, warehouse_args, run_args).add_argument(
        "tables", nargs="+", choices=LIVE_TABLES
    )
    add_command("live", _live, warehouse_args, run_args, source_args)

    add_command("expire", _expire, warehouse_args)
    compact_parser = add_command("compact", _compact, warehouse_args)
    compact_parser.add_argument(
        "--target-file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )
    add_command("retract", _retract, warehouse_args).add_argument(
        "filenames", nargs="+", metavar="FILENAME"
    )

    publish_parser = add_command("publish", _publish, warehouse_args)
    publish_parser.add_argument("model", choices=LAYERS)
    publish_parser.add_argument(
        "--url", required=True, help="the database's JDBC address"
    )
    publish_parser.add_argument("--table", help="default: the model's name")

    migrate_parser = add_command("migrate", _migrate)
    migrate_parser.add_argument(
        "--url", required=True, help="the database's JDBC address"
    )
    migrate_parser.add_argument(
        "--prefix", default="", help="in front of each table name: 'staging.'"
    )
    migrate_parser.add_argument(
        "--output", required=True, help="a new folder for the extract"
    )

    query_summaries = [
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    ]
    epilog_kwargs = {
        "epilog": "\n".join(query_summaries),
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    query_parser = add_command("query", _query, run_args, **epilog_kwargs)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="an extract, or a warehouse's bronze folder"
    )
    query_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=DEFAULT_CUTOFF,
        help="where training data or a first load ends",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ingestion, quality checks and the warehouse build in sequence."""
    warehouse = _create_warehouse(spark, options)
    mode = RefreshMode(options.mode)
    reports = run_daily(
        options.drop_folder,
        warehouse,
        _create_run(options),
        mode,
        _create_thresholds(options),
    )
    _show_reports(
        summarize(reports.ingestion),
        reports.quality,
        reports.oee_anomalies,
        reports.constraints,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the drop folder into Bronze and archive the processed files."""
    load_options = LoadOptions(allow_missing_sheets=options.allow_missing_sheets)
    report = ingest(
        options.drop_folder,
        _create_warehouse(spark, options),
        _create_run(options),
        load_options,
    )
    _show_reports(
        summarize(report), report.select("filename", "cause").dropna().distinct()
    )


def _quality(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate Bronze and route each row to the validated or quarantine table."""
    result = check_quality(
        _create_warehouse(spark, options),
        _create_run(options),
        _create_thresholds(options),
    )
    _show_reports(result.summary(), result.rows_added(), result.oee_anomalies())


def _anomalies(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the OEE anomalies that a past quality run logged."""
    _show_reports(
        read_logged_oee_anomalies(_create_warehouse(spark, options), options.run_id)
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct quarantined stops and release those that pass revalidation."""
    warehouse = _create_warehouse(spark, options)
    revalidated = release_repaired(
        warehouse, STOPS, build_stop_corrections(), _create_run(options)
    )
    _show_reports(revalidated.groupBy("released").count())


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the star schema and the feature table."""
    warehouse = _create_warehouse(spark, options)
    _show_reports(
        refresh_gold(warehouse, RefreshMode(options.mode), options.stop_on_failed_check)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load and archive the workbooks that have arrived since the last run."""
    intake.load_arrivals(
        options.drop_folder, _create_warehouse(spark, options), _create_run(options)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update live tables with the Bronze rows loaded since the last run."""
    for table in options.tables:
        LIVE_TABLES[table](_create_warehouse(spark, options), _create_run(options))


def _live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new workbooks, then update Silver and all live tables."""
    run_live(
        options.drop_folder, _create_warehouse(spark, options), _create_run(options)
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of superseded builds and batches, which can be deleted."""
    _print_folders(expire_unreferenced_folders(_create_warehouse(spark, options)))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in Bronze, Silver and the logs, and list folders that can be deleted."""
    _print_folders(
        compact(_create_warehouse(spark, options), options.target_file_mb << 20)
    )


def _retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove loaded exports from every layer, and list folders that can be deleted."""
    filenames_df = spark.range(1).select(explode(lit(options.filenames)))
    _print_folders(retract(_create_warehouse(spark, options), filenames_df))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a Gold model to a relational database."""
    model_df = read_model(_create_warehouse(spark, options), options.model)
    Database(options.url).publish(model_df, options.table or options.model)


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy Bronze tables and their ledger from a relational database, for use as --history."""
    copy_to_extract(spark, Database(options.url), options.output, options.prefix)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query, and show or write its result."""
    query = QUERIES[options.name]
    run = _create_run(options)
    available_kwargs = {"run": run, "now": run.now, "cutoff": options.cutoff}
    accepted_params = (
        available_kwargs.keys() & inspect.signature(query).parameters.keys()
    )
    result = query(
        spark,
        options.data,
        **{name: available_kwargs[name] for name in accepted_params},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_reports(result)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.history, options.catalog_prefix)


def _create_run(options: argparse.Namespace) -> Run:
    now = options.now or datetime.now(timezone.utc).replace(tzinfo=None)
    return Run(options.run_id or f"run-{now:%Y%m%dT%H%M%S}", now)


def _create_thresholds(options: argparse.Namespace) -> OeeThresholds:
    return OeeThresholds(options.oee_low, options.oee_high, options.oee_quality)


def _print_folders(folders: Sequence[Folder]) -> None:
    for folder in folders:
        print(folder.path)


def _show_reports(*reports: DataFrame) -> None:
    for report in reports:
        report.show(truncate=100)
