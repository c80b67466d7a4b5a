"""Dispatch parsed CLI commands to library calls."""

from __future__ import annotations

import logging
from argparse import Namespace
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daylake.cli.questions import AUDITS, REPORTS
from daylake.plans import compaction, deletion, recovery, screening
from daylake.plans.adoption import backfill_source_files
from daylake.plans.export import IncrementalExport
from daylake.plans.load import LoadJob, paginate_file_names, run_skipping_unreadable
from daylake.plans.merge import merge_events
from daylake.plans.rezone import repair_event_times, copy_to_timezone
from daylake.schema import CSV_ID_TYPE, PARTITION_COLUMN
from daylake.sources.catalog import PartitionKey
from daylake.sources.event_table import EventTable
from daylake.sources.hive import ScriptedHiveTable
from daylake.sources.landing import LandingFolder
from daylake.sources.ledger import Ledger
from daylake.sources.storage import materialize
from daylake.streaming.ingest import run_load

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 100


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    table = _table(spark, args)
    if "state" not in args:
        _run_table_command(table, args)
        return
    ledger = Ledger(spark, args.state, args.marker_suffix)
    if "landing" not in args:
        _run_state_command(table, ledger, args)
        return
    landing = LandingFolder(spark, args.landing, args.suffix)
    _run_ingest_command(
        LoadJob(landing, table, ledger, args.files_per_batch, args.bytes_per_batch),
        args,
    )


def _table(spark: SparkSession, args: Namespace) -> EventTable:
    options = {
        "zone": args.zone,
        "id_type": LongType() if args.long_ids else CSV_ID_TYPE,
    }
    if not args.hive_script:
        return EventTable(spark, args.output, args.table, hive=args.hive, **options)
    if not args.table:
        raise ValueError("A script for Hive needs the name of the --table")
    return ScriptedHiveTable(
        spark, args.output, args.table, args.hive_script, **options
    )


def _run_ingest_command(job: LoadJob, args: Namespace) -> None:
    spark = job.table.spark
    match args.command:
        case "load" if args.validate:
            screening.load_validated(
                job, screening.quarantine_table(spark, args.validate)
            )
        case "load" if args.by_header:
            screening.load_by_header(
                job, screening.quarantine_table(spark, args.by_header)
            )
        case "load":
            job.run()
        case "pending":
            for file_names in paginate_file_names(job.due()):
                print(*file_names, sep="\n")
        case "stream":
            run_load(job, f"{job.ledger.folder}/_stream", args.every)
        case "merge":
            run_skipping_unreadable(job, _merge)
        case "recover":
            recovery.recover(job)
        case "reload":
            recovery.reload_files(job, args.names or None)
        case "reprocess":
            _log_days(
                "Rebuilt", recovery.reprocess_days(job, args.first_day, args.last_day)
            )
        case "adopt":
            _log_days("Named sources on", backfill_source_files(job))
        case "audit":
            _ensure_table_registered(job.table)
            run_skipping_unreadable(
                job, lambda filtered_job: _run_audit(filtered_job, args)
            )


def _merge(job: LoadJob) -> None:
    _log_days("Inserted into", merge_events(job.table, job.landing.records()))


def _run_audit(job: LoadJob, args: Namespace) -> None:
    _write_or_show(materialize(AUDITS[args.name](job), "audit"), args.to)


def _run_state_command(table: EventTable, ledger: Ledger, args: Namespace) -> None:
    match args.command:
        case "rollback":
            _log_days(
                "Deleted from",
                table.keys_of(recovery.roll_back_unfinished(table, ledger)),
            )
        case "register":
            days = recovery.register_unfinished_days(table, ledger)
            _log_days("Registered", table.keys_of(days.filter("added")))
        case "export":
            logger.info(
                "Delivered run %d",
                IncrementalExport(table, args.to).deliver(ledger.entries),
            )
        case "import-markers":
            with table.writing("an import of markers"):
                ledger.import_markers(ledger.dated_markers())
        case "compact-ledger":
            with table.writing("a compaction of the ledger"):
                ledger.compact()


def _run_table_command(table: EventTable, args: Namespace) -> None:
    match args.command:
        case "repair":
            _log_days("Registered", recovery.register_all_days(table))
        case "refile":
            _log_days(
                "Refiled",
                table.keys_of(
                    repair_event_times(table).withColumnRenamed(
                        "old_day", PARTITION_COLUMN
                    )
                ),
            )
        case "compact":
            _log_days("Compacted", compaction.compact(table, args.target_bytes))
        case "deduplicate":
            _log_days("Deduplicated", deletion.deduplicate(table))
        case "erase":
            report = deletion.erase_users(
                table, table.spark.read.parquet(args.requests)
            )
            _log_days("Erased from", table.keys_of(report))
        case "expire":
            _log_days(
                "Retired", deletion.expire_days(table, args.run_day, args.keep_days)
            )
        case "rezone":
            _ensure_table_registered(table)
            target_table = copy_to_timezone(
                table, args.to_output, args.to_table, args.to_zone
            )
            _log_days("Wrote", target_table.stored_keys())
        case "report":
            _ensure_table_registered(table)
            events = table.traced()
            events = (
                events.filter(F.col(PARTITION_COLUMN) >= str(args.since))
                if args.since
                else events
            )
            run_day = args.run_day or datetime.now(ZoneInfo(table.zone)).date()
            _write_or_show(REPORTS[args.name](events, table.zone, run_day), args.to)


def _ensure_table_registered(table: EventTable) -> None:
    """Register an existing table folder in the catalog, as a new session may not have it yet."""
    if not table.folder.is_folder():
        raise FileNotFoundError(
            f"The event table's folder {table.folder} does not exist"
        )
    if table.catalog:
        table.catalog.declare()


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def _log_days(action: str, days: set[PartitionKey]) -> None:
    formatted_days = ", ".join(sorted(day or "null" for day in days))
    logger.info("%s %d days: %s", action, len(days), formatted_days)
