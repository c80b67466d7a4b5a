"""Repair the event table after a failed load or a delivery of corrected source files."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.names import null_safe_isin
from daylake.operators.load_state import get_never_committed_files, get_unfinished_files
from daylake.plans.deletion import delete_rows
from daylake.plans.load import (
    Batch,
    LoadJob,
    paginate_file_names,
    run_skipping_unreadable,
)
from daylake.plans.replacement import StagedReplacement
from daylake.schema import PARTITION_COLUMN, SOURCE_COLUMN
from daylake.sources.catalog import ExternalTable, PartitionKey
from daylake.sources.event_table import EventTable
from daylake.sources.ledger import Ledger
from daylake.sources.storage import materialize


def recover(job: LoadJob) -> list[Batch]:
    """Load the pending files, replacing any of their rows that are already in the table.

    A normal run checks for partial writes only where the ledger shows an interrupted attempt. This
    scans the whole table, so it also handles lost ledger entries and writes by other processes.
    """
    return job.run(
        lambda: job.due().withColumn("replace", F.lit(True)), trust_ledger=False
    )


def reload_files(
    job: LoadJob, file_names: Collection[str] | None = None
) -> list[Batch]:
    """Reload the named files, or all landing folder files, replacing their previous versions.

    Old rows are deleted from every partition, including those where the new version has no rows.
    Rows from other files are preserved.

    Raises:
        UntracedRowsError: A file's old rows may have a null ``source_file``. Nothing was changed.
    """
    files_df = job.landing.files().withColumn("replace", F.lit(True))
    if file_names is not None:
        files_df = files_df.filter(null_safe_isin(SOURCE_COLUMN, file_names))
        if missing_files := set(file_names) - {
            row[SOURCE_COLUMN] for row in files_df.select(SOURCE_COLUMN).collect()
        }:
            raise FileNotFoundError(
                f"Not loadable from {job.landing.folder}: {sorted(missing_files)}"
            )
    return job.run(lambda: files_df, trust_ledger=False, refuse_untraced=True)


def reprocess_days(job: LoadJob, first_day: date, last_day: date) -> set[PartitionKey]:
    """Rebuild a date range from previously loaded files that are still in the landing folder.

    Within the range, these files' rows are reloaded. Rows from other files are preserved, and no
    data file outside the range changes. The ledger is not updated, as no file is loaded in full.

    Returns:
        The partitions that changed.

    Raises:
        UntracedRowsError: A file's old rows may have a null ``source_file``. Nothing was changed.
        UnreadableFilesError: Some files were unreadable and keep their existing rows. The
            partitions were rebuilt from the rest.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}"
        )
    days = [
        str(first_day + timedelta(n)) for n in range((last_day - first_day).days + 1)
    ]
    return run_skipping_unreadable(
        job, lambda current_job: _rebuild_partitions(current_job, days)
    )


def _rebuild_partitions(job: LoadJob, days: list[str]) -> set[PartitionKey]:
    table = job.table
    with table.writing(f"reprocessing {days[0]} to {days[-1]}"), StagedReplacement(
        table
    ) as replacement:
        source_files_df = job.landing.files().join(
            job.ledger.entries(), SOURCE_COLUMN, "left_semi"
        )
        for file_names in paginate_file_names(source_files_df, job.files_per_batch):
            events_df = table.prepare(job.landing.records(file_names))
            replacement.stage(
                file_names, events_df.filter(null_safe_isin(PARTITION_COLUMN, days))
            )
        replacement.refuse_untraced()
        return replacement.apply(within=days)


def roll_back_unfinished(table: EventTable, ledger: Ledger) -> DataFrame:
    """Delete the rows of files that were never committed. The source files are not required.

    The files stay uncommitted, so a later load picks them up if they are redelivered.

    Returns:
        Per changed partition: ``rows_deleted`` and their source file count, ``files_removed``.
    """
    with table.writing("a rollback of unfinished loads"):
        report_df = delete_rows(
            table, get_never_committed_files(ledger.entries()), SOURCE_COLUMN
        )
    return report_df.withColumnRenamed("values_matched", "files_removed")


def register_all_days(table: EventTable) -> set[PartitionKey]:
    """Register and return all partitions missing from the catalog. No files are modified."""
    catalog = _get_catalog(table)
    with table.writing("a repair of the catalog"):
        return catalog.repair()


def register_unfinished_days(table: EventTable, ledger: Ledger) -> DataFrame:
    """Register the partitions written by interrupted loads so their rows are visible to queries.

    Returns:
        Per affected partition: those loads' ``batch_rows``, whether the partition was ``added`` to
        the catalog, and the total ``visible_rows`` it now has across all source files.
    """
    catalog = _get_catalog(table)
    with table.writing("registering the days of unfinished loads"):
        row_counts_df = table.stored().groupBy(PARTITION_COLUMN, SOURCE_COLUMN).count()
        unfinished_df = row_counts_df.join(
            get_unfinished_files(ledger.entries()), SOURCE_COLUMN, "left_semi"
        )
        batch_counts_df = materialize(
            unfinished_df.groupBy(PARTITION_COLUMN).agg(
                F.sum("count").alias("batch_rows")
            ),
            "days",
        )
        affected_partitions = table.keys_of(batch_counts_df)
        added_partitions = affected_partitions - catalog.partitions()
        catalog.register(added_partitions)
    visible_counts_df = (
        table.rows()
        .filter(null_safe_isin(PARTITION_COLUMN, affected_partitions))
        .groupBy(F.col(PARTITION_COLUMN).alias("shown"))
        .count()
    )
    return batch_counts_df.join(
        visible_counts_df, F.col(PARTITION_COLUMN).eqNullSafe(F.col("shown")), "left"
    ).select(
        PARTITION_COLUMN,
        "batch_rows",
        null_safe_isin(PARTITION_COLUMN, added_partitions).alias("added"),
        F.coalesce("count", F.lit(0)).alias("visible_rows"),
    )


def _get_catalog(table: EventTable) -> ExternalTable:
    if not table.catalog:
        raise ValueError(f"{table.folder} is not published under a name")
    return table.catalog
