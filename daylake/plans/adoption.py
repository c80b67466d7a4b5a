"""Migrate a legacy loader's table by backfilling the source file of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.names import null_safe_isin
from daylake.operators.copies import event_digest
from daylake.operators.listing import get_marked_files
from daylake.plans.load import LoadJob, paginate_file_names
from daylake.schema import (
    PARTITION_COLUMN,
    EVENT_COLUMNS,
    SOURCE_COLUMN,
    UTC_TIME_COLUMN,
)
from daylake.sources.catalog import PartitionKey
from daylake.sources.frames import empty_frame
from daylake.sources.probing import BloomFilterProbe
from daylake.sources.settings import shuffles_for
from daylake.sources.storage import ScratchDir

_COPIES_PER_PIECE = 10_000


def backfill_source_files(job: LoadJob) -> set[PartitionKey]:
    """Set the source file of rows that match a marked file's records, and return the rewritten days.

    Rows and records with equal event columns are matched one to one, in file name order. Reloading
    such a file then replaces its rows. Timestamps and partition values are unchanged. Records that
    are already matched are skipped, so a rerun, even after an interruption, matches only the rest.

    Duplicates are matched by count, so millions of copies of one event never land in a single task.
    Matching shuffles only digests. Full rows are shuffled only if they are being backfilled or are
    among the few other candidates.
    """
    table = job.table
    variant = F.struct(
        event_digest(), PARTITION_COLUMN, UTC_TIME_COLUMN, table.time_column
    ).alias("variant")
    with table.writing("an adoption of old rows"), ScratchDir(
        table.spark, "adoption"
    ) as scratch:
        existing = table.stored().select(variant, SOURCE_COLUMN)
        records = _read_record_digests(job, scratch)
        with shuffles_for(table.spark, existing.count() + records.count()):
            allocations = scratch.save(
                _allocate_rows_to_files(existing, records), "shares"
            )
        probe = BloomFilterProbe(
            table, allocations, F.xxhash64(variant), scratch, F.xxhash64("variant")
        )
        for keys, candidates, unchanged in probe.split():
            batch_allocations = allocations.filter(
                null_safe_isin(PARTITION_COLUMN, keys)
            )
            with shuffles_for(table.spark, batch_allocations.count()):
                backfilled = _assign_source_files(
                    candidates.select(*EVENT_COLUMNS, SOURCE_COLUMN, variant),
                    batch_allocations,
                )
                table.amend(
                    keys, unchanged, _replicate_rows(backfilled), register=False
                )
    return probe.partitions


def _read_record_digests(job: LoadJob, scratch: ScratchDir) -> DataFrame:
    """Return the ``digest`` and source file of every record in the marked landing files."""
    marked_files = job.landing.files().join(
        get_marked_files(job.ledger.markers()), SOURCE_COLUMN, "left_semi"
    )
    records = empty_frame(job.table.spark, f"digest BINARY, {SOURCE_COLUMN} STRING")
    for batch_no, file_names in enumerate(
        paginate_file_names(marked_files, job.files_per_batch)
    ):
        batch = job.landing.records(file_names).select(event_digest(), SOURCE_COLUMN)
        records = records.union(scratch.save(batch, f"records-{batch_no}"))
    return records


def _allocate_rows_to_files(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Count each ``variant``'s unassigned rows to allocate to each file, and those left over.

    For each event, running totals map the unassigned rows and the unmatched records to two sets of
    ranges. Each interval between consecutive boundaries, from either set, belongs to one variant
    and at most one file.
    """
    # A row that already has a source file cancels out one of that file's records.
    signed_rows = existing.selectExpr(
        "variant.digest",
        SOURCE_COLUMN,
        f"if({SOURCE_COLUMN} IS NULL, variant, NULL) AS variant",
        f"if({SOURCE_COLUMN} IS NULL, 1, -1) AS count",
    )
    grouped = signed_rows.union(records.selectExpr("*", "NULL", "1")).groupBy(
        "digest", SOURCE_COLUMN, "variant"
    )
    # Every window below is partitioned by digest, so they all reuse this shuffle.
    net_counts = (
        grouped.agg(F.sum("count").alias("count"))
        .filter("count > 0")
        .repartition("digest")
    )
    event_window = Window.partitionBy("digest")
    is_table_row = F.col("variant").isNotNull()
    cumulative_window = Window.partitionBy("digest", is_table_row).orderBy(
        "variant", SOURCE_COLUMN
    )
    desc_window = event_window.orderBy(F.desc("end"))
    intervals = net_counts.withColumn(
        "end", F.sum("count").over(cumulative_window)
    ).select(
        "digest",
        F.last("variant", ignorenulls=True).over(desc_window).alias("variant"),
        F.last(SOURCE_COLUMN, ignorenulls=True).over(desc_window).alias(SOURCE_COLUMN),
        (F.col("end") - F.lead("end", default=0).over(desc_window)).alias("count"),
    )
    intervals = intervals.filter(is_table_row & (F.col("count") > 0))
    n_files = F.count(SOURCE_COLUMN).over(Window.partitionBy("digest", "variant"))
    allocations = intervals.withColumn("n_files", n_files).filter("n_files > 0")
    return allocations.select(
        "variant", f"variant.{PARTITION_COLUMN}", SOURCE_COLUMN, "count"
    )


def _assign_source_files(df: DataFrame, allocations: DataFrame) -> DataFrame:
    """Collapse duplicates into a ``count`` and split unassigned rows across their allocated files."""
    event_values = (F.first(name).alias(name) for name in EVENT_COLUMNS)
    distinct_rows = df.groupBy("variant", SOURCE_COLUMN).agg(
        *event_values, F.count("*").alias("count")
    )
    join_condition = F.expr(
        f"held.variant = share.variant AND held.{SOURCE_COLUMN} IS NULL"
    )
    return (
        distinct_rows.alias("held")
        .join(allocations.alias("share"), join_condition, "left")
        .selectExpr(
            *EVENT_COLUMNS,
            "held.variant.*",
            f"coalesce(share.{SOURCE_COLUMN}, held.{SOURCE_COLUMN}) AS {SOURCE_COLUMN}",
            "coalesce(share.count, held.count) AS count",
        )
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, splitting large counts into chunks spread across tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_PIECE)))
    chunks = df.withColumn("start", chunk_starts).withColumn(
        "piece", F.hash("digest", SOURCE_COLUMN, "start")
    )
    chunks = chunks.drop("digest").repartition("piece")
    chunk_end = F.least("count", F.col("start") + _COPIES_PER_PIECE - 1)
    return chunks.withColumn("copy", F.explode(F.sequence("start", chunk_end)))
