"""Load history from the ledger: batch summaries and late-arriving data metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.times import (
    DEFAULT_ZONE,
    SEOUL_TIMESTAMP_SQL,
    utc_ntz_to_epoch,
    local_date,
)
from daylake.functions.values import total
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events
from daylake.operators.load_state import COMMITTED
from daylake.schema import PARTITION_COLUMN, SOURCE_COLUMN
from daylake.sources.snapshot import read_events, read_table


def measure_lateness(
    events: DataFrame, ledger_entries: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count rows per day and first-load delay (``days_late``), with the cumulative share loaded.

    The delay at which ``share_loaded`` nears 1 is how long to wait for a day to be complete.
    """
    first_load_day = local_date(utc_ntz_to_epoch(F.min("recorded_at")), zone)
    load_days = ledger_entries.groupBy(SOURCE_COLUMN).agg(
        first_load_day.alias("load_day")
    )
    counts_by_file = (
        filter_valid_events(events, zone=zone).groupBy("day", SOURCE_COLUMN).count()
    )
    delays = (
        counts_by_file.join(load_days, SOURCE_COLUMN)
        .groupBy("day", F.datediff("load_day", "day").alias("days_late"))
        .agg(F.sum("count").alias("n_rows"))
    )
    day_window = Window.partitionBy("day")
    cumulative_share = F.sum("n_rows").over(day_window.orderBy("days_late")) / F.sum(
        "n_rows"
    ).over(day_window)
    return delays.select(
        F.col("day").cast("string").alias(PARTITION_COLUMN),
        "days_late",
        "n_rows",
        cumulative_share.alias("share_loaded"),
    )


def summarize_batches(events: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Summarize each batch's files, commits, retries, time range and row count.

    A file's rows are attributed to the latest batch that included it.
    """
    attempts = ledger_entries.groupBy(SOURCE_COLUMN, "batch_id").agg(
        F.max(F.col("status") == COMMITTED).alias("committed"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )
    file_window = Window.partitionBy(SOURCE_COLUMN).orderBy("batch_id")
    attempt_flags = {
        "retried": F.lag("batch_id").over(file_window).isNotNull(),
        "latest": F.lead("batch_id").over(file_window).isNull(),
    }
    attempts_with_counts = attempts.withColumns(attempt_flags).join(
        events.groupBy(SOURCE_COLUMN).count(), SOURCE_COLUMN, "left"
    )
    return attempts_with_counts.groupBy("batch_id").agg(
        F.count("*").alias("n_files"),
        F.count_if("committed").alias("n_committed"),
        F.count_if("retried").alias("n_retried"),
        F.min("first_at").alias("first_recorded_at"),
        F.max("last_at").alias("last_recorded_at"),
        total(F.when(F.col("latest"), F.col("count"))).alias("n_rows"),
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`measure_lateness` on a snapshot's events and ledger."""
    ledger_entries = read_table(spark, data_dir, "load_ledger")
    return measure_lateness(read_events(spark, data_dir), ledger_entries)


def load_batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`summarize_batches` on a snapshot's events and ledger."""
    ledger_entries = read_table(spark, data_dir, "load_ledger")
    return summarize_batches(read_events(spark, data_dir), ledger_entries)


ARRIVAL_LATENESS_SQL = f"""
WITH loads AS (
    SELECT source_file, {SEOUL_TIMESTAMP_SQL}::DATE AS load_day
    FROM (SELECT source_file, min(recorded_at) AS utc FROM load_ledger GROUP BY ALL))
SELECT partition_key, days_late, count(*) AS n_rows, share_loaded
FROM (SELECT partition_key, (load_day - day)::INT AS days_late,
             cume_dist() OVER (PARTITION BY day ORDER BY load_day) AS share_loaded
      FROM {TIMED_EVENTS_SQL} JOIN loads USING (source_file) WHERE day IS NOT NULL)
GROUP BY ALL"""

LOAD_BATCH_HISTORY_SQL = """
WITH files AS (
    SELECT source_file, min(batch_id) AS lowest, max(batch_id) AS highest
    FROM load_ledger GROUP BY ALL)
SELECT batch_id, count(DISTINCT source_file) AS n_files,
       count(DISTINCT source_file) FILTER (status = 'committed') AS n_committed,
       count(DISTINCT source_file) FILTER (batch_id > lowest) AS n_retried,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       (SELECT count(*) FROM shop_events JOIN files USING (source_file)
        WHERE highest = l.batch_id) AS n_rows
FROM load_ledger l JOIN files USING (source_file) GROUP BY batch_id"""
