"""Lineage audits: the load state of each source file and the rebuild coverage of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.names import MARKER_SOURCE_FILE_SQL
from daylake.functions.times import DEFAULT_ZONE
from daylake.functions.values import total
from daylake.operators.enrich import TIMED_EVENTS_SQL, with_day
from daylake.operators.listing import (
    LOADABLE_SQL,
    filter_loadable_files,
    get_marked_files,
)
from daylake.operators.load_state import LEDGER_STATE_SQL, STARTED, get_file_states
from daylake.schema import PARTITION_COLUMN, SOURCE_COLUMN
from daylake.sources.snapshot import read_events, read_table


def audit_file_states(
    events: DataFrame, files: DataFrame, ledger_entries: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return one row per file found in the table, the landing ``files``, the ledger or a marker.

    No source file is opened, so this also covers files removed from the landing folder. ``state``
    is the ledger state, falling back to ``marked``, then null. The ``verdict`` is the first match:

    - ``unfinished``: its last load did not commit.
    - ``unrecorded``: it has rows but no state, so a regular load would duplicate them.
    - ``new``: it has neither rows nor state.
    - ``no_rows``: it is recorded as loaded but has no rows. Data was lost unless it had no records.
    - ``ok``.
    """
    file_info = (
        events.groupBy(SOURCE_COLUMN)
        .count()
        .join(get_file_states(ledger_entries), SOURCE_COLUMN, "full")
        .join(
            get_marked_files(markers).withColumn("mark", F.lit("marked")),
            SOURCE_COLUMN,
            "full",
        )
        .join(files.select(SOURCE_COLUMN, "size_bytes"), SOURCE_COLUMN, "full")
        .selectExpr(
            SOURCE_COLUMN,
            "coalesce(state, mark) AS state",
            "size_bytes IS NOT NULL AS at_hand",
            "zeroifnull(count) AS n_rows",
        )
    )
    state = F.col("state")
    has_rows = F.col("n_rows") > 0
    verdict = (
        F.when(state == STARTED, "unfinished")
        .when(state.isNull() & has_rows, "unrecorded")
        .when(state.isNull(), "new")
        .when(~has_rows, "no_rows")
        .otherwise("ok")
    )
    return file_info.withColumn("verdict", verdict)


def measure_coverage(
    events: DataFrame, files: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count each day's rows and source files that are still available in the landing ``files``.

    Reprocessing a day rebuilds only those rows. The rest exist only in the table.
    """
    counts_by_file = with_day(events, zone).groupBy("day", SOURCE_COLUMN).count()
    with_availability = counts_by_file.join(
        files.selectExpr(SOURCE_COLUMN, "true AS at_hand"), SOURCE_COLUMN, "left"
    )
    daily_counts = with_availability.groupBy(
        F.col("day").cast("string").alias(PARTITION_COLUMN)
    ).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_sources"),
        total(F.when(F.col("at_hand"), F.col("count"))).alias("rows_at_hand"),
        F.count("at_hand").alias("sources_at_hand"),
    )
    return daily_counts.withColumn(
        "share_at_hand", F.col("rows_at_hand") / F.col("n_rows")
    )


def file_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`audit_file_states` on a snapshot."""
    return audit_file_states(
        read_events(spark, data_dir),
        filter_loadable_files(read_table(spark, data_dir, "landing_files")),
        read_table(spark, data_dir, "load_ledger"),
        read_table(spark, data_dir, "load_markers"),
    )


def day_rebuild_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`measure_coverage` on a snapshot's events and loadable files."""
    files = filter_loadable_files(read_table(spark, data_dir, "landing_files"))
    return measure_coverage(read_events(spark, data_dir), files)


FILE_STATE_AUDIT_SQL = f"""
WITH marked AS (SELECT {MARKER_SOURCE_FILE_SQL} AS source_file FROM load_markers),
     names AS (
    FROM marked UNION SELECT source_file FROM shop_events
    UNION SELECT source_file FROM load_ledger UNION SELECT source_file FROM {LOADABLE_SQL})
SELECT *, CASE WHEN state = 'started' THEN 'unfinished'
               WHEN state IS NULL THEN if(n_rows > 0, 'unrecorded', 'new')
               ELSE if(n_rows > 0, 'ok', 'no_rows') END AS verdict
FROM (SELECT source_file,
             coalesce(state, if(source_file IN (FROM marked), 'marked', NULL)) AS state,
             source_file IN (SELECT source_file FROM {LOADABLE_SQL}) AS at_hand,
             (SELECT count(*) FROM shop_events e WHERE e.source_file = names.source_file) AS n_rows
      FROM names LEFT JOIN ({LEDGER_STATE_SQL}) USING (source_file))"""

DAY_REBUILD_COVERAGE_SQL = f"""
SELECT partition_key, count(*) AS n_rows, count(DISTINCT source_file) AS n_sources,
       count(*) FILTER (at_hand) AS rows_at_hand,
       count(DISTINCT source_file) FILTER (at_hand) AS sources_at_hand,
       avg(at_hand::INT) AS share_at_hand
FROM (SELECT *, source_file IN (SELECT source_file FROM {LOADABLE_SQL}) AS at_hand
      FROM {TIMED_EVENTS_SQL})
GROUP BY partition_key"""
