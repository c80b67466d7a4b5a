"""Audits for issues a load misses because it tracks files by name and maps columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.fields import HEADER_NAMES_SQL, parse_header_names
from daylake.operators.lines import (
    FIRST_LINES_SQL,
    RECORD_LINES_SQL,
    first_lines,
    record_lines,
)
from daylake.operators.listing import LOADABLE_SQL, filter_loadable_files
from daylake.operators.load_state import COMMITTED, LEDGER_STATE_SQL, get_file_states
from daylake.operators.pairs import find_overlapping_sets
from daylake.schema import EVENT_COLUMNS, SOURCE_COLUMN
from daylake.sources.snapshot import read_table


def check_headers(headers: DataFrame) -> DataFrame:
    """Validate each file's first line, ``line_text``, against the schema.

    The ``verdict`` is ``ok``, ``reordered`` (all nine columns in a different order), ``no_header``
    (none of the expected columns) or ``different``.
    """
    actual = F.col("names")
    expected = F.lit(list(EVENT_COLUMNS))
    verdict = (
        F.when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .when(~F.arrays_overlap(actual, expected), "no_header")
        .otherwise("different")
    )
    return headers.withColumn("names", parse_header_names(F.col("line_text"))).select(
        SOURCE_COLUMN,
        F.size(actual).alias("n_fields"),
        verdict.alias("verdict"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
    )


def find_overlapping_files(records: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Find file pairs that share at least ``min_overlap`` of the smaller file's distinct lines.

    These are renamed copies and overlapping exports, whose events would be loaded twice.
    """
    lines = records.selectExpr("source_file AS name", "line_text AS element")
    left = "struct(name, size)"
    right = "struct(other_name AS name, other_size AS size)"
    ordered_pair = f"least({left}, {right}) AS a", f"greatest({left}, {right}) AS b"
    return (
        find_overlapping_sets(lines, min_overlap)
        .selectExpr(*ordered_pair, "shared")
        .selectExpr(
            "a.name AS file_a",
            "b.name AS file_b",
            "a.size AS lines_a",
            "b.size AS lines_b",
            "shared AS shared_lines",
            "shared = a.size AND shared = b.size AS same_lines",
        )
    )


def find_modified_files(files: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Find ``files`` modified after their last commit, which a regular load will not reread."""
    committed = get_file_states(ledger_entries).filter(F.col("state") == COMMITTED)
    return (
        files.join(
            committed.withColumnRenamed("last_committed_at", "committed_at"),
            SOURCE_COLUMN,
        )
        .filter(F.col("modified_at") > F.col("committed_at"))
        .select(SOURCE_COLUMN, "committed_at", "modified_at", "size_bytes")
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_headers` on a snapshot's loadable files."""
    files = filter_loadable_files(read_table(spark, data_dir, "landing_files"))
    headers = first_lines(read_table(spark, data_dir, "landing_lines"))
    return check_headers(headers.join(files, SOURCE_COLUMN, "left_semi"))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_overlapping_files` on a snapshot's loadable files."""
    files = filter_loadable_files(read_table(spark, data_dir, "landing_files"))
    return find_overlapping_files(
        record_lines(read_table(spark, data_dir, "landing_lines"), files)
    )


def edited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_modified_files` on a snapshot's loadable files."""
    files = filter_loadable_files(read_table(spark, data_dir, "landing_files"))
    return find_modified_files(files, read_table(spark, data_dir, "load_ledger"))


HEADER_CHECK_SQL = f"""
SELECT source_file, len(names)::INT AS n_fields,
       CASE WHEN names = expected THEN 'ok'
            WHEN len(names) = 9 AND len(absent) = 0 THEN 'reordered'
            WHEN len(absent) = 9 THEN 'no_header'
            ELSE 'different' END AS verdict,
       coalesce(array_to_string(absent, ','), '') AS missing_columns
FROM (SELECT *, list_filter(expected, lambda name: NOT list_contains(names, name)) AS absent
      FROM (SELECT source_file, {HEADER_NAMES_SQL} AS names, {list(EVENT_COLUMNS)} AS expected
            FROM {FIRST_LINES_SQL}))"""

OVERLAPPING_FILES_SQL = f"""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS n
    FROM (SELECT DISTINCT source_file, line_text FROM {RECORD_LINES_SQL}))
SELECT a.source_file AS file_a, b.source_file AS file_b, a.n AS lines_a, b.n AS lines_b,
       count(*) AS shared_lines, count(*) = a.n AND count(*) = b.n AS same_lines
FROM lines a JOIN lines b ON a.line_text = b.line_text AND a.source_file < b.source_file
GROUP BY 1, 2, 3, 4 HAVING 2 * count(*) >= least(a.n, b.n)"""

MODIFIED_FILES_SQL = f"""
SELECT source_file, last_committed_at AS committed_at, modified_at, size_bytes
FROM {LOADABLE_SQL} JOIN ({LEDGER_STATE_SQL}) USING (source_file)
WHERE state = 'committed' AND modified_at > last_committed_at"""
