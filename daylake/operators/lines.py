"""CSV files that are stored as rows of ``source_file``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions.fields import (
    FIELDS_SQL,
    TYPED_COLUMNS_SQL,
    split_record,
    typed_columns,
)
from daylake.operators.joins import join_lookup
from daylake.operators.listing import LOADABLE_SQL
from daylake.schema import SOURCE_COLUMN
from daylake.sources.storage import materialize


def is_record(is_first: Column) -> Column:
    """Whether ``line_text`` is a record: not its file's first line, nor empty or only spaces."""
    return ~is_first & (F.trim("line_text") != "")


def first_lines(lines: DataFrame) -> DataFrame:
    """``source_file`` and the ``line_text`` that each file starts with."""
    return lines.groupBy(SOURCE_COLUMN).agg(
        F.min_by("line_text", "line_no").alias("line_text")
    )


def record_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The lines of ``files``, or of all files, less each file's first line and blank lines.

    The headers' positions are stored first, so that their size is known: while they are small
    enough to broadcast, the lines themselves are not shuffled.
    """
    headers = lines.groupBy(SOURCE_COLUMN).agg(F.min("line_no").alias("header_no"))
    if files is not None:
        headers = headers.join(files, SOURCE_COLUMN, "left_semi")
    placed = join_lookup(lines, materialize(headers, "headers"), [SOURCE_COLUMN])
    records = placed.filter(is_record(F.col("line_no") == F.col("header_no")))
    return records.select(SOURCE_COLUMN, "line_text")


def parse_records(records: DataFrame) -> DataFrame:
    """The nine event columns and ``source_file`` of each line, as a load would read it."""
    split = records.select(
        SOURCE_COLUMN, split_record(F.col("line_text")).alias("fields")
    )
    return split.select(*typed_columns("fields.{}"), SOURCE_COLUMN)


def _record_lines_sql(lines: str) -> str:
    return f"""(
    SELECT source_file, line_text, {FIELDS_SQL} AS fields
    FROM (FROM {lines} QUALIFY line_no > min(line_no) OVER (PARTITION BY source_file))
    WHERE trim(line_text, ' ') <> '')"""


# DuckDB subqueries for the lines and the records of the loadable and of the resent files.
LOADABLE_LINES_SQL = (
    f"(FROM landing_lines SEMI JOIN {LOADABLE_SQL} USING (source_file))"
)
RECORD_LINES_SQL = _record_lines_sql(LOADABLE_LINES_SQL)
FIRST_LINES_SQL = f"""(
    SELECT source_file, arg_min(line_text, line_no) AS line_text
    FROM {LOADABLE_LINES_SQL} GROUP BY source_file)"""
LANDING_RECORDS_SQL = (
    f"(SELECT {TYPED_COLUMNS_SQL}, source_file FROM {RECORD_LINES_SQL})"
)
RESENT_RECORDS_SQL = f"(SELECT {TYPED_COLUMNS_SQL}, source_file FROM {_record_lines_sql('resent_lines')})"
