"""Classify landing directory entries as loadable or skipped, with a skip reason.

A listing has ``source_file`` (the relative path), ``is_directory`` and ``size_bytes``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.names import MARKER_SOURCE_FILE_SQL, source_file_from_marker
from daylake.schema import SOURCE_COLUMN
from daylake.sources.snapshot import read_table


@cache
def _skip_reason() -> Column:
    path = F.col(SOURCE_COLUMN)
    return (
        F.when(F.col("is_directory"), "directory")
        .when(path.contains("/"), "nested")
        .when(path.rlike("^[_.]"), "hidden")
        .when(F.col("size_bytes") <= 0, "empty")
    )


def filter_loadable_files(listing: DataFrame, suffix: str = "") -> DataFrame:
    """Return the visible, non-empty, top-level files whose names end in ``suffix``."""
    return listing.filter(
        _skip_reason().isNull() & F.col(SOURCE_COLUMN).endswith(suffix)
    )


def get_marked_files(markers: DataFrame) -> DataFrame:
    """Return the distinct ``source_file`` values that have a load marker."""
    return markers.select(
        source_file_from_marker(F.col("marker_name")).alias(SOURCE_COLUMN)
    ).distinct()


def classify_entries(listing: DataFrame, markers: DataFrame) -> DataFrame:
    """Assign each entry a ``status``: directory, nested, hidden, empty, marked or pending."""
    marked_files = get_marked_files(markers).withColumn("mark", F.lit("marked"))
    status = F.coalesce(_skip_reason(), "mark", F.lit("pending"))
    return listing.join(marked_files, SOURCE_COLUMN, "left").select(
        SOURCE_COLUMN, "size_bytes", status.alias("status")
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load on a snapshot and return the status of each landing directory entry."""
    listing = read_table(spark, data_dir, "landing_files")
    return classify_entries(listing, read_table(spark, data_dir, "load_markers"))


def source_suffix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot's loadable files whose names end in ``csv``."""
    listing = read_table(spark, data_dir, "landing_files")
    return filter_loadable_files(listing, "csv").select(SOURCE_COLUMN, "size_bytes")


LOADABLE_SQL = """(
    SELECT * FROM landing_files
    WHERE NOT is_directory AND size_bytes > 0 AND NOT regexp_matches(source_file, '^[_.]|/'))"""

PENDING_FILES_SQL = f"""
SELECT source_file, size_bytes,
       CASE WHEN is_directory THEN 'directory'
            WHEN contains(source_file, '/') THEN 'nested'
            WHEN source_file[1] IN ('_', '.') THEN 'hidden'
            WHEN size_bytes <= 0 THEN 'empty'
            WHEN source_file IN (SELECT {MARKER_SOURCE_FILE_SQL} FROM load_markers) THEN 'marked'
            ELSE 'pending' END AS status
FROM landing_files"""

SOURCE_SUFFIX_FILTER_SQL = f"""
SELECT source_file, size_bytes FROM {LOADABLE_SQL} WHERE ends_with(source_file, 'csv')"""
