"""Profile the collectors' timestamp formats to explain why rows land in the null partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.enrich import TIMED_EVENTS_SQL, with_instant
from daylake.schema import SOURCE_COLUMN
from daylake.sources.snapshot import read_events


def count_time_formats(events: DataFrame) -> DataFrame:
    """Count rows, unparseable rows and files per ``form``, the timestamp with digits masked as 9.

    A format that never parses needs a fix in the collector; ``first_source`` gives a sample file
    to inspect. A format with only a few parse failures contains invalid dates.
    """
    time_format = F.translate("event_time", "012345678", "9" * 9).alias("form")
    counts_by_file = (
        with_instant(events)
        .groupBy(time_format, SOURCE_COLUMN)
        .agg(F.count("*").alias("n_rows"), F.count("instant").alias("n_readable"))
    )
    return counts_by_file.groupBy("form").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_readable")).alias("n_unreadable"),
        F.count("*").alias("n_sources"),
        F.min(SOURCE_COLUMN).alias("first_source"),
    )


def time_form_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`count_time_formats` on a snapshot's events."""
    return count_time_formats(read_events(spark, data_dir))


TIME_FORMAT_COUNTS_SQL = f"""
SELECT regexp_replace(event_time, '[0-9]', '9', 'g') AS form, count(*) AS n_rows,
       count(*) FILTER (utc IS NULL) AS n_unreadable, count(DISTINCT source_file) AS n_sources,
       min(source_file) AS first_source
FROM {TIMED_EVENTS_SQL} GROUP BY form"""
