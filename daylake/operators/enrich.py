"""Time enrichment: derive a UTC string, local time and local date from raw collector timestamps.

Building a Column costs one JVM call per operator, so expressions used by every batch are cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import times
from daylake.functions.times import DEFAULT_ZONE, SEOUL_TIMESTAMP_SQL, UTC_TIMESTAMP_SQL
from daylake.schema import (
    PARTITION_COLUMN,
    EVENT_COLUMNS,
    EVENT_COLUMNS_SQL,
    LOCAL_TIME_COLUMN,
    UTC_TIME_COLUMN,
)
from daylake.sources.snapshot import read_events


def with_instant(events: DataFrame) -> DataFrame:
    """Add ``instant``, the event time in epoch seconds, or null if it cannot be parsed."""
    return events.withColumn("instant", _parse_instant())


@cache
def _parse_instant() -> Column:
    # Catalyst inlines a plain expression into every filter on it, parsing each row several times.
    # Generator output is never inlined, so explode a single-element array instead.
    return F.explode(F.array(times.parse_epoch_seconds(F.col("event_time"))))


@cache
def _local_times(zone: str) -> tuple[Column, Column]:
    instant = F.col("instant")
    return times.epoch_to_local_ntz(instant, zone), times.local_date(instant, zone)


@cache
def _utc_text() -> Column:
    return times.utc_text(F.col("event_time"), F.col("instant"))


def with_day(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``instant`` and the local date ``day``. Both are null if the time cannot be parsed."""
    _, day = _local_times(zone)
    return with_instant(events).withColumn("day", day)


def filter_valid_events(
    events: DataFrame, *required_columns: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Apply :func:`with_day` and keep events with a valid time and non-null required columns."""
    not_null_condition = " AND ".join(
        f"`{column}` IS NOT NULL" for column in ("instant", *required_columns)
    )
    return with_day(events, zone).filter(not_null_condition)


def with_times(events: DataFrame, zone: str, time_column: str) -> DataFrame:
    """Like :func:`enrich`, but keep ``partition_key`` as a date for faster sorts and shuffles."""
    local_time, day = _local_times(zone)
    derived_columns = {
        UTC_TIME_COLUMN: _utc_text(),
        time_column: local_time,
        PARTITION_COLUMN: day,
    }
    return with_instant(events).withColumns(derived_columns).drop("instant")


def enrich(
    events: DataFrame, zone: str = DEFAULT_ZONE, time_column: str = LOCAL_TIME_COLUMN
) -> DataFrame:
    """Add ``event_time_utc``, the local time and ``partition_key`` to a batch or a stream.

    No rows are dropped. All three columns are null where ``event_time`` cannot be parsed.
    """
    return with_times(events, zone, time_column).withColumn(
        PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("string")
    )


def get_affected_partitions(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the distinct partitions that loading ``events`` writes to, including the null one."""
    days = with_day(events, zone).select("day").distinct()
    return days.select(F.col("day").cast("string").alias(PARTITION_COLUMN))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot's events with their UTC string, KST timestamp and KST date."""
    return enrich(read_events(spark, data_dir).select(*EVENT_COLUMNS))


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KST date partitions in which a snapshot has events."""
    return get_affected_partitions(read_events(spark, data_dir))


def _trace_enrichment_step(
    spark: SparkSession, data_dir: str, step: Column
) -> DataFrame:
    """Select one enrichment step alongside its input, to debug a feed's timestamp parsing."""
    return with_instant(read_events(spark, data_dir)).select("event_time", step)


def strip_utc_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``event_time`` with and without its UTC suffix."""
    stripped = times.without_utc_suffix(F.col("event_time"))
    return read_events(spark, data_dir).select(
        "event_time", stripped.alias("bare_time")
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``event_time`` and its parsed UTC timestamp."""
    return _trace_enrichment_step(
        spark, data_dir, times.epoch_to_utc_ntz(F.col("instant")).alias("parsed_at")
    )


def format_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``event_time`` and its canonical UTC string."""
    return _trace_enrichment_step(spark, data_dir, _utc_text().alias(UTC_TIME_COLUMN))


def utc_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``event_time`` and its KST timestamp."""
    local_time = times.epoch_to_local_ntz(F.col("instant"))
    return _trace_enrichment_step(spark, data_dir, local_time.alias(LOCAL_TIME_COLUMN))


def local_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``event_time`` and its KST date partition key."""
    return _trace_enrichment_step(
        spark,
        data_dir,
        times.day_partition_key(F.col("instant")).alias(PARTITION_COLUMN),
    )


def with_times_sql(relation: str) -> str:
    """Build a DuckDB subquery adding utc, event_time_kst, day and partition_key to ``relation``."""
    return f"""(
    SELECT *, {SEOUL_TIMESTAMP_SQL} AS event_time_kst, event_time_kst::DATE AS day,
           day::VARCHAR AS partition_key
    FROM (SELECT *, {UTC_TIMESTAMP_SQL} AS utc FROM {relation}))"""


TIMED_EVENTS_SQL = with_times_sql("shop_events")

ENRICH_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS_SQL}, utc::VARCHAR AS event_time_utc, event_time_kst, partition_key
FROM {TIMED_EVENTS_SQL}"""
TOUCHED_PARTITIONS_SQL = f"SELECT DISTINCT partition_key FROM {TIMED_EVENTS_SQL}"
STRIP_UTC_SUFFIX_SQL = """
SELECT event_time, if(event_time LIKE '% UTC', event_time[:-5], event_time) AS bare_time
FROM shop_events"""
PARSE_EVENT_TIME_SQL = f"SELECT event_time, utc AS parsed_at FROM {TIMED_EVENTS_SQL}"
FORMAT_UTC_SQL = (
    f"SELECT event_time, utc::VARCHAR AS event_time_utc FROM {TIMED_EVENTS_SQL}"
)
UTC_TO_LOCAL_SQL = f"SELECT event_time, event_time_kst FROM {TIMED_EVENTS_SQL}"
LOCAL_DAY_KEY_SQL = f"SELECT event_time, partition_key FROM {TIMED_EVENTS_SQL}"
