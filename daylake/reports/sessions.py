"""Session reports: summaries and sampling by session token, and inactivity-based sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, epoch_to_local_ntz
from daylake.functions.values import REVENUE_SQL, revenue
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events
from daylake.operators.joins import detect_skewed_keys, join_lookup
from daylake.operators.visits import (
    VISIT_GAP_SECONDS,
    build_activity_spans,
    number_visits,
    time_bucket,
)
from daylake.schema import EVENT_COLUMNS, LOCAL_TIME_COLUMN
from daylake.sources.snapshot import read_events


def summarize_sessions(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return each session's time range, counts, first product and revenue across files and days.

    Each session is pre-aggregated to one row per product and one per user, which collapses
    duplicates and spreads skewed sessions across tasks. Counting those rows then gives both
    distinct counts.
    """
    by_product = ["user_session", "product_id"]
    by_user = ["user_session", "user_id"]
    is_user_group = F.grouping("product_id") == 1
    valid_events = filter_valid_events(events, "user_session")
    partial_aggs = valid_events.groupingSets(
        [by_product, by_user], *by_product, "user_id"
    ).agg(
        F.min("instant").alias("first_instant"),
        F.max("instant").alias("last_instant"),
        F.when(is_user_group, F.count("*")).alias("n_events"),
        F.when(is_user_group, revenue()).alias("revenue"),
    )
    sort_key = F.when(
        F.col("product_id").isNotNull(), F.struct("first_instant", "product_id")
    )
    return partial_aggs.groupBy("user_session").agg(
        epoch_to_local_ntz(F.min("first_instant"), zone).alias("started_at"),
        epoch_to_local_ntz(F.max("last_instant"), zone).alias("ended_at"),
        F.sum("n_events").alias("n_events"),
        F.count("user_id").alias("n_users"),
        F.count("product_id").alias("n_products"),
        F.min(sort_key)["product_id"].alias("first_product"),
        F.sum("revenue").alias("revenue"),
    )


def sessionize(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each user's events with their visit number and visit start time.

    A new visit starts after more than ``gap_seconds`` of inactivity. To avoid a window over raw
    events, they are joined to visits by user and time bucket, with salting for skewed users.
    """
    bucketed = filter_valid_events(events, "user_id").withColumn(
        "slot", time_bucket(gap_seconds)
    )
    visit_lookup = number_visits(
        build_activity_spans(bucketed, gap_seconds), gap_seconds
    )
    skewed_keys = detect_skewed_keys(events, ["user_id"])
    return join_lookup(
        bucketed, visit_lookup, ["user_id", "slot"], heavy=skewed_keys
    ).select(
        "user_id",
        epoch_to_local_ntz(F.col("instant"), zone).alias(LOCAL_TIME_COLUMN),
        "event_type",
        "product_id",
        "visit_no",
        epoch_to_local_ntz(F.col("visit_instant"), zone).alias("visit_start"),
    )


def sample_by_session(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample approximately ``fraction`` of the sessions and return all of their events.

    Sampling on a hash of the session token and seed avoids a shuffle, keeps sessions intact, and
    is deterministic across runs and as the table grows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not at {fraction}")
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "user_session"), 11
    ) / float(2**53)
    return events.filter(
        F.col("user_session").isNotNull() & (normalized_hash < fraction)
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`summarize_sessions` on a snapshot's events."""
    return summarize_sessions(read_events(spark, data_dir))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`sessionize` on a snapshot's events."""
    return sessionize(read_events(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`sample_by_session` on a snapshot's events."""
    return sample_by_session(read_events(spark, data_dir).select(*EVENT_COLUMNS))


SESSION_SUMMARY_SQL = f"""
SELECT user_session, min(event_time_kst) AS started_at, max(event_time_kst) AS ended_at,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products,
       first(product_id ORDER BY utc, product_id) FILTER (product_id IS NOT NULL) AS first_product,
       {REVENUE_SQL} AS revenue
FROM {TIMED_EVENTS_SQL} WHERE user_session IS NOT NULL AND utc IS NOT NULL GROUP BY user_session"""

SESSIONIZE_EVENTS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch(utc - lag(utc) OVER (PARTITION BY user_id ORDER BY utc)) AS gap
    FROM {TIMED_EVENTS_SQL} WHERE user_id IS NOT NULL AND utc IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY utc) AS visit_no
    FROM gaps)
SELECT user_id, event_time_kst, event_type, product_id, visit_no,
       min(event_time_kst) OVER (PARTITION BY user_id, visit_no) AS visit_start
FROM numbered"""
