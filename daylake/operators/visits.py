"""Sessionization: split each user's events into visits wherever the inactivity gap is exceeded.

Events are first pre-aggregated into *spans*, one per user and time bucket. Buckets are as wide as
the gap limit, so a visit cannot be split within one. A user has at most 48 spans a day, so the
per-user windows are bounded by the date range rather than by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.values import PURCHASE, is_type

VISIT_GAP_SECONDS = 1_800


def time_bucket(gap_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that the ``instant`` column falls in."""
    return F.floor(F.col("instant") / gap_seconds).alias("slot")


def build_activity_spans(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute the first and last instant and the event and purchase counts per user and bucket."""
    return events.groupBy("user_id", time_bucket(gap_seconds)).agg(
        F.min("instant").alias("first_instant"),
        F.max("instant").alias("last_instant"),
        F.count("*").alias("n_events"),
        F.count_if(is_type(PURCHASE)).alias("n_purchases"),
    )


def number_visits(spans: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Add each span's 1-based ``visit_no`` and its visit's start time, ``visit_instant``.

    Spans may overlap or contain each other, so whole visits can be merged with new spans.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_instant")
    previous_end = F.max("last_instant").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.coalesce(
        F.col("first_instant") - previous_end > gap_seconds, F.lit(True)
    )
    with_starts = spans.withColumn(
        "opened_at", F.when(is_new_visit, F.col("first_instant"))
    )
    visit_cols = {
        "visit_no": F.count("opened_at").over(user_window),
        "visit_instant": F.max("opened_at").over(user_window),
    }
    return with_starts.withColumns(visit_cols).drop("opened_at")


def merge_spans(spans: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Merge spans into one per visit, summing their event and purchase counts."""
    visit_start = F.col("visit_instant").alias("first_instant")
    return (
        number_visits(spans, gap_seconds)
        .groupBy("user_id", visit_start)
        .agg(
            F.max("last_instant").alias("last_instant"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_purchases").alias("n_purchases"),
        )
    )
