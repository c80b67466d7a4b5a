"""Detect automated sessions so that reports can exclude them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.values import CART, PURCHASE, is_type
from daylake.operators.enrich import TIMED_EVENTS_SQL, with_instant
from daylake.operators.joins import detect_skewed_keys, join_lookup
from daylake.sources.snapshot import read_events

CRAWLER_THRESHOLD = 0.5

# Each signal is (metric expression, clearly human value, clearly automated value, weight).
CRAWLER_SIGNALS = (
    ("pace", 4, 15, 0.6),
    ("n_products", 30, 100, 0.25),
    ("if(n_intents = 0, active_seconds, 0)", 20, 60, 0.15),
)

_SCORE_SQL = " + ".join(
    f"{weight}e0 * least(greatest(({metric} - {human_value}) / {crawler_value - human_value}, 0), 1)"
    for metric, human_value, crawler_value, weight in CRAWLER_SIGNALS
)


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's ``score``, from 0 (human) to 1 (crawler), and its underlying metrics.

    Crawlers sustain a higher ``pace`` than shoppers, visit many products, and browse for long
    periods without a cart or purchase event (``n_intents``). Pace is active seconds per active
    minute, which makes it robust to redelivered rows and incorrect timestamps.
    """
    timed_events = with_instant(events.dropna(subset="user_session")).selectExpr(
        "*",
        "floor(instant / 60) AS minute",
        "shiftleft(1L, int(pmod(instant, 60))) AS second",
    )
    # Pre-aggregate by product and by minute, tracking each minute's active seconds in a bitmask.
    by_product = ["user_session", "product_id"]
    by_minute = ["user_session", "minute"]
    partial_aggs = timed_events.groupingSets(
        [by_product, by_minute], *by_product, "minute"
    ).agg(
        (F.grouping("product_id") == 1).alias("is_minute"),
        F.count("*").alias("n_events"),
        F.count_if(is_type(CART, PURCHASE)).alias("n_intents"),
        F.expr("bit_count(zeroifnull(bit_or(second))) AS seconds"),
    )
    sessions = partial_aggs.groupBy("user_session").agg(
        F.expr("sum(n_events) FILTER (WHERE is_minute) AS n_events"),
        F.expr("count(product_id) AS n_products"),
        F.expr("sum(n_intents) FILTER (WHERE is_minute) AS n_intents"),
        F.expr("sum(seconds) FILTER (WHERE is_minute) AS active_seconds"),
        F.expr(
            "sum(seconds) FILTER (WHERE is_minute) / greatest(count(minute), 1) AS pace"
        ),
    )
    scored = sessions.withColumn("score", F.expr(_SCORE_SQL))
    return scored.withColumn("is_automated", F.col("score") >= CRAWLER_THRESHOLD)


def remove_crawler_sessions(events: DataFrame) -> DataFrame:
    """Filter out events from automated sessions. Rows with a null session are kept."""
    join_keys = ["user_session"]
    crawler_sessions = score_sessions(events).filter("is_automated").select(*join_keys)
    filtered = join_lookup(
        events,
        crawler_sessions,
        join_keys,
        "left_anti",
        detect_skewed_keys(events, join_keys),
    )
    return filtered.select(*events.columns)


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`score_sessions` on a snapshot's events."""
    return score_sessions(read_events(spark, data_dir))


AUTOMATED_TRAFFIC_DETECTION_SQL = f"""
SELECT *, {_SCORE_SQL} AS score, score >= {CRAWLER_THRESHOLD} AS is_automated
FROM (SELECT user_session, count(*) AS n_events, count(DISTINCT product_id) AS n_products,
             count(*) FILTER (event_type IN ('cart', 'purchase')) AS n_intents,
             count(DISTINCT utc) AS active_seconds,
             active_seconds / greatest(count(DISTINCT date_trunc('minute', utc)), 1) AS pace
      FROM {TIMED_EVENTS_SQL} WHERE user_session IS NOT NULL GROUP BY user_session)"""
