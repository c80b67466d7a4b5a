"""Customer reports: RFM scoring and clustering of linked accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE
from daylake.functions.values import (
    PURCHASE,
    VALID_PRICE_SQL,
    is_type,
    total,
    valid_price,
)
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events
from daylake.operators.graphs import find_component_roots
from daylake.operators.joins import join_lookup
from daylake.operators.ordered import with_preceding_sum
from daylake.sources.snapshot import read_events
from daylake.sources.storage import materialize

TOP_SCORE = 5

# This price overflows a BIGINT in cents. Higher prices are capped to it and raise the same error.
_BEYOND_BIGINT = 1e18

# Maps each score column to its metric expression, signed so that higher is better.
_RFM_METRICS = {
    "recency_score": "-bigint(recency_days)",
    "frequency_score": "n_purchases",
    "spend_score": "spend_cents",
}


def score_buyers(
    events: DataFrame, run_day: date, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM) as of ``run_day``.

    Scores are quintiles based on the fraction of buyers ranked strictly lower, so ties get the
    same score. Exact thresholds are computed from a histogram to avoid a global sort of buyers.
    Raises an error if a buyer's spend in cents overflows a BIGINT.
    """
    purchases = filter_valid_events(
        events.filter(is_type(PURCHASE)), "user_id", zone=zone
    )
    price = F.when(valid_price() > _BEYOND_BIGINT, _BEYOND_BIGINT).otherwise(
        valid_price()
    )
    spend_cents = total(price.cast("decimal(21, 2)") * 100).try_cast("long")
    overflow_error = F.raise_error(
        F.format_string("User %d's spend overflows a BIGINT", "user_id")
    )
    buyers = (
        purchases.filter(F.col("day") <= run_day)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(run_day), F.max("day")).alias("recency_days"),
            F.count("*").alias("n_purchases"),
            F.coalesce(spend_cents, overflow_error).alias("spend_cents"),
        )
    )
    buyers = materialize(buyers, "buyers")
    scores = {name: F.lit(1) for name in _RFM_METRICS}
    for name, score, threshold in sorted(_compute_score_thresholds(buyers).collect()):
        scores[name] = F.when(F.expr(_RFM_METRICS[name]) >= threshold, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def _compute_score_thresholds(buyers: DataFrame) -> DataFrame:
    """Return the minimum value for each metric and score (at most 15 rows)."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in _RFM_METRICS.items())
    histogram = (
        buyers.selectExpr(
            f"stack({len(_RFM_METRICS)}, {stack_args}) AS (measure, merit)"
        )
        .groupBy("measure", "merit")
        .count()
        .withColumn("block", F.expr("floor(256 * signum(merit) * log1p(abs(merit)))"))
    )
    ranked = with_preceding_sum(
        histogram, "measure", ["merit"], F.col("count"), "worse"
    )
    score = F.expr(f"1 + {TOP_SCORE} * worse DIV {buyers.count() or 1}")
    return ranked.groupBy("measure", score).agg(F.min("merit"))


def cluster_accounts(events: DataFrame) -> DataFrame:
    """Cluster users into connected components linked by shared sessions.

    Returns each user's cluster ID (the minimum user ID in the component) and cluster size. Users
    in a session are linked only to its minimum user ID, so each needs just one edge.
    """
    session_users = (
        events.select("user_session", "user_id").dropna(subset="user_id").distinct()
    )
    session_users = materialize(session_users, "members")
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("low"), F.count("*").alias("n_users"))
        .filter("n_users > 1")
    )
    edges = join_lookup(session_users, shared_sessions, ["user_session"]).selectExpr(
        "user_id AS high", "low"
    )
    roots = find_component_roots(edges.filter("high > low")).toDF(
        "user_id", "cluster_id"
    )
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clusters = join_lookup(roots, cluster_sizes, ["cluster_id"]).unionByName(
        cluster_sizes.withColumn("user_id", F.col("cluster_id"))
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(clusters, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(cluster_id, user_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def buyer_value_scores(
    spark: SparkSession, data_dir: str, run_day: date = date(2024, 3, 25)
) -> DataFrame:
    """Run :func:`score_buyers` on a snapshot's events."""
    return score_buyers(read_events(spark, data_dir), run_day)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`cluster_accounts` on a snapshot's events."""
    return cluster_accounts(read_events(spark, data_dir))


BUYER_VALUE_SCORES_SQL = f"""
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // n)::INT AS spend_score
FROM (SELECT user_id, (DATE '2024-03-25' - max(day))::INT AS recency_days, count(*) AS n_purchases,
             coalesce(sum(100 * try_cast({VALID_PRICE_SQL}::VARCHAR AS DECIMAL(30, 2))), 0)::BIGINT
             AS spend_cents,
             count(*) OVER () AS n
      FROM {TIMED_EVENTS_SQL}
      WHERE event_type = 'purchase' AND user_id IS NOT NULL AND day <= '2024-03-25'
      GROUP BY user_id)"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM members a JOIN members b ON a.user_session = b.user_session AND a.user_id <> b.user_id),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM members
    UNION SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id"""
