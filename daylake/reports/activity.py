"""Activity reports: event counts, active users and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, local_hour, week_start
from daylake.functions.values import CART, PURCHASE, REVENUE_SQL, VIEW, is_type, revenue
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events, with_day
from daylake.schema import PARTITION_COLUMN
from daylake.sources.snapshot import read_events

ACTIVE_WINDOWS = (1, 7, 28)


def count_by_day(events_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Aggregate events, users, sessions and revenue by local day (null for unparseable times)."""
    daily_df = (
        with_day(events_df, zone)
        .groupBy("day")
        .agg(
            F.col("day").cast("string").alias(PARTITION_COLUMN),
            F.count("*").alias("n_events"),
            F.count_if(is_type(VIEW)).alias("n_views"),
            F.count_if(is_type(CART)).alias("n_carts"),
            F.count_if(is_type(PURCHASE)).alias("n_purchases"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("user_session").alias("n_sessions"),
            revenue().alias("revenue"),
        )
    )
    return daily_df.drop("day")


def count_by_hour(events_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return ``n_events`` for each local ``hour`` with events, numbered from 1970-01-01 00:00."""
    hour = local_hour(F.col("instant"), zone).alias("hour")
    return (
        filter_valid_events(events_df).groupBy(hour).agg(F.count("*").alias("n_events"))
    )


def count_active_users(events_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count exact active users over trailing 1, 7 and 28-day windows, and new users, per day.

    A user is counted through their most recent active day, so each active day covers the interval
    until their next one. Users are aggregated by day and interval length before the intervals are
    exploded into calendar days, which avoids copying each user into 28 windows.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(user_window), "day")
    user_days_df = (
        filter_valid_events(events_df, "user_id", zone=zone)
        .select("user_id", "day")
        .distinct()
    )
    intervals_df = user_days_df.select(
        "day",
        F.least(days_until_next, F.lit(max(ACTIVE_WINDOWS))).alias("stands"),
        F.lag("day").over(user_window).isNull().alias("is_new"),
    )
    exploded_df = (
        intervals_df.groupBy(*intervals_df.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, stands - 1)) AS age")
    )
    daily_df = exploded_df.groupBy(
        F.date_add("day", "age").cast("string").alias(PARTITION_COLUMN)
    ).agg(
        *(
            F.expr(f"sum(if(age < {n}, count, 0)) AS users_{n}d")
            for n in ACTIVE_WINDOWS
        ),
        F.expr("sum(if(age = 0 AND is_new, count, 0)) AS new_users"),
    )
    return daily_df.filter("users_1d > 0")


def measure_retention(events_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    week = week_start(F.col("day")).alias("week")
    user_weeks_df = (
        filter_valid_events(events_df, "user_id", zone=zone)
        .select("user_id", week)
        .distinct()
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        user_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`count_by_day` on a snapshot's events."""
    return count_by_day(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`count_active_users` on a snapshot's events."""
    return count_active_users(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`measure_retention` on a snapshot's events."""
    return measure_retention(read_events(spark, data_dir))


DAILY_EVENT_COUNTS_SQL = f"""
SELECT partition_key, count(*) AS n_events,
       count(*) FILTER (event_type = 'view') AS n_views,
       count(*) FILTER (event_type = 'cart') AS n_carts,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       count(DISTINCT user_id) AS n_users, count(DISTINCT user_session) AS n_sessions,
       {REVENUE_SQL} AS revenue
FROM {TIMED_EVENTS_SQL} GROUP BY partition_key"""

HOURLY_COUNTS_SQL = f"""(
    SELECT date_trunc('hour', event_time_kst) AS hour_start, count(*) AS n_events
    FROM {TIMED_EVENTS_SQL} WHERE utc IS NOT NULL GROUP BY ALL)"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM {TIMED_EVENTS_SQL} WHERE user_id IS NOT NULL AND day IS NOT NULL)
SELECT d.day::VARCHAR AS partition_key,
       count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day"""

RETENTION_COHORTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week
    FROM {TIMED_EVENTS_SQL} WHERE user_id IS NOT NULL AND day IS NOT NULL),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM active GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_week, week, cohort_users"""
