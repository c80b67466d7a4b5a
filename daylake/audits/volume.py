"""Detect hourly volume anomalies that suggest an outage, a missing file or a duplicate load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, hour_start
from daylake.reports.activity import HOURLY_COUNTS_SQL, count_by_hour
from daylake.sources.snapshot import read_events

BASELINE_DAYS = 7
MIN_BASELINE = 5
DROP_THRESHOLD = 0.25
SPIKE_THRESHOLD = 3


def find_volume_anomalies(
    events: DataFrame, run_time: datetime, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the hours before ``run_time`` (local time) with a volume ``drop`` or ``spike``.

    An hour's ``baseline`` is the median count for the same hour over the previous seven days.
    Each hourly count is exploded onto the next seven days. This surfaces hours with no rows without
    building a date spine, however far bad timestamps extend the date range.
    """
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
    exploded_counts = count_by_hour(events, zone).withColumn("days_on", day_offsets)
    is_same_day = F.col("days_on") == 0
    event_count = F.col("n_events")
    prior_counts = F.sort_array(
        F.collect_list(F.when(~is_same_day, event_count)), asc=False
    )
    hourly_stats = exploded_counts.groupBy(
        hour_start(F.expr("hour + 24 * days_on")).alias("hour_start")
    ).agg(
        F.zeroifnull(F.max(F.when(is_same_day, event_count))).alias("n_events"),
        F.zeroifnull(F.get(prior_counts, BASELINE_DAYS // 2)).alias("baseline"),
    )
    baseline = F.col("baseline")
    is_before_run = F.col("hour_start") < F.lit(run_time.isoformat()).cast(
        "timestamp_ntz"
    )
    is_drop = event_count < DROP_THRESHOLD * baseline
    is_spike = event_count > SPIKE_THRESHOLD * baseline
    alert = F.when(is_drop, "drop").when(is_spike, "spike")
    eligible_hours = hourly_stats.filter(is_before_run & (baseline >= MIN_BASELINE))
    return eligible_hours.withColumn("alert", alert).dropna(subset="alert")


def hourly_volume_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Run :func:`find_volume_anomalies` on a snapshot's events."""
    return find_volume_anomalies(read_events(spark, data_dir), run_time)


HOURLY_VOLUME_ALERTS_SQL = f"""
WITH counts AS {HOURLY_COUNTS_SQL},
hours AS (SELECT DISTINCT hour_start + to_days(unnest(range(8))::INT) AS hour_start FROM counts),
baselines AS (
    SELECT h.hour_start, median(coalesce(n_events, 0))::BIGINT AS baseline
    FROM (SELECT *, hour_start - to_days(unnest(range(1, 8))::INT) AS earlier FROM hours) h
    LEFT JOIN counts c ON c.hour_start = h.earlier GROUP BY ALL)
SELECT hour_start, n AS n_events, baseline, if(n < baseline, 'drop', 'spike') AS alert
FROM (SELECT *, coalesce(n_events, 0) AS n FROM baselines LEFT JOIN counts USING (hour_start))
WHERE hour_start < '2024-03-25' AND baseline >= 5 AND (4 * n < baseline OR n > 3 * baseline)"""
