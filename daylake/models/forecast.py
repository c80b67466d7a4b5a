"""Forecast next week's hourly event volume for capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, hour_start
from daylake.reports.activity import count_by_hour
from daylake.sources.snapshot import read_events
from daylake.sources.storage import materialize

# Half-life of the exponential decay applied to each historical day's weight.
HALF_LIFE_DAYS = 28

_WEIGHT_SCALE = 10**9
_DAYS_PER_WEEK = 7


def forecast_week(
    events: DataFrame,
    first_day: date,
    zone: str = DEFAULT_ZONE,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``forecast`` and ``actual_events`` for each of the 168 hours starting at ``first_day``.

    The forecast is the weekday's typical total times the hour's typical share of a day, over all
    earlier days with events. Both are weighted medians, so they are robust to a single sale day or
    outage. Days are weighted by recency and by the fraction of hours with events, so a few rows with
    bad timestamps are not mistaken for low-traffic days. Only the hourly count scans the events.
    """
    start_day = (first_day - date(1970, 1, 1)).days
    hourly_counts = materialize(
        _build_hourly_spine(count_by_hour(events, zone), start_day), "hours"
    )
    day_window = Window.partitionBy("day")
    recency = F.pow(0.5, (start_day - F.col("day")) / half_life_days)
    coverage = F.avg(F.sign("actual_events")).over(day_window)
    history = hourly_counts.filter(F.col("day") < start_day).withColumns(
        {
            "total": F.sum("actual_events").over(day_window),
            "weight": 1 + F.floor(_WEIGHT_SCALE * recency * coverage),
        }
    )
    median_total = F.expr("percentile(total, 0.5, weight)")
    weekday_levels = history.groupBy("weekday").agg(median_total.alias("level"))
    hourly_shares = history.groupBy("clock_hour").agg(
        F.expr("percentile(actual_events / total, 0.5, weight) AS share"),
        median_total.alias("usual_level"),
    )
    horizon = hourly_counts.filter(F.col("day") >= start_day)
    normalized_share = F.try_divide("share", F.sum("share").over(day_window))
    return (
        horizon.join(weekday_levels, "weekday", "left")
        .join(hourly_shares, "clock_hour", "left")
        .select(
            hour_start(F.expr("24 * day + clock_hour")).alias("hour_start"),
            "actual_events",
            F.zeroifnull(F.coalesce("level", "usual_level") * normalized_share).alias(
                "forecast"
            ),
        )
    )


def _build_hourly_spine(counts: DataFrame, start_day: int) -> DataFrame:
    """Return zero-filled hourly counts for the week from ``start_day`` and earlier days with events."""
    end_day = start_day + _DAYS_PER_WEEK
    observed = counts.selectExpr(
        "floor(hour / 24) AS day", "struct(int(pmod(hour, 24)), n_events) AS entry"
    )
    forecast_days = counts.sparkSession.range(start_day, end_day).toDF("day")
    entries = observed.filter(F.col("day") < end_day).unionByName(
        forecast_days, allowMissingColumns=True
    )
    days = entries.groupBy("day").agg(
        F.map_from_entries(F.collect_list("entry")).alias("counts")
    )
    return days.selectExpr("*", "explode(sequence(0, 23)) AS clock_hour").selectExpr(
        "day",
        f"pmod(day, {_DAYS_PER_WEEK}) AS weekday",
        "clock_hour",
        "zeroifnull(try_element_at(counts, clock_hour)) AS actual_events",
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 18)
) -> DataFrame:
    """Run :func:`forecast_week` on a snapshot's events."""
    return forecast_week(read_events(spark, data_dir), first_day)
