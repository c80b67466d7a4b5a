"""Approximate aggregates using fixed-size mergeable sketches, with one scan and minimal shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, week_start
from daylake.functions.values import valid_price
from daylake.operators.enrich import filter_valid_events
from daylake.sources.snapshot import read_events
from daylake.sources.storage import materialize

KEY_COLUMNS = ("user_id", "product_id", "user_session", "brand")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB per day.
_REGISTER_BITS = 14

# A KLL sketch of this size uses about 100 kB, with rank error within 0.1% at 99% confidence.
_QUANTILE_ACCURACY = 4_000

# Per-task sketches are first merged in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def _by_merge_group(df: DataFrame, key: str) -> GroupedData:
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    return df.withColumn("merge_group", merge_group).groupBy(key, "merge_group")


def sketch_daily_users(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return ``n_events`` and a storable HyperLogLog sketch of ``users`` for each ``day``."""
    partial_aggs = _by_merge_group(
        filter_valid_events(events, "user_id", zone=zone), "day"
    ).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
    )
    return partial_aggs.groupBy("day").agg(
        F.sum("n_events").alias("n_events"), F.hll_union_agg("users").alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and approximate distinct users by day, week and month.

    A day may have multiple sketches, so incremental loads can simply append new ones.
    """
    day = F.col("day")
    period_starts = sketches.withColumns(
        {"week": week_start(day), "month": F.trunc(day, "month")}
    )
    grains = ["day", "week", "month"]
    periods = period_starts.unpivot(
        ["n_events", "users"], grains, "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("n_events").alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def estimate_price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of valid prices per category. Each result is an observed price."""
    partial_aggs = _by_merge_group(
        events.filter(valid_price().isNotNull()), "category_id"
    ).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double("price", _QUANTILE_ACCURACY).alias("sketch"),
    )
    merged = partial_aggs.groupBy("category_id").agg(
        F.sum("n").alias("n_prices"),
        F.kll_merge_agg_double("sketch", _QUANTILE_ACCURACY).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in QUANTILES.items()
    ]
    return merged.select("category_id", "n_prices", *estimates)


def find_heavy_keys(
    events: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return values found in at least ``min_share`` of a column's non-null rows (heavy hitters).

    Counts are estimates, but values below half of ``min_share`` are never reported. The cutoff is
    midway between those two bounds, and the frequent-items sketch is sized to keep its error well
    under a quarter of ``min_share``.
    """
    top_k = ceil(2 / min_share)
    max_tracked = ceil(40 / min_share)
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    unpivoted = events.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, key_value)"
    )
    partial_aggs = _by_merge_group(unpivoted.dropna(), "column_name").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(key_value, {max_tracked}) AS sketch"),
    )
    merged = partial_aggs.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    frequent_items = merged.selectExpr(
        "*",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, approx_rows)",
    )
    heavy_hitters = frequent_items.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("n")
    )
    return heavy_hitters.select("column_name", "key_value", "approx_rows")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a snapshot's daily sketches and use them to estimate active users per period."""
    sketches = materialize(
        sketch_daily_users(read_events(spark, data_dir)), "daily-users"
    )
    return estimate_active_users(sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`estimate_price_quantiles` on a snapshot's events."""
    return estimate_price_quantiles(read_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_heavy_keys` on a snapshot's events."""
    return find_heavy_keys(read_events(spark, data_dir))
