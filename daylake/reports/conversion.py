"""Conversion reports: the purchase funnel and abandoned carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, day_partition_key, epoch_to_local_ntz
from daylake.functions.values import (
    CART,
    PURCHASE,
    REMOVE,
    VALID_PRICE_SQL,
    VIEW,
    is_type,
    valid_price,
)
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events
from daylake.operators.joins import detect_skewed_keys, join_lookup
from daylake.schema import PARTITION_COLUMN
from daylake.sources.snapshot import read_events


def _instant_if(*event_types: str) -> Column:
    return F.when(is_type(*event_types), F.col("instant"))


def measure_funnel(events_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count session-product pairs at each funnel step (view, cart, purchase) by day of first view.

    Steps in the same second count as in order. A pair converts if and only if it has a cart event
    between its first view and last purchase, so its events never need to be sorted or collected.
    """
    key_columns = ["user_session", "product_id"]
    valid_df = filter_valid_events(
        events_df.filter(is_type(VIEW, CART, PURCHASE)), *key_columns
    )
    viewed_df = (
        valid_df.groupBy(*key_columns)
        .agg(
            F.min(_instant_if(VIEW)).alias("first_view"),
            F.max(_instant_if(CART)).alias("last_cart"),
            F.max(_instant_if(PURCHASE)).alias("last_purchase"),
        )
        .dropna(subset="first_view")
    )
    carts_df = valid_df.filter(is_type(CART)).select(*key_columns, "instant").distinct()
    outcomes_df = (
        viewed_df.join(carts_df, key_columns, "left")
        .groupBy(*key_columns, "first_view", "last_cart")
        .agg(F.expr("any(instant BETWEEN first_view AND last_purchase) AS bought"))
    )
    daily_df = outcomes_df.groupBy(
        day_partition_key(F.col("first_view"), zone).alias(PARTITION_COLUMN)
    ).agg(
        F.count("*").alias("n_viewed"),
        F.count_if(F.col("last_cart") >= F.col("first_view")).alias("n_carted"),
        F.count_if("bought").alias("n_bought"),
    )
    return daily_df.withColumn("conversion", F.col("n_bought") / F.col("n_viewed"))


def find_abandoned_carts(events_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the products each user added to their cart and has not purchased or removed since.

    Each row includes the price at the latest cart event and the number of subsequent views.
    """
    key_columns = ["user_id", "product_id"]
    valid_df = filter_valid_events(events_df, *key_columns)
    latest_df = (
        valid_df.filter(is_type(CART, PURCHASE, REMOVE))
        .groupBy(*key_columns)
        .agg(
            F.max(_instant_if(CART)).alias("carted"),
            F.max(_instant_if(PURCHASE, REMOVE)).alias("closed"),
        )
    )
    open_carts_df = latest_df.filter(
        "carted IS NOT NULL AND (closed IS NULL OR closed < carted)"
    )
    instant = F.col("instant")
    carted_at = F.col("carted")
    skewed_keys = detect_skewed_keys(events_df, key_columns)
    joined_df = join_lookup(
        valid_df.filter(is_type(CART, VIEW)),
        open_carts_df,
        key_columns,
        heavy=skewed_keys,
    )
    return (
        joined_df.filter(instant >= carted_at)
        .groupBy(*key_columns)
        .agg(
            epoch_to_local_ntz(F.max(carted_at), zone).alias("carted_at"),
            F.max(F.when(is_type(CART), valid_price())).alias("price"),
            F.count_if(instant > carted_at).alias("later_views"),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`measure_funnel` on a snapshot's events."""
    return measure_funnel(read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_abandoned_carts` on a snapshot's events."""
    return find_abandoned_carts(read_events(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH events AS (
    FROM {TIMED_EVENTS_SQL}
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND utc IS NOT NULL),
viewed AS (
    SELECT user_session, product_id, min(utc) AS viewed_at, min(day) AS viewed_on
    FROM events WHERE event_type = 'view' GROUP BY ALL),
carted AS (
    SELECT user_session, product_id, min(utc) AS carted_at
    FROM events JOIN viewed USING (user_session, product_id)
    WHERE event_type = 'cart' AND utc >= viewed_at GROUP BY ALL),
bought AS (
    SELECT user_session, product_id, min(utc) AS bought_at
    FROM events JOIN carted USING (user_session, product_id)
    WHERE event_type = 'purchase' AND utc >= carted_at GROUP BY ALL)
SELECT viewed_on::VARCHAR AS partition_key, count(*) AS n_viewed, count(carted_at) AS n_carted,
       count(bought_at) AS n_bought, count(bought_at) / count(*) AS conversion
FROM viewed LEFT JOIN carted USING (user_session, product_id)
LEFT JOIN bought USING (user_session, product_id) GROUP BY viewed_on"""

ABANDONED_CARTS_SQL = f"""
SELECT user_id, product_id, carted_at,
       max({VALID_PRICE_SQL}) FILTER (event_type = 'cart' AND event_time_kst = carted_at) AS price,
       count(*) FILTER (event_type = 'view' AND event_time_kst > carted_at) AS later_views
FROM (SELECT *, max(event_time_kst) FILTER (event_type = 'cart')
                OVER (PARTITION BY user_id, product_id) AS carted_at
      FROM {TIMED_EVENTS_SQL} WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
WHERE carted_at IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (
    event_type IN ('purchase', 'remove_from_cart') AND event_time_kst >= carted_at) = 0"""
