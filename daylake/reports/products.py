"""Product reports: price history, market basket analysis and PageRank over browsing paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.times import DAY_SECONDS, DEFAULT_ZONE, epoch_to_local_ntz
from daylake.functions.values import (
    CART,
    PURCHASE,
    VALID_PRICE_SQL,
    VIEW,
    is_type,
    valid_price,
)
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events
from daylake.operators.graphs import page_rank
from daylake.operators.ordered import with_lag
from daylake.operators.pairs import find_frequent_pairs
from daylake.sources.snapshot import read_events
from daylake.sources.storage import materialize

# Session views are sorted in time buckets of this size to spread crawler sessions across tasks.
_PATH_BLOCK_SECONDS = 300


def build_price_history(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build each product's SCD Type 2 price history, using the maximum valid price per second.

    Consecutive duplicate prices are first dropped within each day, so even a high-volume product
    sends only its price changes and one row per day to the cross-day windows.
    """
    priced_events = filter_valid_events(
        events.filter(valid_price().isNotNull()), "product_id"
    )
    max_prices = priced_events.groupBy("product_id", "instant").agg(
        F.max("price").alias("price")
    )
    daily_window = Window.partitionBy("product_id", "block").orderBy("instant")
    is_change = ~F.col("before").eqNullSafe(F.col("price"))
    candidates = (
        max_prices.withColumn("block", F.floor(F.col("instant") / DAY_SECONDS))
        .withColumn("before", F.lag("price").over(daily_window))
        .filter(is_change)
    )
    changes = with_lag(candidates, "product_id", ["instant"], "price", "before").filter(
        is_change
    )
    return with_lag(
        changes, "product_id", [F.desc("instant")], "instant", "until"
    ).select(
        "product_id",
        epoch_to_local_ntz(F.col("instant"), zone).alias("valid_from"),
        epoch_to_local_ntz(F.col("until"), zone).alias("valid_to"),
        "price",
    )


def find_product_pairs(events: DataFrame) -> DataFrame:
    """Return product pairs carted or purchased together in at least two sessions, with their lift.

    Lift is the ratio of observed co-occurrence to that expected by chance. Basket size is uncapped.
    """
    basket_events = events.filter(is_type(CART, PURCHASE)).select(
        "user_session", "product_id"
    )
    basket_items = basket_events.dropna().distinct().toDF("basket", "item")
    n_baskets = basket_items.select(F.count_distinct("basket").cast("double")).scalar()
    lift = F.col("baskets_both") * n_baskets / F.expr("double(baskets_a) * baskets_b")
    pairs = find_frequent_pairs(basket_items).withColumn("lift", lift)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def compute_product_page_rank(events: DataFrame) -> DataFrame:
    """Compute each viewed product's PageRank ``score`` from consecutive views within sessions.

    ``n_sources`` is the in-degree: the number of distinct other products viewed directly before it.
    """
    views = filter_valid_events(
        events.filter(is_type(VIEW)), "user_session", "product_id"
    )
    distinct_views = views.selectExpr(
        "user_session", "instant", "product_id AS target"
    ).distinct()
    bucketed = distinct_views.withColumn(
        "block", F.floor(F.col("instant") / _PATH_BLOCK_SECONDS)
    )
    transitions = with_lag(
        bucketed, "user_session", ["instant", "target"], "target", "source"
    )
    # Keep transitions with a null source so that every viewed product becomes a node.
    grouped = transitions.groupBy(
        F.nullif("source", "target").alias("source"), "target"
    )
    edges = materialize(grouped.agg(F.count("*").alias("weight")), "links")
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("source").alias("n_sources")
    )
    scores = page_rank(nodes.select("node"), edges.dropna(subset="source"))
    return scores.join(nodes, "node").withColumnRenamed("node", "product_id")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_price_history` on a snapshot's events."""
    return build_price_history(read_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_product_pairs` on a snapshot's events."""
    return find_product_pairs(read_events(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_product_page_rank` on a snapshot's events."""
    return compute_product_page_rank(read_events(spark, data_dir))


PRICE_HISTORY_SQL = f"""
WITH seconds AS (
    SELECT product_id, event_time_kst AS valid_from, max(price) AS price FROM {TIMED_EVENTS_SQL}
    WHERE product_id IS NOT NULL AND utc IS NOT NULL AND {VALID_PRICE_SQL} IS NOT NULL
    GROUP BY ALL),
changes AS (
    FROM seconds
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, price
FROM changes"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT user_session, product_id FROM shop_events
          WHERE event_type IN ('cart', 'purchase')
            AND user_session IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, a.n AS baskets_a, b.n AS baskets_b,
       count(*) AS baskets_both,
       count(*) * (SELECT count(DISTINCT user_session) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""
