"""Sales reports by category, product and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, week_start
from daylake.functions.values import PURCHASE, REVENUE_SQL, VIEW, is_type, revenue
from daylake.operators.enrich import TIMED_EVENTS_SQL, filter_valid_events
from daylake.schema import PARTITION_COLUMN
from daylake.sources.snapshot import read_events


def roll_up_categories(events: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue at each level of the category hierarchy.

    Levels are dot-separated, and depth 0 is the grand total. Uncategorized purchases are counted
    at depth 1 under a null path.
    """
    category_code = F.col("category_code")
    depth = F.col("depth")
    n_levels = F.size(F.split(F.coalesce(category_code, F.lit("")), r"\."))
    path = F.when(depth > 0, F.expr("substring_index(category_code, '.', depth)"))
    depths = F.explode(F.sequence(F.lit(0), n_levels))
    purchases = events.filter(is_type(PURCHASE)).withColumn("depth", depths)
    return purchases.groupBy(depth, path.alias("category_path")).agg(
        F.count("*").alias("n_purchases"),
        F.count_distinct("user_id").alias("n_buyers"),
        revenue().alias("revenue"),
    )


def rank_best_sellers(
    events: DataFrame, top_n: int = 10, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each day's ``top_n`` products by purchases; break ties by most views, then lowest ID."""
    valid_events = filter_valid_events(
        events.filter(is_type(PURCHASE, VIEW)), "product_id", zone=zone
    )
    daily_sales = (
        valid_events.groupBy("day", "product_id")
        .agg(
            F.count_if(is_type(PURCHASE)).alias("n_purchases"),
            F.count_if(is_type(VIEW)).alias("n_views"),
            revenue().alias("revenue"),
        )
        .filter("n_purchases > 0")
    )
    sort_keys = F.desc("n_purchases"), F.desc("n_views"), F.asc("product_id")
    window = Window.partitionBy("day").orderBy(*sort_keys)
    # Spark pushes the row_number limit down to each task before shuffling by day.
    top_products = daily_sales.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
    return top_products.selectExpr(
        f"string(day) AS {PARTITION_COLUMN}",
        "place",
        "product_id",
        "n_purchases",
        "n_views",
        "revenue",
    )


def compute_brand_share(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute each brand's share of weekly revenue within its top-level category.

    Brand names are trimmed and lowercased before grouping.
    """
    brand_sales = (
        filter_valid_events(events.filter(is_type(PURCHASE)), zone=zone)
        .groupBy(
            week_start(F.col("day")).alias("week_start"),
            F.substring_index("category_code", ".", 1).alias("top_category"),
            F.nullif(F.lower(F.trim("brand")), F.lit("")).alias("brand"),
        )
        .agg(F.count("*").alias("n_purchases"), revenue().alias("revenue"))
    )
    category_revenue = F.sum("revenue").over(
        Window.partitionBy("week_start", "top_category")
    )
    return brand_sales.withColumn(
        "revenue_share", F.try_divide("revenue", category_revenue)
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`roll_up_categories` on a snapshot's events."""
    return roll_up_categories(read_events(spark, data_dir))


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`rank_best_sellers` on a snapshot's events."""
    return rank_best_sellers(read_events(spark, data_dir))


def weekly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_brand_share` on a snapshot's events."""
    return compute_brand_share(read_events(spark, data_dir))


CATEGORY_REVENUE_ROLLUP_SQL = f"""
SELECT depth::INT AS depth,
       if(depth = 0 OR levels IS NULL, NULL, array_to_string(levels[:depth], '.')) AS category_path,
       count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers, {REVENUE_SQL} AS revenue
FROM (SELECT *, unnest(range(coalesce(len(levels), 1) + 1)) AS depth
      FROM (SELECT *, string_split(category_code, '.') AS levels
            FROM shop_events WHERE event_type = 'purchase'))
GROUP BY 1, 2"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
SELECT partition_key,
       row_number() OVER (PARTITION BY partition_key
                          ORDER BY n_purchases DESC, n_views DESC, product_id)::INT AS place,
       product_id, n_purchases, n_views, revenue
FROM (SELECT partition_key, product_id, count(*) FILTER (event_type = 'purchase') AS n_purchases,
             count(*) FILTER (event_type = 'view') AS n_views, {REVENUE_SQL} AS revenue
      FROM {TIMED_EVENTS_SQL} WHERE product_id IS NOT NULL AND utc IS NOT NULL GROUP BY 1, 2)
WHERE n_purchases > 0 QUALIFY place <= 10"""

WEEKLY_BRAND_SHARE_SQL = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY week_start, top_category), 0)
          AS revenue_share
FROM (SELECT date_trunc('week', day)::DATE AS week_start,
             string_split(category_code, '.')[1] AS top_category,
             nullif(lower(trim(brand, ' ')), '') AS brand,
             count(*) AS n_purchases, {REVENUE_SQL} AS revenue
      FROM {TIMED_EVENTS_SQL} WHERE event_type = 'purchase' AND utc IS NOT NULL GROUP BY 1, 2, 3)"""
