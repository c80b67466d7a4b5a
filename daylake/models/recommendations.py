"""Product recommendations based on each user's category affinity.

Products are ranked by distinct user count, both within their category and globally. The ``shelf``
column identifies the ranking. A user's affinity for a category is the number of its products they
have interacted with, and every user has a small, fixed global affinity. A product's score is its
share of the ranking's user counts times that affinity, taking the higher of its two rankings.

If a user has seen ``m`` products in a ranking, their top ``k`` unseen products are among the first
``k + m``. The exact top ``k`` therefore needs only a candidate set proportional to the user's
history, and users are never scored against the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE
from daylake.operators.enrich import filter_valid_events
from daylake.operators.joins import join_lookup
from daylake.operators.ordered import with_preceding_sum
from daylake.sources.settings import shuffles_for, small_scan_tasks
from daylake.sources.snapshot import read_events
from daylake.sources.storage import ScratchDir

GLOBAL_AFFINITY = 10

# ID of the global ranking. Category rankings use the category hash as their ID.
_GLOBAL_CATEGORY = 0

# Products with tied user counts are spread over this many buckets during ranking.
_TIE_BUCKETS = 64

# Rank positions are generated in chunks of this size to keep arrays bounded for long histories.
_POSITIONS_PER_CHUNK = 1_024


def recommend(
    events: DataFrame, first_day: date, top_k: int = 10, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each user's ``top_k`` products not seen before ``first_day``, ranked by ``place``."""
    spark = events.sparkSession
    scratch = ScratchDir(spark, "recommendations")

    def checkpoint(df: DataFrame, name: str, n_shuffle_rows: int) -> DataFrame:
        with small_scan_tasks(spark), shuffles_for(spark, n_shuffle_rows):
            return scratch.save(df, name)

    history = filter_valid_events(events, "user_id", "product_id", zone=zone).filter(
        F.col("day") < first_day
    )
    category = F.expr(
        "max(xxhash64(category_id)) FILTER (WHERE category_id IS NOT NULL)"
    )
    interactions = history.groupBy("user_id", "product_id").agg(
        category.alias("category")
    )
    interactions = checkpoint(interactions, "met", events.count())
    n_interactions = interactions.count()
    rankings = checkpoint(
        _rank_products_by_category(interactions), "shelves", n_interactions
    )
    affinities = checkpoint(
        _compute_category_affinity(interactions, rankings, top_k),
        "depths",
        2 * n_interactions,
    )
    n_candidates = affinities.agg(F.sum("depth")).first()[0] or 0
    return checkpoint(
        _select_top_unseen_products(
            _explode_positions(affinities), rankings, interactions, top_k
        ),
        "chosen",
        n_candidates,
    )


def _select_top_unseen_products(
    positions: DataFrame, rankings: DataFrame, interactions: DataFrame, top_k: int
) -> DataFrame:
    """Score the candidates at ``positions`` and return each user's ``top_k`` unseen products."""
    candidates = join_lookup(positions, rankings, ["shelf", "position"])
    scored = candidates.groupBy("user_id", "product_id").agg(
        F.expr("max(interest * share) AS score")
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.join(interactions, ["user_id", "product_id"], "left_anti")
        .select(
            "user_id", F.row_number().over(rank_window).alias("place"), "product_id"
        )
        .filter(F.col("place") <= top_k)
    )


def _rank_products_by_category(interactions: DataFrame) -> DataFrame:
    """Return each product's zero-based ``position`` and user ``share``, by category and overall."""
    products = interactions.groupBy("product_id").agg(
        F.count("*").alias("users"),
        F.mode("category", deterministic=True).alias("category"),
    )
    category_products = products.selectExpr(
        "product_id",
        "users",
        f"explode(array_compact(array(category, {_GLOBAL_CATEGORY}))) AS shelf",
        f"pmod(xxhash64(product_id), {_TIE_BUCKETS}) - users * {_TIE_BUCKETS} AS block",
    )
    ranked = with_preceding_sum(
        category_products, "shelf", ["product_id"], F.lit(1), "position"
    )
    totals = category_products.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    return join_lookup(ranked, totals, ["shelf"]).selectExpr(
        "shelf", "position", "product_id", "users / shelf_users AS share"
    )


def _compute_category_affinity(
    interactions: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Compute the affinity (``interest``) and candidate count (``depth``) per user and category."""
    category_interactions = interactions.join(
        rankings.select("product_id", "shelf"), "product_id"
    )
    return (
        category_interactions.groupBy("user_id", "shelf")
        .count()
        .selectExpr(
            "user_id",
            "shelf",
            f"if(shelf = {_GLOBAL_CATEGORY}, {GLOBAL_AFFINITY}, count) AS interest",
            f"count + {top_k} AS depth",
        )
    )


def _explode_positions(affinities: DataFrame) -> DataFrame:
    """Emit one row per ``position`` below ``depth``, repartitioning before the final explode."""
    chunks = affinities.selectExpr(
        "*", f"explode(sequence(0, depth - 1, {_POSITIONS_PER_CHUNK})) AS start"
    )
    position_expr = f"explode(sequence(start, least(start + {_POSITIONS_PER_CHUNK}, depth) - 1)) AS position"
    repartitioned = chunks.repartition("user_id", "shelf", "start")
    return repartitioned.selectExpr("user_id", "shelf", "interest", position_expr)


def product_recommendations(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 18)
) -> DataFrame:
    """Run :func:`recommend` on a snapshot's events."""
    return recommend(read_events(spark, data_dir), first_day)
