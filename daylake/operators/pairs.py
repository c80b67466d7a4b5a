"""Exact similarity joins that avoid generating all pairs within large groups.

Both operators use prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006): the largest groups generate no candidate pairs and are
only used to verify the candidates from smaller groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.operators.joins import join_lookup
from daylake.sources.storage import ScratchDir, materialize

TILE_ITEMS = 256


def _digest(column: str) -> Column:
    """Return a 128-bit hash of a string column."""
    hashes = (F.xxhash64(F.lit(seed), column).alias(f"half_{seed}") for seed in (0, 1))
    return F.struct(*hashes)


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs that share at least two baskets, given distinct ``basket``, ``item`` rows.

    Baskets are ordered by size. If two items share two baskets, the earlier one cannot be either
    item's last basket, so candidate generation can skip each item's last basket. The largest basket
    therefore yields no candidates, and the next only pairs of items that are also in a larger one.
    One lookup per candidate pair then counts the only basket that may have been missed.

    Returns:
        ``item_a`` < ``item_b``, ``baskets_a``, ``baskets_b`` and ``baskets_both``.
    """
    basket_items = materialize(_with_basket_order(basket_items), "baskets")
    item_stats = basket_items.groupBy("item").agg(
        F.expr("count(*) baskets"), F.expr("max(basket) last")
    )
    enriched = join_lookup(basket_items.filter("basket.size > 1"), item_stats, ["item"])
    candidates = (
        _generate_pairs_by_tile(enriched.filter("basket <> last"), block_size)
        .groupBy("a", "b")
        .count()
    )
    return _add_missed_basket(candidates, basket_items).filter("baskets_both > 1")


def _with_basket_order(basket_items: DataFrame) -> DataFrame:
    """Replace ``basket`` with a compact key that sorts by basket ``size``."""
    basket_items = basket_items.select(_digest("basket").alias("basket"), "item")
    with_size = join_lookup(
        basket_items, basket_items.groupBy("basket").count(), ["basket"]
    )
    return with_size.selectExpr("struct(count AS size, basket AS id) AS basket", "item")


def _add_missed_basket(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add the earlier of the two items' last baskets to the pair's count if it contains both."""
    keyed_pairs = candidates.selectExpr(
        "*",
        "least(a.last, b.last) AS basket",
        "if(a.last <= b.last, b.item, a.item) AS item",
    )
    membership = basket_items.withColumn("held", F.lit(1))
    return join_lookup(keyed_pairs, membership, ["basket", "item"], "left").selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "count + zeroifnull(held) AS baskets_both",
    )


def _generate_pairs_by_tile(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs per tile: two blocks of a basket, each of about ``block_size`` items."""
    n_blocks_sql = f"ceil(basket.size / {block_size})"
    replicated = basket_items.selectExpr(
        "basket",
        "struct(item, baskets, last) AS member",
        f"pmod(xxhash64(item), {n_blocks_sql}) AS block",
        f"explode(sequence(0, {n_blocks_sql} - 1)) AS other",
    )
    tiles = replicated.groupBy(
        "basket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ).agg(F.collect_list(F.struct("member", "block")).alias("tile"))
    return (
        tiles.selectExpr("low = high AS diagonal", "tile", "explode(tile) AS x")
        .selectExpr("diagonal", "x", "explode(tile) AS y")
        .filter("x.member.item < y.member.item AND (diagonal OR x.block <> y.block)")
        .selectExpr("x.member AS a", "y.member AS b")
    )


def find_overlapping_sets(members: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Find pairs of sets that share at least ``min_overlap`` of the smaller set's distinct elements.

    ``members`` has the string columns ``name`` and ``element``. Elements that occur in exactly the
    same sets are grouped, so identical sets cost one comparison per pair regardless of size. Each
    set's most frequent groups are excluded from candidate generation as long as they cannot reach
    the threshold on their own, so an element that is in nearly every set generates no candidates.

    Returns:
        ``name`` and ``size`` of the smaller set, ``other_name``, ``other_size`` and ``shared``.
    """
    scratch = ScratchDir(members.sparkSession, "overlaps")
    postings = members.select("name", _digest("element").alias("element")).distinct()
    groups = scratch.save(
        _group_shared_elements(scratch.save(postings, "postings"), min_overlap),
        "bundles",
    )
    other_groups = groups.selectExpr(
        "element", "name AS other_name", "size AS other_size"
    )
    pair_cols = ["name", "size", "other_name", "other_size"]
    prefix_matches = groups.filter("proposes").join(other_groups, "element")
    ordered_pairs = prefix_matches.filter(
        "size < other_size OR (size = other_size AND name < other_name)"
    )
    candidates = ordered_pairs.groupBy(*pair_cols).agg(F.sum("weight").alias("weight"))
    candidates = scratch.save(candidates, "pairs")
    suffix_groups = candidates.drop("weight").join(
        groups.filter("NOT proposes").drop("size"), "name"
    )
    suffix_matches = suffix_groups.join(
        other_groups, ["element", "other_name"], "left_semi"
    )
    partial_overlaps = candidates.unionByName(
        suffix_matches.select(*pair_cols, "weight")
    )
    overlaps = partial_overlaps.groupBy(*pair_cols).agg(F.sum("weight").alias("shared"))
    return overlaps.filter(F.col("shared") >= min_overlap * F.col("size"))


def _group_shared_elements(postings: DataFrame, min_overlap: float) -> DataFrame:
    """Return the ``weight`` and prefix flag (``proposes``) per set and group of shared elements."""
    signatures = [
        F.expr(f"bit_xor(xxhash64({seed}, name)) AS holders_{seed}") for seed in (0, 1)
    ]
    element_stats = postings.groupBy("element").agg(
        F.count("*").alias("spread"), *signatures
    )
    groups = (
        element_stats.filter("spread > 1")
        .groupBy("holders_0", "holders_1", "spread")
        .agg(F.min("element").alias("element"), F.count("*").alias("weight"))
    )
    group_postings = join_lookup(
        postings, groups.select("element", "spread", "weight"), ["element"]
    )
    frequency_window = Window.partitionBy("name").orderBy(F.desc("spread"))
    prefix_flags = (
        group_postings.groupBy("name", "spread")
        .agg(F.sum(F.sum("weight")).over(frequency_window).alias("weight_so_far"))
        .join(postings.groupBy("name").agg(F.count("*").alias("size")), "name")
        .withColumn("proposes", F.col("weight_so_far") >= min_overlap * F.col("size"))
    )
    flagged = join_lookup(group_postings, prefix_flags, ["name", "spread"])
    return flagged.select("name", "size", "element", "weight", "proposes")
