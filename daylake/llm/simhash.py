"""Near-duplicate detection using 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit
blocks, so Spark buckets them into cells by each block. Each cell is searched with a Gray-order
index, and the edges from all cells are merged into connected components. No match is missed, and
no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daylake.llm.addresses import row_address, ensure_addressable, drop_by_address
from daylake.llm.corpus import read_corpus, repartition_small_input, union_all
from daylake.llm.gray_index import GrayIndex
from daylake.llm.tasks import apply_to_bytes, map_chunks
from daylake.operators.graphs import find_component_roots
from daylake.operators.joins import join_stored_lookup
from daylake.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Cells with more fingerprints than this are split again, which bounds what a task holds per cell.
MAX_CELL_ROWS = 8192

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64)


def _compute_simhash_batch(texts: list[bytes], shingle_words: int) -> pa.Array:
    return pa.array(
        np.concatenate([_compute_simhash(text, shingle_words) for text in texts])
    )


def simhash_fingerprint(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a BIGINT SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words has fingerprint 0.
    """
    return apply_to_bytes(
        spark,
        partial(_compute_simhash_batch, shingle_words=shingle_words),
        text,
        "long",
    )


def _build_block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set ``bits`` round-robin into an array of ``n_blocks`` masks."""
    set_bits = F.filter(
        F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))"),
        lambda bit: bit.bitwiseAND(bits) != 0,
    )
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_blocks - 1)),
        lambda block: F.aggregate(
            F.filter(set_bits, lambda _, idx: idx % n_blocks == block),
            F.lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _split(df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one child cell for each of its current cell's ``masks``."""
    return df.select(
        "cell", "fingerprint", F.explode("masks").alias("mask")
    ).selectExpr("xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint")


def _partition_into_cells(
    distinct_df: DataFrame, max_distance: int, cell_rows: int
) -> Iterator[DataFrame]:
    """Bucket fingerprints into size-limited cells so every near-duplicate pair shares a ``cell``.

    An oversized cell is split on blocks of the bits that still vary within it. Each split makes
    some of those bits constant, so the loop terminates for both dense clusters and large corpora.
    """
    n_blocks = max_distance + 1
    masks = [
        sum(1 << pos for pos in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    cells = _split(distinct_df.withColumns({"cell": F.lit(0), "masks": masks}))
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    while True:
        cell_stats = cells.groupBy("cell").agg(F.count("*").alias("size"), varying_bits)
        oversized_df = cell_stats.filter(
            (F.col("size") > cell_rows) & (F.bit_count("varying") >= n_blocks)
        )
        oversized_df = oversized_df.select(
            "cell", _build_block_masks(F.col("varying"), n_blocks).alias("masks")
        )
        oversized_df = materialize(oversized_df, "crowded")
        if oversized_df.isEmpty():
            yield cells
            return
        yield join_stored_lookup(cells, oversized_df, ["cell"], "left_anti")
        cells = materialize(
            _split(join_stored_lookup(cells, oversized_df, ["cell"])), "cells"
        )


def _find_cell_edges(
    cells: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    members = cells["members"]
    fingerprints = members.flatten().to_numpy().view(np.uint64)
    index = GrayIndex(fingerprints, members.value_parent_indices().to_numpy())
    left, right = (side.view(np.int64) for side in index.links(max_distance))
    yield pa.record_batch(
        {"high": np.maximum(left, right), "low": np.minimum(left, right)}
    )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Add a ``least`` column with the minimum ``name`` in each row's connected component.

    ``df`` must be materialized and have ``fingerprint`` and ``name`` columns. Fingerprints are
    connected if their Hamming distance is at most ``max_distance``. The minimum ignores null names.
    """
    distinct_df = df.groupBy("fingerprint").agg(
        F.min("name").alias("name"), F.count("*").alias("n_rows")
    )
    distinct_df = materialize(distinct_df, "distinct")
    cells = union_all(
        _partition_into_cells(distinct_df, max_distance, cell_rows)
    ).groupBy("cell")
    cells = cells.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    find_edges = partial(_find_cell_edges, max_distance=max_distance)
    edges = map_chunks(cells, find_edges, "members", "high BIGINT, low BIGINT")
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    clustered_df = join_stored_lookup(
        df, _min_id_per_component(distinct_df, roots), ["fingerprint"], "left"
    )
    return clustered_df.withColumn("least", F.coalesce("least", "name"))


def _min_id_per_component(distinct_df: DataFrame, roots: DataFrame) -> DataFrame:
    """Map fingerprints to their component's minimum name, skipping single-row components."""
    members = join_stored_lookup(distinct_df, roots, ["fingerprint"], "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    min_ids = members.groupBy("root").agg(
        F.min("name").alias("least"), F.sum("n_rows").alias("size")
    )
    min_ids = materialize(min_ids.filter("size > 1").drop("size"), "names")
    return materialize(
        join_stored_lookup(members, min_ids, ["root"]).select("fingerprint", "least"),
        "named",
    )


def _find_components(
    docs: DataFrame, id_col: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash_fingerprint(
        docs.sparkSession, F.col("text"), shingle_words
    ).alias("fingerprint")
    fingerprints_df = repartition_small_input(
        docs.select(id_col.alias("name"), "text")
    ).select("name", fingerprint)
    return cluster_fingerprints(
        materialize(fingerprints_df, "fingerprints"), max_distance
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash_fingerprint` and ``component_id``.

    The component ID is the minimum ``doc_id`` in the connected component, and is null only if all
    of its IDs are null. Texts with no words share fingerprint 0 and are clustered like any others.
    Duplicate rows are preserved.
    """
    components = _find_components(docs, F.col("doc_id"), shingle_words, max_distance)
    return components.selectExpr(
        "name AS doc_id", "fingerprint", "least AS component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the minimum ID, per :func:`find_near_duplicates` component."""
    docs = ensure_addressable(docs)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", row_address(docs)
    )
    components = _find_components(docs, sort_key, shingle_words, max_distance)
    return drop_by_address(
        docs, components.filter("name <> least").select("name.address")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate component ID."""
    return find_near_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
