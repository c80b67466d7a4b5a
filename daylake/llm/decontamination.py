"""Detect benchmark passages in training documents, tolerating some word substitutions.

A spaced seed hashes the words selected by a fixed mask and ignores the gaps, so it tolerates
substitutions that would break every n-gram (Ma, Tromp and Li, "PatternHunter", 2002). Document
seeds are hash-joined to benchmark seeds, and the words around each hit are compared. The benchmark
is broadcast in blocks of bounded size, so no documents are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.addresses import row_address, ensure_addressable, drop_by_address
from daylake.llm.corpus import (
    read_corpus,
    repartition_small_input,
    text_bytes,
    union_all,
)
from daylake.llm.hashing import HashIndex, window_hashes
from daylake.llm.tasks import apply_to_bytes, to_list_array, to_struct_array
from daylake.llm.texts import TextBatch, WordBatch

# An overlap requires MIN_MATCHES matching words at the same offsets within WINDOW words.
MIN_MATCHES = 12
WINDOW = 15
# Items shorter than MIN_MATCHES must match in full. Below this length they are too common to flag.
MIN_ITEM_WORDS = 8
# For any three substituted words in a window, at least one of these masks still matches.
SEED_MASKS = ("111-111", "111-11-1", "11-1-----111")
# Approximate size of the benchmark text indexed and broadcast at once. Each block scans the corpus.
BLOCK_BYTES = 8 << 20

_SEED_OFFSETS = [
    [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
]
_WINDOW_OFFSETS = np.arange(1 - WINDOW, WINDOW)
_HITS_PER_STEP = 1 << 15
_OVERLAPS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, matched_words: bigint>>"
)


def _pad_word_hashes(
    words: WordBatch, n_texts: int, filler: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, padded with a window of ``filler`` around each text, and word indices."""
    positions = np.arange(len(words.hashes)) + WINDOW * (words.owners + 1)
    padded_hashes = np.full(len(positions) + WINDOW * (n_texts + 2), filler, np.uint64)
    padded_hashes[positions] = words.hashes
    return padded_hashes, positions


def _window_sums(flags: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(np.pad(flags, ((0, 0), (1, 0))), axis=1, dtype=np.int8)
    return prefix_sums[:, WINDOW:] - prefix_sums[:, :-WINDOW]


class SeedIndex:
    """A spaced-seed index over a block of benchmark items, with one hash index per mask."""

    def __init__(self, item_ids: pa.Array, texts: list[bytes]):
        words = TextBatch(texts).words()
        lengths = np.bincount(words.owners, minlength=len(texts))
        self._item_ids = item_ids
        self._needed = np.clip(lengths, MIN_ITEM_WORDS, MIN_MATCHES)
        self._track, positions = _pad_word_hashes(words, len(texts), filler=0)
        self._item_at = np.zeros(len(self._track), np.int32)
        self._item_at[positions] = words.owners
        # Deduplicate positions with the same item and context, since they would verify identically.
        context_hashes = window_hashes(self._track, range(len(_WINDOW_OFFSETS)))[
            positions + _WINDOW_OFFSETS[0]
        ]
        context_hashes += words.owners.view(np.uint64)
        positions = positions[np.unique(context_hashes, return_index=True)[1]]
        self._seeds = []
        for offsets in _SEED_OFFSETS:
            starts = positions[self._track[positions + offsets[-1]] != 0].astype(
                np.int32
            )
            self._seeds.append(
                (starts, HashIndex(window_hashes(self._track, offsets)[starts]))
            )

    def overlaps(self, texts: list[bytes]) -> pa.Array:
        """Return the items each text overlaps, with spans from first to last matched character."""
        words = TextBatch(texts).words()
        doc_hashes, positions = _pad_word_hashes(words, len(texts), filler=1)
        verified = [self._verify(doc_hashes, *hits) for hits in self._hits(doc_hashes)]
        items, matched = np.divmod(np.unique(np.concatenate(verified)), len(doc_hashes))
        matched = np.searchsorted(positions, matched)
        order = np.argsort(words.owners[matched], kind="stable")
        items, matched = items[order], matched[order]
        group_keys = words.owners[matched] * len(self._item_ids) + items
        _, group_starts, counts = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        spans = to_struct_array(
            item_id=self._item_ids.take(items[group_starts]),
            start=words.starts[matched[group_starts]],
            end=words.ends[matched[group_starts + counts - 1]],
            matched_words=counts,
        )
        return to_list_array(spans, words.owners[matched[group_starts]], len(texts))

    def _hits(self, doc_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and benchmark positions with matching seeds, in bounded batches."""
        for offsets, (item_positions, index) in zip(
            _SEED_OFFSETS, self._seeds, strict=True
        ):
            positions, starts, counts = index.probe(window_hashes(doc_hashes, offsets))
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(counts) // _HITS_PER_STEP)) + 1
            )
            for batch in np.split(np.arange(len(positions)), boundaries):
                doc_positions, entries = index.pairs(
                    positions[batch], starts[batch], counts[batch]
                )
                yield doc_positions, item_positions[entries]

    def _verify(
        self,
        doc_hashes: np.ndarray,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Verify seed hits, returning each matched word as a packed (item, position) integer."""
        items = self._item_at[item_positions, None].astype(np.int64)
        context_positions = doc_positions[:, None] + _WINDOW_OFFSETS
        is_match = (
            doc_hashes.take(context_positions, mode="clip")
            == self._track[item_positions[:, None] + _WINDOW_OFFSETS]
        )
        is_overlap = _window_sums(is_match) >= self._needed[items]
        is_covered = (
            _window_sums(np.pad(is_overlap, ((0, 0), (WINDOW - 1, WINDOW - 1)))) > 0
        )
        return np.unique(
            (items * len(doc_hashes) + context_positions)[is_match & is_covered]
        )


def _iter_overlap_columns(benchmark: DataFrame, block_bytes: int) -> Iterator[Column]:
    """Yield one column per benchmark block, holding each row's overlaps with that block."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 8 * WINDOW)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        ids, texts = block.toArrow().columns
        broadcast_index = spark.sparkContext.broadcast(
            SeedIndex(ids.combine_chunks(), texts.to_pylist())
        )
        yield apply_to_bytes(
            spark,
            lambda batch, index=broadcast_index: index.value.overlaps(batch),
            F.col("text"),
            _OVERLAPS_TYPE,
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and benchmark ``overlaps`` for each document.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Matching ignores case and
    punctuation. Each overlap holds the item id, the code point span from the first to the last
    matched word (end exclusive) and the matched word count. Null and empty texts never match.
    Documents and benchmark items are each deduplicated by id and text.
    """
    text_key = F.xxhash64(text_bytes()).alias("text_key")
    overlap_cols = _iter_overlap_columns(benchmark, block_bytes)
    matches = union_all(
        repartition_small_input(docs).select("doc_id", text_key, col.alias("found"))
        for col in overlap_cols
    )
    overlaps = F.sort_array(F.flatten(F.collect_list("found"))).alias("overlaps")
    aggregated = matches.groupBy("doc_id", "text_key").agg(overlaps)
    return aggregated.selectExpr(
        "doc_id", "size(overlaps) > 0 AS contaminated", "`overlaps`"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving duplicates among the rest.

    A single-block benchmark needs only a filter. With multiple blocks, each scan returns just the
    addresses of contaminated rows, which avoids materializing the corpus between scans.
    """
    overlap_cols = list(_iter_overlap_columns(benchmark, block_bytes))
    if len(overlap_cols) == 1:
        return repartition_small_input(docs).filter(F.size(overlap_cols[0]) == 0)
    docs = ensure_addressable(docs)
    texts = repartition_small_input(docs.select(row_address(docs), "text"))
    contaminated = union_all(
        texts.filter(F.size(col) > 0).select("address") for col in overlap_cols
    )
    return drop_by_address(docs, contaminated.distinct())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document in the corpus with the benchmark items it overlaps."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)
