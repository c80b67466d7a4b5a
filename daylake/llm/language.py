"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and
are packed one bit per language, so a single lookup returns all languages that contain an n-gram.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.corpus import in_fold, read_corpus, repartition_small_input, text_bytes
from daylake.llm.hashing import top_bits, window_hashes
from daylake.llm.tasks import CHUNK_BYTES, apply_to_bytes, map_chunks, to_struct_array
from daylake.llm.texts import TextBatch, decode_utf8, is_combining_mark
from daylake.operators.joins import join_stored_lookup
from daylake.sources.portions import batch_by_size
from daylake.sources.storage import materialize

UNDETERMINED = "und"
# Minimum relative frequency of an n-gram in a language. Caps each profile at 1 / MIN_SHARE n-grams.
MIN_SHARE = 1e-5
# A text is rejected unless some language matches more than this fraction of its n-grams.
MIN_SCORE = 0.1

_NGRAM_ORDERS = (2, 3, 4)
_NUM_PROBES = 2
_SLOTS_PER_GRAM = 16
_BOUNDARY = ord(" ")
_PIECE = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.DOTALL)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if character.isalpha() or is_combining_mark(character)
        else _BOUNDARY
    )


def _chunk_texts(raw_texts: list[bytes]) -> Iterator[tuple[list[int], TextBatch]]:
    """Yield source indices and text batches. Long texts split between words to preserve n-grams."""
    chunks = (
        (i, match[0])
        for i, text in enumerate(raw_texts)
        for match in _PIECE.finditer(text)
    )
    for batch in batch_by_size(chunks, lambda chunk: len(chunk[1]), CHUNK_BYTES):
        text_indices, texts = zip(*batch, strict=True)
        yield list(text_indices), TextBatch(texts)


def _hash_ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-position hashes and a validity mask for each n-gram order.

    An n-gram is valid if it lies within a single word, including the word's boundaries.
    """
    codes = texts.translate(_normalize_char)
    is_letter = codes != _BOUNDARY
    for order in _NGRAM_ORDERS:
        hashes = window_hashes(codes, range(order))
        inner = [
            is_letter[offset : offset + len(hashes)] for offset in range(1, order - 1)
        ]
        yield hashes, (
            np.logical_and.reduce(inner) if inner else is_letter[:-1] | is_letter[1:]
        )


def _probe_positions(hashes: np.ndarray, n_bits: int) -> list[np.ndarray]:
    return [
        top_bits(hashes << (probe * n_bits), n_bits) for probe in range(_NUM_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters and their false-positive rates, most common language first.

    Each row of ``planes`` packs eight languages, one per bit of each byte.
    """

    languages: list[str]
    planes: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, ngrams_by_lang: dict[str, np.ndarray]) -> LanguageFilters:
        max_ngrams = max(map(len, ngrams_by_lang.values()), default=0)
        n_bits = max((max_ngrams * _SLOTS_PER_GRAM).bit_length(), 8)
        bits = np.zeros((len(ngrams_by_lang), 1 << n_bits), bool)
        for row, hashes in zip(bits, ngrams_by_lang.values(), strict=True):
            row[np.concatenate(_probe_positions(hashes, n_bits))] = True
        planes = np.packbits(bits, axis=0, bitorder="little")
        return cls(list(ngrams_by_lang), planes, bits.mean(axis=1) ** _NUM_PROBES)

    def shares(self, raw_texts: list[bytes]) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        counts = np.zeros((len(raw_texts), 1 + len(self.languages)), np.int64)
        for text_indices, texts in _chunk_texts(raw_texts):
            np.add.at(counts, text_indices, self._popcounts(texts))
        hit_rates = counts[:, 1:] / np.maximum(counts[:, :1], 1)
        return np.maximum(hit_rates - self.false_positives, 0) / (
            1 - self.false_positives
        )

    def _popcounts(self, texts: TextBatch) -> np.ndarray:
        """Return each text's total n-gram count, followed by its hit count for each filter."""
        n_bits = self.planes.shape[1].bit_length() - 1
        row_offsets = texts.owners().astype(np.int64) << 8
        histograms = np.zeros((len(self.planes), len(texts) << 8), np.int64)
        for hashes, valid in _hash_ngrams(texts):
            slots, bin_offsets = (
                _probe_positions(hashes[valid], n_bits),
                row_offsets[: len(valid)][valid],
            )
            for plane, histogram in zip(self.planes, histograms, strict=True):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                histogram += np.bincount(bin_offsets | masks, minlength=len(histogram))
        histograms = histograms.reshape(len(self.planes), len(texts), 256)
        counts = np.column_stack(
            [histograms[0].sum(axis=1), *histograms @ _BITS_OF_BYTE]
        )
        return counts[:, : 1 + len(self.languages)]

    def predict(self, raw_texts: list[bytes]) -> pa.Array:
        labels = np.full(len(raw_texts), UNDETERMINED, object)
        scores = np.zeros(len(raw_texts))
        if self.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in decode_utf8(raw_texts)]
            )
            hit_rates = self.shares(raw_texts)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letters] = hit_rates.max(axis=1)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def _count_ngrams(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for lang in pc.unique(docs["lang"]):
        for _, texts in _chunk_texts(
            docs["text"].filter(pc.equal(docs["lang"], lang)).to_pylist()
        ):
            hashes = np.concatenate(
                [hashes[valid] for hashes, valid in _hash_ngrams(texts)]
            )
            ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def train_filters(docs: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Count the n-grams of all documents with a ``lang`` label and build a filter per language."""
    labeled = repartition_small_input(docs).filter(F.col("lang") != UNDETERMINED)
    labeled = labeled.select("lang", text_bytes().alias("text"))
    counts = map_chunks(
        labeled, _count_ngrams, "text", "lang STRING, gram BIGINT, n BIGINT"
    )
    counts = materialize(
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), "totals"
    )
    frequent = join_stored_lookup(counts, totals, ["lang"]).filter(
        F.col("n") >= F.col("total") * min_share
    )
    profiles = (
        frequent.groupBy("lang", "total")
        .agg(F.collect_list("gram").alias("grams"))
        .toArrow()
    )
    profiles = profiles.sort_by([("total", "descending"), ("lang", "ascending")])
    ngrams = (
        ngram_list.values.to_numpy().view(np.uint64) for ngram_list in profiles["grams"]
    )
    return LanguageFilters.build(
        dict(zip(profiles["lang"].to_pylist(), ngrams, strict=True))
    )


def _prediction_column(spark: SparkSession, filters: LanguageFilters) -> Column:
    broadcast = spark.sparkContext.broadcast(filters)
    schema = "struct<lang_pred: string, score: double>"
    return apply_to_bytes(
        spark,
        lambda raw_texts: broadcast.value.predict(raw_texts),
        F.col("text"),
        schema,
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's n-gram hit rate) per row.

    Ties go to the more common language. Texts without letters get ``und`` with score 0, as do all
    texts if no language was trained. Duplicate rows are preserved.
    """
    prediction = _prediction_column(docs.sparkSession, filters).alias("predicted")
    return (
        repartition_small_input(docs)
        .select("doc_id", prediction)
        .select("doc_id", "predicted.*")
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows in a trained language or, if none was trained, rows that contain a letter."""
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return repartition_small_input(docs).filter(
        _prediction_column(docs.sparkSession, filters)["score"] > min_score
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on three quarters of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
