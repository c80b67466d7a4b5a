"""Toxicity scoring based on maximal-scoring word segments.

Each word is scored by its log-odds in toxic versus clean documents, with an informative Dirichlet
prior (Monroe et al., "Fightin' Words", 2008). A linear scan finds all maximal-scoring segments
(Ruzzo and Tompa, 1999). Segments are tested for significance against their extreme-value
distribution in clean text (Karlin and Altschul, 1990), so long documents are not flagged by chance.
The summed evidence is then calibrated to a probability. All statistics use the full labelled set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.addresses import row_address, ensure_addressable, join_by_address
from daylake.llm.corpus import (
    get_binary_labels,
    in_fold,
    read_corpus,
    repartition_small_input,
    text_bytes,
)
from daylake.llm.hashing import HashIndex, mix64, window_hashes
from daylake.llm.tasks import apply_to_bytes, to_list_array, map_chunks, to_struct_array
from daylake.llm.texts import TextBatch, WordBatch
from daylake.operators.joins import join_stored_lookup
from daylake.sources.storage import materialize

THRESHOLD = 0.5
# E-value cutoff for significance: the expected number of such segments in equally long clean text.
MAX_EXPECTED = 0.05
# Standard errors subtracted from each word's log-odds, so sampling noise doesn't mark it as toxic.
CAUTION = 2.0

# Scores are integer thousandths of a nat, so sums are exact. The per-word penalty uses that unit.
_SCORE_SCALE = 1000
_WORD_PENALTY = 250
# Minimum share of a class's counts required to keep a word or stem. Bounds the lexicon size.
_MIN_SHARE = 1e-6
# Words with the same prefix (stem) share a prior, capped at a weight of _STEM_WEIGHT documents.
_STEM_LENGTH = 5
_STEM_WEIGHT = 10
_NUM_MINHASHES = 4
_SHINGLE_WORDS = 5
_CLEAN_UNIT_COUNT = np.array([[0], [1]])
_SEGMENTS_SCHEMA = "n_words BIGINT, segments ARRAY<STRUCT<start: BIGINT, end: BIGINT, log_odds: DOUBLE>>"


def find_maximal_segments(
    sums_before: list[int], sums_after: list[int]
) -> list[tuple[int, int]]:
    """Return the first and last index of each maximal-scoring segment in linear time (Ruzzo-Tompa).

    The inputs are a sequence's cumulative sums before and after each of its positive scores.
    A segment merges with the nearest earlier one that starts lower, if that one also ends lower.
    """
    stack: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, candidate = last, len(stack) - 1
        while True:
            while (
                candidate >= 0
                and sums_before[stack[candidate][0]] >= sums_before[first]
            ):
                candidate = stack[candidate][2]
            if candidate < 0 or sums_after[stack[candidate][1]] >= end_sum:
                break
            first, _, next_candidate = stack[candidate]
            del stack[candidate:]
            candidate = next_candidate
        stack.append((first, last, candidate))
    return [(first, last) for first, last, _ in stack]


def _as_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _class_counts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table["toxic"], table["clean"]])


class _ClassCounts:
    """Lookup table of toxic and clean counts, keyed by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self._index = HashIndex(hashes)
        self._counts = counts

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the toxic and clean counts of ``hashes`` as two rows, with zeros if unknown."""
        query_indices, entry_indices = self._index.pairs(*self._index.probe(hashes))
        counts = np.zeros((2, len(hashes)))
        counts[:, query_indices] = self._counts[:, entry_indices]
        return counts


class Lexicon:
    """Toxic and clean counts for the words and stems that can have a positive score.

    The Dirichlet prior adds one pseudo-document per word, split in proportion to class size.
    If a word's stem is toxic overall, the stem's counts are added too. This lets rare and unseen
    forms of a toxic word be scored, while a common word's own counts outweigh the prior.

    Args:
        words: Table with ``word``, ``stem``, ``toxic`` and ``clean`` columns.
        stems: Table with ``stem``, ``toxic`` and ``clean`` columns.
        ratio: Total size of the toxic text divided by that of the clean text.
    """

    def __init__(self, words: pa.Table, stems: pa.Table, ratio: float, z_score: float):
        self._ratio, self._caution = ratio, z_score
        # Training texts are scored leave-one-out, so allow for one less clean count when pruning.
        counts = _class_counts(stems)
        keep_mask = self._scores(counts - _CLEAN_UNIT_COUNT) > 0
        self._stems = _ClassCounts(
            _as_uint64(stems["stem"])[keep_mask], counts[:, keep_mask]
        )
        counts = _class_counts(words)
        has_prior = self._stems.of(_as_uint64(words["stem"])).any(axis=0)
        keep_mask = has_prior | (self._scores(counts - _CLEAN_UNIT_COUNT) > 0)
        self._words = _ClassCounts(
            _as_uint64(words["word"])[keep_mask], counts[:, keep_mask]
        )

    def _scores(self, counts: np.ndarray) -> np.ndarray:
        toxic, clean = np.maximum(counts, 0) + np.array([[self._ratio], [1]]) / (
            1 + self._ratio
        )
        std_error = np.sqrt(1 / toxic + 1 / clean)
        log_odds = np.log(toxic / clean / self._ratio) - self._caution * std_error
        return (
            np.rint(np.maximum(log_odds, 0) * _SCORE_SCALE).astype(np.int64)
            - _WORD_PENALTY
        )

    def _word_scores(
        self, texts: TextBatch, words: WordBatch, own_counts: np.ndarray | None
    ) -> np.ndarray:
        counts = self._words.of(words.hashes)
        prior = self._stems.of(texts.stems(words, _STEM_LENGTH))
        known_indices = np.flatnonzero((counts + prior).any(axis=0))
        excluded_counts = (
            0 if own_counts is None else own_counts[:, words.owners[known_indices]]
        )
        counts, prior = (
            np.maximum(totals[:, known_indices] - excluded_counts, 0)
            for totals in (counts, prior)
        )
        prior *= (self._scores(prior) > 0) / np.maximum(
            prior.sum(axis=0) / _STEM_WEIGHT, 1
        )
        scores = np.full(len(words.hashes), -_WORD_PENALTY)
        scores[known_indices] = self._scores(counts + prior)
        # Cap consecutive repeats at zero, so a run of one mildly toxic word doesn't score highly.
        repeat_indices = (
            np.flatnonzero((np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0))
            + 1
        )
        scores[repeat_indices] = np.minimum(scores[repeat_indices], 0)
        return scores

    def search(
        self, raw_texts: list[bytes], own_counts: np.ndarray | None = None
    ) -> pa.StructArray:
        """Return each text's word count and maximal-scoring segments.

        ``own_counts`` holds each text's contribution to a word's toxic and clean counts. It is
        subtracted (leave-one-out), so a training text is scored as if it were unseen.
        """
        texts = TextBatch(raw_texts)
        words = texts.words()
        scores = self._word_scores(texts, words, own_counts)
        sums_after = np.cumsum(scores)
        positive_indices = np.flatnonzero(scores > 0)
        segment_bounds = []
        sums_before = sums_after - scores
        for indices in np.split(
            positive_indices,
            np.flatnonzero(np.diff(words.owners[positive_indices])) + 1,
        ):
            text_segments = find_maximal_segments(
                sums_before[indices].tolist(), sums_after[indices].tolist()
            )
            segment_bounds.append(indices[np.array(text_segments, int).reshape(-1, 2)])
        first_words, last_words = np.concatenate(segment_bounds).T
        log_odds = (sums_after[last_words] - sums_before[first_words]) / _SCORE_SCALE
        segments = to_struct_array(
            start=words.starts[first_words],
            end=words.ends[last_words],
            log_odds=log_odds,
        )
        n_words = np.bincount(words.owners, minlength=len(raw_texts))
        return to_struct_array(
            n_words=n_words,
            segments=to_list_array(segments, words.owners[first_words], len(raw_texts)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution in clean text, and a logistic calibration.

    On average, ``n`` clean words contain ``density * n * exp(-decay * x)`` segments scoring at
    least ``x``, so the maximum score follows a Gumbel distribution.
    """

    lexicon: Lexicon
    density: float
    decay: float
    slope: float = 0.0
    intercept: float = 0.0

    def _surprise(self, log_odds: Column) -> Column:
        """Return the negative log E-value of a segment score in ``n_words`` clean words."""
        return self.decay * log_odds - F.log(
            self.density * F.greatest("n_words", F.lit(1))
        )

    def passages(self) -> Column:
        """Filter a row's ``segments`` to the statistically significant ones."""
        min_neg_log_evalue = -math.log(MAX_EXPECTED)
        return F.filter(
            "segments",
            lambda segment: self._surprise(segment["log_odds"]) >= min_neg_log_evalue,
        )

    def evidence(self) -> Column:
        """Return log1p of the passages' total surprisal in nats, or the best segment's if greater."""

        def to_surprisal(log_odds: Column) -> Column:
            neg_log_evalue = self._surprise(log_odds)
            return F.when(neg_log_evalue > 20, neg_log_evalue).otherwise(
                -F.log(-F.expm1(-F.exp(-neg_log_evalue)))
            )

        surprisals = F.transform(self.passages()["log_odds"], to_surprisal)
        total_surprisal = F.aggregate(surprisals, F.lit(0.0), lambda acc, x: acc + x)
        return F.log1p(
            F.greatest(total_surprisal, to_surprisal(F.array_max("segments.log_odds")))
        )


def _compute_minhashes(raw_texts: list[bytes]) -> pa.Array:
    """Compute MinHashes of each text's shingles. A shared hash indicates an exact or near duplicate."""
    words = TextBatch(raw_texts).words()
    padded_hashes = np.zeros(
        len(words.hashes) + _SHINGLE_WORDS * len(raw_texts), np.uint64
    )
    positions = np.arange(len(words.hashes)) + _SHINGLE_WORDS * words.owners
    padded_hashes[positions] = words.hashes
    shingles = window_hashes(padded_hashes, range(_SHINGLE_WORDS))[positions]
    minhashes = np.full((_NUM_MINHASHES, len(raw_texts)), np.iinfo(np.int64).max)
    for signature in minhashes:
        shingles = mix64(shingles)
        np.minimum.at(signature, words.owners, shingles.view(np.int64))
    return pa.array(minhashes.T.tolist(), pa.list_(pa.int64()))


def _weight_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts with a ``toxic`` or ``clean`` weight of 1 / their number of copies.

    Without this weighting, every word in a heavily duplicated toxic document would look toxic.
    """
    docs = ensure_addressable(docs.select("doc_id", "text"))

    def join_texts(metadata: DataFrame) -> DataFrame:
        texts = docs.select(text_bytes().alias("text"))
        return repartition_small_input(
            join_by_address(texts, materialize(metadata, "examples")), source=docs
        )

    binary_labels = materialize(get_binary_labels(labels, "toxic"), "labels")
    labelled = join_texts(
        join_stored_lookup(
            docs.select("doc_id", row_address(docs)), binary_labels, ["doc_id"]
        )
    )
    minhashes = apply_to_bytes(
        docs.sparkSession, _compute_minhashes, F.col("text"), "array<bigint>"
    )
    signatures = labelled.select(
        "address", "label", F.explode_outer(minhashes).alias("signature")
    )
    signatures = materialize(signatures, "signatures")
    duplicate_counts = materialize(
        signatures.groupBy("signature").count().filter("count > 1"), "copies"
    )
    by_doc = join_stored_lookup(
        signatures, duplicate_counts, ["signature"], "left"
    ).groupBy("address", "label")
    weights = by_doc.agg(F.expr("1 / coalesce(max(count), 1) AS weight")).selectExpr(
        "address", "weight * label AS toxic", "weight * (1 - label) AS clean"
    )
    return join_texts(weights).drop("address")


def _count_words(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency in the toxic and clean texts."""
    texts = TextBatch(examples["text"].to_pylist())
    words = texts.words()
    encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
    word_text_pairs = np.unique(
        encoded.indices.to_numpy() * np.int64(len(examples)) + words.owners
    )
    word_ids, text_indices = np.divmod(word_text_pairs, len(examples))
    counts = {
        label: np.bincount(word_ids, examples[label].to_numpy()[text_indices]).astype(
            float
        )
        for label in ("toxic", "clean")
    }
    stems = np.zeros(len(encoded.dictionary), np.int64)
    stems[encoded.indices] = texts.stems(words, _STEM_LENGTH).view(np.int64)
    yield pa.record_batch({"word": encoded.dictionary, "stem": stems, **counts})


def _learn_lexicon(examples: DataFrame, z_score: float) -> Lexicon:
    def sum_by_class(divisor: str = "1") -> list[Column]:
        return [
            F.expr(f"sum({label} / {divisor}) AS {label}")
            for label in ("toxic", "clean")
        ]

    schema = "word BIGINT, stem BIGINT, toxic DOUBLE, clean DOUBLE"
    words = map_chunks(examples, _count_words, "text", schema).groupBy("word", "stem")
    words = materialize(words.agg(*sum_by_class()), "words")
    # Cap each word's contribution to its stem at 1, since the prior is over words, not documents.
    stems = words.groupBy("stem").agg(*sum_by_class("greatest(toxic + clean, 1)"))
    toxic_total, clean_total = (
        (total or 0) + 1 for total in words.agg(*sum_by_class()).first()
    )
    in_toxic = F.col("toxic") >= toxic_total * _MIN_SHARE
    in_clean = F.col("clean") >= clean_total * _MIN_SHARE
    frequent_terms = (
        words.filter(in_toxic | in_clean).toArrow(),
        stems.filter(in_toxic).toArrow(),
    )
    return Lexicon(*frequent_terms, toxic_total / clean_total, z_score)


def _fit_logistic_regression(
    evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with a weak L2 penalty and return its slope (>= 0) and intercept."""
    features = np.stack([evidence, np.ones(len(evidence))])
    coefs = np.zeros(2)
    reg_param = 0.1
    for _ in range(100):
        probability = (1 + np.tanh(coefs @ features / 2)) / 2
        expected = (toxic + clean) * probability
        hessian = (
            features * expected * (1 - probability)
        ) @ features.T + reg_param * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (toxic - expected) - reg_param * coefs
        )
        coefs += step / max(1, np.abs(step).max())
    slope, intercept = coefs.tolist()
    return (
        (slope, intercept)
        if slope >= 0
        else _fit_logistic_regression(0 * evidence, toxic, clean)
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, z_score: float = CAUTION
) -> ToxicityModel:
    """Train a model on all documents that have a ``toxic`` label.

    Null and conflicting labels are ignored. One empty clean document is added as a prior, so a
    model trained without labels classifies nothing as toxic.
    """
    examples = _weight_examples(docs, labels)
    lexicon = _learn_lexicon(examples, z_score)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def find_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own_counts = _class_counts(batch)
        result = broadcast_lexicon.value.search(batch["text"].to_pylist(), own_counts)
        column_names = ["toxic", "clean", "n_words", "segments"]
        yield pa.record_batch([*own_counts, *result.flatten()], column_names)

    segmented = map_chunks(
        examples,
        find_segments,
        "text",
        f"toxic DOUBLE, clean DOUBLE, {_SEGMENTS_SCHEMA}",
    )
    segmented = materialize(segmented, "segments")
    metrics = (
        "n_words",
        "size(segments)",
        "aggregate(segments, 0D, (sum, s) -> sum + s.log_odds)",
    )
    clean_totals = segmented.selectExpr(
        *(f"1 + coalesce(sum(clean * {metric}), 0)" for metric in metrics)
    )
    n_words, n_segments, total_log_odds = clean_totals.first()
    model = ToxicityModel(
        lexicon, density=n_segments / n_words, decay=n_segments / total_log_odds
    )
    histogram = (
        segmented.groupBy(F.round(model.evidence(), 2)).sum("toxic", "clean").collect()
    )
    slope, intercept = _fit_logistic_regression(
        *np.array([(0.0, 0.0, 1.0), *sorted(histogram)]).T
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``passages`` for each input row.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    ``threshold``. Each significant passage has code point offsets (end exclusive) and ``log_odds``.
    Null or empty texts get no passages and the lowest score. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    broadcast_lexicon = spark.sparkContext.broadcast(model.lexicon)
    result = apply_to_bytes(
        spark,
        lambda texts: broadcast_lexicon.value.search(texts),
        F.col("text"),
        _SEGMENTS_SCHEMA,
    )
    segmented = (
        repartition_small_input(docs)
        .select("doc_id", result.alias("found"))
        .select("doc_id", "found.*")
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * model.evidence()))
    scored = segmented.select(
        "doc_id", score.alias("score"), model.passages().alias("passages")
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of an 80% split."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )
