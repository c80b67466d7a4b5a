"""A supervised, fastText-style quality classifier over hashed subword embeddings.

Each document is represented by the mean embedding of its words, word bigrams and character n-grams,
and classified by a softmax layer (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). The model is trained on a bounded sample and scores a corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.corpus import (
    get_binary_labels,
    in_fold,
    read_corpus,
    repartition_small_input,
    sample_by_hash,
    collect_training_sample,
)
from daylake.llm.hashing import mix64, top_bits, window_hashes
from daylake.llm.tasks import apply_to_bytes
from daylake.llm.texts import TextBatch
from daylake.operators.joins import join_stored_lookup
from daylake.sources.storage import materialize

# Size limits for the classifier's labelled training sample.
MAX_TRAINING_ROWS = 5000
MAX_TRAINING_BYTES = 16 << 20
THRESHOLD = 0.3

_BUCKET_BITS = 19
_EMBEDDING_DIM = 8
_CHAR_NGRAM_ORDERS = (3, 4)
_EPOCHS = 5
_MIN_UPDATES = 8000
_EMBEDDING_LEARNING_RATE = 30.0
_OUTPUT_LEARNING_RATE = 0.05
# Fixed buckets for the end-of-text marker and for any bigram that repeats the same word.
_END, _REPEAT = 0, 1


def _encode_char(character: str) -> int:
    return 0 if character.isspace() else ord(character) + 1


def _extract_features(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and text indices of all occurrences, one feature type at a time."""
    yield np.full(len(texts), _END), np.arange(len(texts))
    words = texts.words(_encode_char)
    yield top_bits(words.hashes, _BUCKET_BITS), words.owners
    first = words.hashes[:-1]
    second = words.hashes[1:]
    bigrams = np.where(
        first == second, _REPEAT, top_bits(mix64(first) + second, _BUCKET_BITS)
    )
    same_text = words.owners[:-1] == words.owners[1:]
    yield bigrams[same_text], words.owners[1:][same_text]
    text_indices = texts.owners()
    for order in _CHAR_NGRAM_ORDERS:
        ngrams = top_bits(window_hashes(texts.points, range(order)), _BUCKET_BITS)
        same_text = text_indices[: len(ngrams)] == text_indices[order - 2 :]
        yield ngrams[same_text], text_indices[: len(ngrams)][same_text]


def _bag_of_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    occurrences = np.concatenate(
        [buckets for buckets, _ in _extract_features(TextBatch([text]))]
    )
    buckets, counts = np.unique(occurrences.astype(np.int32), return_counts=True)
    return buckets, (counts / len(occurrences)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Bucket embeddings and a linear layer that maps their mean to logits for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: Sequence[int], seed: int = 0
    ) -> QualityModel:
        """Train with per-example SGD on the cross-entropy loss, with linear learning rate decay."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
        output = rng.normal(0, _EMBEDDING_DIM**-0.5, (2, _EMBEDDING_DIM)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        bags = [_bag_of_features(text) for text in texts]
        n_epochs = max(_EPOCHS, _MIN_UPDATES // max(len(bags), 1))
        indices = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
        for idx, decay in zip(
            indices, np.linspace(1, 0, len(indices), dtype=np.float32), strict=True
        ):
            buckets, freqs = bags[idx]
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = freqs @ vectors
            error = _softmax(output @ mean_embedding + bias)
            error[labels[idx]] -= 1
            # Cap the step size: short texts have few, heavily weighted features and would overshoot.
            step_size = min(
                decay * _EMBEDDING_LEARNING_RATE,
                1 / (freqs @ freqs * np.square(output).sum()),
            )
            vectors -= np.outer(freqs, step_size * error @ output)
            embeddings[buckets] = vectors
            output -= decay * _OUTPUT_LEARNING_RATE * np.outer(error, mean_embedding)
            bias -= decay * _OUTPUT_LEARNING_RATE * error
        return cls(embeddings, output, bias)

    def bucket_logits(self) -> np.ndarray:
        """Precompute each bucket's logits, since the output layer commutes with averaging."""
        return self.output @ self.embeddings.T + self.bias[:, None]


def _scores(bucket_logits: np.ndarray, raw_texts: list[bytes]) -> pa.Array:
    sums = np.zeros((len(bucket_logits), len(raw_texts)))
    counts = np.zeros(len(raw_texts))
    for buckets, text_indices in _extract_features(TextBatch(raw_texts)):
        offsets = np.searchsorted(
            text_indices, np.arange(len(raw_texts) + 1, dtype=text_indices.dtype)
        )
        has_features = np.diff(offsets) > 0
        counts += np.diff(offsets)
        for total, logits in zip(sums, bucket_logits, strict=True):
            total[has_features] += np.add.reduceat(
                logits.take(buckets), offsets[:-1][has_features], dtype=float
            )
    return pa.array(_softmax(sums / counts)[1])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train on the ``quality`` column of ``labels``, sampling whole texts within both size limits.

    Null and conflicting labels are ignored. With no labels, the model scores every document 0.5.
    """
    matched_labels = get_binary_labels(labels, "quality").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(sample_by_hash(matched_labels, max_rows), "labels")
    labelled_df = join_stored_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
    )
    sample = collect_training_sample(
        labelled_df.select("text", "label"), max_rows, max_bytes
    )
    return QualityModel.fit(sample["text"].to_pylist(), sample["label"].to_pylist())


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score is the probability of label 1. Null or empty text is scored on the end-of-text
    feature alone. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    logits = spark.sparkContext.broadcast(model.bucket_logits())
    score = apply_to_bytes(
        spark,
        lambda raw_texts: _scores(logits.value, raw_texts),
        F.col("text"),
        "double",
    )
    scored_df = repartition_small_input(docs).select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding one of five folds out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_quality(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")
