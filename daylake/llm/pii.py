"""PII detection with regex rules, supplemented by a character-level sequence tagger.

The tagger processes the full text in overlapping windows and merges their decoded tag sequences.
It only adds spans: rule-based matches are always retained. Detection requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.corpus import (
    read_corpus,
    repartition_small_input,
    sample_by_hash,
    collect_training_sample,
)
from daylake.llm.hashing import expand_ranges
from daylake.llm.pii_examples import ExampleGenerator
from daylake.llm.pii_rules import KINDS, Span, is_valid, rule_spans
from daylake.llm.tagger import BiLstmCrf, fit_network
from daylake.llm.tasks import apply_to_bytes
from daylake.llm.texts import TextBatch, decode_utf8
from daylake.sources.storage import materialize

# Size limits for the tagger's labelled training sample.
MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 16 << 20
TRAINING_STEPS = 400

# Each window tags one stride of characters, with a margin of context on both sides.
_WINDOW_STRIDE = 320
_WINDOW_MARGIN = 32
_INFERENCE_BATCH_SIZE = 2048
_EXAMPLE_LENGTH = 72
_TRAINING_BATCH_SIZE = 48

# ASCII is encoded by character, except that all digits share a code. The rest is encoded by class.
_OTHER_LETTER = 128
_OTHER_SIGN = 129
_N_CODES = 130
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)
_SPANS_SPARK_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)


def _encode_char(character: str) -> int:
    if character.isdigit() or character.isspace():
        return ord("0" if character.isdigit() else " ")
    if character.isascii():
        return ord(character.lower())
    return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


def merge_window_tags(window_tags: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Return the tags for each window's stride. ``follows`` marks windows that continue a text.

    Adjacent windows are spliced where their tags agree, as close as possible to the middle of the
    overlap, so that a span crossing the boundary comes entirely from one window.
    """
    next_idx = np.flatnonzero(follows)
    offsets = np.arange(2 * _WINDOW_MARGIN)
    left = window_tags[next_idx - 1, -2 * _WINDOW_MARGIN :]
    right = window_tags[next_idx, : 2 * _WINDOW_MARGIN]
    splice_points = (
        np.abs(offsets - _WINDOW_MARGIN) + 2 * _WINDOW_MARGIN * (left != right)
    ).argmin(axis=1)
    merged = np.where(offsets < splice_points[:, None], left, right)
    stride_tags = window_tags[:, _WINDOW_MARGIN:-_WINDOW_MARGIN].copy()
    (
        stride_tags[next_idx - 1, -_WINDOW_MARGIN:],
        stride_tags[next_idx, :_WINDOW_MARGIN],
    ) = np.hsplit(merged, 2)
    return stride_tags


@dataclass(frozen=True)
class SpanTagger:
    """A BIO sequence tagger. Tag 0 is outside any span; each kind has a begin and an inside tag."""

    kinds: Sequence[str]
    network: BiLstmCrf

    @classmethod
    def fit(
        cls, examples: ExampleGenerator, n_steps: int = TRAINING_STEPS, seed: int = 0
    ) -> SpanTagger:
        def next_batch() -> tuple[np.ndarray, np.ndarray]:
            batch = [
                examples.draw(_EXAMPLE_LENGTH) for _ in range(_TRAINING_BATCH_SIZE)
            ]
            padded = TextBatch(
                [text.ljust(_EXAMPLE_LENGTH).encode() for text, _ in batch]
            )
            tags = np.zeros((len(batch), _EXAMPLE_LENGTH), int)
            for row, (_, spans) in zip(tags, batch, strict=True):
                for kind, start, end in spans:
                    row[max(start, 0) : end] = 2 * examples.kinds.index(kind) + 2
                    row[max(start, 0) : max(start + 1, 0)] -= 1
            return (
                padded.translate(_encode_char)[1:].reshape(len(batch), -1)[:, :-1].T,
                tags.T,
            )

        network = BiLstmCrf.initial(_N_CODES, 1 + 2 * len(examples.kinds), seed)
        fit_network(network, next_batch, n_steps if examples.kinds else 0)
        return cls(examples.kinds, network)

    def tag(self, texts: TextBatch) -> Iterator[tuple[int, Span]]:
        """Yield a (text index, span) pair for each predicted span."""
        n_windows = -(-texts.lengths // _WINDOW_STRIDE)
        if not n_windows.any():
            return
        text_indices, window_indices = expand_ranges(
            np.zeros_like(n_windows), n_windows
        )
        codes = np.pad(
            texts.translate(_encode_char).astype(np.uint8),
            (_WINDOW_MARGIN, _WINDOW_STRIDE + _WINDOW_MARGIN),
        )
        windows = sliding_window_view(codes, _WINDOW_STRIDE + 2 * _WINDOW_MARGIN)
        window_tags = []
        for batch in np.array_split(
            np.arange(len(text_indices)), -(-len(text_indices) // _INFERENCE_BATCH_SIZE)
        ):
            positions = (
                np.arange(-_WINDOW_MARGIN, _WINDOW_STRIDE + _WINDOW_MARGIN)[:, None]
                + window_indices[batch] * _WINDOW_STRIDE
            )
            in_bounds = (positions >= 0) & (
                positions < texts.lengths[text_indices[batch]]
            )
            batch_codes = windows[
                texts.starts[text_indices[batch]]
                + window_indices[batch] * _WINDOW_STRIDE
            ].T
            window_tags.append(
                (
                    self.network.decode(np.where(in_bounds, batch_codes, ord(" ")))
                    * in_bounds
                ).T
            )
        tags = merge_window_tags(np.concatenate(window_tags), window_indices > 0)
        window_offsets = np.cumsum(n_windows) - n_windows
        for text_idx in np.unique(text_indices[tags.any(axis=1)]):
            text_tags = tags[window_offsets[text_idx] :][: n_windows[text_idx]].ravel()
            yield from ((text_idx, span) for span in self._spans(text_tags))

    def _spans(self, tags: np.ndarray) -> Iterator[Span]:
        kind_ids = (np.pad(tags, 1) + 1) // 2
        is_boundary = (kind_ids[1:] != kind_ids[:-1]) | (np.append(tags, 0) % 2 == 1)
        starts, ends = (
            np.flatnonzero(is_boundary & (side > 0))
            for side in (kind_ids[1:], kind_ids[:-1])
        )
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            yield Span(self.kinds[kind_ids[start + 1] - 1], start, end)


def _is_word_aligned(text: str, span: Span) -> bool:
    """Return whether a span neither starts nor ends in the middle of a word or number."""
    boundaries = (pos for pos in (span.start, span.end) if 0 < pos < len(text))
    return not any(text[pos - 1 : pos + 1].isalnum() for pos in boundaries)


def _detect_spans(raw_texts: list[bytes], tagger: SpanTagger | None) -> pa.Array:
    texts = TextBatch(raw_texts)
    spans_by_text = [
        [(*span, True) for span in rule_spans(text)] for text in texts.strings
    ]
    rule_mask = np.zeros(len(texts.points), bool)
    for offset, spans in zip(texts.starts, spans_by_text, strict=True):
        for _, start, end, _ in spans:
            rule_mask[offset + start : offset + end] = True
    for text_idx, span in tagger.tag(texts) if tagger else ():
        text, span_slice = texts.strings[text_idx], slice(span.start, span.end)
        is_disjoint = not rule_mask[texts.starts[text_idx] :][span_slice].any()
        if (
            is_disjoint
            and _is_word_aligned(text, span)
            and is_valid(span.kind, text[span_slice])
        ):
            spans_by_text[text_idx].append((*span, False))
    return pa.array(
        [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text],
        pa.list_(_SPAN_ARROW_TYPE),
    )


def detect_pii_spans(
    spark: SparkSession, text: Column, tagger: SpanTagger | None = None
) -> Column:
    """Return a column of PII spans (``kind``, ``start``, ``end``, ``by_rule``) sorted by start.

    Offsets are in code points, end exclusive. A tagger span is kept only if it overlaps no rule
    match, is word-aligned and passes validation for its kind. Null or empty text has no spans.
    """
    return apply_to_bytes(
        spark,
        lambda raw_texts: _detect_spans(raw_texts, tagger),
        text,
        _SPANS_SPARK_TYPE,
    )


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    n_steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train a tagger on a sample limited by ``max_rows`` and ``max_bytes``.

    Each row holds a ``text`` and all of its ``spans``. A span has an arbitrary ``kind`` label, a
    ``start`` and an ``end``. Incomplete and out-of-bounds spans are ignored. If there are no
    spans, the tagger detects nothing.
    """
    valid_span_expr = "s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end AND s.end <= length(text)"
    training_df = labelled_df.selectExpr(
        "text", f"filter(spans, s -> {valid_span_expr}) AS spans"
    )
    texts, raw_spans = (
        collect_training_sample(training_df, max_rows, max_bytes).to_pydict().values()
    )
    spans = [
        [Span(*map(span.get, Span._fields)) for span in text_spans or ()]
        for text_spans in raw_spans
    ]
    return SpanTagger.fit(ExampleGenerator(decode_utf8(texts), spans), n_steps)


def train_from_rules(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SpanTagger:
    """Train a tagger on up to ``max_rows`` documents, using rule matches as weak labels."""
    sample_df = materialize(sample_by_hash(docs.select("text"), max_rows), "texts")
    spans = detect_pii_spans(docs.sparkSession, F.col("text"))
    return train_tagger(sample_df.withColumn("spans", spans), max_rows)


def find_pii(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`detect_pii_spans` result, keeping duplicate rows."""
    spans = detect_pii_spans(docs.sparkSession, F.col("text"), tagger)
    return repartition_small_input(docs).select("doc_id", spans.alias("spans"))


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of rule matches, and all spans as text."""
    docs = read_corpus(spark, data_dir)
    pii_df = find_pii(docs, train_from_rules(docs))
    serialize_expr = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return pii_df.withColumn(
        "base", F.expr("filter(spans, s -> s.by_rule)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({serialize_expr.format('base')}, 256) AS base_sha256",
        f"{serialize_expr.format('spans')} AS spans",
    )
