"""Tests for the quality and toxicity classifiers. The toxic terms used here are made up."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daylake.llm import quality, toxicity
from daylake.llm.corpus import (
    get_binary_labels,
    in_fold,
    read_corpus,
    collect_training_sample,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    make_documents,
    make_labels,
    make_numbered_documents,
    random_text,
)

CLASSIFIERS = {
    "quality": (
        quality.document_quality,
        quality.train_quality,
        quality.score_quality,
        0.3,
    ),
    "toxic": (
        toxicity.document_toxicity,
        toxicity.train_toxicity,
        toxicity.score_toxicity,
        0.5,
    ),
}


def reference_segments(scores, offset=0):
    """Find the top-scoring segment (shortest on ties) by brute force, then recurse on each side."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    before = reference_segments(scores[:a], offset)
    after = reference_segments(scores[b:], offset + b)
    return [*before, (offset + a, offset + b - 1), *after]


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_predicts_labels_of_held_out_documents(spark, data_root, column):
    query, *_, threshold = CLASSIFIERS[column]
    data_dir = str(data_root / "sf0.1")
    labels = read_corpus(spark, data_dir, "labels")
    rows = query(spark, data_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    for label, min_recall in {0: 0.98, 1: 0.9}.items():
        predictions = [
            row.predicted for row in rows if row.held_out and row[column] == label
        ]
        assert np.mean(np.equal(predictions, label)) > min_recall


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path, column):
    query = CLASSIFIERS[column][0]
    data_dir = str(data_root / "sf0.001")
    flipped = F.when(in_fold(0, 5), 1 - F.col(column)).otherwise(F.col(column))
    flipped_labels = read_corpus(spark, data_dir, "labels").withColumn(column, flipped)
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    texts = read_corpus(spark, data_dir).select("doc_id", "text").repartition(3)
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    scores = [
        query(spark, path).select("doc_id", "score")
        for path in (data_dir, str(tmp_path))
    ]
    assert_same_rows(*scores)


@pytest.mark.parametrize("column", CLASSIFIERS)
@pytest.mark.parametrize(
    "known", [[], [(1, 1), (2, 0), (5, 1), (4, None), (None, 0), (77, 1)]]
)
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, rows, column, known
):
    _, train, score, _ = CLASSIFIERS[column]
    docs = make_documents(spark, rows)
    scored = score(docs, train(docs, make_labels(spark, column, known))).collect()
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in rows])
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (1, 2)}) <= 1
    if not known:
        assert all(row.predicted == (column == "quality") for row in scored)


def test_drops_null_invalid_and_conflicting_labels(spark):
    raw_labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (5, None),
    ]
    assert_same_rows(
        get_binary_labels(make_labels(spark, "toxic", raw_labels), "toxic"),
        [(1, 1), (5, 0)],
    )


def test_training_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    texts = make_numbered_documents(
        spark, [LONG_TEXT, *[random_text(10, n) for n in range(300)] * 2]
    ).select("text")
    sample = collect_training_sample(texts, max_rows=100, max_bytes=1000)
    assert sample.num_rows == 1000 // 59
    assert sample == collect_training_sample(
        texts.repartition(3), max_rows=100, max_bytes=1000
    )
    assert (
        0 < collect_training_sample(texts, max_rows=20, max_bytes=10**5).num_rows <= 20
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positions = [i for i, score in enumerate(scores) if score > 0]
    segments = toxicity.find_maximal_segments(
        [prefix_sums[n] for n in positions], [prefix_sums[n + 1] for n in positions]
    )
    assert [
        (positions[first], positions[last]) for first, last in segments
    ] == reference_segments(scores)


def test_finds_all_toxic_passages_without_bias_from_duplicated_training_text(spark):
    toxic = [
        f"{random_text(30, n)} zorx {random_text(30, n + 500)} quux" for n in range(60)
    ]
    near_duplicates = [f"{toxic[0]} copy{n}" for n in range(200)]
    clean = [random_text(60, n) for n in range(1000, 1400)]
    labels = [(n, int(n < 260)) for n in range(660)]
    docs = make_numbered_documents(spark, toxic + near_duplicates + clean)
    model = toxicity.train_toxicity(docs, make_labels(spark, "toxic", labels))
    texts = [
        f"Zorx, you QUUX! {LONG_TEXT} quux zorx",
        random_text(30, 0),
        LONG_TEXT,
        "",
    ]
    scored = toxicity.score_toxicity(make_numbered_documents(spark, texts), model)
    assert collect_by_id(scored, "predicted") == [1, 0, 0, 0]
    passages = [
        texts[0][start:end] for start, end, _ in collect_by_id(scored, "passages")[0]
    ]
    assert passages == ["Zorx, you QUUX", "quux zorx"]


def test_flags_unseen_forms_of_toxic_stem_but_ignores_common_words_and_repetition(
    spark,
):
    toxic = [
        f"{random_text(40, n)} zorxa{n} {random_text(9, n + 500)} zorxa{n}s"
        for n in range(60)
    ]
    clean = [f"{random_text(50, n)} zorxaphone" for n in range(1000, 1400)]
    labels = make_labels(spark, "toxic", [(n, int(n < 60)) for n in range(460)])
    model = toxicity.train_toxicity(
        make_numbered_documents(spark, toxic + clean), labels
    )
    texts = ["a zorxaphone", "you zorxalike zorxamost", "zorxalike", "zorxalike " * 50]
    scored = toxicity.score_toxicity(make_numbered_documents(spark, texts), model)
    assert collect_by_id(scored, "predicted")[:2] == [0, 1]
    assert collect_by_id(scored, "score")[3] <= collect_by_id(scored, "score")[2]
