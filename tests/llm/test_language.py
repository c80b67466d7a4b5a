from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from daylake.llm import language
from daylake.llm.corpus import read_corpus
from daylake.llm.language import LanguageFilters, identify_languages, train_filters
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_numbered_documents,
    random_text,
)


@pytest.fixture(scope="module")
def filters(spark):
    train_rows = [
        (1, random_text(3000), "aa"),
        (2, "слово за слово " * 9, "bb"),
        (3, "ζζζ", None),
    ]
    train_rows += [(4, None, "cc"), (5, "123", "dd"), (6, "ξξξ", "und")]
    return train_filters(make_documents(spark, train_rows, "doc_id text lang"))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    result = language.document_languages(spark, sample_dir)
    rows = result.join(read_corpus(spark, sample_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)


def test_training_skips_languages_without_letters_and_orders_by_frequency(filters):
    assert filters.languages == ["aa", "bb"]


def test_edge_case_rows_without_letters_are_undetermined(spark, filters, rows):
    result = identify_languages(make_documents(spark, rows), filters)
    expected = [
        (doc_id, "und" if doc_id in (1, 2, 3, 4) else "aa") for doc_id, _ in rows
    ]
    assert_same_rows(result.drop("score"), expected)
    assert result.filter("lang_pred = 'und' AND score <> 0").isEmpty()


def test_distinguishes_languages_beyond_single_byte_bitmask(spark):
    rng = random.Random(0)
    lexicons = [random_text(40, seed).split() for seed in range(19)]
    texts = [" ".join(rng.choices(words, k=k)) for k in (400, 12) for words in lexicons]
    train_rows = [(n, text, f"l{n}") for n, text in enumerate(texts[:19])]
    model = train_filters(make_documents(spark, train_rows, "doc_id text lang"))
    predicted = collect_by_id(
        identify_languages(make_numbered_documents(spark, texts[19:]), model),
        "lang_pred",
    )
    assert predicted == [lang for *_, lang in train_rows]


def test_false_positives_do_not_inflate_saturated_filter_score(monkeypatch):
    monkeypatch.setattr("daylake.llm.language._SLOTS_PER_GRAM", 1)
    noise = np.random.default_rng(0).integers(2**64, size=60_000, dtype=np.uint64)
    saturated = LanguageFilters.build({"noise": noise})
    letters = "".join(
        random.Random(0).choices([chr(n) for n in range(0x430, 0x450)], k=50_000)
    )
    assert saturated.false_positives[0] > 0.6
    assert saturated.shares([letters.encode()])[0, 0] < 0.05


def test_chunking_long_text_does_not_affect_scores(filters, monkeypatch):
    raw = [f"{random_text(200, seed=3)} слово".encode(), b"", b"ab cd"]
    expected = filters.shares(raw)
    monkeypatch.setattr("daylake.llm.language._PIECE", re.compile(rb"(?s).{1,9}\S*"))
    monkeypatch.setattr("daylake.llm.language.CHUNK_BYTES", 50)
    assert np.array_equal(filters.shares(raw), expected)


def test_filters_out_texts_in_unknown_languages(spark, filters):
    docs = make_numbered_documents(
        spark, [random_text(9, seed=5), "СЛОВО", "ζζζ ξξξ", "42", None]
    )
    filtered_df = language.filter_known_languages(docs, filters)
    assert filtered_df.columns == docs.columns and collect_by_id(
        filtered_df, "doc_id"
    ) == [0, 1]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_filters(
        make_documents(spark, [(1, "word", None)], "doc_id text lang")
    )
    docs = make_numbered_documents(spark, ["word", "42"])
    assert_same_rows(
        identify_languages(docs, empty_model), [(0, "und", 0.0), (1, "und", 0.0)]
    )
    assert collect_by_id(
        language.filter_known_languages(docs, empty_model), "text"
    ) == ["word"]
