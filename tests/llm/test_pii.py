"""Tests for PII detection. All addresses, numbers and names used here are fictitious."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daylake.llm import pii
from daylake.llm.corpus import read_corpus
from daylake.llm.pii_examples import ExampleGenerator
from daylake.llm.pii_rules import rule_spans
from daylake.llm.tagger import BiLstmCrf
from daylake.llm.texts import TextBatch
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    random_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    """Return PII spans using a direct, unoptimized implementation of the rules."""
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(digits[::-1])
            )
            valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return pii.train_from_rules(read_corpus(spark, sample_dir))


@pytest.fixture
def network():
    model = BiLstmCrf(
        *(weight.astype(float) for weight in BiLstmCrf.initial(n_codes=5, n_tags=3))
    )
    model.transitions[:] = np.random.default_rng(0).normal(size=(3, 3))
    return model


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (é01", "@b.c", ".25", "256", "4242 4242", "555-0100"])
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert rule_spans("".join(fragments * 3)) == reference_spans("".join(fragments * 3))


def test_rules_handle_long_alphanumeric_runs():
    text = f"{'a' * 400_000} @ {'0' * 400_000}1.2.3.4 {'7' * 400_000}"
    assert [span.kind for span in rule_spans(text)] == ["ip"]


def test_crf_matches_brute_force_path_enumeration(network):
    codes = np.random.default_rng(1).integers(5, size=(5, 1))
    emissions = network.emissions(codes)[:, :, 0]
    path_scores = {
        path: emissions[range(5), path].sum()
        + network.transitions[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=5)
    }
    best_path = max(path_scores, key=path_scores.get)
    assert tuple(network.decode(codes)[:, 0]) == best_path
    loss, *_ = network.gradients(codes, np.array(best_path)[:, None])
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(path_scores.values())) - path_scores[best_path]
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_best_path_when_tag_zero_margin_is_small(network, seed):
    rng = np.random.default_rng(seed)
    network.transitions[:], network.bias[0] = rng.normal(size=(3, 3)), seed / 5
    network.output[:] *= 8
    codes = rng.integers(5, size=(6, 200))
    paths = np.array(list(product(range(3), repeat=6)))
    transition_scores = network.transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    path_scores = (
        network.emissions(codes)[range(6), paths].sum(axis=1) + transition_scores
    )
    assert np.array_equal(network.decode(codes).T, paths[path_scores.argmax(axis=0)])


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    batch = rng.integers(5, size=(7, 2)), rng.integers(3, size=(7, 2))
    loss, gradients, _ = network.gradients(*batch)
    for weight, gradient in zip(network, gradients, strict=True):
        step = rng.normal(size=weight.shape) * 1e-7
        weight += step
        assert network.gradients(*batch)[0] - loss == pytest.approx(
            (gradient * step).sum(), 1e-3
        )
        weight -= step


def test_tagger_finds_held_out_spans_with_exact_boundaries(tagger, sample_texts):
    texts = list(sample_texts.values())
    generator = ExampleGenerator(texts, list(map(rule_spans, texts)), seed=99)
    cases = [generator.draw(300) for _ in range(1000)]
    predicted = set(tagger.tag(TextBatch([text.encode() for text, _ in cases])))
    expected = {(i, span) for i, (_, spans) in enumerate(cases) for span in spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_tagger_finds_spans_across_window_boundaries(tagger):
    texts = [
        f"{LONG_TEXT[:offset]} (415) 555-0132 {LONG_TEXT[:400]}"
        for offset in range(270, 370)
    ]
    predicted = [
        span[1:] for _, span in tagger.tag(TextBatch([text.encode() for text in texts]))
    ]
    assert predicted == [(offset + 1, offset + 15) for offset in range(270, 370)]


def test_merges_overlapping_windows_where_tags_match():
    paths = np.zeros((3, 384), np.uint8)
    paths[0, 345:354], paths[1, 28:40], paths[2, :40] = 1, 2, 3
    merged = pii.merge_window_tags(paths, follows=np.array([False, True, False]))
    assert np.flatnonzero(merged[:2].ravel()).tolist() == list(range(316, 328))
    assert set(merged[:2].ravel()) == {0, 2} and np.count_nonzero(merged[2]) == 8


def test_tagger_detects_obfuscated_pii_and_ignores_other_numbers(spark, tagger):
    cases = {
        "write to jo.doe [at] example [dot] org today": [("email", False)],
        "😀 call 415-555-0132 or +1 (415) 555-0199 now": [
            ("phone", False),
            ("phone", True),
        ],
        "the card 4111.1111.1111.1111 but not 4111.1111.1111.1112 here": [
            ("card", False)
        ],
        f"{LONG_TEXT} host 10[.]0[.]12[.]7 and jo@example.com": [
            ("ip", False),
            ("email", True),
        ],
        "on 2024-03-01 12:30:00 we paid $1,234.50 for version 1.22.3 at 300.1.2.3": [],
    }
    actual = collect_by_id(
        pii.find_pii(make_numbered_documents(spark, list(cases)), tagger), "spans"
    )
    assert [[(span.kind, span.by_rule) for span in spans] for spans in actual] == [
        *cases.values()
    ]
    assert (actual[1][0].start, actual[1][0].end) == (7, 19)


def test_tagger_learns_custom_entity_type_from_labelled_spans(spark):
    numbers = random.Random(0).sample(range(10**5, 10**6), 40)
    texts = [f"{random_text(5, n)} no. AB-{n} {random_text(30, n)}" for n in numbers]
    spans = (
        "array(named_struct('kind', 'passport', 'start', 34, 'end', 43), NULL) AS spans"
    )
    model = pii.train_tagger(
        make_numbered_documents(spark, texts[1:]).selectExpr("text", spans), n_steps=120
    )
    assert list(model.tag(TextBatch([texts[0].encode()]))) == [
        (0, ("passport", 34, 43))
    ]


def test_tagger_trained_on_edge_case_rows_finds_no_pii(spark, rows):
    docs = make_documents(spark, rows)
    result = pii.find_pii(docs, pii.train_from_rules(docs))
    assert_same_rows(result, [(doc_id, []) for doc_id, _ in rows])


def test_query_includes_all_rule_spans_and_ignores_plain_prose(
    spark, sample_dir, sample_texts
):
    result = pii.document_pii(spark, sample_dir).collect()
    assert len(result) == len(sample_texts)
    for doc_id, *counts, digest, actual_spans in result:
        expected_spans = reference_spans(sample_texts[doc_id])
        serialized = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(actual_spans.split(","))
        assert not actual_spans or re.search("[0-9@]", sample_texts[doc_id])
