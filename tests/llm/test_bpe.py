from __future__ import annotations

import base64
import hashlib
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daylake.llm import bpe
from daylake.llm.perfect_hash import PerfectHash
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents


def make_reference_encoder(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 1000, 70_000])
def test_perfect_hash_maps_keys_to_contiguous_indices(n_keys):
    keys = np.random.default_rng(0).integers(2**64, size=2 * n_keys, dtype=np.uint64)
    perfect_hash = PerfectHash(keys[:n_keys])
    assert sorted(perfect_hash(keys[:n_keys])) == list(range(n_keys))
    assert (perfect_hash(keys[n_keys:]) < n_keys).all()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\xa0'stl=-a1é日😀")
        | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    raw = [text.encode() for text in texts]
    packed = vocabulary.encode(raw).to_pylist()
    assert packed == list(map(expected_ids, texts))
    assert vocabulary.decode(packed).to_pylist() == raw


def test_pre_tokenization_matches_tiktoken_for_all_assigned_code_points(
    vocabulary, expected_ids
):
    assigned = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    # Punctuation and symbols absorb the following apostrophe; letters and numbers leave "'s" intact.
    texts = ["'s".join(batch) + "'s" for batch in batched(assigned, 500)]
    packed = vocabulary.encode([text.encode() for text in texts]).to_pylist()
    mismatches = [
        text[0]
        for text, ids in zip(texts, packed, strict=True)
        if ids != expected_ids(text)
    ]
    assert mismatches == []


@pytest.mark.parametrize("name", [bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_long_pre_tokens_and_special_tokens_encode_as_ordinary_text(name, monkeypatch):
    monkeypatch.setattr("daylake.llm.bpe._CACHED_PIECES", 2)
    texts = [
        "a" * 20_001,
        "ab" * 5000,
        " " * 999 + "x",
        "<|endoftext|>",
        "=" * 301,
        "Привет, 世界",
    ]
    vocab = bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{name}")
    packed = vocab.encode([text.encode() for text in texts])
    assert packed.to_pylist() == list(map(make_reference_encoder(name), texts))


def test_query_matches_tiktoken(spark, sample_dir, sample_texts, expected_ids):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(bpe.token_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_exactly(spark, vocabulary, expected_ids, rows):
    encoded = bpe.encode_documents(make_documents(spark, rows), vocabulary)
    ids = [(doc_id, expected_ids(text)) for doc_id, text in rows]
    assert_same_rows(
        encoded, [(doc_id, len(packed) // 4, packed) for doc_id, packed in ids]
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(bpe.decode_documents(encoded, vocabulary), texts)


def test_rejects_invalid_token_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode([(50_256).to_bytes(4, "little")])
    with pytest.raises(ValueError, match="four bytes"):
        vocabulary.decode([b"abc"])
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
