from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from daylake.llm import simhash
from daylake.llm.gray_index import GrayIndex, gray_rank
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(ids, fingerprints, max_distance=4):
    """Return the minimum ID in each row's connected component, using pairwise Hamming distances."""
    codes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(ids))
    while (
        (min_labels := np.where(adjacency, labels, len(ids)).min(1, initial=len(ids)))
        < labels
    ).any():
        labels = min_labels
    components = [[ids[n] for n in np.flatnonzero(labels == label)] for label in labels]
    return [
        min((n for n in members if n is not None), default=None)
        for members in components
    ]


def make_clustered_fingerprints(n_rows, seed):
    """Generate random fingerprints, chains of their near-duplicates, and one dense cluster."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(n_rows // 10)]
    while len(codes) < n_rows:
        base, n_bits = (codes[0], 14) if rng.random() < 0.5 else (rng.choice(codes), 64)
        codes.append(
            base ^ sum(1 << bit for bit in rng.sample(range(n_bits), rng.randrange(7)))
        )
    return np.array(codes, np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(300), 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_gray_index_matches_brute_force_pairs_per_cell(max_distance, monkeypatch):
    monkeypatch.setattr("daylake.llm.gray_index._VISITS_PER_STEP", 500)
    codes = np.unique(make_clustered_fingerprints(500, seed=max_distance))
    cells = np.minimum(codes % 7, 2).astype(int)
    index = GrayIndex(codes, cells)
    actual = [
        tuple(sorted(pair))
        for left, right in index.close_pairs(max_distance)
        for pair in zip(
            index.leaves[left].tolist(), index.leaves[right].tolist(), strict=True
        )
    ]
    expected = [
        (code_a, code_b)
        for (code_a, cell_a), (code_b, cell_b) in combinations(
            zip(codes.tolist(), cells), 2
        )
        if cell_a == cell_b and (code_a ^ code_b).bit_count() <= max_distance
    ]
    assert sorted(actual) == expected
    assert len(index.links(max_distance)[0]) < len(codes)


@pytest.mark.parametrize(("cell_rows", "broadcast_keys"), [(8192, 10**6), (60, 0)])
def test_splitting_skewed_cells_preserves_components(
    spark, monkeypatch, cell_rows, broadcast_keys
):
    monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", broadcast_keys)
    codes = make_clustered_fingerprints(900, seed=1)
    ids = random.Random(0).sample(range(5000), len(codes))
    df = make_df(
        spark, "name fingerprint", list(zip(ids, codes.view(np.int64).tolist()))
    )
    clusters = simhash.cluster_fingerprints(df, cell_rows=cell_rows).select(
        "name", "least"
    )
    assert_same_rows(
        clusters, list(zip(ids, reference_components(ids, codes), strict=True))
    )


def test_query_matches_brute_force_comparison(spark, sample_dir, sample_texts):
    ids = list(sample_texts)
    codes = list(map(plain_fingerprint, sample_texts.values()))
    expected = zip(
        ids, (f"{code:016x}" for code in codes), reference_components(ids, codes)
    )
    assert_same_rows(simhash.near_duplicates(spark, sample_dir), list(expected))


def test_computes_fingerprints_and_components_for_edge_case_rows(spark, rows):
    ids = [row[0] for row in rows]
    codes = [plain_fingerprint(row[1]) for row in rows]
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    expected = list(zip(ids, signed, reference_components(ids, codes), strict=True))
    assert_same_rows(
        simhash.find_near_duplicates(make_documents(spark, rows)), expected
    )


def test_remove_near_duplicates_keeps_one_row_per_component_and_preserves_columns(
    spark,
):
    text = random_text(3000, seed=7)
    near_duplicates = [
        (21, text.upper()),
        (20, text + " more"),
        (22, text.replace(" ", "\n")),
    ]
    docs = make_documents(spark, EDGE_CASE_ROWS + near_duplicates)
    deduped_df = simhash.remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)} | {
        near_duplicates[1]
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), list(expected))
