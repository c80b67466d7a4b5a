from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daylake.llm import decontamination
from daylake.llm.decontamination import MIN_MATCHES, SEED_MASKS, WINDOW, SeedIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    random_text,
)

BENCHMARK_WORDS = random_text(40, seed=11).split()
SHORT_ITEM = random_text(8, seed=12)
TINY_ITEM = random_text(7, seed=13)


def make_benchmark(spark, items):
    return make_documents(spark, items, "item_id text")


def reference_matches(words, item):
    """Return the positions in ``words`` that match ``item``, checking every alignment and window."""
    matched = set()
    word_by_pos = dict(enumerate(words))
    for shift in range(-len(item), len(words)):
        hits = [
            pos for pos, word in enumerate(item, shift) if word_by_pos.get(pos) == word
        ]
        for start in hits:
            window_hits = [pos for pos in hits if start <= pos < start + WINDOW]
            matched.update(window_hits if len(window_hits) >= MIN_MATCHES else ())
    return matched


def test_seed_masks_cover_all_allowed_substitutions_in_window():
    masks = [[n for n, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS]
    seeds = [
        {n + shift for n in mask}
        for mask in masks
        for shift in range(WINDOW - mask[-1])
    ]
    for substitutions in combinations(range(WINDOW), WINDOW - MIN_MATCHES):
        assert any(seed.isdisjoint(substitutions) for seed in seeds), substitutions


@pytest.mark.parametrize("lexicon_size", [2, 3, 500])
def test_seed_index_matches_brute_force_search(lexicon_size, monkeypatch):
    monkeypatch.setattr("daylake.llm.decontamination._HITS_PER_STEP", 50)
    rng = random.Random(lexicon_size)
    lexicon = random_text(lexicon_size).split()
    items = [rng.choices(lexicon, k=rng.randrange(12, 40)) for _ in range(6)]
    texts = []
    for _ in range(40):
        perturbed = [
            word if rng.random() > 0.2 else "other" for word in rng.choice(items)
        ]
        texts.append(
            rng.choices(lexicon, k=rng.randrange(9)) + perturbed[rng.randrange(4) :]
        )
    index = SeedIndex(pa.array(range(6)), [" ".join(item).encode() for item in items])
    actual = index.overlaps([" ".join(words).encode() for words in texts]).to_pylist()
    for words, overlaps in zip(texts, actual, strict=True):
        matches = [(n, reference_matches(words, item)) for n, item in enumerate(items)]
        expected = [
            (n, 6 * min(hits), 6 * max(hits) + 5, len(hits))
            for n, hits in matches
            if hits
        ]
        assert [tuple(overlap.values()) for overlap in overlaps] == expected
    assert 0.3 < np.mean(list(map(bool, actual))) < 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_removes_exact_and_reworded_leaks_and_keeps_clean_documents(spark, block_bytes):
    reworded = [
        "changed" if n % 5 == 4 else word for n, word in enumerate(BENCHMARK_WORDS)
    ]
    leaks = [
        ", ".join(BENCHMARK_WORDS).upper(),
        " ".join(reworded),
        " ".join(BENCHMARK_WORDS[9:21]),
        f"So {SHORT_ITEM}!",
    ]
    clean = [
        " ".join(BENCHMARK_WORDS[:11]),
        " ".join(BENCHMARK_WORDS[11:22]),
        " ".join(BENCHMARK_WORDS[::-1]),
        TINY_ITEM,
        None,
    ]
    docs = make_numbered_documents(spark, leaks + clean)
    items = make_benchmark(
        spark, [(1, " ".join(BENCHMARK_WORDS)), (2, SHORT_ITEM), (3, TINY_ITEM)] * 2
    )
    result = decontamination.find_contamination(docs, items, block_bytes)
    match_counts = [
        [(o.item_id, o.matched_words) for o in overlaps]
        for overlaps in collect_by_id(result, "overlaps")
    ]
    assert match_counts == [
        [(1, 40)],
        [(1, 32)],
        [(1, 12)],
        [(2, 8)],
        *[[]] * len(clean),
    ]
    clean_df = decontamination.remove_contaminated(docs, items, block_bytes)
    assert clean_df.columns == docs.columns and collect_by_id(clean_df, "text") == clean


def test_multi_block_decontamination_filters_source_files_without_copying(
    spark, tmp_path, rows
):
    items = [(n, random_text(20, seed=60 + n)) for n in range(4)]
    leaks = [
        (5, items[0][1]),
        (None, items[1][1]),
        (8, " ".join(text for _, text in items)),
    ]
    make_documents(spark, rows + leaks).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    clean_df = decontamination.remove_contaminated(
        docs, make_benchmark(spark, items), block_bytes=300
    )
    assert clean_df.schema == docs.schema and set(docs.inputFiles()) <= set(
        clean_df.inputFiles()
    )
    assert_same_rows(clean_df.select("doc_id", "text"), rows)


@pytest.mark.parametrize("items", [[], [(None, LONG_TEXT[-119:]), (1, None), (2, "")]])
def test_searches_full_text_of_edge_case_rows(spark, rows, items):
    result = decontamination.find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    expected = [
        (doc_id, bool(items) and text == LONG_TEXT) for doc_id, text in set(rows)
    ]
    assert_same_rows(result.drop("overlaps"), expected)


def test_query_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    item_pattern = re.compile("|".join(map(normalize, items)))
    expected = [
        (n, bool(item_pattern.search(normalize(text))))
        for n, text in sample_texts.items()
    ]
    assert sum(flag for _, flag in expected) > 10
    result = decontamination.benchmark_contamination(spark, sample_dir)
    assert_same_rows(result.drop("overlaps"), expected)
