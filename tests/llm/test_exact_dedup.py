from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from daylake.llm import exact_dedup
from daylake.llm.exact_dedup import Snapshot, find_duplicates, match_batch
from daylake.llm.fuse_filter import FuseFilter
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def reference_duplicates(rows):
    expected = []
    for i, (doc_id, text) in enumerate(rows):
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        is_kept = doc_id == keep_id and rows.index((doc_id, text)) == i
        expected.append((doc_id, keep_id, len(group), is_kept))
    return expected


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 4000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=n_keys + 500_000, dtype=np.uint64
    )
    fuse = FuseFilter.build(np.tile(keys[:n_keys], 2))
    assert fuse.contains(keys[:n_keys]).all()
    assert fuse.contains(keys[n_keys:]).mean() < 4 / 2**16
    assert n_keys < 100_000 or len(fuse.table) < 1.2 * n_keys


def test_query_matches_reference_sql(spark, sample_dir):
    table = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = table.query("documents", exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(exact_dedup.exact_duplicates(spark, sample_dir), expected)


def test_returns_one_result_per_edge_case_row(spark, rows):
    digests = [hashlib.sha256((text or "").encode()).digest() for _, text in rows]
    expected = [
        (*row, digest)
        for row, digest in zip(reference_duplicates(rows), digests, strict=True)
    ]
    assert_same_rows(find_duplicates(make_documents(spark, rows)), expected)


@pytest.mark.parametrize(("n_batches", "broadcast_keys"), [(1, 10**6), (3, 0)])
def test_hash_collisions_are_not_duplicates(
    spark, monkeypatch, n_batches, broadcast_keys
):
    monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr("daylake.llm.exact_dedup.BUCKET_KEYS", 1)
    rows = [(n, "hot" if n % 3 == 0 else "aA"[n % 2] * (n % 41)) for n in range(240)]
    result = find_duplicates(
        make_documents(spark, rows),
        n_batches,
        lambda text: F.length(text).cast("string").cast("binary"),
    )
    assert_same_rows(result.drop("digest"), reference_duplicates(rows))


def test_snapshot_deduplicates_new_batches_and_is_read_only_on_filter_hits(
    spark, tmp_path
):
    make_documents(spark, [(n, f"old {n // 2}") for n in range(200)]).write.parquet(
        f"{tmp_path}/docs"
    )
    existing_docs = spark.read.parquet(f"{tmp_path}/docs")
    Snapshot.write(existing_docs, match_batch(existing_docs), f"{tmp_path}/index")
    snapshots = [Snapshot(existing_docs, f"{tmp_path}/index")]
    batch = make_documents(
        spark, [(500, "old 3"), (501, "old 3"), (9, "old 4"), (1, "a"), (2, "a")]
    )
    expected = [
        (500, 7, False),
        (501, 7, False),
        (9, 9, False),
        (1, 2, False),
        (2, 2, True),
    ]
    assert_same_rows(match_batch(batch, snapshots).drop("digest", "address"), expected)
    existing_docs.write.parquet(f"{tmp_path}/moved")
    with pytest.raises(ValueError, match="changed or moved"):
        match_batch(
            batch,
            [Snapshot(spark.read.parquet(f"{tmp_path}/moved"), f"{tmp_path}/index")],
        )
    for file in (tmp_path / "docs").glob("*.parquet"):
        file.write_text("made unreadable for the test")
    new_docs = make_documents(spark, [(n, f"new {n}") for n in range(300)])
    assert match_batch(new_docs, snapshots).filter("kept").count() == 300


def test_remove_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (None, "12 ... 34 !?"), (None, "x"), (None, "x")]
    )
    deduped_df = exact_dedup.remove_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [*set(EDGE_CASE_ROWS[1:]), (None, "x")]
    )
