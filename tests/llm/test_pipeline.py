from __future__ import annotations

import hashlib

import corpus_pipeline
from daylake.llm.corpus import read_corpus
from daylake.llm.texts import TextBatch
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, make_documents, random_text

BENCHMARK_TEXT = random_text(30, seed=50)


def write_corpus(spark, data_dir, rows):
    make_documents(spark, rows, "doc_id text lang").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_documents(spark, [(1, BENCHMARK_TEXT)], "item_id text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    clean, duplicate, near_duplicate = (random_text(2000, seed) for seed in (1, 2, 3))
    texts = [
        clean,
        "1234 !!!",
        duplicate,
        duplicate,
        near_duplicate,
        f"{near_duplicate} more",
        f"{random_text(99, 4)} {BENCHMARK_TEXT}",
    ]
    data_dir = write_corpus(
        spark, tmp_path, [(n, text, "xx") for n, text in enumerate(texts)]
    )
    docs = source = read_corpus(spark, data_dir)
    remaining_ids = list(range(7))
    for (name, stage), dropped_id in zip(
        corpus_pipeline.STAGES[:-1], [1, 2, 5, 6], strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        remaining_ids.remove(dropped_id)
        assert (
            collect_by_id(docs, "doc_id") == remaining_ids
            and docs.schema == source.schema
        )


def test_pipeline_tokens_decode_to_original_text_for_edge_case_rows(
    spark, tmp_path, rows
):
    data_dir = write_corpus(
        spark, tmp_path, [(*row, f"l{len(row[1] or '')}") for row in rows]
    )
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in set(rows)
        if doc_id not in (1, 2, 3, 4)
    ]
    result = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(result.select("doc_id", "decoded_sha256"), expected)


def test_words_are_case_insensitive_and_respect_text_boundaries():
    texts = ["Über, über!", "", "日本 x1", "é"]
    words = TextBatch([text.encode() for text in texts] + [b"\xff"]).words()
    tokens = [
        texts[text_index][start:end]
        for _, text_index, start, end in zip(*words, strict=True)
    ]
    assert tokens == ["Über", "über", "日", "本", "x1", "é"]
    assert words.hashes[0] == words.hashes[1] and len(set(words.hashes)) == 5
