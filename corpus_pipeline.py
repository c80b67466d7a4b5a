"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four filter rows and preserve all columns. Each operator documents how it handles null, empty
and duplicate rows, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.llm import bpe, decontamination, exact_dedup, language, simhash
from daylake.llm.corpus import read_corpus
from daylake.sources.storage import ScratchDir, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the ``lang`` labels and drop documents that match none of them."""
    return language.filter_known_languages(docs, language.train_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.remove_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return simhash.remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return decontamination.remove_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and the decoded text."""
    return bpe.with_digests(
        bpe.encode_documents(docs, bpe.Vocabulary.load(), verify=True)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, saving each output to shared scratch storage."""
    scratch = ScratchDir(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    previous_name = None
    for name, stage in STAGES:
        with scratch_scope():
            docs = scratch.save(stage(spark, docs, sf_dir), name)
        if previous_name:
            scratch.remove(scratch.path(previous_name))
        previous_name = name
    return docs
