"""Helpers for reading a corpus, preparing labels and sampling training data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.sources.storage import Location, escape_glob, materialize

_ROW_GROUP_BYTES = 128 << 20
_SAMPLING_BUCKETS = 1 << 48


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``: documents, labels, benchmark or pages."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def repartition_small_input(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores if its source is one small file read by a single task."""
    spark = df.sparkSession
    files = (df if source is None else source)._jdf.inputFiles()
    if (
        len(files) == 1
        and Location.from_uri(spark, files[0]).size() <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, other values and conflicts."""
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    means = valid_labels.groupBy("doc_id").agg(F.avg(column).alias("mean"))
    return means.filter("mean IN (0, 1)").selectExpr(
        "doc_id", "CAST(mean AS INT) AS label"
    )


def sample_by_hash(df: DataFrame, target_rows: int) -> DataFrame:
    """Sample about ``target_rows`` distinct rows, or all of them if there are fewer.

    The sample depends only on row values, not on ordering or partitioning.
    """
    cutoff = min(
        _SAMPLING_BUCKETS, _SAMPLING_BUCKETS * target_rows // max(df.count(), 1)
    )
    return df.filter(
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLING_BUCKETS)) < cutoff
    ).distinct()


def collect_training_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a deterministic sample of distinct rows to the driver.

    The sample holds at most ``max_rows`` rows and ``max_bytes`` of text. Text is never truncated.
    """
    candidates = sample_by_hash(df.withColumn("text", text_bytes()), max_rows)
    candidates = materialize(
        candidates.withColumn("lot", F.sha2(F.to_json(F.struct("*")), 256)), "sample"
    )
    selected_keys = []
    for key, size in (
        candidates.select("lot", F.octet_length("text")).orderBy("lot").take(max_rows)
    ):
        if size <= max_bytes:
            selected_keys.append(key)
            max_bytes -= size
    keys = df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_keys, pa.string())})
    )
    sample = candidates.join(F.broadcast(keys), "lot", "left_semi").toArrow()
    return sample.sort_by("lot").drop_columns("lot")
