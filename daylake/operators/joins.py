"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys (numbers or file names) to broadcast, checked against an actual count.
BROADCAST_KEYS = 1_000_000
# Memory limit for a broadcast lookup and its per-row overhead, both in bytes.
_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD = 128

# Minimum row count for a key to be considered skewed.
HEAVY_ROWS = 50_000
_SAMPLE_SHARE = 0.001

_ROUTE = "_route"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_skewed_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the skewed values of ``keys``, or ``None`` if there are none.

    Selects the most frequent keys, up to twice the shuffle partition count, which covers every key
    large enough to fill half a partition. The key columns are scanned once. The predicate only
    guides salting in :func:`join_lookup`, so a key missed by the sample does not affect results.
    """
    key_hash = F.xxhash64(*keys)
    counts = df.select(*keys).sample(_SAMPLE_SHARE, seed=0).groupBy(key_hash).count()
    skewed_keys = counts.filter(F.col("count") >= HEAVY_ROWS * _SAMPLE_SHARE)
    max_keys = 2 * get_shuffle_partitions(df)
    hashes = [row[0] for row in skewed_keys.orderBy(F.desc("count")).take(max_keys)]
    return key_hash.isin(hashes) if hashes else None


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: Column | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` with one row per key. Join key types must match.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits skewed partitions.
    It only splits them when both sides come directly from a shuffle and no later step relies on
    their partitioning, which is not the case for a lookup just grouped by the same keys. Adding
    the key hash to the join keys forces a separate shuffle on each side.

    AQE also detects skew by compressed size, so it can miss millions of identical rows. If ``df``
    may contain those, pass the result of :func:`detect_skewed_keys` as ``heavy``. Matching keys are
    salted by input partition ID, and their lookup rows are replicated for every salt value.
    """
    row_salt = lookup_salt = F.lit(0)
    if heavy is not None:
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        row_salt = F.when(heavy, F.spark_partition_id() % n_salts).otherwise(0)
        lookup_salt = F.explode(
            F.sequence(F.lit(0), F.when(heavy, n_salts - 1).otherwise(0))
        )
    salted_hash = F.xxhash64(*keys, _ROUTE)
    left = df.withColumn(_ROUTE, row_salt).withColumn(_ROUTE, salted_hash)
    right = lookup.withColumn(_ROUTE, lookup_salt).withColumn(_ROUTE, salted_hash)
    return left.join(right, [_ROUTE, *keys], how).drop(_ROUTE)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether a materialized table of numbers, digests and names fits in a broadcast."""
    n_rows = lookup.count()
    if n_rows > BROADCAST_KEYS:
        return False
    size_exprs = [
        F.sum(F.octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    string_bytes = (
        sum(filter(None, lookup.agg(*size_exprs).first())) if size_exprs else 0
    )
    row_bytes = lookup._jdf.schema().defaultSize() + _ROW_OVERHEAD
    return n_rows * row_bytes + string_bytes <= _BROADCAST_BYTES


def join_stored_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow, materialized ``lookup`` with one row per key.

    The lookup must be cheap to count. If it passes :func:`is_broadcastable`, it is broadcast to
    avoid shuffling ``df``. Otherwise this falls back to :func:`join_lookup` and salts skewed keys.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_lookup(df, lookup, keys, how, detect_skewed_keys(df, keys))
