"""Null-safe multiset operations: duplicate counting, difference and deduplication.

Rows are compared by aggregation, so any number of duplicates is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daylake.schema import PARTITION_COLUMN, EVENT_COLUMNS, SOURCE_COLUMN, event_schema


def fingerprint(seed: int = 0) -> Column:
    """Return a 64-bit hash of the nine event columns, independent of the IDs' integer width.

    Spark's hash functions skip nulls, so a null flag is included for each column.
    """
    hash_inputs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}), {field.name} IS NULL"
        for field in event_schema(LongType())
    ]
    return F.expr(f"xxhash64({seed}, {', '.join(hash_inputs)})")


def count_copies(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct value of ``columns`` as ``old_copies`` and ``new_copies``."""
    combined = old.selectExpr(*columns, "true AS is_old").union(
        new.selectExpr(*columns, "false")
    )
    return combined.groupBy(*columns).agg(
        F.count_if("is_old").alias("old_copies"),
        F.count_if(~F.col("is_old")).alias("new_copies"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``source_file``, keeping the minimum ``source_file``."""
    dedup_columns = [column for column in events.columns if column != SOURCE_COLUMN]
    # min() on a string forces a sort-based aggregation; a leading hash keeps the sort cheap.
    grouped = events.groupBy(fingerprint().alias("fingerprint"), *dedup_columns)
    return grouped.agg(F.min(SOURCE_COLUMN).alias(SOURCE_COLUMN)).select(
        *events.columns
    )


def event_digest() -> Column:
    """Return the SHA-256 ``digest`` of the nine event columns, which identifies a distinct event.

    Values are length-prefixed and nulls are left empty, so the serialization is unambiguous.
    """
    # Adding zero normalizes a price of -0.0 to 0.0, so equal prices get the same digest.
    value_exprs = [
        f"string({'price + 0D' if name == 'price' else name})" for name in EVENT_COLUMNS
    ]
    hash_inputs = ", ".join(
        f"coalesce(octet_length({expr}) || ':' || {expr}, '')" for expr in value_exprs
    )
    return F.expr(f"unhex(sha2(concat_ws(',', {hash_inputs}), 256)) AS digest")


def find_new_events(incoming: DataFrame, existing_digests: DataFrame) -> DataFrame:
    """Return distinct events not in ``existing_digests``, each with its minimum ``source_file``."""
    first_values = (F.first(name).alias(name) for name in EVENT_COLUMNS)
    deduplicated = incoming.groupBy(event_digest()).agg(
        *first_values, F.min(SOURCE_COLUMN).alias(SOURCE_COLUMN)
    )
    return deduplicated.join(existing_digests.distinct(), "digest", "left_anti").drop(
        "digest"
    )


def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the ``partition_key`` and ``fingerprint`` of each duplicated event.

    Only hashes are shuffled. Using 128 bits avoids flagging a partition due to a hash collision.
    """
    counts = df.groupBy(
        PARTITION_COLUMN, fingerprint().alias("fingerprint"), fingerprint(seed=1)
    ).count()
    return counts.filter("count > 1").select(PARTITION_COLUMN, "fingerprint")


def split_duplicate_candidates(
    df: DataFrame, duplicate_fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unique rows and possible duplicates without a shuffle.

    ``duplicate_fingerprints``, from :func:`find_duplicate_fingerprints`, is broadcast, so the
    caller must check its row count first.
    """
    fingerprinted = df.withColumn("fingerprint", fingerprint())
    lookup = F.broadcast(duplicate_fingerprints.select("fingerprint"))
    unique = fingerprinted.join(lookup, "fingerprint", "left_anti")
    candidates = fingerprinted.join(lookup, "fingerprint", "left_semi")
    return unique.drop("fingerprint"), candidates.drop("fingerprint")
