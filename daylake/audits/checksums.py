"""Daily event checksums to verify that a copy, migration or rewrite preserved the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE
from daylake.operators.copies import count_copies, fingerprint
from daylake.operators.enrich import with_day
from daylake.schema import PARTITION_COLUMN
from daylake.sources.snapshot import read_events


def checksum_days(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute ``n_rows`` and a ``checksum`` of the nine event columns for each local day.

    The checksum sums row hashes, so it is independent of row order and file layout but sensitive
    to duplicate rows. Each task shuffles one row per day.
    """
    hashes = with_day(events, zone).select("day", fingerprint().alias("hash"))
    # Sum the hashes in three 21-bit chunks to avoid overflow, even with trillions of rows.
    chunk_sums = [
        F.expr(f"sum(shiftright(hash, {shift}) & {2**21 - 1})") for shift in (0, 21, 42)
    ]
    checksums = hashes.groupBy("day").agg(
        F.count("*").alias("n_rows"), F.xxhash64(*chunk_sums).alias("checksum")
    )
    return checksums.selectExpr(
        f"string(day) AS {PARTITION_COLUMN}", "n_rows", "checksum"
    )


def find_changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the days on which two :func:`checksum_days` results differ, with both row counts."""
    versions = count_copies(old, new, [PARTITION_COLUMN, "n_rows", "checksum"])
    return (
        versions.filter("old_copies <> new_copies")
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.expr("sum(n_rows * old_copies) AS old_rows"),
            F.expr("sum(n_rows * new_copies) AS new_rows"),
        )
    )


def day_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`checksum_days` on a snapshot's events."""
    return checksum_days(read_events(spark, data_dir))
