"""Spark settings tuned for directories with many files, scoped to the library's own operations.

They affect how work is split into tasks, but never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# Rows take 10 to 20 times their Parquet size in memory when a task sorts or groups them.
SCAN_BYTES = 16 << 20
ROWS_PER_TASK = 500_000

# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting.
_OPEN_FILES = 32


@contextmanager
def scoped_setting(
    spark: SparkSession, key: str, value: object, *, force: bool = False
) -> Iterator[None]:
    """Temporarily set a Spark config value. An existing value is overridden only with ``force``."""
    previous_value = spark.conf.get(key, None)
    if previous_value is not None and not force:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Use one file listing task per core, rather than per path, for readers built in this block.

    Listings are released with their reader. Spark would otherwise cache them for the lifetime of
    the application, even though no later reader can reuse them.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with (
        scoped_setting(spark, key, spark.sparkContext.defaultParallelism),
        scoped_setting(spark, "spark.sql.hive.filesourcePartitionFileCacheSize", 0),
    ):
        yield


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at :data:`SCAN_BYTES`, keeping any smaller user-configured size."""
    key = "spark.sql.files.maxPartitionBytes"
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    with scoped_setting(
        spark, key, min(parse_bytes(spark.conf.get(key)), SCAN_BYTES), force=True
    ):
        yield


@contextmanager
def shuffles_for(spark: SparkSession, num_rows: int) -> Iterator[None]:
    """Scale the number of shuffle partitions with ``num_rows`` to keep task size bounded.

    Adaptive query execution never adds partitions to an aggregation, and coalesces them by
    compressed size, which is a poor estimate of memory usage.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = ceil(num_rows / ROWS_PER_TASK)
    if num_partitions <= min(
        int(spark.conf.get(key)), spark.sparkContext.defaultParallelism
    ):
        yield
        return
    with (
        scoped_setting(spark, key, num_partitions, force=True),
        scoped_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", False, force=True
        ),
    ):
        yield


@contextmanager
def balanced_file_tasks(spark: SparkSession) -> Iterator[None]:
    """Avoid task skew in jobs that read and write a mix of small and large files.

    By default, Spark estimates the cost of opening a file at 4 MB, so small files would occupy most
    tasks and leave a large file to a single task. It also coalesces a small shuffle into one task,
    which would then write the files of all partitions sequentially.

    In addition, each task buffers and sorts its rows before a partitioned write, even if they all
    belong to one partition. Concurrent output writers send them directly to each partition's file.
    """
    with (
        shared_listing_tasks(spark),
        small_scan_tasks(spark),
        scoped_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES),
        scoped_setting(spark, "spark.sql.files.openCostInBytes", "64k"),
        scoped_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
        ),
    ):
        yield
