"""Shared event source and query startup helpers for the streaming jobs.

Events can be arbitrarily late, so no watermark can bound Spark's state store. Jobs whose state
grows with event volume keep it in their day-partitioned output table instead: a batch probes each
partition with only the keys of rows near that day, shuffles only the matches, and appends only the
changes. Spark may replay the last batch after a restart, so every job's writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daylake.functions.times import local_date
from daylake.schema import PARTITION_COLUMN
from daylake.sources.landing import UNLIMITED_FILE_AGE
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.settings import balanced_file_tasks
from daylake.sources.snapshot import SCHEMAS
from daylake.sources.storage import ScratchDir, escape_glob

# How long a batch waits for the table's write lock, e.g. during a compaction, before failing.
LOCK_TIMEOUT_SECONDS = 3_600.0


def read_event_stream(
    spark: SparkSession, source_dir: str, max_files: int = 10_000
) -> DataFrame:
    """Stream events, including ``source_file``, from the Parquet files under ``source_dir``."""
    return spark.readStream.load(
        escape_glob(source_dir),
        "parquet",
        SCHEMAS["shop_events"],
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=max_files,
    )


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with a trigger interval like ``"1 minute"``, or ``availableNow`` if unset."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # The query runs in a cloned session, which retains the settings in effect at startup.
    with balanced_file_tasks(df.sparkSession):
        return writer.foreachBatch(write_batch).trigger(**trigger).start()


@contextmanager
def updating(table: PartitionedTable, purpose: str) -> Iterator[ScratchDir]:
    """Acquire the write lock on ``table`` and yield a scratch directory for one batch."""
    with table.writing(purpose, LOCK_TIMEOUT_SECONDS), ScratchDir(
        table.spark, "batch"
    ) as scratch:
        yield scratch


def explode_days_between(
    df: DataFrame, start_ts: Column, end_ts: Column, zone: str
) -> DataFrame:
    """Explode rows to one per local day (``partition_key``) from ``start_ts`` to ``end_ts``."""
    first_day = local_date(start_ts, zone)
    last_day = local_date(end_ts, zone)
    offsets = F.explode(F.sequence(F.lit(0), F.datediff(last_day, first_day)))
    day = F.date_add(first_day, F.col("days_on")).cast("string")
    return (
        df.withColumn("days_on", offsets)
        .withColumn(PARTITION_COLUMN, day)
        .drop("days_on")
    )
