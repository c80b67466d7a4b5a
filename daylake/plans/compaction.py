"""Compact the small files that repeated appends leave in a partition."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.sources.catalog import PartitionKey
from daylake.sources.partitioned import PartitionedTable

TARGET_BYTES = 128 * 1024 * 1024

# Adjacent rows stay together in chunks of this size so that they still compress well.
_ROWS_PER_CHUNK = 256


def get_partition_file_stats(
    table: PartitionedTable, keys: Collection[PartitionKey] | None = None
) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per partition, using only the file listing."""
    aggregates = F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    return table.data_files(keys).groupBy(table.key).agg(*aggregates)


def compact(
    table: PartitionedTable,
    target_bytes: int = TARGET_BYTES,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> set[PartitionKey]:
    """Rewrite fragmented partitions into files of about ``target_bytes``, and return their keys.

    A partition is fragmented if it has at least twice as many files as it needs. Compacted files
    compress better, which can leave it still fragmented, so the job repeats until a rerun would be
    a no-op. Rows are unchanged unless ``condense`` is given to drop those superseded by later rows.
    """
    rewritten: set[PartitionKey] = set()
    with table.writing("a compaction"):
        file_counts = _plan_target_file_counts(table, None, target_bytes)
        while file_counts:
            for keys in table.portions(file_counts):
                layout = partial(
                    _repartition_by_file_count,
                    key=table.key,
                    files={k: file_counts[k] for k in keys},
                )
                df = condense(table.stored(keys)) if condense else table.stored(keys)
                rewritten |= table.replace(keys, df, register=False, layout=layout)
            file_counts = _plan_target_file_counts(table, file_counts, target_bytes)
    return rewritten


def _plan_target_file_counts(
    table: PartitionedTable, keys: Collection[PartitionKey] | None, target_bytes: int
) -> dict[PartitionKey, int]:
    """Return the target file count for each fragmented partition."""
    target_count = F.greatest(F.ceil(F.col("n_bytes") / target_bytes), F.lit(1))
    fragmented = get_partition_file_stats(table, keys).filter(
        F.col("n_files") >= 2 * target_count
    )
    return dict(fragmented.select(table.key, target_count).collect())


def _repartition_by_file_count(
    staged: DataFrame, key: str, files: dict[PartitionKey, int]
) -> DataFrame:
    """Repartition so that each table partition gets one task per target file.

    Rows are assigned by their position in the staged files rather than by value, so duplicate rows
    are also spread across tasks and the assignment is deterministic when a task is retried.
    """
    offsets = accumulate(files.values(), initial=0)
    task_ranges = {
        name or "": [offset, count]
        for (name, count), offset in zip(files.items(), offsets)
    }
    range_map = F.from_json(F.lit(json.dumps(task_ranges)), "map<string, array<int>>")
    task_range = range_map[F.coalesce(key, F.lit(""))]
    chunk_hash = F.xxhash64(
        "_metadata.file_name", F.floor(F.col("_metadata.row_index") / _ROWS_PER_CHUNK)
    )
    assigned = staged.withColumn(
        "task", (task_range[0] + F.pmod(chunk_hash, task_range[1])).cast("int")
    )
    return assigned.repartitionById(sum(files.values()), "task").drop("task")
