"""Delete rows from the event table: user erasure, retention and deduplication."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.names import null_safe_isin
from daylake.operators.copies import (
    deduplicate_events,
    find_duplicate_fingerprints,
    split_duplicate_candidates,
)
from daylake.operators.joins import BROADCAST_KEYS, detect_skewed_keys, join_lookup
from daylake.sources.catalog import PartitionKey
from daylake.sources.event_table import EventTable
from daylake.sources.partitioned import PartitionedTable, as_read
from daylake.sources.settings import shuffles_for
from daylake.sources.storage import ScratchDir, materialize

_DAY_KEY = re.compile(r"\d{4}-\d\d-\d\d")


def delete_rows(
    table: PartitionedTable,
    to_delete: DataFrame,
    column: str,
    *,
    leave_no_copy: bool = False,
) -> DataFrame:
    """Delete the rows that match ``to_delete`` on ``column``. Nulls never match.

    One scan of that column finds the partitions to rewrite. If there are few enough values to
    broadcast, no table rows are shuffled. Otherwise, the number of join tasks scales with the table.
    The caller must hold the table's write lock.

    Returns:
        ``rows_deleted`` and the distinct ``values_matched`` per changed partition. Each rewrite
        persists its counts, so the report includes unreported deletions from an interrupted run.

    Raises:
        LeftoverError: ``leave_no_copy`` is set and leftover directories may contain deleted rows.
    """
    cast_col = F.col(column).try_cast(table.schema[column].dataType).alias(column)
    values = materialize(to_delete.select(cast_col).dropna().distinct(), "unwanted")
    n_values = values.count()
    can_broadcast = n_values <= BROADCAST_KEYS

    def join_values(df: DataFrame, how: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(values), column, how)
        return join_lookup(df, values, [column], how, skewed_keys)

    counts = F.count("*").alias("rows_deleted"), F.count_distinct(column).alias(
        "values_matched"
    )
    report_key = f"unreported deletions by {column}"
    report = table.memo.get(report_key, [])
    with shuffles_for(
        table.spark, 0 if can_broadcast else table.stored().count() + n_values
    ):
        skewed_keys = (
            None if can_broadcast else detect_skewed_keys(table.stored(), [column])
        )
        matches = (
            join_values(table.stored(), "left_semi")
            .groupBy(table.key)
            .agg(*counts)
            .toArrow()
        )
        partition_stats = {row[table.key]: row for row in matches.to_pylist()}
        for keys in table.portions(partition_stats):
            report += map(partition_stats.get, keys)
            retained, layout = join_values(table.stored(keys), "left_anti"), (
                as_read if can_broadcast else None
            )
            table.replace(
                keys,
                retained,
                register=False,
                layout=layout,
                facts={report_key: report},
            )
    if leave_no_copy:
        table.require_removal({row[table.key] for row in report})
    table.memo.update({report_key: None})
    report_df = table.spark.createDataFrame(
        pa.Table.from_pylist(report, matches.schema)
    )
    return report_df.groupBy(table.key).agg(
        *(F.sum(name).alias(name) for name in report_df.columns[1:])
    )


def erase_users(table: EventTable, requests: DataFrame) -> DataFrame:
    """Delete all events for each ``user_id`` in ``requests``, including in unregistered partitions.

    Only retained rows are staged, so an erased row is never copied.

    Returns:
        ``rows_deleted`` and ``users_erased`` per changed day.

    Raises:
        LeftoverError: The rows were deleted from the table but may remain in directories that its
            ``dispose`` callback left in place. Once those are removed, a rerun returns the full report.
    """
    with table.writing("an erasure of users"):
        report = delete_rows(table, requests, "user_id", leave_no_copy=True)
    return report.withColumnRenamed("values_matched", "users_erased")


def deduplicate(table: EventTable) -> set[PartitionKey]:
    """Keep one row per event, from the source file that sorts first, and return the rewritten days.

    Duplicates share a timestamp string and therefore a day, so days without any are not rewritten.
    If there are few enough duplicated events to broadcast, only their rows are shuffled.
    """
    with ScratchDir(table.spark, "repeats") as scratch, table.writing(
        "a removal of repeated events"
    ):
        with shuffles_for(table.spark, table.stored().count()):
            duplicates = scratch.save(
                find_duplicate_fingerprints(table.stored()), "events"
            )
        counts_by_day = dict(duplicates.groupBy(table.key).count().collect())
        for days in table.portions(counts_by_day):
            events = table.stored(days)
            if sum(counts_by_day[day] for day in days) <= BROADCAST_KEYS:
                unique, candidates = split_duplicate_candidates(
                    events, duplicates.filter(null_safe_isin(table.key, days))
                )
                table.amend(
                    days, unique, deduplicate_events(candidates), register=False
                )
            else:
                with shuffles_for(table.spark, events.count()):
                    table.replace(days, deduplicate_events(events), register=False)
    return set(counts_by_day)


def expire_days(
    table: PartitionedTable, run_date: date, keep_days: int
) -> set[PartitionKey]:
    """Drop partitions older than the ``keep_days`` days ending on ``run_date``, and return their keys.

    Partitions are dropped permanently and their directories are passed to the table's ``dispose``
    callback; no data files are read. Future days and the null partition are retained.

    Raises:
        LeftoverError: The partitions were dropped, but ``dispose`` left directories in place.
    """
    if keep_days < 1:
        raise ValueError("At least one day must be kept")
    cutoff = str(run_date - timedelta(keep_days - 1))
    with table.writing(f"an expiry of the days before {cutoff}"):
        keys = table.stored_keys() | (
            table.catalog.partitions() if table.catalog else set()
        )
        expired = {
            key for key in keys if key and _DAY_KEY.fullmatch(key) and key < cutoff
        }
        table.retire(expired)
        table.require_removal(expired)
    return expired
