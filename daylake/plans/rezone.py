"""Repartition events by day in another time zone, or move them to their correct partitions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.names import null_safe_isin
from daylake.functions.times import day_partition_key, epoch_to_local_ntz, utc_text
from daylake.operators.enrich import with_instant
from daylake.schema import (
    PARTITION_COLUMN,
    EVENT_COLUMNS,
    SOURCE_COLUMN,
    UTC_TIME_COLUMN,
)
from daylake.sources import partitioned
from daylake.sources.catalog import PartitionKey
from daylake.sources.event_table import EventTable
from daylake.sources.frames import empty_frame
from daylake.sources.storage import Dispose, materialize, report_unused


def copy_to_timezone(
    source: EventTable,
    location: str,
    name: str | None,
    zone: str,
    dispose: Dispose = report_unused,
) -> EventTable:
    """Copy the visible rows of ``source`` to a second table partitioned by local day in ``zone``.

    The target's local time column is ``event_time_local``. Rerunning syncs the target with the
    source, which is never modified.

    Raises:
        ValueError: The zone is unknown, or the two tables would share a folder.
    """
    target = EventTable(
        source.spark,
        location,
        name,
        zone,
        id_type=source.schema["user_id"].dataType,
        time_column="event_time_local",
        dispose=dispose,
    )
    if f"{target.folder}/".startswith(f"{source.folder}/"):
        raise ValueError(f"The second table needs a folder outside {source.folder}")
    with target.writing(f"a copy of {source.folder}"):
        written_partitions = target.overwrite(
            target.prepare(source.traced().select(*EVENT_COLUMNS, SOURCE_COLUMN))
        )
        if stale_partitions := target.stored_keys() - written_partitions:
            target.replace(stale_partitions, empty_frame(target.spark, target.schema))
    return target


def repair_event_times(table: EventTable) -> DataFrame:
    """Correct rows whose stored timestamps or partition are inconsistent with ``event_time``.

    Such rows come from another loader using the wrong zone, and their source files may no longer
    exist. Only partitions that lose or gain rows are rewritten, in batches. Each row is removed
    from its old partition and added to its new one in the same commit, so an interruption cannot
    drop or duplicate it. All affected partitions are registered.

    Returns:
        ``n_rows`` corrected per ``old_day`` and ``new_day``. The two days are equal if only the
        timestamp was wrong.
    """
    instant = F.col("instant")
    expected_day = day_partition_key(instant, table.zone)
    is_consistent = (
        F.col(PARTITION_COLUMN).eqNullSafe(expected_day)
        & F.col(table.time_column).eqNullSafe(
            table.stored_time(epoch_to_local_ntz(instant, table.zone))
        )
        & F.col(UTC_TIME_COLUMN).eqNullSafe(utc_text(F.col("event_time"), instant))
    )
    route = F.when(~is_consistent, F.to_json(F.array(PARTITION_COLUMN, expected_day)))
    with table.writing("a refiling of misplaced rows"):
        inconsistent_df = (
            with_instant(table.stored())
            .withColumn("route", route)
            .dropna(subset="route")
        )
        grouped_by_route = inconsistent_df.groupBy(
            "route",
            F.col(PARTITION_COLUMN).alias("old_day"),
            expected_day.alias("new_day"),
        )
        report_df = materialize(
            grouped_by_route.agg(F.count("*").alias("n_rows")), "refiled"
        )
        for route_keys, partitions in _batch_routes(table, report_df):
            events_df = with_instant(table.stored(partitions)).withColumn(
                "route", route
            )
            in_batch = null_safe_isin("route", route_keys)
            corrected_df = table.prepare(
                events_df.filter(in_batch).select(*EVENT_COLUMNS, SOURCE_COLUMN)
            )
            table.amend(
                partitions,
                events_df.filter(~in_batch).drop("instant", "route"),
                corrected_df,
            )
    return report_df.drop("route")


def _batch_routes(
    table: EventTable, routes_df: DataFrame
) -> Iterator[tuple[list[str], set[PartitionKey]]]:
    """Yield sorted routes (old/new day pairs) and their partitions, batched by rewrite size."""
    partitions_by_route = {
        row.route: {row.old_day, row.new_day} for row in routes_df.collect()
    }
    partition_sizes = table.sizes(set().union(*partitions_by_route.values()))
    route_keys, partitions = [], set()
    for route_key, route_partitions in sorted(partitions_by_route.items()):
        exceeds_limit = (
            sum(partition_sizes.get(day, 0) for day in partitions | route_partitions)
            > partitioned.REWRITE_BYTES
        )
        if route_keys and exceeds_limit and not route_partitions <= partitions:
            yield route_keys, partitions
            route_keys, partitions = [], set()
        route_keys.append(route_key)
        partitions |= route_partitions
    if route_keys:
        yield route_keys, partitions
