"""Insert-only merge for overlapping deliveries, deduplicated by content rather than file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.operators.copies import event_digest, find_new_events
from daylake.sources.catalog import PartitionKey
from daylake.sources.event_table import EventTable
from daylake.sources.probing import BloomFilterProbe
from daylake.sources.settings import shuffles_for
from daylake.sources.storage import ScratchDir


def merge_events(
    table: EventTable, incoming_df: DataFrame, lock_timeout: float = 0.0
) -> set[PartitionKey]:
    """Append the distinct incoming events missing from the table and return their partitions.

    Two rows are duplicates if all nine event columns are equal. Duplicates share a partition, so
    only the incoming events' partitions are read, and no existing file changes. Within them, only
    rows that may match an incoming event's time and user are shuffled, and only as digests. A
    rerun, even after an interruption, inserts only what is still missing. ``incoming_df`` must also
    have a ``source_file`` column, and is read twice.
    """
    probe_key = F.expr("xxhash64(event_time, bigint(user_id))")
    with table.writing("a merge of new events", lock_timeout), ScratchDir(
        table.spark, "merge"
    ) as scratch:
        probe = BloomFilterProbe(table, table.prepare(incoming_df), probe_key, scratch)
        new_events_df = find_new_events(incoming_df, probe.rows(event_digest()))
        with shuffles_for(new_events_df.sparkSession, probe.n_keys):
            appended_partitions = table.append(table.prepare(new_events_df))
        if table.catalog:
            table.catalog.register(probe.partitions - appended_partitions)
    return appended_partitions
