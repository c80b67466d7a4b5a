"""Streaming sessionization into user visits, where a late event may extend a visit or merge two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daylake.functions.times import (
    DEFAULT_ZONE,
    HOUR_SECONDS,
    day_partition_key,
    epoch_to_local_ntz,
)
from daylake.operators.copies import count_copies
from daylake.operators.enrich import filter_valid_events
from daylake.operators.visits import (
    VISIT_GAP_SECONDS,
    build_activity_spans,
    merge_spans,
)
from daylake.plans.compaction import compact
from daylake.schema import PARTITION_COLUMN
from daylake.sources.catalog import PartitionKey
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.probing import BloomFilterProbe
from daylake.streaming.runner import explode_days_between, start, updating

_VISIT_COLUMNS = ("user_id", "first_instant", "last_instant", "n_events", "n_purchases")
_SCHEMA = (
    "user_id BIGINT, first_instant BIGINT, last_instant BIGINT, n_events BIGINT, "
    "n_purchases BIGINT, batch_id BIGINT, superseded BOOLEAN, partition_key STRING"
)
_LONG_VISIT_SECONDS = 12 * HOUR_SECONDS
_LONG_VISIT_PARTITION = "long"


class UserVisits:
    """A table of visits, including open ones, tied to a single stream and its checkpoint.

    A batch appends its new visits, plus a ``superseded`` tombstone for each visit they replace.
    Write volume is therefore proportional to the batch size, however many old days it touches.

    Visits are partitioned by start day. The few that exceed twelve hours, such as those of shared
    accounts, go to a dedicated partition. This lets a batch probe only the partitions that could
    contain a visit affected by its events.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        zone: str = DEFAULT_ZONE,
        gap: int = VISIT_GAP_SECONDS,
    ):
        properties = {"zone": zone, "gap": gap}
        self.table = PartitionedTable(spark, location, _SCHEMA, properties=properties)
        self.zone = zone
        self.gap = gap

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from ``events``."""
        user_events = events.select("event_time", "event_type", "user_id")
        return start(user_events, self.add, checkpoint_dir, interval)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Merge the next batch of events into the visits, or replay the last batch.

        Only earlier batches are used, so a replay appends identical rows, which reads deduplicate.
        """
        start_ts = F.col("first_instant")
        end_ts = F.col("last_instant")
        with updating(self.table, "user visits") as scratch:
            spans = build_activity_spans(
                filter_valid_events(events, "user_id"), self.gap
            ).select(*_VISIT_COLUMNS)
            spans = scratch.save(spans, "spans")
            probe_range = start_ts - self.gap - _LONG_VISIT_SECONDS, end_ts + self.gap
            probe_keys = explode_days_between(spans, *probe_range, self.zone)
            probe_keys = probe_keys.union(
                spans.withColumn(PARTITION_COLUMN, F.lit(_LONG_VISIT_PARTITION))
            )
            candidates = BloomFilterProbe(
                self.table, probe_keys, F.expr("xxhash64(bigint(user_id))"), scratch
            ).rows()
            existing = _get_current_visits(
                candidates.filter(f"batch_id < {batch_id}")
            ).select(*_VISIT_COLUMNS)
            merged = merge_spans(existing.union(spans), self.gap)
            changes = count_copies(existing, merged, _VISIT_COLUMNS).filter(
                "old_copies <> new_copies"
            )
            is_long = end_ts - start_ts > _LONG_VISIT_SECONDS
            metadata_columns = {
                "batch_id": F.lit(batch_id),
                "superseded": F.expr("old_copies > 0"),
                PARTITION_COLUMN: F.when(is_long, _LONG_VISIT_PARTITION).otherwise(
                    day_partition_key(start_ts, self.zone)
                ),
            }
            self.table.append(changes.withColumns(metadata_columns))

    def rows(self) -> DataFrame:
        """Return the current visits."""
        return _get_current_visits(self.table.stored()).select(
            "user_id",
            epoch_to_local_ntz(F.col("first_instant"), self.zone).alias("visit_start"),
            epoch_to_local_ntz(F.col("last_instant"), self.zone).alias("visit_end"),
            "n_events",
            "n_purchases",
        )

    def compact(self) -> set[PartitionKey]:
        """Compact the small files of fragmented partitions and drop their superseded visits."""
        return compact(self.table, condense=_drop_superseded_visits)


def _get_current_visits(df: DataFrame) -> DataFrame:
    """Return one row for each visit that has not been superseded."""
    visits = df.groupBy(*_VISIT_COLUMNS, PARTITION_COLUMN).agg(
        F.expr("min(batch_id) AS batch_id"), F.expr("any(superseded) AS superseded")
    )
    return visits.filter("NOT superseded")


def _drop_superseded_visits(df: DataFrame) -> DataFrame:
    """Drop visits superseded by any batch except the latest, which may still be replayed."""
    is_committed = F.col("batch_id") < df.agg(F.max("batch_id")).first()[0]
    return _get_current_visits(df.filter(is_committed)).unionByName(
        df.filter(~is_committed)
    )
