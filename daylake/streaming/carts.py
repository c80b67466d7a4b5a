"""Match cart events to their next purchase, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daylake.functions.times import (
    DEFAULT_ZONE,
    HOUR_SECONDS,
    epoch_to_local_ntz,
    local_date,
)
from daylake.functions.values import CART, PURCHASE, is_type
from daylake.operators.enrich import filter_valid_events
from daylake.plans.compaction import compact
from daylake.schema import PARTITION_COLUMN
from daylake.sources.catalog import PartitionKey
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.probing import BloomFilterProbe
from daylake.sources.settings import shuffles_for
from daylake.streaming.runner import explode_days_between, start, updating

_SESSION_PRODUCT_KEYS = ("user_session", "product_id")
_SCHEMA = (
    "user_session STRING, product_id BIGINT, instant BIGINT, carted BOOLEAN, "
    "purchase_instant BIGINT, partition_key STRING"
)


class CartConversions:
    """A table of cart events, each matched to the next purchase of its product in its session.

    Rows are keyed by session, product and the second of a cart or purchase event. Each holds the
    earliest known purchase time within the next ``window`` seconds; a purchase matches itself. New
    events can only move that time earlier, so a batch appends only new or updated rows and reads
    take the minimum. Batches are therefore idempotent and can be applied in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        zone: str = DEFAULT_ZONE,
        window: int = HOUR_SECONDS,
    ):
        properties = {"zone": zone, "window": window}
        self.table = PartitionedTable(spark, location, _SCHEMA, properties=properties)
        self.zone = zone
        self.window = window

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from ``events``."""
        cart_and_purchase_events = events.filter(is_type(CART, PURCHASE)).select(
            "event_time", "event_type", *_SESSION_PRODUCT_KEYS
        )
        return start(
            cart_and_purchase_events,
            lambda batch, _batch_id: self.add(batch),
            checkpoint_dir,
            interval,
        )

    def add(self, events: DataFrame) -> None:
        """Merge events into the table, probing only day partitions within ``window`` of each."""
        instant = F.col("instant")
        valid_events = filter_valid_events(
            events.filter(is_type(CART, PURCHASE)), *_SESSION_PRODUCT_KEYS
        ).selectExpr(
            "user_session",
            "bigint(product_id) AS product_id",
            "instant",
            f"event_type = '{CART}' AS carted",
            f"if(event_type = '{PURCHASE}', instant, NULL) AS purchase_instant",
            "true AS is_new",
        )
        with updating(self.table, "cart matching") as scratch:
            new_events = scratch.save(valid_events, "moments")
            probe_keys = explode_days_between(
                new_events, instant - self.window, instant + self.window, self.zone
            )
            probe = BloomFilterProbe(
                self.table, probe_keys, F.xxhash64(*_SESSION_PRODUCT_KEYS), scratch
            )
            changes = self._changes(
                probe.rows().unionByName(new_events, allowMissingColumns=True)
            )
            with shuffles_for(changes.sparkSession, probe.n_keys):
                self.table.append(
                    changes.withColumn(PARTITION_COLUMN, local_date(instant, self.zone))
                )

    def rows(self) -> DataFrame:
        """Return each cart event with ``carted_at`` and ``purchased_at`` (null if unmatched)."""
        return _aggregate_by_second(self.table.stored().filter("carted")).select(
            *_SESSION_PRODUCT_KEYS,
            epoch_to_local_ntz(F.col("instant"), self.zone).alias("carted_at"),
            epoch_to_local_ntz(F.col("purchase_instant"), self.zone).alias(
                "purchased_at"
            ),
        )

    def compact(self) -> set[PartitionKey]:
        """Compact fragmented partitions, keeping one row per session, product and second."""
        return compact(
            self.table,
            condense=lambda df: _aggregate_by_second(
                df, F.max(PARTITION_COLUMN).alias(PARTITION_COLUMN)
            ),
        )

    def _changes(self, events: DataFrame) -> DataFrame:
        """Return rows that are new or whose next purchase changed, without a cart-purchase join.

        Time is split into buckets one window long, and each purchase is replicated to the previous
        bucket. Each bucket is then self-contained and covers at most two windows of seconds.
        """
        per_second = _aggregate_by_second(events, F.expr("any(is_new) AS is_new"))
        bucket_offsets = (
            "explode(if(purchase_instant = instant, array(0, 1), array(0))) AS back"
        )
        bucket = F.expr(f"floor(instant / {self.window}) - back")
        latest_first = Window.partitionBy(*_SESSION_PRODUCT_KEYS, bucket).orderBy(
            F.desc("instant")
        )
        return (
            per_second.selectExpr("*", bucket_offsets)
            .withColumn("next", F.min("purchase_instant").over(latest_first))
            .withColumn(
                "next", F.expr(f"if(next - instant <= {self.window}, next, NULL)")
            )
            .filter("back = 0 AND (is_new OR next IS DISTINCT FROM purchase_instant)")
            .withColumn("purchase_instant", F.col("next"))
        )


def _aggregate_by_second(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    return events.groupBy(*_SESSION_PRODUCT_KEYS, "instant").agg(
        F.max("carted").alias("carted"),
        F.min("purchase_instant").alias("purchase_instant"),
        *extra_aggs,
    )
