"""Streaming aggregates by local hour and event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daylake.functions.times import DEFAULT_ZONE, hour_start, local_hour
from daylake.functions.values import total, valid_price
from daylake.operators.enrich import filter_valid_events
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.settings import scoped_setting
from daylake.streaming.runner import start, updating

_SCHEMA = "hour_start TIMESTAMP_NTZ, event_type STRING, n_events BIGINT, price_sum DOUBLE, month STRING"

# Each batch commits every state store partition, and hourly totals only need a few.
_STATE_PARTITIONS = 4


class HourlyTotals:
    """A table of hourly event counts and price sums, updated as late data arrives.

    The state grows with the time range rather than event volume, so it is kept in Spark's state
    store. Each batch upserts the full value of every changed total, which makes replays
    idempotent. The table is small, so it is partitioned by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        zone: str = DEFAULT_ZONE,
    ):
        self.table = PartitionedTable(
            spark, location, _SCHEMA, name, properties={"zone": zone}
        )
        self.zone = zone

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from ``events``."""
        hour = local_hour(F.col("instant"), self.zone).alias("hour")
        totals = (
            filter_valid_events(events)
            .groupBy(hour, "event_type")
            .agg(
                F.count("*").alias("n_events"), total(valid_price()).alias("price_sum")
            )
        )
        hourly = totals.withColumn("hour_start", hour_start(F.col("hour"))).drop("hour")
        output = hourly.withColumn(
            "month", F.expr("substring_index(string(hour_start), '-', 2)")
        )
        conf_key = "spark.sql.shuffle.partitions"
        with scoped_setting(
            events.sparkSession, conf_key, _STATE_PARTITIONS, force=True
        ):
            return start(
                output, self._upsert, checkpoint_dir, interval, output_mode="update"
            )

    def rows(self) -> DataFrame:
        """Return the current totals."""
        return self.table.rows().drop("month")

    def _upsert(self, batch: DataFrame, _batch_id: int) -> None:
        table = self.table
        with updating(table, "hourly totals") as scratch:
            updates = scratch.save(batch, "changed").alias("new")
            months = table.keys_of(updates)
            join_condition = F.expr(
                "old.hour_start = new.hour_start AND old.event_type <=> new.event_type"
            )
            unchanged = (
                table.stored(months)
                .alias("old")
                .join(updates, join_condition, "left_anti")
            )
            table.replace(months, unchanged.unionByName(updates))
