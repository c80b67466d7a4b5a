"""The event table: Snappy Parquet partitioned by local date and registered as an external table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from daylake.functions.times import (
    DEFAULT_ZONE,
    as_timestamp,
    validate_zone,
    day_partition_key,
)
from daylake.operators.enrich import with_instant, with_times
from daylake.schema import (
    CSV_ID_TYPE,
    PARTITION_COLUMN,
    EVENT_COLUMNS,
    LOCAL_TIME_COLUMN,
    SOURCE_COLUMN,
    UTC_TIME_COLUMN,
    event_schema,
)
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.settings import scoped_setting
from daylake.sources.storage import Dispose, report_unused


class EventTable(PartitionedTable):
    """Events partitioned by local date. Rows with unparseable timestamps go to the null partition.

    The table exposes the nine event columns, the local time and the partition key. The files also
    store ``event_time_utc`` and ``source_file``, so a source file's rows can be found and replaced.

    Args:
        location: The table's root directory.
        name: The catalog table name, or ``None`` to skip catalog registration.
        zone: The time zone used to derive the partition date.
        id_type: The data type of ``product_id`` and ``user_id``.
        time_column: The name of the local time column.
        hive: Make the table compatible with Hive, which has no ``TIMESTAMP_NTZ``. The local time
            is stored as a ``TIMESTAMP`` that displays that time when read in UTC. If ``name`` is
            set, it refers to the Hive metastore and the session must have Hive support.
        dispose: See :class:`~daylake.sources.partitioned.PartitionedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        zone: str = DEFAULT_ZONE,
        *,
        id_type: DataType = CSV_ID_TYPE,
        time_column: str = LOCAL_TIME_COLUMN,
        hive: bool = False,
        dispose: Dispose = report_unused,
    ):
        if (
            hive
            and name
            and spark.conf.get("spark.sql.catalogImplementation") != "hive"
        ):
            raise ValueError(
                f"Cannot register {name} in Hive, as this session has no Hive support. Enable it, "
                "or have the statements written to a script."
            )
        self._hive = hive
        self.zone = validate_zone(zone)
        self.time_column = time_column
        schema = (
            event_schema(id_type)
            .add(UTC_TIME_COLUMN, StringType())
            .add(time_column, TimestampType() if hive else TimestampNTZType())
            .add(SOURCE_COLUMN, StringType())
            .add(PARTITION_COLUMN, StringType())
        )
        super().__init__(
            spark,
            location,
            schema,
            name,
            hidden=(UTC_TIME_COLUMN, SOURCE_COLUMN),
            properties={"zone": zone},
            hive_format=hive,
            dispose=dispose,
        )

    @contextmanager
    def writing(self, purpose: str, patience: float = 0.0) -> Iterator[None]:
        # INT96 is the only Parquet type that all Hive versions read as TIMESTAMP.
        setting = "spark.sql.parquet.outputTimestampType", "INT96"
        with scoped_setting(self.spark, *setting, force=True), super().writing(
            purpose, patience
        ):
            yield

    def stored_time(self, local_time: Column) -> Column:
        """Convert a local timestamp to the type that this table stores."""
        return as_timestamp(local_time) if self._hive else local_time

    def prepare(self, events: DataFrame) -> DataFrame:
        """Add the time columns required to write ``events`` to this table."""
        enriched = with_times(events, self.zone, self.time_column)
        return enriched.withColumn(
            self.time_column, self.stored_time(F.col(self.time_column))
        )

    def traced(self) -> DataFrame:
        """Return :meth:`rows` with the ``source_file`` lineage column."""
        partition_keys = self.catalog.partitions() if self.catalog else None
        return self.stored(partition_keys).select(
            *EVENT_COLUMNS, self.time_column, PARTITION_COLUMN, SOURCE_COLUMN
        )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return events in the range ``[start, end)``. Naive datetimes are treated as UTC.

        The bounds are constant-folded into a partition filter, so only overlapping days are read.
        """
        min_epoch = _ceil_epoch_seconds(start)
        max_epoch = _ceil_epoch_seconds(end) - 1
        partition_filter = F.col(PARTITION_COLUMN).between(
            day_partition_key(F.lit(min_epoch), self.zone),
            day_partition_key(F.lit(max_epoch), self.zone),
        )
        events = with_instant(self.rows().filter(partition_filter))
        return events.filter(F.col("instant").between(min_epoch, max_epoch)).drop(
            "instant"
        )


def _ceil_epoch_seconds(dt: datetime) -> int:
    return ceil((dt if dt.tzinfo else dt.replace(tzinfo=UTC)).timestamp())
