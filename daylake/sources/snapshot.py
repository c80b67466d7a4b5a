"""Read snapshot directories, which export the whole system as one Parquet table per component.

Audits and reports have ``(spark, data_dir)`` entry points that run on a snapshot directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from daylake.schema import (
    PARTITION_COLUMN,
    LEDGER_SCHEMA,
    LOCAL_TIME_COLUMN,
    SOURCE_COLUMN,
    UTC_TIME_COLUMN,
    event_schema,
)
from daylake.sources.storage import escape_glob

_LINES_SCHEMA = "source_file STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "shop_events": event_schema(LongType()).add(SOURCE_COLUMN, StringType()),
    "stored_events": (
        event_schema(LongType())
        .add(UTC_TIME_COLUMN, StringType())
        .add(LOCAL_TIME_COLUMN, TimestampNTZType())
        .add(PARTITION_COLUMN, StringType())
    ),
    "landing_files": (
        "source_file STRING, is_directory BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
    ),
    "landing_lines": _LINES_SCHEMA,
    "resent_lines": _LINES_SCHEMA,
    "load_markers": "marker_name STRING, created_at TIMESTAMP_NTZ",
    "load_ledger": LEDGER_SCHEMA,
    "catalog_partitions": "partition_key STRING, registered_at TIMESTAMP_NTZ",
    "erasure_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded events, with the nine event columns and ``source_file``."""
    return read_table(spark, data_dir, "shop_events")
