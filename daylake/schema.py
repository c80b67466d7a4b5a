"""Explicit schema definitions. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

PARTITION_COLUMN = "partition_key"
SOURCE_COLUMN = "source_file"
UTC_TIME_COLUMN = "event_time_utc"
LOCAL_TIME_COLUMN = "event_time_kst"

CSV_ID_TYPE = IntegerType()


def event_schema(id_type: DataType = CSV_ID_TYPE) -> StructType:
    """Return the schema of the nine event columns, in the order that collectors write them."""
    return (
        StructType()
        .add("event_time", StringType())
        .add("event_type", StringType())
        .add("product_id", id_type)
        .add("category_id", StringType())
        .add("category_code", StringType())
        .add("brand", StringType())
        .add("price", DoubleType())
        .add("user_id", id_type)
        .add("user_session", StringType())
    )


EVENT_COLUMNS = tuple(event_schema().fieldNames())
NUMERIC_COLUMNS = tuple(
    field.name for field in event_schema() if field.dataType != StringType()
)

LEDGER_SCHEMA = (
    StructType()
    .add(SOURCE_COLUMN, StringType())
    .add("batch_id", LongType())
    .add("status", StringType())
    .add("recorded_at", TimestampNTZType())
)

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
