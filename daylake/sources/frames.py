"""Helpers for creating small DataFrames without starting Python workers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def text_frame(
    spark: SparkSession, column: str, values: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with a single string column and one row per value."""
    return spark.createDataFrame(
        pa.table({column: pa.array(list(values), pa.string())})
    )
