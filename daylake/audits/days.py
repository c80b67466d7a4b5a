"""Daily partition audits against the expected dates and the catalog, plus column profiling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE
from daylake.functions.values import total
from daylake.operators.enrich import TIMED_EVENTS_SQL, with_day
from daylake.schema import (
    PARTITION_COLUMN,
    EVENT_COLUMNS,
    NUMERIC_COLUMNS,
    SOURCE_COLUMN,
)
from daylake.sources.snapshot import read_events, read_table

# Unpivot into one value column per data type, so values keep their type when counted.
_VALUE_COLUMN_TYPES = {"text": "STRING", "id": "BIGINT", "amount": "DOUBLE"}
_NUMERIC_VALUE_COLUMNS = {"product_id": "id", "user_id": "id", "price": "amount"}


def audit_partitions(
    events: DataFrame,
    catalog_partitions: DataFrame,
    first_day: date,
    last_day: date,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return one row per day that is expected, has rows or is a ``partition_key`` in the catalog.

    The ``status`` is ``ok``, ``hidden`` (has rows but is not registered), ``empty`` (registered
    without rows) or ``missing``. Days that are not ``expected`` suggest incorrect source clocks.
    """
    calendar = events.sparkSession.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int"))
        .cast("string")
        .alias(PARTITION_COLUMN),
        F.lit(True).alias("expected"),
    )
    counts_by_file = with_day(events, zone).groupBy("day", SOURCE_COLUMN).count()
    partition_info = (
        counts_by_file.select(
            F.col("day").cast("string").alias(PARTITION_COLUMN), SOURCE_COLUMN, "count"
        )
        .unionByName(calendar, allowMissingColumns=True)
        .unionByName(
            catalog_partitions.select(PARTITION_COLUMN, F.lit(True).alias("listed")),
            allowMissingColumns=True,
        )
    )
    has_rows = F.count("count") > 0
    is_registered = F.count("listed") > 0
    status = (
        F.when(has_rows & is_registered, "ok")
        .when(has_rows, "hidden")
        .when(is_registered, "empty")
    )
    return partition_info.groupBy(PARTITION_COLUMN).agg(
        (F.count("expected") > 0).alias("expected"),
        total(F.col("count")).alias("n_rows"),
        F.count(SOURCE_COLUMN).alias("n_sources"),
        status.otherwise("missing").alias("status"),
    )


def profile_columns(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per day and event column.

    A sudden change in a metric indicates a broken feed. All nine columns are profiled in one scan,
    and values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """
    unpivoted = with_day(events, zone).selectExpr("day", _unpivot_columns_sql())
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    is_null = F.expr(
        " AND ".join(f"{value_column} IS NULL" for value_column in _VALUE_COLUMN_TYPES)
    )
    return (
        value_counts.groupBy("day", "position")
        .agg(
            F.col("day").cast("string").alias(PARTITION_COLUMN),
            F.lit(list(EVENT_COLUMNS))[F.col("position")].alias("column_name"),
            F.sum("count").alias("n_rows"),
            total(F.when(is_null, F.col("count"))).alias("n_nulls"),
            F.count_if(~is_null).alias("n_distinct"),
            F.max(F.length("text")).alias("max_length"),
        )
        .drop("day", "position")
    )


def _unpivot_columns_sql() -> str:
    """Build SQL that unpivots each event column into a row of ``position`` and typed values."""
    stack_args = []
    for position, name in enumerate(EVENT_COLUMNS):
        stack_args.append(str(position))
        for value_column, data_type in _VALUE_COLUMN_TYPES.items():
            value = (
                name
                if value_column == _NUMERIC_VALUE_COLUMNS.get(name, "text")
                else "NULL"
            )
            stack_args.append(f"CAST({value} AS {data_type})")
    return f"stack({len(EVENT_COLUMNS)}, {', '.join(stack_args)}) AS (position, {', '.join(_VALUE_COLUMN_TYPES)})"


def partition_audit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 12),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Run :func:`audit_partitions` on a snapshot's events and catalog."""
    catalog_partitions = read_table(spark, data_dir, "catalog_partitions")
    return audit_partitions(
        read_events(spark, data_dir), catalog_partitions, first_day, last_day
    )


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`profile_columns` on a snapshot's events."""
    return profile_columns(read_events(spark, data_dir))


PARTITION_AUDIT_SQL = f"""
WITH loaded AS (
    SELECT partition_key, count(*) AS n_rows, count(DISTINCT source_file) AS n_sources
    FROM {TIMED_EVENTS_SQL} GROUP BY ALL),
calendar AS (SELECT (DATE '2024-02-12' + n::INT)::VARCHAR AS partition_key FROM range(49) t(n)),
keys AS (
    SELECT partition_key FROM loaded UNION SELECT partition_key FROM calendar
    UNION SELECT partition_key FROM catalog_partitions)
SELECT k.partition_key, c.partition_key IS NOT NULL AS expected,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_sources, 0) AS n_sources,
       CASE WHEN l.n_rows > 0 THEN if(r.partition_key IS NULL, 'hidden', 'ok')
            ELSE if(r.partition_key IS NULL, 'missing', 'empty') END AS status
FROM keys k
LEFT JOIN loaded l ON l.partition_key IS NOT DISTINCT FROM k.partition_key
LEFT JOIN calendar c ON c.partition_key = k.partition_key
LEFT JOIN catalog_partitions r ON r.partition_key = k.partition_key"""

DAILY_COLUMN_PROFILE_SQL = f"WITH events AS {TIMED_EVENTS_SQL}" + " UNION ALL ".join(
    f"""
    SELECT partition_key, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct,
           {"NULL" if name in NUMERIC_COLUMNS else f"max(length({name}))"}::INT AS max_length
    FROM events GROUP BY partition_key""" for name in EVENT_COLUMNS
)
