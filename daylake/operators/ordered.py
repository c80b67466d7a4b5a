"""Window functions for skewed keys whose rows may not fit in one task.

A standard window sends all rows of a key to one task. These functions split each key by a ``block``
column, which must be non-decreasing in the sort order, and pass only one or two rows per block to
the window that spans the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``lag(value_column)`` per key as ``output_column``. Sort descending to get ``lead``.

    ``order_by`` must have no ties within a key. Only the first row of a block needs a value from
    outside it, namely the last row of the previous block. The second window therefore partitions
    boundary rows by key alone and keeps interior rows partitioned by key and block.
    """
    block_window = Window.partitionBy(key, "block").orderBy(*order_by)
    is_interior = F.col("_follows") & F.col("_precedes")
    boundary_window = Window.partitionBy(
        key, F.when(is_interior, F.col("block"))
    ).orderBy(*order_by)
    neighbour_columns = {
        output_column: F.lag(value_column).over(block_window),
        "_follows": F.lag("block").over(block_window).isNotNull(),
        "_precedes": F.lead("block").over(block_window).isNotNull(),
    }
    lag_value = F.when(F.col("_follows"), F.col(output_column)).otherwise(
        F.lag(value_column).over(boundary_window)
    )
    return (
        df.withColumns(neighbour_columns)
        .withColumn(output_column, lag_value)
        .drop("_follows", "_precedes")
    )


def with_preceding_sum(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the running sum of ``weight`` per key, excluding the current row, as ``output_column``.

    A weight of 1 gives a zero-based rank. Neither ``key`` nor ``block`` may be null.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(key).orderBy("block").rowsBetween(*preceding_frame)
    block_window = (
        Window.partitionBy(key, "block")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    block_totals = df.groupBy(key, "block").agg(F.sum(weight).alias("weight"))
    offsets = block_totals.select(
        key, "block", F.sum("weight").over(key_window).alias("_offset")
    )
    preceding_sum = F.zeroifnull("_offset") + F.zeroifnull(
        F.sum(weight).over(block_window)
    )
    return (
        df.join(offsets, [key, "block"])
        .withColumn(output_column, preceding_sum)
        .drop("_offset")
    )
