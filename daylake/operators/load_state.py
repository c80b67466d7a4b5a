"""Derive each file's load state from the ledger and determine which files are pending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.names import source_file_from_marker
from daylake.schema import SOURCE_COLUMN
from daylake.sources.snapshot import read_table

STARTED = "started"
COMMITTED = "committed"

_MARKER_BATCH_ID = 0
_MIN_BATCH_ID = -(2**63)

_COMMITTED_FILTER_SQL = f"FILTER (WHERE status = '{COMMITTED}')"
_IS_COMMITTED_SQL = f"max(batch_id) {_COMMITTED_FILTER_SQL} = max(batch_id)"


def get_file_states(ledger: DataFrame) -> DataFrame:
    """Return each file's latest batch ID, current ``state``, attempt count and last commit time.

    State is determined by batch ID rather than timestamp, since clocks may differ between runs.
    """
    return ledger.groupBy(SOURCE_COLUMN).agg(
        F.expr("max(batch_id) AS batch_id"),
        F.expr(f"if({_IS_COMMITTED_SQL}, '{COMMITTED}', '{STARTED}') AS state"),
        F.expr("count(DISTINCT batch_id) AS attempts"),
        F.expr(f"max(recorded_at) {_COMMITTED_FILTER_SQL} AS last_committed_at"),
    )


def get_committed_files(ledger: DataFrame) -> DataFrame:
    """Return the files whose latest attempt committed."""
    return (
        get_file_states(ledger)
        .filter(F.col("state") == COMMITTED)
        .select(SOURCE_COLUMN)
    )


def get_unfinished_files(ledger: DataFrame) -> DataFrame:
    """Return the files whose latest attempt did not commit."""
    return (
        get_file_states(ledger).filter(F.col("state") == STARTED).select(SOURCE_COLUMN)
    )


def get_never_committed_files(ledger: DataFrame) -> DataFrame:
    """Return the files that were attempted but never committed."""
    return (
        get_file_states(ledger)
        .filter(F.col("last_committed_at").isNull())
        .select(SOURCE_COLUMN)
    )


def get_pending_files(
    files: DataFrame, ledger: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return the pending ``files``, with ``replace`` set if an earlier attempt may have left rows.

    The ledger takes precedence over markers. Each marker is treated as a commit that precedes
    every batch, so a single aggregation by file name resolves both.
    """
    marker_entries = markers.select(
        source_file_from_marker(F.col("marker_name")),
        F.lit(_MIN_BATCH_ID),
        F.lit(COMMITTED),
    )
    history = ledger.select(SOURCE_COLUMN, "batch_id", "status").union(marker_entries)
    file_states = (
        history.unionByName(files, allowMissingColumns=True)
        .groupBy(SOURCE_COLUMN)
        .agg(
            *(
                F.max(column).alias(column)
                for column in files.columns
                if column != SOURCE_COLUMN
            ),
            F.expr(
                f"any(batch_id IS NULL) AND ({_IS_COMMITTED_SQL}) IS NOT TRUE AS due"
            ),
            F.expr("count(batch_id) > 0 AS replace"),
        )
    )
    return file_states.filter("due").drop("due")


def build_marker_entries(markers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build committed entries for marked files not in the ledger. Markers need an extension."""
    marked_files = markers.withColumn(
        SOURCE_COLUMN, source_file_from_marker(F.col("marker_name"))
    )
    return (
        marked_files.filter(
            F.col("marker_name").contains(".") & (F.col(SOURCE_COLUMN) != "")
        )
        .join(ledger, SOURCE_COLUMN, "left_anti")
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.lit(_MARKER_BATCH_ID).cast("long").alias("batch_id"),
            F.lit(COMMITTED).alias("status"),
            F.min("created_at").alias("recorded_at"),
        )
    )


def ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each file in a snapshot's ledger."""
    return get_file_states(read_table(spark, data_dir, "load_ledger"))


LEDGER_STATE_SQL = """
SELECT source_file, max(batch_id) AS batch_id,
       if(bool_or(status = 'committed' AND batch_id = highest), 'committed', 'started') AS state,
       count(DISTINCT batch_id) AS attempts,
       max(recorded_at) FILTER (status = 'committed') AS last_committed_at
FROM (SELECT *, max(batch_id) OVER (PARTITION BY source_file) AS highest FROM load_ledger)
GROUP BY source_file"""
