"""Row-level reconciliation of source files against the loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.copies import count_copies
from daylake.operators.joins import join_lookup
from daylake.operators.lines import (
    LANDING_RECORDS_SQL,
    RESENT_RECORDS_SQL,
    parse_records,
    record_lines,
)
from daylake.operators.listing import LOADABLE_SQL, filter_loadable_files
from daylake.operators.load_state import LEDGER_STATE_SQL, get_committed_files
from daylake.schema import EVENT_COLUMNS, EVENT_COLUMNS_SQL, SOURCE_COLUMN
from daylake.sources.snapshot import read_events, read_table
from daylake.sources.storage import materialize


def _count_copies_by_file(
    table_rows: DataFrame, file_records: DataFrame, files: DataFrame
) -> DataFrame:
    rows_from_files = join_lookup(
        table_rows, files.select(SOURCE_COLUMN), [SOURCE_COLUMN], "left_semi"
    )
    return count_copies(rows_from_files, file_records, [SOURCE_COLUMN, *EVENT_COLUMNS])


def reconcile(
    table_rows: DataFrame, file_records: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the unmatched file records and table rows for each of ``files``.

    Lost or partially loaded files have ``missing_rows``, files loaded twice have ``surplus_rows``,
    and modified files have both. Duplicate rows are counted individually.
    """
    count_diff = F.col("new_copies") - F.col("old_copies")
    totals = (
        _count_copies_by_file(table_rows, file_records, files)
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.sum("new_copies").alias("file_records"),
            F.sum("old_copies").alias("table_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
    )
    return files.select(SOURCE_COLUMN).join(totals, SOURCE_COLUMN, "left").fillna(0)


def diff_versions(
    table_rows: DataFrame, file_records: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the change feed for reloading ``files``: each event whose row count would change."""
    return _count_copies_by_file(table_rows, file_records, files).filter(
        "old_copies <> new_copies"
    )


def find_archivable_files(
    table_rows: DataFrame,
    file_records: DataFrame,
    files: DataFrame,
    ledger_entries: DataFrame,
) -> DataFrame:
    """Find ``files`` that can be archived to speed up each load's listing of the landing folder.

    A file qualifies if it is committed and the table contains exactly its records, so archiving
    cannot lose data from a partial load or a later edit. This function does not move any files.
    """
    committed = files.join(
        get_committed_files(ledger_entries), SOURCE_COLUMN, "left_semi"
    )
    reconciled = reconcile(table_rows, file_records, committed).filter(
        "missing_rows = 0 AND surplus_rows = 0"
    )
    return files.join(reconciled, SOURCE_COLUMN).selectExpr(
        SOURCE_COLUMN, "size_bytes", "table_rows AS n_rows"
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reconcile` on a snapshot's loadable files."""
    files = filter_loadable_files(read_table(spark, data_dir, "landing_files"))
    file_records = parse_records(
        record_lines(read_table(spark, data_dir, "landing_lines"), files)
    )
    return reconcile(read_events(spark, data_dir), file_records, files)


def archivable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_archivable_files` on a snapshot, parsing only committed files."""
    ledger_entries = read_table(spark, data_dir, "load_ledger")
    files = filter_loadable_files(read_table(spark, data_dir, "landing_files"))
    lines = record_lines(
        read_table(spark, data_dir, "landing_lines"),
        get_committed_files(ledger_entries),
    )
    return find_archivable_files(
        read_events(spark, data_dir), parse_records(lines), files, ledger_entries
    )


def resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`diff_versions` on a snapshot's resent files."""
    lines = read_table(spark, data_dir, "resent_lines")
    files = materialize(lines.select(SOURCE_COLUMN).distinct(), "resent-files")
    return diff_versions(
        read_events(spark, data_dir), parse_records(record_lines(lines)), files
    )


RECONCILE_LOAD_SQL = f"""
WITH records AS (FROM {LANDING_RECORDS_SQL}),
     missing AS (FROM records EXCEPT ALL FROM shop_events),
     surplus AS (FROM shop_events EXCEPT ALL FROM records)
SELECT source_file,
       (SELECT count(*) FROM records WHERE source_file = f.source_file) AS file_records,
       (SELECT count(*) FROM shop_events WHERE source_file = f.source_file) AS table_rows,
       (SELECT count(*) FROM missing WHERE source_file = f.source_file) AS missing_rows,
       (SELECT count(*) FROM surplus WHERE source_file = f.source_file) AS surplus_rows
FROM {LOADABLE_SQL} f"""

ARCHIVABLE_FILES_SQL = f"""
SELECT source_file, size_bytes, table_rows AS n_rows
FROM ({RECONCILE_LOAD_SQL}) JOIN landing_files USING (source_file)
JOIN ({LEDGER_STATE_SQL}) USING (source_file)
WHERE state = 'committed' AND missing_rows + surplus_rows = 0"""

RESEND_DIFF_SQL = f"""
SELECT source_file, {EVENT_COLUMNS_SQL},
       count(*) FILTER (side = 'old') AS old_copies, count(*) FILTER (side = 'new') AS new_copies
FROM (SELECT *, 'old' AS side FROM shop_events SEMI JOIN resent_lines USING (source_file)
      UNION ALL SELECT *, 'new' FROM {RESENT_RECORDS_SQL})
GROUP BY ALL HAVING old_copies <> new_copies"""
