"""Load state, stored as an append-only ledger alongside any legacy marker files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import epoch_to_utc_ntz
from daylake.operators.load_state import build_marker_entries
from daylake.schema import LEDGER_SCHEMA, SOURCE_COLUMN
from daylake.sources.folders import list_folder
from daylake.sources.frames import empty_frame
from daylake.sources.memo import MetadataStore
from daylake.sources.storage import Dispose, Location, escape_glob, report_unused

_SEAL_MARKER = "_sealed"


class Ledger:
    """Tracks which files each batch has started and committed.

    A marker is an empty file at the top level of the state directory, named after a loaded file
    plus one extension, such as ``a.csv.check``. Markers are honoured but no longer written, because
    they cannot distinguish a completed load from a failed one.

    Callers of write methods must hold the lock on the table that the ledger belongs to.

    Args:
        state_dir: The state directory. It is created on the first write.
        marker_suffix: Honour only markers whose names end with this suffix.
    """

    def __init__(self, spark: SparkSession, state_dir: str, marker_suffix: str = ""):
        self.spark = spark
        self.folder = Location(spark, state_dir)
        self.marker_suffix = marker_suffix
        self._copies = self.folder / "_ledger"
        self._open_batches = MetadataStore(self._copies / "open-batches")

    def entries(self) -> DataFrame:
        """Return all ledger entries."""
        current_dir = self._current()
        if not current_dir.exists():
            return empty_frame(self.spark, LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            escape_glob(current_dir.path)
        )

    def markers(self) -> DataFrame:
        """Return the ``marker_name`` of each marker."""
        return self.dated_markers().select("marker_name")

    def dated_markers(self) -> DataFrame:
        """Return :meth:`markers` with their ``created_at`` (UTC). Large listings are cached."""
        name = F.col("name")
        files_df = list_folder(self.folder, self._copies / "markers").filter(
            "NOT is_directory"
        )
        markers_df = files_df.filter(
            name.endswith(self.marker_suffix) & ~name.startswith("_")
        )
        return markers_df.selectExpr("name AS marker_name", "modified_at AS created_at")

    def next_batch_id(self) -> int:
        """Return a batch ID greater than any recorded so far."""
        return (self.entries().agg(F.max("batch_id")).first()[0] or 0) + 1

    def append(self, entries_df: DataFrame) -> None:
        """Append entries without rewriting existing ones."""
        _write(entries_df, self._current())

    def record(self, files: DataFrame, batch_id: int, status: str) -> None:
        """Record ``status`` in the given batch for each ``source_file`` in ``files``."""
        now = epoch_to_utc_ntz(F.expr("unix_timestamp()"))
        columns = {
            "batch_id": F.lit(batch_id),
            "status": F.lit(status),
            "recorded_at": now,
        }
        self.append(files.select(SOURCE_COLUMN).withColumns(columns))

    def open_batch(self, batch_id: int, start_time: float) -> None:
        """Record the time on the table's file system before a batch of new files is written."""
        self._open_batches.update({str(batch_id): start_time})

    def close_batch(self, batch_id: int) -> None:
        """Clear a batch's start time once all of its files are committed."""
        self._open_batches.update({str(batch_id): None})

    def first_written(self, batch_id: int) -> float | None:
        """Return a lower bound on the write time of rows from files in this and later batches.

        Returns ``None`` unless each file was first attempted in a batch that is still open.
        """
        attempts_df = (
            self.entries()
            .groupBy(SOURCE_COLUMN)
            .agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        )
        first_batches = (
            attempts_df.filter(F.col("last") >= batch_id)
            .select("first")
            .distinct()
            .collect()
        )
        open_batches = self._open_batches.facts()
        start_times = [open_batches.get(str(first_id)) for (first_id,) in first_batches]
        return None if None in start_times else min(start_times, default=None)

    def import_markers(self, markers_df: DataFrame) -> None:
        """Commit the files recorded only in ``markers_df`` (``marker_name``, ``created_at``)."""
        self.append(build_marker_entries(markers_df, self.entries()))

    def compact(self, dispose: Dispose = report_unused) -> None:
        """Compact the ledger's small files (two per batch), which every later load has to open.

        Entries are copied to a new version directory that becomes current only once its seal marker
        is written, so a crash loses no data. Older directories are then passed to ``dispose``.
        """
        old_versions = self._numbers()
        compacted_dir = self._copies / str(max(old_versions, default=0) + 1)
        _write(self.entries(), compacted_dir)
        (compacted_dir / _SEAL_MARKER).write_text("")
        for version in old_versions:
            dispose(f"{self._copies}/{version}")

    def _numbers(self) -> list[int]:
        return [int(name) for name in self._copies.names() if name.isdecimal()]

    def _current(self) -> Location:
        """Return the directory of the latest completed compaction, falling back to version 0."""
        versions_desc = sorted(filter(None, self._numbers()), reverse=True)
        sealed_versions = (
            v for v in versions_desc if (self._copies / f"{v}/{_SEAL_MARKER}").exists()
        )
        return self._copies / str(next(sealed_versions, 0))


def _write(entries_df: DataFrame, target_dir: Location) -> None:
    entries_df.to(LEDGER_SCHEMA).hint("rebalance").write.mode("append").parquet(
        target_dir.path
    )
