"""Incrementally export newly committed rows to a downstream consumer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from daylake.operators.file_sets import FileSet
from daylake.operators.joins import join_stored_lookup
from daylake.operators.load_state import COMMITTED, get_file_states
from daylake.schema import SOURCE_COLUMN
from daylake.sources.event_table import EventTable
from daylake.sources.frames import empty_frame
from daylake.sources.storage import (
    Dispose,
    Location,
    ScratchDir,
    escape_glob,
    report_unused,
)

_RUN_PREFIX = "run_no="


class IncrementalExport:
    """Exports for a single consumer, each written to an immutable ``run_no=<n>`` directory.

    An export contains all rows, across all days, of the committed files that have not been exported
    under their current batch ID, and lists those files in its ``_files`` manifest. The directory is
    renamed into place only once both are complete, so an interruption cannot lose or duplicate rows.

    Args:
        dispose: Called with the path of each incomplete export left behind by a killed run.
    """

    def __init__(
        self, table: EventTable, location: str, dispose: Dispose = report_unused
    ):
        self.table = table
        self.folder = Location(table.spark, location)
        self._dispose = dispose

    def deliver(self, read_ledger: Callable[[], DataFrame]) -> int:
        """Export the newly committed rows, if any, and return the run number.

        ``read_ledger`` returns the ledger entries. It is called after the table's write lock is
        acquired, so that no load or rewrite can change the rows those entries refer to.
        """
        staging_root = self.folder / "_drafts"
        with self.table.writing(f"an export to {self.folder}"):
            for name in staging_root.names():
                self._dispose(f"{staging_root}/{name}")
            run_no = max(self._runs(), default=0) + 1
            with ScratchDir(self.table.spark, "delivery", staging_root) as staging:
                files = staging.save(self._undelivered(read_ledger()), "run/_files")
                events = join_stored_lookup(
                    FileSet(files).own_rows(self.table.stored()), files, [SOURCE_COLUMN]
                )
                events.write.mode("append").parquet(
                    staging.path("run"), compression="snappy"
                )
                (staging.folder / "run").rename(self.folder / f"{_RUN_PREFIX}{run_no}")
        return run_no

    def rows(self) -> DataFrame:
        """Return every exported row with its source file's ``batch_id`` and its ``run_no``."""
        schema = StructType(list(self.table.schema)).add("batch_id", LongType())
        return self._read(
            "", schema.add("run_no", IntegerType()), basePath=self.folder.path
        )

    def _undelivered(self, entries: DataFrame) -> DataFrame:
        committed = get_file_states(entries).filter(F.col("state") == COMMITTED)
        exported = self._read("/_files", f"{SOURCE_COLUMN} STRING, batch_id BIGINT")
        return committed.select(SOURCE_COLUMN, "batch_id").join(
            exported, exported.columns, "left_anti"
        )

    def _runs(self) -> list[int]:
        return [
            int(name[len(_RUN_PREFIX) :])
            for name in self.folder.names()
            if name.startswith(_RUN_PREFIX)
        ]

    def _read(
        self, subpath: str, schema: StructType | str, **options: str
    ) -> DataFrame:
        spark = self.table.spark
        paths = [
            escape_glob(f"{self.folder}/{_RUN_PREFIX}{run_no}{subpath}")
            for run_no in self._runs()
        ]
        if not paths:
            return empty_frame(spark, schema)
        return spark.read.load(paths, "parquet", schema, **options)
