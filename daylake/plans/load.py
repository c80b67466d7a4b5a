"""Incremental, exactly-once load of landing folder files into the event table.

A run processes pending files in batches. Each batch is recorded as started, read in one scan,
written and registered, and only then recorded as committed. A file that was started but never
committed is pending again, and its records then replace any rows from the interrupted attempt.
Unreadable files do not block the other files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE
from daylake.operators.load_state import COMMITTED, STARTED, get_pending_files
from daylake.plans.replacement import StagedReplacement
from daylake.schema import SOURCE_COLUMN
from daylake.sources.event_table import EventTable
from daylake.sources.frames import text_frame
from daylake.sources.hive import ScriptedHiveTable
from daylake.sources.landing import LandingFolder
from daylake.sources.ledger import Ledger
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.portions import batch_by_size

logger = logging.getLogger(__name__)

T = TypeVar("T")

FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 2**40
PUBLISHED = "published"


@dataclass(frozen=True)
class Batch:
    """Files loaded together. ``replace`` is set if rows from these files may already exist."""

    batch_id: int
    files: tuple[str, ...]
    replace: bool

    def write(self, table: PartitionedTable, df: DataFrame) -> None:
        """Write ``df`` to a side table (e.g. a quarantine), replacing these files' old rows."""
        if not self.replace:
            table.append(df)
            return
        with StagedReplacement(table) as replacement:
            replacement.stage(self.files, df)
            replacement.apply()


class UnreadableFilesError(RuntimeError):
    """A run processed all but the unreadable ``files``. ``batches`` lists what a load committed."""

    def __init__(self, files: Iterable[str], batches: Iterable[Batch] = ()):
        self.files = sorted(files)
        self.batches = list(batches)
        super().__init__(
            f"All files were taken but these unreadable ones: {self.files}"
        )


def log_step(step: str, batch: Batch) -> None:
    """Log a batch's progress. This is the default ``on_step`` callback of :class:`LoadJob`."""
    logger.info("Batch %d with %d files is %s", batch.batch_id, len(batch.files), step)


def paginate_file_names(
    files: DataFrame, page_size: int = FILES_PER_BATCH
) -> Iterator[tuple[str, ...]]:
    """Return sorted ``source_file`` values in pages, computed once and fetched incrementally."""
    name_rows = files.select(SOURCE_COLUMN).orderBy(SOURCE_COLUMN).toLocalIterator()
    return batched(map(itemgetter(SOURCE_COLUMN), name_rows), page_size)


@dataclass(frozen=True)
class LoadJob:
    """An incremental load from a landing folder into a table, tracked in a ledger.

    Args:
        files_per_batch: Maximum number of files per batch. A run uses as many batches as needed.
        bytes_per_batch: Maximum batch size, which limits the shuffle and the work repeated after a
            failure. A file above the limit gets its own batch.
        on_step: Called when a batch has been started, published and committed.
    """

    landing: LandingFolder
    table: EventTable
    ledger: Ledger
    files_per_batch: int = FILES_PER_BATCH
    bytes_per_batch: int = BYTES_PER_BATCH
    on_step: Callable[[str, Batch], None] = log_step

    def due(self, files: DataFrame | None = None) -> DataFrame:
        """Return the pending files in the ``files`` listing, or in the whole landing folder."""
        candidates_df = (self.landing.files() if files is None else files).select(
            SOURCE_COLUMN, "size_bytes"
        )
        return get_pending_files(
            candidates_df, self.ledger.entries(), self.ledger.markers()
        )

    def records(self, batch: Batch) -> DataFrame:
        """Read a batch's records, mapping fields to columns by position."""
        return self.landing.records(batch.files)

    def run(
        self,
        select_files: Callable[[], DataFrame] | None = None,
        read: Callable[[Batch], DataFrame] | None = None,
        patience: float = 0.0,
        *,
        trust_ledger: bool = True,
        refuse_untraced: bool = False,
    ) -> list[Batch]:
        """Load files and return the committed batches.

        Args:
            select_files: Selects the files once the table is locked. Defaults to :meth:`due`.
            read: Reads a batch as events. Defaults to :meth:`records`.
            patience: Seconds to wait for the table's write lock.
            trust_ledger: Search for an interrupted load's rows only in data files written since
                that load started.
            refuse_untraced: Fail rather than replace a file whose old rows may be in the table
                with a null ``source_file``.

        Raises:
            ClaimError: Another run is writing to the table. Nothing was changed.
            UnreadableFilesError: Some files were unreadable and added no rows. The rest were loaded.
        """
        run = _LoadRun(self, read or self.records)
        with self.table.writing(f"a load from {self.landing.folder}", patience):
            batches = self._batches((select_files or self.due)())
            for is_reload, group in groupby(batches, attrgetter("replace")):
                if is_reload:
                    run.load_again(group, trust_ledger, refuse_untraced)
                else:
                    run.load_new(group)
        if run.unreadable:
            raise UnreadableFilesError(run.unreadable, run.committed)
        return run.committed

    def _batches(self, files: DataFrame) -> Iterator[Batch]:
        """Split ``files`` into batches, reloads first. The DataFrame is evaluated only once."""
        sorted_files = files.orderBy(F.desc("replace"), SOURCE_COLUMN).toLocalIterator()
        batch_id = None
        for is_reload, group in groupby(sorted_files, itemgetter("replace")):
            for page in batched(group, self.files_per_batch):
                for batch_files in batch_by_size(
                    page, itemgetter("size_bytes"), self.bytes_per_batch
                ):
                    batch_id = (
                        self.ledger.next_batch_id()
                        if batch_id is None
                        else batch_id + 1
                    )
                    yield Batch(
                        batch_id,
                        tuple(map(itemgetter(SOURCE_COLUMN), batch_files)),
                        is_reload,
                    )


@dataclass
class _LoadRun:
    """A single run of a job, tracking its committed batches and unreadable files."""

    job: LoadJob
    read: Callable[[Batch], DataFrame]
    committed: list[Batch] = field(default_factory=list)
    unreadable: set[str] = field(default_factory=set)

    def load_new(self, batches: Iterable[Batch]) -> None:
        """Append and commit one batch at a time."""
        table, ledger = self.job.table, self.job.ledger
        for batch in batches:
            self._reach(STARTED, [batch])
            ledger.open_batch(batch.batch_id, table.clock())
            loaded_batch = self._write_readable(batch, lambda _, df: table.append(df))
            self._reach(PUBLISHED, [loaded_batch])
            self._reach(COMMITTED, [loaded_batch])
            if loaded_batch == batch:
                ledger.close_batch(batch.batch_id)

    def load_again(
        self, batches: Iterable[Batch], trust_ledger: bool, refuse_untraced: bool
    ) -> None:
        """Stage all batches, replace their files' existing rows in one pass, and commit."""
        with StagedReplacement(self.job.table) as replacement:
            staged_batches = [
                self._write_readable(batch, replacement.stage) for batch in batches
            ]
            if refuse_untraced:
                replacement.refuse_untraced()
            self._reach(STARTED, staged_batches)
            since = (
                self.job.ledger.first_written(staged_batches[0].batch_id)
                if trust_ledger
                else None
            )
            replacement.apply(since=since)
        self._reach(PUBLISHED, staged_batches)
        self._reach(COMMITTED, staged_batches)

    def _write_readable(
        self, batch: Batch, write: Callable[[tuple[str, ...], DataFrame], object]
    ) -> Batch:
        """Write the rows of a batch's readable files and return a batch of only those files."""
        landing, attempt = self.job.landing, batch
        while attempt.files:
            try:
                write(attempt.files, self.job.table.prepare(self.read(attempt)))
                break
            except Exception as error:
                if (failed_file := landing.failed_file(error)) not in attempt.files:
                    raise
            remaining_files = [name for name in attempt.files if name != failed_file]
            self.unreadable |= {failed_file} | landing.unreadable(remaining_files)
            readable_files = tuple(
                name for name in remaining_files if name not in self.unreadable
            )
            # The failed attempt added nothing to the table, but may have written to a side table.
            attempt = replace(attempt, files=readable_files, replace=True)
        return replace(batch, files=attempt.files)

    def _reach(self, step: str, batches: list[Batch]) -> None:
        for batch in filter(attrgetter("files"), batches):
            if step != PUBLISHED:
                files_df = text_frame(self.job.table.spark, SOURCE_COLUMN, batch.files)
                self.job.ledger.record(files_df, batch.batch_id, step)
            if step == COMMITTED:
                self.committed.append(batch)
            self.job.on_step(step, batch)


def run_skipping_unreadable(job: LoadJob, action: Callable[[LoadJob], T]) -> T:
    """Run ``action``, retrying without the unreadable files if a read fails.

    ``action`` must finish reading the landing folder before it changes anything.

    Raises:
        UnreadableFilesError: The action completed with these files skipped.
    """
    landing = job.landing
    try:
        return action(job)
    except Exception as error:
        if not (failed_file := landing.failed_file(error)):
            raise
    pages = paginate_file_names(landing.files(), job.files_per_batch)
    unreadable_files = {failed_file}.union(*map(landing.unreadable, pages))
    readable_landing = LandingFolder(
        landing.spark, landing.folder.path, landing.suffix, unreadable_files
    )
    action(replace(job, landing=readable_landing))
    raise UnreadableFilesError(unreadable_files)


def load_events(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    table_name: str = "event",
    zone: str = DEFAULT_ZONE,
    *,
    hive: bool = False,
    hive_script: str | None = None,
) -> list[Batch]:
    """Load every new file, regardless of suffix, into an external table partitioned by local day.

    The table is created even if nothing is pending. The load is idempotent.

    Args:
        hive: Store Hive-compatible types and register the table in the session's Hive metastore.
        hive_script: Store Hive-compatible types, but write the DDL to this file instead.
    """
    landing = LandingFolder(spark, landing_dir)
    if hive_script:
        table = ScriptedHiveTable(spark, output_dir, table_name, hive_script, zone)
    else:
        table = EventTable(spark, output_dir, table_name, zone, hive=hive)
    return LoadJob(landing, table, Ledger(spark, state_dir)).run()


def load_to_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    zone: str = DEFAULT_ZONE,
) -> list[Batch]:
    """Load into a partitioned Parquet folder without touching any catalog.

    This is for folders that are shared with other files: only names that end in ``csv`` are input,
    and only names that end in ``check`` are markers.
    """
    landing = LandingFolder(spark, landing_dir, suffix="csv")
    table = EventTable(spark, output_dir, zone=zone)
    return LoadJob(
        landing, table, Ledger(spark, state_dir, marker_suffix="check")
    ).run()
