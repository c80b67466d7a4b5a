"""Replace a table's existing rows with those from new versions of their source files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.names import null_safe_isin
from daylake.operators.file_sets import FileSet
from daylake.schema import SOURCE_COLUMN
from daylake.sources.catalog import PartitionKey
from daylake.sources.frames import text_frame
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.storage import ScratchDir


class UntracedRowsError(RuntimeError):
    """A file's existing rows may have a null ``source_file``, so they cannot be replaced."""


class StagedReplacement:
    """Replacement rows for any number of files, staged per batch and then applied together.

    The table is scanned once and each partition is rewritten at most once, regardless of how many
    batches affect it. Use as a context manager while holding the table's write lock.
    """

    def __init__(self, table: PartitionedTable):
        self._table = table
        self._scratch = ScratchDir(table.spark, "replacement")
        self._files: list[DataFrame] = []
        self._rows: list[DataFrame] = []

    def __enter__(self) -> StagedReplacement:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._scratch.remove()

    def stage(self, files: Sequence[str], df: DataFrame) -> None:
        """Stage ``df`` as the complete new contents of ``files``. Nothing is staged on failure."""
        staging_name = str(len(self._rows))
        self._scratch.remove(self._scratch.path(staging_name))
        sorted_df = self._table.as_stored(df).sortWithinPartitions(self._table.key)
        self._rows.append(self._scratch.save(sorted_df, staging_name))
        self._files.append(text_frame(self._table.spark, SOURCE_COLUMN, files))

    def refuse_untraced(self) -> None:
        """Raise if staged rows could duplicate existing rows that have no lineage.

        This applies when a staged file is not referenced by any existing row and has records in a
        partition that contains rows with a null ``source_file``.
        """
        if not self._rows:
            return
        table = self._table
        staged_df = reduce(DataFrame.union, self._rows)
        untraced_partitions = table.keys_of(
            table.stored(table.keys_of(staged_df)).filter(F.col(SOURCE_COLUMN).isNull())
        )
        if not untraced_partitions:
            return
        incoming_files_df = (
            staged_df.filter(null_safe_isin(table.key, untraced_partitions))
            .select(SOURCE_COLUMN, table.key)
            .distinct()
        )
        known_files_df = table.stored().select(SOURCE_COLUMN).distinct()
        if (
            conflict := incoming_files_df.join(
                known_files_df, SOURCE_COLUMN, "left_anti"
            )
            .orderBy(SOURCE_COLUMN, table.key)
            .first()
        ):
            raise UntracedRowsError(
                f"{conflict[SOURCE_COLUMN]} has records on {conflict[table.key]}, where {table.folder} "
                "holds rows without a source_file that they might double. Adopt the old rows "
                "first, or take a file that is new with a plain load."
            )

    def apply(
        self, within: Collection[PartitionKey] | None = None, since: float | None = None
    ) -> set[PartitionKey]:
        """Replace the staged files' existing rows and return the partitions that changed.

        Only partitions containing old rows are rewritten, in batches; the others are appended to.
        The scan for old rows is limited to the partitions in ``within`` and to data files written
        from ``since`` onward.
        """
        if not self._rows:
            return set()
        table = self._table
        staged_df = reduce(DataFrame.union, self._rows)
        files = FileSet(reduce(DataFrame.union, self._files))
        candidates_df = table.stored(within, since)
        with files.tasks_for(candidates_df):
            dirty_partitions = table.keys_of(files.own_rows(candidates_df))
        for partitions in table.portions(dirty_partitions):
            existing_df = table.stored(partitions)
            new_df = staged_df.filter(null_safe_isin(table.key, partitions))
            with files.tasks_for(existing_df):
                retained_df = files.other_rows(existing_df)
                if files.shuffles_rows:
                    # The join shuffles each partition's rows, so they must be repartitioned.
                    table.replace(partitions, retained_df.unionByName(new_df))
                else:
                    table.amend(partitions, retained_df, new_df)
        return dirty_partitions | table.append(
            staged_df.filter(~null_safe_isin(table.key, dirty_partitions))
        )
