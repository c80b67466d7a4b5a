"""Filter rows by source file, for any number of files."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame

from daylake.functions.names import null_safe_isin
from daylake.operators.joins import is_broadcastable, join_stored_lookup
from daylake.schema import SOURCE_COLUMN
from daylake.sources.settings import shuffles_for

# Up to this many file names are pushed down as a scan filter, letting Parquet statistics skip
# data files from other loads. Larger sets use a join.
LISTED_FILES = 10_000


class FileSet:
    """A set of distinct ``source_file`` values, backed by a DataFrame that is cheap to re-read."""

    def __init__(self, files: DataFrame):
        self._files = files.select(SOURCE_COLUMN)
        names = [row[SOURCE_COLUMN] for row in self._files.take(LISTED_FILES + 1)]
        self._listed = (
            null_safe_isin(SOURCE_COLUMN, names) if len(names) <= LISTED_FILES else None
        )

    @cached_property
    def shuffles_rows(self) -> bool:
        """Whether filtering needs a sort-merge join because the set is too large to broadcast."""
        return self._listed is None and not is_broadcastable(self._files)

    def tasks_for(self, df: DataFrame) -> AbstractContextManager[None]:
        """Return a context manager that sizes shuffles for filtering a materialized ``df``."""
        n_shuffle_rows = df.count() + self._files.count() if self.shuffles_rows else 0
        return shuffles_for(df.sparkSession, n_shuffle_rows)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``source_file`` is in this set."""
        if self._listed is not None:
            return df.filter(self._listed)
        return join_stored_lookup(df, self._files, [SOURCE_COLUMN], "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``source_file`` is null or not in this set."""
        if self._listed is not None:
            return df.filter(~self._listed)
        return join_stored_lookup(df, self._files, [SOURCE_COLUMN], "left_anti")
