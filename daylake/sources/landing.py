"""Read the CSV files that collectors deliver to the landing directory, identified by file name."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.fields import split_fields
from daylake.functions.names import null_safe_isin, scanned_file
from daylake.operators.lines import is_record, parse_records
from daylake.operators.listing import filter_loadable_files
from daylake.schema import SOURCE_COLUMN
from daylake.sources.folders import list_folder
from daylake.sources.settings import shared_listing_tasks
from daylake.sources.storage import Location, escape_glob

# A file stream skips files this much older than its newest one. Set high to never skip late files.
UNLIMITED_FILE_AGE = "36500d"

# Every file name matches exactly one of these two globs. Globs cannot repeat a character class, so
# the plain pattern is expanded up to a maximum length, and longer names are treated as special.
_GLOB_METACHARS = r"\\\*\?\[\]\{\}"
_MAX_PLAIN_NAME_LENGTH = 128
_PLAIN_NAME_GLOB = (
    f"{{,[!{_GLOB_METACHARS}]" * _MAX_PLAIN_NAME_LENGTH + "}" * _MAX_PLAIN_NAME_LENGTH
)
_SPECIAL_NAME_GLOB = f"{{*[{_GLOB_METACHARS}],{'?' * (_MAX_PLAIN_NAME_LENGTH + 1)}}}*"
_SPECIAL_FILES_PER_BATCH = 200

# Suffix that Hadoop adds to a file name during upload. Spark's readers skip such files.
_COPYING_SUFFIX = "._COPYING_"

_READ_FAILURE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] [\w ]+ reading file (\S+)\.\s"
)
_MAX_CONCURRENT_READ_CHECKS = 8

# Maximum uncompressed size of a file that a task loads into memory to check that it is readable.
_WHOLE_TEXT_BYTES = 32 << 20
# Upper bound on gzip's compression ratio.
_MAX_GZIP_RATIO = 1_032


class LandingFolder:
    """A source of the non-hidden, non-empty files at the top level of a directory.

    Subdirectories are ignored, so the output may be stored inside the landing directory. Read
    methods take a non-empty list of file names, or ``None`` for all files. The first line of a
    file is always treated as its header, and every later line is a record unless it is empty or
    only spaces. Large files are split across tasks, and compression is detected by file extension.

    Args:
        path: The landing directory. It must exist.
        suffix: Include only file names with this suffix. Case-sensitive; no dot is implied.
        skipped: Names of files to exclude, as if they did not exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        suffix: str = "",
        skipped: Collection[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.suffix = suffix
        self._skipped = skipped
        if not self.folder.is_folder():
            raise FileNotFoundError(f"The landing folder {self.folder} does not exist")

    def files(self) -> DataFrame:
        """List the ``source_file``, ``size_bytes`` and ``modified_at`` (UTC) of loadable files."""
        listing_df = list_folder(self.folder).withColumnRenamed("name", SOURCE_COLUMN)
        is_excluded = F.col(SOURCE_COLUMN).endswith(_COPYING_SUFFIX) | null_safe_isin(
            SOURCE_COLUMN, self._skipped
        )
        return filter_loadable_files(listing_df.filter(~is_excluded), self.suffix)

    def file_stream(self, max_files: int) -> DataFrame:
        """Stream ``source_file`` and ``size_bytes`` of new files, about ``max_files`` per batch.

        Spark relists a source's entire batch for each path that contains glob metacharacters, such
        as ``a[1].csv``. Those files are therefore read from a separate source, in small batches.
        """
        max_special_files = min(max_files, _SPECIAL_FILES_PER_BATCH)
        is_special_dir = escape_glob(self.folder.path) != self.folder.path
        plain_df = self._arrivals(
            _PLAIN_NAME_GLOB, max_special_files if is_special_dir else max_files
        )
        return plain_df.union(self._arrivals(_SPECIAL_NAME_GLOB, max_special_files))

    def _arrivals(self, name_glob: str, max_files: int) -> DataFrame:
        stream_df = self.spark.readStream.load(
            escape_glob(self.folder.path),
            "binaryFile",
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
            recursiveFileLookup=True,
            pathGlobFilter=name_glob,
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=max_files,
        )
        input_df = stream_df.filter(self._is_input())
        return input_df.select(
            scanned_file().alias(SOURCE_COLUMN), F.col("length").alias("size_bytes")
        )

    def records(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Parse the nine event columns by position, plus ``source_file``. No record is dropped."""
        return parse_records(self.record_lines(file_names))

    def record_fields(
        self, file_names: Sequence[str] | None, num_fields: int
    ) -> DataFrame:
        """Return ``source_file`` and each record's first ``num_fields`` strings as ``fields``."""
        return split_fields(self.record_lines(file_names), num_fields)

    def record_lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return ``source_file`` and the raw ``line_text`` of each record."""
        return (
            self._lines(file_names)
            .filter(is_record(F.col("is_first")))
            .drop("is_first")
        )

    def first_lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return ``source_file`` and the ``line_text`` of each file's first line."""
        return self._lines(file_names).filter("is_first").drop("is_first")

    def failed_file(self, error: Exception) -> str | None:
        """Return the name of the landing file whose read failure caused ``error``, if any."""
        match = _READ_FAILURE_PATTERN.search(str(error))
        parent, _, name = unquote(match[1] if match else "").rpartition("/")
        return (
            name
            if parent and Location(self.spark, parent).path == self.folder.path
            else None
        )

    def unreadable(self, file_names: Sequence[str]) -> set[str]:
        """Return the subset of ``file_names`` that cannot be read completely.

        A single scan reads each file as one value and ignores read errors, so it detects any number
        of corrupt files by their missing rows. Only files too large for this are checked separately.
        """
        try:
            large_files = self._too_long_to_hold(file_names)
            small_files = set(file_names) - large_files
            corrupt_files = small_files - self._read_whole(sorted(small_files))
        except Exception as error:
            # Spark does not ignore permission errors or missing blocks.
            if self.failed_file(error) not in file_names:
                raise
            return self._failing(file_names)
        return corrupt_files | self._failing(sorted(large_files))

    def _too_long_to_hold(self, file_names: Sequence[str]) -> set[str]:
        if not file_names:
            return set()
        is_small = F.col("_metadata.file_size") <= _WHOLE_TEXT_BYTES // _MAX_GZIP_RATIO
        lines_df = self._scan(
            file_names, ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        lines_df = lines_df.filter(
            ~(is_small & F.col("_metadata.file_name").endswith(".gz"))
        )
        sizes_df = lines_df.groupBy(scanned_file()).agg(
            F.expr("sum(octet_length(value) + 1) AS size")
        )
        return {
            name
            for name, _ in sizes_df.filter(F.col("size") > _WHOLE_TEXT_BYTES).collect()
        }

    def _read_whole(self, file_names: Sequence[str]) -> set[str]:
        if not file_names:
            return set()
        contents_df = self._scan(
            file_names, wholetext=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        return {name for (name,) in contents_df.select(scanned_file()).collect()}

    def _failing(self, file_names: Sequence[str]) -> set[str]:
        """Find the files that make a scan fail, at the cost of one failed job per such file.

        A failed job reports only one file, so the remaining files of each failed group are bisected
        and retried, with several groups running concurrently.
        """
        failed_files, pending = set(), [list(file_names)]
        with ThreadPoolExecutor(
            _MAX_CONCURRENT_READ_CHECKS
        ) as pool, shared_listing_tasks(self.spark):
            while groups := [
                half for names in pending for half in (names[::2], names[1::2]) if half
            ]:
                failures = dict(
                    zip(pool.map(self._try_reading, groups), groups, strict=True)
                )
                failures.pop(None, None)
                failed_files.update(failures)
                pending = [
                    sorted(set(group) - failed_files) for group in failures.values()
                ]
        return failed_files

    def _try_reading(self, file_names: Sequence[str]) -> str | None:
        try:
            self._scan(file_names).write.format("noop").mode("overwrite").save()
        except Exception as error:
            if (name := self.failed_file(error)) not in file_names:
                raise
            return name
        return None

    def _lines(self, file_names: Sequence[str] | None) -> DataFrame:
        """Read all lines as text, since Spark's CSV reader skips blank lines before the header."""
        lines_df = self._scan(file_names).select(
            scanned_file().alias(SOURCE_COLUMN),
            F.col("value").alias("line_text"),
            F.expr("_metadata.file_block_start = 0 AS opening"),
        )
        split_hash = F.xxhash64(SOURCE_COLUMN, "opening")
        return lines_df.withColumn(
            "is_first", _differs_from_previous_row(split_hash) & F.col("opening")
        ).drop("opening")

    def _scan(self, file_names: Sequence[str] | None, **options: bool) -> DataFrame:
        paths = (
            [self.folder.path]
            if file_names is None
            else [f"{self.folder}/{name}" for name in file_names]
        )
        with shared_listing_tasks(self.spark):
            # Recursive lookup prevents a key=value subdirectory from hiding its sibling files.
            reader = self.spark.read.options(recursiveFileLookup=True, **options)
            df = reader.load(list(map(escape_glob, paths)), "text")
        return df.filter(self._is_input()) if file_names is None else df

    def _is_input(self) -> Column:
        """Build the input filter on file metadata, which Spark applies before opening any file."""
        name = F.col("_metadata.file_name")
        path = F.col("_metadata.file_path")
        is_top_level = path == F.concat(F.lit(f"{self.folder.uri}/"), name)
        is_visible = is_top_level & ~name.startswith("_")
        if self._skipped:
            is_visible &= ~scanned_file().isin(*self._skipped)
        return (
            is_visible & scanned_file().endswith(self.suffix)
            if self.suffix
            else is_visible
        )


def _differs_from_previous_row(column: Column) -> Column:
    """Return whether a numeric ``column`` differs from the previous row in the same task.

    Text scans have no line numbers, and a window function would require a shuffle. Only this column
    is sent to Python, in Arrow batches. The UDF is marked nondeterministic to block filter pushdown.
    """

    @F.arrow_udf("boolean")
    def detect_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    return detect_changes.asNondeterministic()(column)
