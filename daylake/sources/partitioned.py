"""A partitioned, Snappy-compressed Parquet table with crash-safe rewrites.

Spark's partition overwrite deletes a partition's old files before moving the new ones in, so a
crash in between would lose data. :meth:`PartitionedTable.replace` therefore stages the new data,
writes a manifest of the affected partitions, and only then overwrites them. The next writer replays
any pending manifest. Readers are not isolated from a write in progress; the guarantee is that the
data is correct after a rerun.

The library never deletes a partition directory. A dropped partition is marked as retired for as
long as its directory exists, so no read, repair or late-arriving row can restore its old rows.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylake.functions.names import null_safe_isin
from daylake.sources.catalog import (
    ExternalTable,
    PartitionKey,
    TableMismatchError,
    parse_partition_key,
)
from daylake.sources.claims import TableLock
from daylake.sources.frames import empty_frame
from daylake.sources.memo import MetadataStore, read_json
from daylake.sources.portions import batch_by_size
from daylake.sources.settings import balanced_file_tasks, shared_listing_tasks
from daylake.sources.storage import (
    Dispose,
    Location,
    ScratchDir,
    escape_glob,
    report_unused,
)

Layout = Callable[[DataFrame], DataFrame]

# Maximum batch size for jobs that may rewrite an entire table.
REWRITE_BYTES = 2**40

# Spark and Hive skip names that start with an underscore, so these can live inside the table.
_LOCKS_DIR = "_claims"
_METADATA_DIR = "_memo"
_PROPERTIES_FILE = "_properties.json"
_REWRITES_DIR = "_rewrites"
_MANIFEST_FILE = "note.json"

# Prefixes of the directories where Spark's writers stage uncommitted output.
_UNCOMMITTED_PREFIXES = ("_temporary", ".spark-staging-")

# Tolerance for out-of-order modification times within one file system, in seconds.
_CLOCK_SKEW_SECONDS = 600

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def as_read(rows: DataFrame) -> DataFrame:
    """No-op :data:`Layout` for rows already clustered by partition key, such as scan output."""
    return rows


@dataclass(frozen=True)
class _RewriteManifest:
    """The operations needed to commit a rewrite once its data is staged."""

    overwrite: list[PartitionKey]
    empty: list[PartitionKey]
    register: bool
    facts: dict[str, Any] = field(default_factory=dict)


class LeftoverError(RuntimeError):
    """A job removed rows from the ``changed`` partitions, but ``folders`` must still be deleted."""

    def __init__(self, folders: list[str], changed: set[PartitionKey]):
        self.folders, self.changed = folders, changed
        super().__init__(
            f"{len(changed)} partitions were changed: {sorted(changed, key=str)}. These folders "
            f"are no longer part of the table; remove them before it is next written: {folders}"
        )


class PartitionedTable:
    """A table partitioned by its last (string) column, optionally registered in the catalog.

    Write methods must be called inside :meth:`writing`. Only partition keys and file names are
    collected to the driver, never rows.

    Args:
        location: The table directory.
        schema: The storage schema, with the partition column last.
        name: The table name in the catalog, or ``None`` for a path-based table.
        hidden: Stored columns to omit from the published table.
        properties: Settings that all writers must share, such as a time zone. The first writer
            stores them with the schema, and writers with different values are rejected.
        hive_format: Publish with Hive's ``STORED AS PARQUET``.
        dispose: Cleanup callback for each obsolete directory that this run did not create, called
            while the table lock is held. The default only logs the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        name: str | None = None,
        *,
        hidden: Collection[str] = (),
        properties: Mapping[str, str | int] | None = None,
        hive_format: bool = False,
        dispose: Dispose = report_unused,
    ):
        self.spark = spark
        self.folder = Location(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = self.schema.fieldNames()[-1]
        self.shown = StructType(
            [column for column in self.schema if column.name not in hidden]
        )
        self.catalog = name and ExternalTable(
            name, self.folder, self.shown, self.stored_keys, hive_format
        )
        self.memo = MetadataStore(self.folder / _METADATA_DIR)
        self._properties = {"schema": self.schema.simpleString(), **(properties or {})}
        self._dispose = dispose
        self._claim: TableLock | None = None

    def rows(self) -> DataFrame:
        """Read the published table: registered partitions only, without hidden columns."""
        return (
            self.catalog.rows()
            if self.catalog
            else self.stored().select(*self.shown.names)
        )

    def stored(
        self, keys: Collection[PartitionKey] | None = None, since: float | None = None
    ) -> DataFrame:
        """Read all stored columns of the given partitions (default: all), listing no others.

        If ``since`` is an earlier :meth:`clock` value, data files that predate it by more than the
        clock skew tolerance are not opened.
        """
        if since is None:
            return self._scan("parquet", self.schema, keys)
        cutoff = f"{datetime.fromtimestamp(since - _CLOCK_SKEW_SECONDS, UTC):%Y-%m-%dT%H:%M:%S}"
        return self._scan(
            "parquet", self.schema, keys, modifiedAfter=cutoff, timeZone="UTC"
        )

    def stored_keys(self) -> set[PartitionKey]:
        """Return the keys of all non-retired partition directories, registered or not."""
        return set(self._folders())

    def data_files(self, keys: Collection[PartitionKey] | None = None) -> DataFrame:
        """List the ``path``, ``length`` and partition key of each data file without opening it."""
        files_df = self._scan(
            "binaryFile", f"{_BINARY_FILE_SCHEMA}, {self.key} STRING", keys
        )
        return files_df.select("path", "length", self.key)

    def keys_of(self, rows: DataFrame) -> set[PartitionKey]:
        """Return the distinct partition keys in ``rows``."""
        return {row[0] for row in rows.select(self.key).distinct().collect()}

    def sizes(self, keys: Collection[PartitionKey]) -> dict[PartitionKey, int]:
        """Return the size in bytes of each stored partition in ``keys``, in sorted order."""
        return {
            key: Location(self.spark, path).size()
            for key, path in self._folders(keys).items()
        }

    def portions(self, keys: Collection[PartitionKey]) -> list[list[PartitionKey]]:
        """Group the stored partitions in ``keys`` into sorted, size-bounded rewrite batches.

        This limits both staging space and the work repeated after a failure.
        """
        sizes = self.sizes(keys)
        return list(batch_by_size(sizes, sizes.get, REWRITE_BYTES))

    @contextmanager
    def writing(self, purpose: str, lock_timeout: float = 0.0) -> Iterator[None]:
        """Acquire the table lock, create the table if needed, and recover interrupted writes."""
        lock = TableLock(self.folder / _LOCKS_DIR, purpose, lock_timeout)
        with lock, balanced_file_tasks(self.spark):
            self._claim = lock
            try:
                self._declare()
                self._resume()
                yield
            finally:
                self._claim = None

    def clock(self) -> float:
        """Return a timestamp from the table's file system that precedes all subsequent writes."""
        self._check_claim()
        return self._claim.renewed_at()

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the schema returned by :meth:`stored`."""
        return self._with_text_key(self._conform(rows))

    def append(
        self, rows: DataFrame, layout: Layout | None = None
    ) -> set[PartitionKey]:
        """Append rows without modifying existing files; register and return their partition keys.

        A retired partition whose directory still exists is reset to contain only the new rows.
        """
        retired_keys = self._retired()
        stale_paths = self._file_paths(retired_keys)
        observed_df, get_observed_keys = self._watch(
            (layout or self._spread)(self._conform(rows))
        )
        self._write(observed_df, "append")
        if reactivated_keys := get_observed_keys() & retired_keys:
            new_paths = self._file_paths(reactivated_keys) - stale_paths
            self.replace(
                reactivated_keys,
                self._read("parquet", self.schema, new_paths),
                layout=as_read,
            )
        return self._register(get_observed_keys())

    def overwrite(self, rows: DataFrame) -> set[PartitionKey]:
        """Overwrite the partitions present in ``rows`` in a single write, without staging.

        Use only for derived tables, which a rerun can recompute from their source.
        """
        observed_df, get_observed_keys = self._watch(self._spread(self._conform(rows)))
        self._overwrite(observed_df)
        self._record_retired(self._retired() - get_observed_keys())
        return self._register(get_observed_keys())

    def replace(
        self,
        keys: Collection[PartitionKey],
        rows: DataFrame,
        *,
        register: bool = True,
        layout: Layout | None = None,
        facts: Mapping[str, Any] | None = None,
    ) -> set[PartitionKey]:
        """Replace the partitions in ``keys`` with ``rows``, which may be read from this table.

        After a crash, the next writer sees either all of this change or none of it. Partitions left
        empty are retired. Rows that belong to any other partition raise an error.

        Args:
            register: Whether to register the partitions. If false, unregistered ones stay hidden.
            layout: How to distribute rows across write tasks. Defaults to rebalancing by size.
            facts: Metadata updates to apply to the table's ``memo`` as part of the same change.

        Returns:
            The partition keys that were written or retired.
        """
        staging_dir = ScratchDir(
            self.spark, "rewrite", parent=self.folder / _REWRITES_DIR
        )
        try:
            observed_df, get_observed_keys = self._watch(self.as_stored(rows))
            staging_dir.save(observed_df, "rows")
            if unexpected_keys := get_observed_keys().difference(keys):
                raise ValueError(
                    f"The rows reach partitions that are not replaced: {unexpected_keys}"
                )
        except BaseException:
            staging_dir.remove()
            raise
        staged_keys = get_observed_keys()
        emptied_keys = self.stored_keys().intersection(keys) - staged_keys
        manifest = _RewriteManifest(
            list(staged_keys), list(emptied_keys), register, dict(facts or {})
        )
        (staging_dir.folder / _MANIFEST_FILE).write_text(json.dumps(asdict(manifest)))
        self._carry_out(staging_dir.folder, manifest, layout)
        staging_dir.remove()
        return staged_keys | emptied_keys

    def amend(
        self,
        keys: Collection[PartitionKey],
        retained_df: DataFrame,
        new_df: DataFrame,
        *,
        register: bool = True,
    ) -> set[PartitionKey]:
        """Call :meth:`replace` with ``retained_df``, scanned from ``keys``, plus ``new_df``.

        The retained rows are already clustered by partition key, so only the new rows are shuffled.
        """
        rebalanced_df = self._with_text_key(self._spread(self._conform(new_df)))
        return self.replace(
            keys,
            retained_df.unionByName(rebalanced_df),
            register=register,
            layout=as_read,
        )

    def retire(self, keys: Collection[PartitionKey]) -> None:
        """Drop partitions from the table and pass their directories to ``dispose``."""
        self._check_claim()
        if self.catalog:
            self.catalog.unregister(keys)
        self._record_retired(self._retired().union(keys))
        self._dispose_retired()

    def require_removal(self, changed_keys: set[PartitionKey]) -> None:
        """Raise :class:`LeftoverError` if any directory passed to ``dispose`` still exists."""
        rewrites_dir = self.folder / _REWRITES_DIR
        retired_keys = self._retired()
        leftover_dirs = [
            path for key, path in self._all_folders().items() if key in retired_keys
        ]
        leftover_dirs += [
            f"{rewrites_dir}/{name}" for name in rewrites_dir.names()
        ] + self._uncommitted()
        if leftover_dirs:
            raise LeftoverError(sorted(leftover_dirs), changed_keys)

    def _declare(self) -> None:
        """Validate the stored table properties and catalog entry, creating them if missing."""
        stored_properties = read_json(self.folder / _PROPERTIES_FILE)
        for name, value in (stored_properties or {}).items():
            if value != (expected := self._properties.get(name)):
                raise TableMismatchError(
                    f"{self.folder} has the {name} {value}, not {expected}"
                )
        if self.catalog:
            self.catalog.declare()
        if stored_properties is None:
            (self.folder / _PROPERTIES_FILE).write_text(json.dumps(self._properties))

    def _all_folders(self) -> dict[PartitionKey, str]:
        names = sorted(
            name for name in self.folder.names() if name.startswith(f"{self.key}=")
        )
        return {parse_partition_key(name): f"{self.folder}/{name}" for name in names}

    def _folders(
        self, keys: Collection[PartitionKey] | None = None
    ) -> dict[PartitionKey, str]:
        """Return the non-retired partition directories for ``keys`` (or all), sorted by name."""
        partition_dirs = self._all_folders()
        active_keys = set(partition_dirs if keys is None else keys) - self._retired()
        return {key: path for key, path in partition_dirs.items() if key in active_keys}

    def _uncommitted(self) -> list[str]:
        names = self.folder.names()
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith(_UNCOMMITTED_PREFIXES)
        ]

    def _retired(self) -> set[PartitionKey]:
        return set(self.memo.get("retired", []))

    def _record_retired(self, keys: set[PartitionKey]) -> None:
        self.memo.update({"retired": sorted(keys, key=str) or None})

    def _dispose_retired(self) -> None:
        """Pass retired directories to ``dispose`` and stop tracking those that no longer exist."""
        if retired_keys := self._retired():
            for key, path in self._all_folders().items():
                if key in retired_keys:
                    self._dispose(path)
            self._record_retired(retired_keys.intersection(self._all_folders()))

    def _file_paths(self, keys: Collection[PartitionKey]) -> set[str]:
        """List the file paths in a small set of partitions, including retired ones."""
        partition_dirs = (
            [path for key, path in self._all_folders().items() if key in keys]
            if keys
            else []
        )
        return {
            f"{path}/{name}"
            for path in partition_dirs
            for name in Location(self.spark, path).names()
        }

    def _scan(
        self,
        source: str,
        schema: StructType | str,
        keys: Collection[PartitionKey] | None,
        **options: str,
    ) -> DataFrame:
        return self._read(source, schema, self._folders(keys).values(), **options)

    def _read(
        self,
        source: str,
        schema: StructType | str,
        paths: Collection[str],
        **options: str,
    ) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.options(basePath=self.folder.path, **options)
        with shared_listing_tasks(self.spark):
            return reader.load(list(map(escape_glob, paths)), source, schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast to the storage schema, except the partition key, which only appears in paths."""
        data_fields = self.schema.fields[:-1]
        casts = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in data_fields
        ]
        return rows.selectExpr(*casts, self.key)

    def _with_text_key(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.key, F.expr(f"string({self.key})"))

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition key; adaptive query execution splits skewed keys across tasks."""
        return rows.hint("rebalance", self.key)

    def _watch(
        self, rows: DataFrame
    ) -> tuple[DataFrame, Callable[[], set[PartitionKey]]]:
        """Observe the partition keys of ``rows`` during the write to avoid a second scan."""
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.expr(f"CAST(collect_set({self.key}) AS ARRAY<STRING>) AS keys"),
            F.expr(f"count(*) > count({self.key}) AS has_null"),
        )

        def get_observed_keys() -> set[PartitionKey]:
            metrics = observation.get
            return {key or None for key in metrics["keys"]} | (
                {None} if metrics["has_null"] else set()
            )

        return observed_df, get_observed_keys

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._check_claim()
        options = {
            "compression": "snappy",
            "partitionOverwriteMode": "dynamic",
            # With the default ID, Hadoop would also commit the finished tasks of a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        rows.write.options(**options).parquet(
            self.folder.path, mode, partitionBy=self.key
        )

    def _overwrite(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite")

    def _register(self, keys: set[PartitionKey]) -> set[PartitionKey]:
        if self.catalog:
            self.catalog.register(keys)
        return keys

    def _check_claim(self) -> None:
        if self._claim is None:
            raise RuntimeError("Write to a table only inside `with table.writing(...)`")
        self._claim.check()

    def _carry_out(
        self,
        staging_dir: Location,
        manifest: _RewriteManifest,
        layout: Layout | None = None,
    ) -> None:
        """Apply a rewrite manifest. Every step is safe to retry until the manifest is cleared."""
        self._check_claim()
        if manifest.overwrite:
            staged_df = self.spark.read.schema(self.schema).parquet(
                escape_glob(f"{staging_dir}/rows")
            )
            overwrite_df = staged_df.filter(
                null_safe_isin(self.key, manifest.overwrite)
            )
            self._overwrite((layout or self._spread)(overwrite_df))
            self._record_retired(self._retired().difference(manifest.overwrite))
        if manifest.empty:
            self._empty(manifest.empty)
            self.retire(manifest.empty)
        self._register(set(manifest.overwrite if manifest.register else ()))
        self.memo.update(manifest.facts)
        (staging_dir / _MANIFEST_FILE).write_text("")

    def _empty(self, keys: Collection[PartitionKey]) -> None:
        """Truncate partitions by path, since dynamic overwrite skips partitions with no rows."""
        empty_df = empty_frame(self.spark, self.schema).drop(self.key)
        for path in self._folders(keys).values():
            empty_df.write.mode("overwrite").parquet(path, compression="snappy")

    def _resume(self) -> None:
        rewrites_dir = self.folder / _REWRITES_DIR
        for name in rewrites_dir.names():
            staging_dir = rewrites_dir / name
            if manifest := read_json(staging_dir / _MANIFEST_FILE):
                self._carry_out(staging_dir, _RewriteManifest(**manifest))
            self._dispose(staging_dir.path)
        for path in self._uncommitted():
            self._dispose(path)
        self._dispose_retired()
