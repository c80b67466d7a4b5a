"""Utilities for directories and small control files on any Hadoop-compatible file system.

The library only deletes paths it created in the same run, which :class:`ScratchDir` enforces.
Any other obsolete path is passed to a caller-supplied :data:`Dispose` callback.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

Dispose = Callable[[str], None]

# Maximum number of directory listing entries held in Python at once.
LISTING_PAGE = 25_000

# File systems that update a directory's mtime when an entry is added or removed.
_DIR_MTIME_SCHEMES = ("file:", "hdfs:")

_scoped_scratch_dirs: ContextVar[list[ScratchDir]] = ContextVar("made_in_scope")


def report_unused(path: str) -> None:
    """Warn about an unused directory without deleting it. This is the default :data:`Dispose`."""
    logger.warning(
        "No longer part of its table, and left for its owner to remove: %s", path
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    @property
    def uri(self) -> str:
        """The percent-encoded path, in the same format as Spark's ``_metadata.file_path``."""
        return self._java("org.apache.hadoop.fs.Path")(self.path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create folder {self}")

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List a small directory's direct children, including empty files, or ``[]`` if missing."""
        return self._names(self._statuses()) if self.exists() else []

    def listing(self) -> Iterator[pa.Table]:
        """Yield the direct children of a directory of any size, in one or more pages."""
        statuses = self._statuses()
        n_entries = statuses.size()
        for start in range(0, max(n_entries, 1), LISTING_PAGE):
            page = statuses.subList(start, min(start + LISTING_PAGE, n_entries))
            yield pa.table(
                {
                    "name": pa.array(self._names(page), pa.string()),
                    "is_directory": self._property(page, "isDirectory").cast(
                        pa.bool_()
                    ),
                    "size_bytes": self._property(page, "getLen").cast(pa.int64()),
                    "modified_ms": self._property(page, "getModificationTime").cast(
                        pa.int64()
                    ),
                }
            )

    def stamp(self) -> str:
        """Return a fingerprint that changes when a directory entry is added or removed."""
        if self.path.startswith(_DIR_MTIME_SCHEMES) and self.exists():
            return f"changed-{self.modified_at()}"
        statuses = self._statuses()
        return f"names-{statuses.size()}-{statuses.hashCode()}"

    def _statuses(self) -> JavaObject:
        iterators = self._java("org.apache.commons.collections4.IteratorUtils")
        status_array = self._fs.listStatus(self._path) if self.exists() else None
        return iterators.toList(iterators.getIterator(status_array))

    def _names(self, statuses: JavaObject) -> list[str]:
        paths = self._call_each(statuses, "FileStatus", "getPath")
        return self._texts(self._call_each(paths, "Path", "getName"))

    def _property(self, statuses: JavaObject, getter: str) -> pa.Array:
        return pa.array(
            self._texts(self._call_each(statuses, "FileStatus", getter)), pa.string()
        )

    def _call_each(
        self, objects: JavaObject, hadoop_class: str, getter: str
    ) -> JavaObject:
        """Map a getter over a list inside the JVM to avoid a slow Py4J call per element."""
        load_class = self._java("py4j.reflection.ReflectionUtil").classForName
        method = load_class(f"org.apache.hadoop.fs.{hadoop_class}").getMethod(
            getter, None
        )
        transformer = self._java(
            "java.lang.invoke.MethodHandleProxies"
        ).asInterfaceInstance(
            load_class("org.apache.commons.collections4.Transformer"),
            self._java("java.lang.invoke.MethodHandles")
            .publicLookup()
            .unreflect(method),
        )
        collections = self._java("org.apache.commons.collections4.CollectionUtils")
        return collections.collect(objects, transformer)

    def _texts(self, values: JavaObject) -> list[str]:
        joined = self._java("org.apache.commons.lang3.StringUtils").join(values, "//")
        return joined.split("//") if joined else []

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the directory for intermediate tables, which must be accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, f"file:{tempfile.gettempdir()}")


class ScratchDir:
    """A new, uniquely named scratch directory owned by the current run.

    By default it lives in the shared directory until it is removed or the application exits, so
    lazy DataFrames can keep reading from it. With an explicit ``parent`` it outlives the
    application, so a later run can resume from it.
    """

    def __init__(self, spark: SparkSession, label: str, parent: Location | None = None):
        self.spark = spark
        self.folder = (
            parent or get_shared_dir(spark)
        ) / f"daylake-{label}-{uuid.uuid4().hex}"
        self.folder.make_folder()
        if parent is None:
            self.folder._fs.deleteOnExit(self.folder._path)
            _scoped_scratch_dirs.get([]).append(self)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate lineage and survive executor loss.

        This also gives the planner the actual size, so the result is only broadcast if it is small.
        """
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(escape_glob(self.path(name)))

    def remove(self, path: str | None = None) -> None:
        """Delete the directory or a path inside it. Raise ``ValueError`` for any other path."""
        target = self.folder if path is None else Location(self.spark, path)
        if not f"{target}/".startswith(f"{self.folder}/"):
            raise ValueError(f"{target} was not made by this run")
        target._fs.delete(target._path, True)
        target._fs.cancelDeleteOnExit(target._path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory so it is computed only once.

    The table is deleted when the application or the enclosing :func:`scratch_scope` exits.
    """
    return ScratchDir(df.sparkSession, label).save(df, "rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's shared scratch directories on exit. Write out any results before then."""
    scratch_dirs: list[ScratchDir] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch in scratch_dirs:
            scratch.remove()


class ExclusiveFile:
    """An empty file that at most one caller can create, and that only its creator deletes."""

    def __init__(self, location: Location):
        """Create the file, or raise ``FileExistsError`` if it already exists."""
        self.location = location
        if location.path.startswith("file:"):
            # Hadoop's local file system checks and creates in two steps; this call is atomic.
            open(location._path.toUri().getPath(), "x").close()
            return
        try:
            location._fs.create(location._path, False).close()
        except Exception as error:
            if location.exists():
                raise FileExistsError(location.path) from error
            raise

    def remove(self) -> None:
        self.location._fs.delete(self.location._path, False)
