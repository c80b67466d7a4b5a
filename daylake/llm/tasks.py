"""Helpers for running NumPy code in Spark tasks on size-limited chunks of text."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import daylake
from daylake.sources.portions import batch_by_size
from daylake.sources.storage import ScratchDir

# Maximum input size per chunk; a larger row is processed on its own. Each row counts as at least
# _ROW_BYTES, so that chunks of empty texts are bounded too.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    package_dir = Path(daylake.__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Create the archive outside any scratch scope, as executors added later also need to fetch it.
    zip_path = (
        Context().run(ScratchDir, spark, "code").folder
        / f"daylake-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark ``uri`` to a PyArrow filesystem and path for use in Python tasks."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def can_reach(uri: str) -> bool:
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def _iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that split texts, or lists of 64-bit numbers, into size-limited chunks."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 8)
    else:
        sizes = pc.binary_length(values)
    row_bytes = np.maximum(sizes.fill_null(0).to_numpy(), _ROW_BYTES).tolist()
    for indices in batch_by_size(
        range(len(values)), row_bytes.__getitem__, CHUNK_BYTES
    ):
        yield slice(indices[0], indices[-1] + 1)


def apply_to_bytes(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to chunks of ``column`` cast to binary, returning a ``return_type`` column.

    Nulls are passed as empty bytes.
    """
    ship_library(spark)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunk_slices(batch):
                yield func(batch[chunk].to_pylist())

    return process_batches(F.coalesce(column.cast("binary"), F.lit(b"")))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    sizing_col: str,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``df``, chunked by the byte size of ``sizing_col``."""
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunk_slices(batch[sizing_col]):
                yield from func(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists by ``parent_indices``, which must be in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
