"""Join per-row annotations back to their documents without shuffling the text.

A row's address is its position in its Parquet file. Operators compute results on narrow rows keyed
by address, so a task that rescans a file needs only that file's annotations, as with deletion
vectors. Addresses also distinguish duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from daylake.llm.tasks import can_reach, resolve_filesystem, ship_library
from daylake.operators.joins import is_broadcastable
from daylake.sources.storage import ScratchDir, materialize, get_shared_dir

ADDRESS_TYPE = "STRUCT<block: BIGINT, row: BIGINT>"

# A task fetches annotations for _BLOCK_ROWS file rows at a time, from a shard of about _SHARD_ROWS.
_BLOCK_ROWS = 1 << 16
_SHARD_ROWS = 1 << 20


def is_addressable(docs: DataFrame) -> bool:
    """Check whether each row of ``docs`` maps to a unique Parquet row, stable across scans."""
    plan = source = docs._jdf.queryExecution().analyzed()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    source = source.child() if source.nodeName() == "SubqueryAlias" else source
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().toString() == "parquet"
        and len(source.relation().inputFiles()) == len(docs._jdf.inputFiles())
        and plan.deterministic()
    )


def ensure_addressable(docs: DataFrame) -> DataFrame:
    """Return ``docs`` if it is read directly from Parquet, otherwise a materialized copy."""
    return docs if is_addressable(docs) else materialize(docs, "documents")


def row_address(docs: DataFrame) -> Column:
    """Return the ``address`` column for addressable ``docs``."""
    metadata = docs.metadataColumn("_metadata")
    block = F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / _BLOCK_ROWS)
    )
    return F.struct(block.alias("block"), metadata["row_index"].alias("row")).alias(
        "address"
    )


def join_by_address(
    docs: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join addressable ``docs`` to a materialized ``lookup`` table with one row per ``address``.

    Supports inner, left and anti joins. A small lookup table is broadcast. A large one is sharded
    into the shared directory for tasks to read, so the documents are shuffled only if PyArrow
    cannot access that directory.
    """
    join_key = "_" * max(map(len, docs.columns)) + "address"
    keyed_docs = docs.withColumn(join_key, row_address(docs))
    can_broadcast = is_broadcastable(lookup)
    if can_broadcast or not can_reach(get_shared_dir(docs.sparkSession).uri):
        right = F.broadcast(lookup) if can_broadcast else lookup
        return keyed_docs.join(
            right, keyed_docs[join_key] == right["address"], how
        ).drop(join_key)
    matched_row = _lookup_by_address(lookup, F.col(join_key))
    if how == "anti":
        return keyed_docs.where(matched_row.isNull()).drop(join_key)
    inline_fn = F.inline_outer if how == "left" else F.inline
    return keyed_docs.select(
        "*", inline_fn(F.array_compact(F.array(matched_row)))
    ).drop(join_key)


def drop_by_address(docs: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Anti-join addressable ``docs`` to ``rows_to_drop`` on ``address``, keeping all columns."""
    return join_by_address(
        docs, materialize(rows_to_drop.select("address"), "dropped"), "anti"
    )


def _lookup_by_address(lookup: DataFrame, address: Column) -> Column:
    """Return the ``lookup`` row for ``address`` as a struct, or null if there is none.

    Only the addresses are sent to the Python worker, not the documents.
    """
    n_shards = math.ceil(lookup.count() / _SHARD_ROWS)
    row_type = to_arrow_type(lookup.schema)
    shards_dir = ScratchDir(lookup.sparkSession, "facts").folder / "shards"
    sharded = lookup.selectExpr(
        "address.*", "struct(*) AS fact", f"pmod(address.block, {n_shards}) AS shard"
    )
    sharded.repartition("shard").write.partitionBy("shard").parquet(shards_dir.path)
    uri = shards_dir.uri
    ship_library(lookup.sparkSession)

    @F.arrow_udf(lookup.schema)
    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_block = lru_cache(1)(lambda block: _read_block(uri, block, n_shards))
        for addresses in batches:
            blocks = addresses.field("block").to_numpy()
            rows = addresses.field("row")
            for indices in np.split(
                np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1
            ):
                if block_table := read_block(int(blocks[indices[0]])):
                    positions = pc.index_in(
                        rows.take(indices), block_table["row"].combine_chunks()
                    )
                    yield block_table["fact"].take(positions).combine_chunks().cast(
                        row_type
                    )
                else:
                    yield pa.nulls(len(indices), row_type)

    return fetch(address)


def _read_block(uri: str, block: int, n_shards: int) -> pa.Table | None:
    fs, shards_dir = resolve_filesystem(uri)
    try:
        shard_path = f"{shards_dir}/shard={block % n_shards}"
        return pq.read_table(
            shard_path, filesystem=fs, filters=pc.field("block") == block
        )
    except FileNotFoundError:
        # An empty shard has no directory, but a missing parent means the whole table is missing.
        if fs.get_file_info(shards_dir).type != FileType.Directory:
            raise
        return None
