"""Look up table rows for any number of keys, using Bloom filters to avoid a full-table shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions.names import null_safe_isin
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.portions import batch_by_size
from daylake.sources.storage import ScratchDir

# Maximum number of 64-bit words per Bloom filter, which caps the broadcast size for any input.
FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


class BloomFilterProbe:
    """Looks up keys in a table, searching for each key only in its own partition.

    The lookup keys are built into Bloom filters that are broadcast to the scan. Each key is hashed
    with its partition, so an old daily partition is probed only for its few late-arriving keys.
    Large key sets are split by partition into several filters, applied sequentially, so each
    partition is read once. The false positive rate is high only when a single partition has many
    millions of lookup keys.

    Args:
        lookup_df: Rows with the table's partition key and the columns that ``key_hash`` needs.
        key_hash: A 64-bit hash that is equal for a lookup row and its matching stored rows.
        scratch_dir: A scratch directory, which must exist for as long as the results are in use.
        lookup_hash: The equivalent hash for ``lookup_df``, if it uses different columns.
    """

    def __init__(
        self,
        table: PartitionedTable,
        lookup_df: DataFrame,
        key_hash: Column,
        scratch_dir: ScratchDir,
        lookup_hash: Column | None = None,
    ):
        self._table, self._scratch = table, scratch_dir
        partition_col = F.col(table.key).cast("string")
        self._hash = F.xxhash64(partition_col, key_hash).alias("_hash")
        probe_hash = F.xxhash64(
            partition_col, key_hash if lookup_hash is None else lookup_hash
        )
        self._keys = scratch_dir.save(
            lookup_df.select(partition_col, probe_hash.alias("_hash")), "probe-keys"
        )
        self._counts = dict(self._keys.groupBy(table.key).count().collect())
        self.partitions = set(self._counts)
        self.n_keys = sum(self._counts.values())

    def rows(self, *columns: Column | str) -> DataFrame:
        """Return all matching rows plus any false positives, with all columns by default."""
        batches = self._portions()
        batch_dfs = (
            self._sift(batch).select(*columns or "*") for batch in batches or [[]]
        )
        if len(batches) > 1:
            batch_dfs = (
                self._scratch.save(df, f"probe-{i}") for i, df in enumerate(batch_dfs)
            )
        return reduce(DataFrame.union, batch_dfs)

    def split(self) -> Iterator[tuple[list[str | None], DataFrame, DataFrame]]:
        """Yield each rewrite batch's partition keys, subset of :meth:`rows`, and unmatched rows."""
        for batch in self._portions():
            for partitions in self._table.portions(batch):
                yield partitions, self._sift(partitions), self._sift(
                    partitions, "left_anti"
                )

    def _portions(self) -> list[list[str | None]]:
        stored_partitions = sorted(self.partitions & self._table.stored_keys(), key=str)
        return list(
            batch_by_size(
                stored_partitions, self._counts.get, FILTER_WORDS * _KEYS_PER_WORD
            )
        )

    def _sift(self, partitions: list[str | None], how: str = "left_semi") -> DataFrame:
        word_index = F.expr(
            f"pmod(shiftright(_hash, {6 * _BITS_PER_KEY}), {FILTER_WORDS})"
        )
        bit_positions = (
            f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
        )
        mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        keys_df = self._keys.filter(null_safe_isin(self._table.key, partitions))
        bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        stored_df = self._table.stored(partitions).select("*", self._hash)
        might_contain = (word_index == F.col("_word")) & F.expr(
            f"(({mask}) & ~_bits) = 0"
        )
        return stored_df.join(F.broadcast(bloom_df), might_contain, how).drop("_hash")
