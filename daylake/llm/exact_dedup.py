"""Incremental exact deduplication of a corpus.

Previously accepted documents are stored in immutable snapshots. A new batch's digests are
prefiltered with each snapshot's binary fuse filters, and only the positives are looked up in its
index buckets. Duplicates within the batch are grouped separately. A digest match only identifies
candidates: duplicates are confirmed by comparing bytes, for which each task shuffles one copy of
each candidate text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.addresses import (
    ADDRESS_TYPE,
    row_address,
    ensure_addressable,
    drop_by_address,
    is_addressable,
    join_by_address,
)
from daylake.llm.corpus import read_corpus, text_bytes, union_all
from daylake.llm.fuse_filter import FuseFilter
from daylake.llm.tasks import map_chunks
from daylake.operators.joins import (
    detect_skewed_keys,
    join_lookup,
    join_stored_lookup,
    get_shuffle_partitions,
)
from daylake.sources.frames import empty_frame
from daylake.sources.storage import ScratchDir, escape_glob, materialize

Digest = Callable[[Column], Column]

# Maximum number of digests stored in one filter, or probed against it at once.
BUCKET_KEYS = 1 << 20

_INDEX_SCHEMA = f"doc_id BIGINT, digest BINARY, address {ADDRESS_TYPE}"
_FILTER_SCHEMA = "bucket INT, seed INT, segment_length INT, slots BINARY"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_texts(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the binary ``text`` from ``docs`` to materialized ``entries``, joining on ``address``."""
    return join_by_address(docs.select(text_bytes().alias("text")), entries)


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).cast("int").alias("bucket")


def _build_filters(buckets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    filters = [
        FuseFilter.build(keys.values.to_numpy().view(np.uint64))
        for keys in buckets["keys"]
    ]
    yield pa.record_batch(
        {
            "bucket": buckets["bucket"],
            "seed": pa.array([fuse.seed for fuse in filters], pa.int32()),
            "segment_length": pa.array(
                [fuse.segment_length for fuse in filters], pa.int32()
            ),
            "slots": pa.array([fuse.table.tobytes() for fuse in filters]),
        }
    )


def _probe_filters(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for key_list, row in zip(
        probes["keys"], probes.drop_columns("keys").to_pylist(), strict=True
    ):
        table = np.frombuffer(row["slots"], "<u2")
        fuse = FuseFilter(row["seed"], row["segment_length"], table)
        keys = key_list.values.to_numpy()
        yield pa.record_batch({"key": keys[fuse.contains(keys.view(np.uint64))]})


class Snapshot:
    """An immutable Parquet table of documents at a fixed location, with its persisted index.

    The index stores no text. Each bucket maps digests to row addresses and has its own filter.
    """

    def __init__(self, docs: DataFrame, index_dir: str):
        spark = docs.sparkSession
        escaped_dir = escape_glob(index_dir)
        reader = spark.read.schema(f"{_INDEX_SCHEMA}, bucket INT")
        self._docs = docs
        self._buckets = reader.parquet(f"{escaped_dir}/buckets")
        filters = spark.read.schema(f"{_FILTER_SCHEMA}, n_buckets INT").parquet(
            f"{escaped_dir}/filters"
        )
        self._filters = filters.drop("n_buckets")
        self._n_buckets = filters.agg(F.max("n_buckets")).first()[0] or 1

    @classmethod
    def write(
        cls, docs: DataFrame, match_results: DataFrame, index_dir: str
    ) -> Snapshot:
        """Index the ``docs`` kept by :func:`match_batch`. ``index_dir`` must be a new directory."""
        if not is_addressable(docs):
            raise ValueError(
                "The documents of a snapshot must be read straight from Parquet"
            )
        entries = match_results.filter("kept").select(
            F.col("doc_id").cast("long"), "digest", "address"
        )
        n_buckets = max(
            math.ceil(entries.count() / BUCKET_KEYS), get_shuffle_partitions(docs)
        )
        buckets = entries.select("*", _bucket(n_buckets)).repartition("bucket")
        buckets.write.partitionBy("bucket").parquet(f"{index_dir}/buckets")
        keys = buckets.groupBy("bucket").agg(
            F.collect_list(F.xxhash64("digest")).alias("keys")
        )
        filters = map_chunks(keys, _build_filters, "keys", _FILTER_SCHEMA)
        filters.withColumn("n_buckets", F.lit(n_buckets)).write.parquet(
            f"{index_dir}/filters"
        )
        return cls(docs, index_dir)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the ``digests`` that pass the filters. Input must be materialized and distinct."""
        n_slices = max(1, math.ceil(digests.count() / BUCKET_KEYS / self._n_buckets))
        keyed = digests.select("digest", F.xxhash64("digest").alias("key"))
        slices = keyed.groupBy(_bucket(self._n_buckets * n_slices))
        probes = slices.agg(F.collect_set("key").alias("keys"))
        probes = probes.withColumn("bucket", F.col("bucket") % self._n_buckets)
        probes = probes.join(self._filters, "bucket")
        positives = map_chunks(probes, _probe_filters, "keys", "key BIGINT")
        return join_stored_lookup(
            keyed, materialize(positives, "passed"), ["key"], "left_semi"
        ).drop("key")

    def holders(self, digests: DataFrame) -> DataFrame:
        """Return the index entries matching ``digests``, each with its ``text``.

        Only buckets with filter positives are scanned. Text is read only if the index has a match.
        """
        positives = self.screen(digests).select("digest", _bucket(self._n_buckets))
        positives = materialize(positives, "positives")
        bucket_ids = positives.agg(
            F.array_join(F.collect_set("bucket").cast("array<string>"), ",")
        )
        buckets = self._buckets.filter(
            f"bucket IN ({bucket_ids.first()[0] or 'NULL'})"
        ).drop("bucket")
        entries = join_stored_lookup(
            buckets, positives.select("digest"), ["digest"], "left_semi"
        )
        entries = materialize(entries, "entries")
        if not (n_entries := entries.count()):
            return entries.withColumn("text", F.lit(b""))
        matches = materialize(_with_texts(self._docs, entries), "held")
        if matches.count() != n_entries:
            raise ValueError(
                "The files of a snapshot have changed or moved since it was indexed"
            )
        return matches


def match_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), digest: Digest = sha256
) -> DataFrame:
    """Match each row of ``batch`` against the snapshots and the rest of the batch.

    Returns ``doc_id``, ``digest``, ``address``, ``keep_id`` and ``kept`` for each row. If a text
    already exists in a snapshot, that document is retained and supplies the ``keep_id``. For a new
    text, one row with the largest id is kept; null ids rank lowest. ``digest`` maps bytes to bytes
    and must be the function used to build the snapshots.
    """
    batch = ensure_addressable(batch.select("doc_id", "text"))
    entries = batch.select(
        "doc_id", digest(text_bytes()).alias("digest"), row_address(batch)
    )
    entries = materialize(entries, "digests")
    digest_counts = materialize(entries.groupBy("digest").count(), "groups")
    empty = empty_frame(batch.sparkSession, f"{_INDEX_SCHEMA}, text BINARY")
    existing = union_all(
        [empty, *(snapshot.holders(digest_counts) for snapshot in snapshots)]
    )
    candidates = (
        digest_counts.filter("count > 1")
        .select("digest")
        .union(existing.select("digest"))
    )
    candidates = materialize(candidates.distinct(), "suspects")
    unique = join_stored_lookup(entries, candidates, ["digest"], "left_anti").select(
        "*", _dedup_priority(False)
    )
    match_results = unique.unionByName(
        _resolve_candidates(batch, _filter_by_digests(entries, candidates), existing)
    ).selectExpr(
        *entries.columns,
        "winner.doc_id AS keep_id",
        "NOT winner.old AND winner.address = address AS kept",
    )
    return materialize(match_results, "verdicts")


def _filter_by_digests(entries: DataFrame, digests: DataFrame) -> DataFrame:
    return materialize(
        join_stored_lookup(entries, digests, ["digest"], "left_semi"), "nominees"
    )


def _dedup_priority(in_snapshot: bool) -> Column:
    """Build the ``winner`` sort key. Among rows with the same text, the highest key is kept."""
    return F.struct(F.lit(in_snapshot).alias("old"), "doc_id", "address").alias(
        "winner"
    )


def _resolve_candidates(
    batch: DataFrame, candidates: DataFrame, existing: DataFrame
) -> DataFrame:
    """Add each candidate's ``winner``: the highest-priority row with byte-identical text.

    Digests that map to a single text are joined on the digest alone. The text is added to the join
    key only for hash collisions.
    """

    def max_priority_by_text(rows: DataFrame) -> DataFrame:
        combined = rows.select("*", _dedup_priority(False)).unionByName(
            existing.select("*", _dedup_priority(True))
        )
        return combined.groupBy("digest", "text").agg(F.max("winner").alias("winner"))

    per_digest = max_priority_by_text(_with_texts(batch, candidates)).groupBy("digest")
    per_digest = per_digest.agg(
        F.max("winner").alias("winner"), F.count("*").alias("n_texts")
    )
    per_digest = materialize(per_digest, "winners")
    resolved = join_stored_lookup(
        candidates, per_digest.filter("n_texts = 1").drop("n_texts"), ["digest"]
    )
    collisions = per_digest.filter("n_texts > 1").select("digest")
    if collisions.isEmpty():
        return resolved
    colliding = _filter_by_digests(candidates, collisions)
    rows = _with_texts(batch, colliding)
    skewed_keys = detect_skewed_keys(colliding, ["digest"])
    resolved_by_text = join_lookup(
        rows, max_priority_by_text(rows), ["digest", "text"], heavy=skewed_keys
    )
    return resolved.unionByName(resolved_by_text.drop("text"))


def _batches(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``docs`` into id ranges of roughly equal size, in descending order with nulls last."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [docs]
    doc_id, bounds = F.col("doc_id"), sorted(set(bounds), reverse=True)
    inner_ranges = [(doc_id > low) & (doc_id <= high) for high, low in pairwise(bounds)]
    ranges = [
        doc_id > bounds[0],
        *inner_ranges,
        (doc_id <= bounds[-1]) | doc_id.isNull(),
    ]
    return [docs.filter(condition) for condition in ranges]


def _match_in_batches(docs: DataFrame, n_batches: int, digest: Digest) -> DataFrame:
    scratch = ScratchDir(docs.sparkSession, "snapshots")
    *earlier_batches, last_batch = _batches(docs, n_batches)
    snapshots, match_results = [], []
    for batch_id, batch in enumerate(earlier_batches):
        match_results.append(match_batch(batch, snapshots, digest))
        snapshots.append(
            Snapshot.write(batch, match_results[-1], scratch.path(str(batch_id)))
        )
    return union_all([*match_results, match_batch(last_batch, snapshots, digest)])


def find_duplicates(
    docs: DataFrame, n_batches: int = 2, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Among rows with identical text, the one with the largest id is kept. The table is processed in
    ``n_batches`` descending id ranges, each of which becomes a snapshot for later batches; the
    batch count does not affect the result. Null text is treated as empty, and null ids rank lowest.
    Rows with the same id and text are counted separately, and at most one of them is kept.
    """
    match_results = _match_in_batches(
        ensure_addressable(docs.select("doc_id", "text")), n_batches, digest
    )
    match_results = match_results.withColumn("group", F.struct("digest", "keep_id"))
    group_sizes = materialize(
        match_results.groupBy("group").count().filter("count > 1"), "sizes"
    )
    return join_stored_lookup(match_results, group_sizes, ["group"], "left").selectExpr(
        "doc_id", "keep_id", "coalesce(count, 1) AS group_size", "kept", "digest"
    )


def remove_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Keep exactly one row of ``docs`` per distinct text, as chosen by :func:`find_duplicates`."""
    docs = ensure_addressable(docs)
    return drop_by_address(
        docs, _match_in_batches(docs, n_batches, sha256).filter("NOT kept")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
