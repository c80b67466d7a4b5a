"""Write web pages to WARC archives and recover records from potentially corrupt archives."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daylake.llm.addresses import row_address, ensure_addressable, join_by_address
from daylake.llm.corpus import read_corpus, text_bytes
from daylake.llm.tasks import (
    CHUNK_BYTES,
    apply_to_bytes,
    map_chunks,
    resolve_filesystem,
)
from daylake.llm.warc_salvage import MAX_RECORD_BYTES, ArchiveEntry, SalvageReader
from daylake.operators.joins import join_stored_lookup
from daylake.sources.portions import batch_by_size
from daylake.sources.storage import Location, ScratchDir, escape_glob, materialize

# Duplicate payloads of at least this size are stored once and referenced by revisit records.
MIN_REVISIT_BYTES = 100
# Spark loads archives up to this size as a single value. Larger ones are streamed within the task.
INLINE_BYTES = 64 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
_URL_ESCAPES = {" ": "%20", "\t": "%09", "\r": "%0D", "\n": "%0A", "WARC/": "WAR%43/"}
_RECORD_END = "\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(id_column: str) -> Column:
    return F.format_string("<urn:page:%s:sha256:%s>", id_column, "digest")


def _target_uri() -> Column:
    """Return the URL, escaped so that it cannot inject a header field or version line."""
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for unescaped, escaped in _URL_ESCAPES.items():
        url = F.replace(url, F.lit(unescaped), F.lit(escaped))
    return url


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate page's ``address`` and the id of its original, ``first_id``."""
    digests = pages.where(F.length("payload") >= min_bytes).select(
        "page_id", row_address(pages), F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = materialize(digests, "digests")
    groups = digests.groupBy("digest").agg(
        F.expr("min(page_id) first_id"), F.expr("count(*) size")
    )
    duplicate_digests = materialize(groups.where("size > 1").drop("size"), "payloads")
    revisits = join_stored_lookup(digests, duplicate_digests, ["digest"]).where(
        "NOT page_id <=> first_id"
    )
    return materialize(revisits.select("address", "first_id"), "revisits")


def _build_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Serialize each page to a binary WARC ``record``, without the trailing blank lines."""
    pages = ensure_addressable(
        pages.select("page_id", "url", text_bytes("html").alias("payload"))
    )
    pages = join_by_address(pages, _find_revisits(pages, min_revisit_bytes), "left")
    is_revisit = F.col("first_id").isNotNull()
    http_headers = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    blocks = pages.withColumns({"digest": F.sha2("payload", 256), "block": block})
    return blocks.select(F.concat(header.cast("binary"), "block").alias("record"))


def _gzip_without_last_byte(records: list[bytes]) -> pa.Array:
    """Gzip each record, omitting the final zero byte that Spark's text writer adds as a separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero
    from 16 MiB up, in which case an empty member is appended.
    """
    members = (
        zlib.compress(record + _RECORD_END.encode(), wbits=31) for record in records
    )
    zero_terminated = (
        member + zlib.compress(b"", wbits=31) if member[-1] else member
        for member in members
    )
    return pa.array([member[:-1] for member in zero_terminated], pa.binary())


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response and the rest become revisits. Rows tied for that id are all responses, and null ids
    sort last. Null html becomes an empty payload and a missing URL becomes ``about:blank``. Spark's
    writer commits one archive per task, so a lost executor leaves no partial or duplicate files.
    """
    spark = pages.sparkSession
    records = _build_records(pages, captured_at or datetime.now(UTC), min_revisit_bytes)
    record = F.col("record")
    separator = _RECORD_END
    suffix = ".warc"
    if compress:
        record = apply_to_bytes(spark, _gzip_without_last_byte, record, "binary")
        separator, suffix = "\0", ".warc.gz"
    records.select(record.cast("string")).write.text(
        archive_dir, compression="none", lineSep=separator
    )
    location = Location(spark, archive_dir)
    for name in location.names():
        if name.endswith(".txt"):
            (location / name).rename(location / (name.removesuffix(".txt") + suffix))


def _estimate_entry_bytes(entry: ArchiveEntry) -> int:
    return len(entry.payload or b"") + 1024


def _salvage_files(
    files: pa.RecordBatch, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for uri, content in zip(files["uri"].to_pylist(), files["content"], strict=True):
        if content.is_valid:
            file = pa.BufferReader(content.as_buffer())
        else:
            filesystem, path = resolve_filesystem(uri)
            file = filesystem.open_input_file(path)
        with file:
            entries = SalvageReader(file, max_record_bytes).entries()
            for batch in batch_by_size(entries, _estimate_entry_bytes, 4 * CHUNK_BYTES):
                columns = map(list, zip(*batch, strict=True))
                yield pa.record_batch(
                    [[uri] * len(batch), *columns], schema=_ENTRY_SCHEMA
                )


def read_archives(
    spark: SparkSession,
    archive_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files, one row per record or quarantined gap.

    All rows have ``archive``, ``offset`` and ``length``. A gap (corrupt byte range) has its first
    error in ``problem``. A record has a null ``problem``, ``headers`` keyed by lowercase name,
    ``http_headers`` and ``payload``. Archives larger than ``inline_bytes`` must be on a filesystem
    that pyarrow can open.
    """
    files = spark.read.format("binaryFile").load(
        escape_glob(archive_dir),
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    uri = F.col("_metadata.file_path").alias("uri")
    is_small = F.col("length") <= inline_bytes
    sources = files.where(is_small).select(uri, "content")
    sources = sources.unionByName(
        files.where(~is_small).select(uri), allowMissingColumns=True
    )
    parse_files = partial(_salvage_files, max_record_bytes=max_record_bytes)
    return map_chunks(sources, parse_files, "content", from_arrow_schema(_ENTRY_SCHEMA))


def salvage_archives(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the archives' records and quarantined gaps to Parquet in one pass, and return both."""
    entries = read_archives(spark, archive_dir)
    entries = entries.withColumn("kind", F.expr("if(problem IS NULL, 'record', 'gap')"))
    entries.write.partitionBy("kind").parquet(output_dir)
    stored = spark.read.schema(entries.schema).parquet(escape_glob(output_dir))
    gaps = stored.where("kind = 'gap'").select("archive", "offset", "length", "problem")
    return stored.where("kind = 'record'").drop("kind", "problem"), gaps


def list_pages(entries: DataFrame) -> DataFrame:
    """List the ``page_id``, payload size and digest of records written by :func:`write_archives`.

    A revisit gets its size and digest from the response it ``refers_to``, or null if that is missing.
    """
    records = entries.where("problem IS NULL").selectExpr(
        "try_cast(headers['page-id'] AS BIGINT) AS page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
    )
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_ids = materialize(revisits.select("response_id").distinct(), "wanted")
    originals = join_stored_lookup(
        responses, referenced_ids, ["response_id"], "left_semi"
    ).drop("record_type")
    originals = originals.withColumnRenamed("page_id", "refers_to").distinct()
    resolved = join_stored_lookup(
        revisits, materialize(originals, "originals"), ["response_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to the shared scratch directory, then read them back and list them."""
    with ScratchDir(spark, "archives") as scratch:
        write_archives(read_corpus(spark, data_dir, "pages"), scratch.path("warc"))
        return list_pages(read_archives(spark, scratch.path("warc")))


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, first_id, NULL) AS refers_to
FROM payloads
"""
