"""Tests for WARC reading, writing and recovery, using synthetic pages and corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import duckdb
import pyarrow as pa
import pytest

from daylake.llm import warc
from daylake.llm.warc_salvage import SalvageReader
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, random_text

BLOCKS = [random_text(20 + 900 * (n == 3), seed=n).encode() for n in range(6)]


def record(block, digest=True):
    checksum = base64.b32encode(hashlib.sha1(block).digest())
    lines = [
        b"WARC/1.0",
        b"WARC-Type: resource",
        b"WARC-Record-ID: <urn:x>",
        b"WARC-Date: 2024",
    ]
    lines += [b"WARC-Block-Digest: sha1:" + checksum] * digest
    return b"\r\n".join(
        [*lines, b"Content-Length: %d" % len(block), b"", block, b"", b""]
    )


def salvage(content, **options):
    return list(SalvageReader(pa.BufferReader(content), **options).entries())


def expected_pages(pages):
    return pages.query("pages", warc.ARCHIVE_ROUND_TRIP_SQL).fetchall()


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_recovers_all_intact_records_after_random_corruption(pack):
    encoded_records = [pack(record(block)) for block in BLOCKS]
    archive = b"".join(encoded_records)
    rng = random.Random(0)
    for _ in range(400):
        start = rng.randrange(len(archive))
        end = start + rng.choice([0, 1, 30, 300, len(archive)])
        noise = rng.choice(
            [b"", rng.randbytes(9000), b"\x1f\x8b\x08junk", b"WARC/1.0\r\nx"]
        )
        corrupted = archive[:start] + noise + archive[end:]
        entries = salvage(corrupted)
        recovered = [entry.payload for entry in entries if not entry.problem]
        assert {
            b for b, raw in zip(BLOCKS, encoded_records) if raw in corrupted
        } <= set(recovered)
        assert recovered == [block for block in BLOCKS if block in recovered]
        boundaries = [0, *(entry.offset + entry.length for entry in entries)]
        assert [*(entry.offset for entry in entries), len(corrupted)] == boundaries


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk", "no version line"),
        (record(b"abc")[:30], "truncated header"),
        (record(b"abc").replace(b"WARC-Date:", b"WARC-Date"), "malformed header"),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "malformed header"),
        (
            record(b"abc").replace(b"Length: 3", b"Length: 99999999999"),
            "wrong content length",
        ),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(bytes(2000)), "oversized record"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(bytes(2000)), "oversized gzip member"),
        (gzip.compress(record(b"abc").replace(b"abc", b"abd")), "wrong block digest"),
    ],
)
def test_gap_reports_byte_range_and_failed_check(damaged, problem):
    gap, recovered = salvage(damaged + record(b"next"), max_record_bytes=1000)
    assert gap[:3] == (0, len(damaged), problem) and recovered.payload == b"next"


def test_handles_nested_archives_and_multi_record_gzip_members():
    nested = record(b"inner") + gzip.compress(record(b"inner"))
    content = record(nested, digest=False) + gzip.compress(record(b"a") + record(b""))
    assert [entry.payload for entry in salvage(content)] == [nested, b"a", b""]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_exactly(spark, tmp_path, rows, compress):
    urls = [
        None,
        "",
        "http://x/a b\r\n\r\nWARC-Type: forged",
        "http://x/WARC/1.0",
        "http://é/",
    ]
    size_cases = (
        [(n, text) for n in (None, 11, 10, 12) for text in ("é" * 50, "x" * 99)]
        if rows
        else []
    )
    pages = [
        (n, urls[i % 5], html) for i, (n, html) in enumerate(rows + size_cases * 2)
    ]
    pages = make_documents(spark, pages, "page_id url html")
    warc.write_archives(pages, f"{tmp_path}/a [1]", compress=compress)
    entries_df = warc.read_archives(spark, f"{tmp_path}/a [1]", inline_bytes=5000)
    assert entries_df.filter("problem IS NOT NULL").isEmpty()
    table = duckdb.from_arrow(pages.select("page_id", "html").toArrow())
    assert_same_rows(warc.list_pages(entries_df), expected_pages(table))


def test_writes_standard_gzip_with_record_over_16_mib(spark, tmp_path):
    pages = [(1, "http://a/", "x" * (17 << 20)), (2, "http://b/", "<p>é</p>")]
    warc.write_archives(
        make_documents(spark, pages, "page_id url html").coalesce(1), f"{tmp_path}/out"
    )
    (archive,) = tmp_path.glob("out/*.warc.gz")
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        "<p>é</p>\r\n\r\n".encode()
    )
    assert [len(entry.payload) for entry in salvage(archive.read_bytes())] == [
        17 << 20,
        9,
    ]


def test_salvage_writes_recovered_records_and_logs_gaps(spark, tmp_path):
    (tmp_path / "in").mkdir()
    first, second = (gzip.compress(record(block)) for block in BLOCKS[:2])
    (tmp_path / "in/a.warc.gz").write_bytes(b"junk" + first + second[:-5])
    (tmp_path / "in/b.warc").write_bytes(record(BLOCKS[2]))
    records_df, gaps_df = warc.salvage_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert_same_rows(records_df.select("payload"), [(BLOCKS[0],), (BLOCKS[2],)])
    truncated_span = 4 + len(first), len(second) - 5
    expected = [(0, 4, "no version line"), (*truncated_span, "truncated gzip member")]
    assert_same_rows(
        gaps_df.filter("archive LIKE '%/a.warc.gz'").drop("archive"), expected
    )


def test_archive_round_trip_matches_reference_sql(spark, sample_dir):
    expected = expected_pages(duckdb.read_parquet(f"{sample_dir}/pages.parquet"))
    assert_same_rows(warc.archive_round_trip(spark, sample_dir), expected)
