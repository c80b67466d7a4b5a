"""Test audits against a live landing directory, ledger and table seeded with known issues."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from daylake.audits.checksums import find_changed_days, checksum_days, day_checksums
from daylake.cli.questions import AUDITS
from daylake.operators.enrich import TIMED_EVENTS_SQL
from daylake.sources.snapshot import read_events
from tests.builders import LoadHarness, InjectedFailure, event, make_events_df, csv_line
from tests.compare import assert_matches_sql, assert_same_rows

# Audit name -> (columns to check, expected rows for the `troubled` fixture).
FINDINGS = {
    "ledger": (
        "source_file state",
        [
            ("good.csv", "committed"),
            ("edited.csv", "committed"),
            ("stopped.csv", "started"),
        ],
    ),
    "headers": ("verdict", [("ok",)] * 3 + [("no_header",)]),
    "overlaps": ("file_a file_b same_lines", [("copy.csv", "good.csv", True)]),
    "edited": ("source_file", [("edited.csv",)]),
    "batches": ("batch_id n_files n_committed n_rows", [(1, 2, 2, 3), (2, 1, 0, 0)]),
    "lateness": ("partition_key n_rows", [("2024-03-01", 2), ("2024-03-02", 1)]),
    "reconcile": (
        "source_file missing_rows surplus_rows",
        [
            ("good.csv", 0, 0),
            ("edited.csv", 1, 1),
            ("stopped.csv", 1, 0),
            ("copy.csv", 1, 0),
        ],
    ),
    "changes": (
        "product_id old_copies new_copies",
        [(1, 0, 1), (2, 1, 0), (3, 0, 1), (4, 0, 1)],
    ),
    "archivable": ("source_file n_rows", [("good.csv", 2)]),
    "files": (
        "source_file at_hand verdict",
        [
            ("good.csv", True, "ok"),
            ("edited.csv", True, "ok"),
            ("stopped.csv", True, "unfinished"),
            ("copy.csv", True, "new"),
            ("lost.csv", False, "no_rows"),
            ("stray.csv", False, "unrecorded"),
        ],
    ),
    "coverage": (
        "partition_key share_at_hand",
        [("2024-03-01", 1.0), ("2024-03-02", 0.5)],
    ),
}


@pytest.fixture(scope="module")
def troubled(spark, tmp_path_factory):
    harness = LoadHarness(spark, tmp_path_factory.mktemp("troubled"))
    harness.land("good.csv", csv_line(), csv_line())
    harness.land("edited.csv", csv_line("2024-03-02", product_id=2))
    harness.job().run()
    harness.land("stopped.csv", csv_line(product_id=3))
    with pytest.raises(InjectedFailure):
        harness.job(stop_after="started").run()
    harness.land("edited.csv", csv_line("2024-03-02", product_id=4))
    os.utime(harness.landing_dir / "edited.csv", (time.time() + 60,) * 2)
    harness.land("copy.csv", csv_line(), header="no names")
    harness.mark("lost.csv.check")
    harness.fill(event("2024-03-02", source_file="stray.csv"))
    return harness


@pytest.mark.parametrize("name", AUDITS)
def test_audit_detects_seeded_issues(troubled, name):
    columns, expected = FINDINGS[name]
    assert_same_rows(AUDITS[name](troubled.job()).select(*columns.split()), expected)


def test_checksums_cover_all_rows_and_ignore_order_and_source_file(spark, snapshot_dir):
    checksums_df = day_checksums(spark, snapshot_dir)
    count_sql = (
        f"SELECT partition_key, count(*) AS n_rows FROM {TIMED_EVENTS_SQL} GROUP BY ALL"
    )
    assert_matches_sql(checksums_df.drop("checksum"), count_sql, snapshot_dir)
    shuffled_df = (
        read_events(spark, snapshot_dir)
        .repartition(5)
        .withColumn("source_file", F.lit("x"))
    )
    assert find_changed_days(checksums_df, checksum_days(shuffled_df)).isEmpty()


def test_checksums_flag_only_changed_partitions(spark, feed):
    old_rows = [event(f"2024-03-0{day}") for day in range(1, 5)] + [
        event(None, brand=None)
    ]
    new_rows = [old_rows[0], old_rows[1] | {"price": 2.51}, old_rows[2], old_rows[2]]
    new_rows.append(event(None, brand="home.jar", category_code=None))
    feed.fill(*new_rows)
    before = checksum_days(make_events_df(spark, old_rows))
    after = checksum_days(feed.table.rows())
    expected = [
        ("2024-03-02", 1, 1),
        ("2024-03-03", 1, 2),
        ("2024-03-04", 1, 0),
        (None, 1, 1),
    ]
    assert_same_rows(find_changed_days(before, after), expected)
