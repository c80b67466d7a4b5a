from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta

import pytest

from daylake.operators.load_state import get_pending_files, get_file_states
from tests.builders import InjectedFailure, make_df
from tests.compare import assert_same_rows

EARLY = datetime(2024, 3, 1)
LATE = datetime(2024, 3, 2)


def entries(spark, *rows):
    return make_df(spark, "source_file batch_id status recorded_at", list(rows))


def test_file_state_uses_highest_batch_id_not_timestamp(spark):
    ledger_df = entries(
        spark,
        ("restarted", 1, "committed", LATE),
        ("restarted", 2, "started", EARLY),
        ("done", 2, "started", LATE),
        ("done", 2, "committed", EARLY),
        ("done", 2, "committed", EARLY),
        ("shouted", 1, "COMMITTED", LATE),
    )
    expected = [
        ("restarted", 2, "started", 2, LATE),
        ("done", 2, "committed", 1, EARLY),
        ("shouted", 1, "started", 1, None),
    ]
    assert_same_rows(get_file_states(ledger_df), expected)


def test_ledger_takes_precedence_over_markers(spark):
    files_df = make_df(
        spark, "source_file", [("a.csv",), ("b.csv",), ("c.csv",), ("d",), ("e.csv",)]
    )
    markers_df = make_df(
        spark, "marker_name", [("a.csv.check",), ("b.csv.done",), ("c.check",), ("d",)]
    )
    ledger_df = entries(
        spark, ("a.csv", 1, "started", EARLY), ("e.csv", 1, "committed", EARLY)
    )
    assert_same_rows(
        get_pending_files(files_df, ledger_df, markers_df),
        [("a.csv", True), ("c.csv", False)],
    )


def test_entries_use_utc_timestamps_and_increasing_batch_ids(spark, feed):
    assert feed.ledger.next_batch_id() == 1
    feed.ledger.record(make_df(spark, "source_file", [("a.csv",)]), 4, "started")
    recorded_at = feed.ledger.entries().first().recorded_at.replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - recorded_at) < timedelta(minutes=5)
    assert feed.ledger.next_batch_id() == 5


def test_import_markers_adds_only_untracked_files_and_is_idempotent(spark, feed):
    existing_entry = ("known.csv", 3, "started", LATE)
    feed.ledger.append(entries(spark, existing_entry, existing_entry))
    marker_names = ["a.csv.check", "known.csv.check", "dotless", ".check"]
    markers = [(name, LATE) for name in marker_names] + [("a.csv.old", EARLY)]
    for _ in range(2):
        feed.ledger.import_markers(make_df(spark, "marker_name created_at", markers))
    assert_same_rows(
        feed.ledger.entries(),
        [existing_entry, existing_entry, ("a.csv", 0, "committed", EARLY)],
    )


def test_marker_timestamp_is_file_modification_time(feed):
    feed.mark("a.csv.check")
    os.utime(
        feed.state_dir / "a.csv.check", (EARLY.replace(tzinfo=UTC).timestamp(),) * 2
    )
    (feed.state_dir / "a folder.check").mkdir()
    assert_same_rows(feed.ledger.dated_markers(), [("a.csv.check", EARLY)])


def test_large_marker_listing_is_cached_until_folder_changes(feed, monkeypatch):
    def list_markers():
        return sorted(name for (name,) in feed.ledger.markers().collect())

    monkeypatch.setattr("daylake.sources.storage.LISTING_PAGE", 3)
    feed.mark(*"abcd")
    (feed.state_dir / "_ledger").mkdir()
    assert list_markers() == [*"abcd"]
    with monkeypatch.context() as patch:
        patch.delattr("daylake.sources.storage.Location.listing")
        assert list_markers() == [*"abcd"]
    feed.mark("e")
    assert list_markers() == [*"abcde"]


def test_compaction_preserves_all_rows_after_failed_attempt(spark, feed, monkeypatch):
    def inject_failure(*_):
        raise InjectedFailure

    rows = [(f"{n % 2}.csv", 1, "started", EARLY) for n in range(4)]
    feed.ledger.append(entries(spark, *rows[:2]))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr("daylake.sources.storage.Location.write_text", inject_failure)
        feed.ledger.compact()
    feed.ledger.append(entries(spark, rows[2]))
    obsolete_paths = []
    feed.ledger.compact(dispose=obsolete_paths.append)
    (compacted_file,) = feed.ledger.entries().inputFiles()
    assert [path[-2:] for path in obsolete_paths] == [
        "/0",
        "/1",
    ] and "/_ledger/2/" in compacted_file
    feed.ledger.append(entries(spark, rows[3]))
    assert_same_rows(feed.ledger.entries(), rows)
