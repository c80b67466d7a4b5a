from __future__ import annotations

from datetime import date

import pytest

from daylake import UntracedRowsError
from daylake.plans import recovery
from daylake.plans.adoption import backfill_source_files
from daylake.plans.export import IncrementalExport
from tests.builders import (
    InjectedFailure,
    event,
    make_df,
    csv_line,
    count_shuffled_rows,
    stopped_mid_overwrite,
)
from tests.compare import assert_same_rows

OTHER_ROWS = [("2024-03-02", 20), ("2024-03-05", 21), (None, 22)]
OLD_ROWS = [("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-02", 2), (None, 3)]
NEW_ROWS = [("2024-03-02", 11), ("2024-03-03", 12), ("2024-03-05", 13)]


@pytest.fixture
def damaged(feed):
    """Seed the table with rows from a.csv and other.csv, then land a new version of a.csv."""
    feed.fill(
        *(
            event(day, product_id=product, source_file="a.csv")
            for day, product in OLD_ROWS
        ),
        *(
            event(day, product_id=product, source_file="other.csv")
            for day, product in OTHER_ROWS
        ),
    )
    feed.land(
        "a.csv", *(csv_line(day, product_id=product) for day, product in NEW_ROWS)
    )
    return feed


def record_ledger_entry(feed, file_name, batch_id, status):
    feed.ledger.record(
        make_df(feed.spark, "source_file", [(file_name,)]), batch_id, status
    )


def list_partition_files(feed, *days):
    return {name for name in feed.files() if any(day in name for day in days)}


def test_recovery_replaces_orphaned_rows_missing_from_ledger(damaged):
    untouched = list_partition_files(damaged, "2024-03-05")
    recovery.recover(damaged.job())
    assert_same_rows(damaged.shown(), OTHER_ROWS + NEW_ROWS)
    assert untouched < damaged.files()
    assert damaged.disposed == ["partition_key=2024-03-01"]
    assert "2024-03-01" not in damaged.table.catalog.partitions()
    assert recovery.recover(damaged.job()) == []


def test_interrupted_rewrites_preserve_rows_from_other_files(damaged):
    for _ in range(2):
        with stopped_mid_overwrite(damaged.output_dir):
            recovery.recover(damaged.job())
        assert not list_partition_files(damaged, "2024-03-02")
    damaged.job().run()
    assert_same_rows(damaged.shown(), OTHER_ROWS + NEW_ROWS)
    assert list((damaged.output_dir / "_rewrites").iterdir()) == []


def test_completed_rewrite_is_not_replayed_when_cleanup_is_skipped(damaged):
    damaged.table._dispose = damaged.disposed.append
    with stopped_mid_overwrite(damaged.output_dir):
        recovery.recover(damaged.job())
    damaged.job().run()
    damaged.fill(event("2024-03-02", product_id=30, source_file="later.csv"))
    recovery.register_all_days(damaged.table)
    assert_same_rows(damaged.shown(), [*OTHER_ROWS, *NEW_ROWS, ("2024-03-02", 30)])


def test_reloading_committed_file_is_idempotent(damaged):
    record_ledger_entry(damaged, "a.csv", 1, "committed")
    assert recovery.recover(damaged.job()) == []
    for _ in range(2):
        recovery.reload_files(damaged.job())
        assert_same_rows(damaged.shown(), OTHER_ROWS + NEW_ROWS)
    assert damaged.history()[-2:] == [
        ("a.csv", 3, "committed"),
        ("a.csv", 3, "started"),
    ]


def test_reloading_header_only_file_deletes_its_rows(damaged):
    damaged.land("a.csv")
    damaged.land("other.csv")
    recovery.reload_files(damaged.job(), ["a.csv"])
    assert_same_rows(damaged.shown(), OTHER_ROWS)
    recovery.reload_files(damaged.job())
    assert damaged.shown() == [] and damaged.table.catalog.partitions() == set()


def test_reloading_missing_file_raises(damaged):
    with pytest.raises(FileNotFoundError, match="other.csv"):
        recovery.reload_files(damaged.job(), ["a.csv", "other.csv"])


def test_reprocessing_only_affects_known_files_in_date_range(damaged):
    record_ledger_entry(damaged, "a.csv", 1, "started")
    damaged.land("never loaded.csv", csv_line("2024-03-02", product_id=99))
    out_of_range = list_partition_files(damaged, "2024-03-01", "2024-03-05", "DEFAULT")
    date_range = date(2024, 3, 2), date(2024, 3, 4)
    with stopped_mid_overwrite(damaged.output_dir):
        recovery.reprocess_days(damaged.job(), *date_range)
    for _ in range(2):
        assert recovery.reprocess_days(damaged.job(), *date_range) == {
            "2024-03-02",
            "2024-03-03",
        }
        assert_same_rows(
            damaged.shown(), [*OTHER_ROWS, OLD_ROWS[0], OLD_ROWS[3], *NEW_ROWS[:2]]
        )
    assert (
        list_partition_files(damaged, "2024-03-01", "2024-03-05", "DEFAULT")
        == out_of_range
    )
    with pytest.raises(ValueError, match="before it starts"):
        recovery.reprocess_days(damaged.job(), *reversed(date_range))


def test_rollback_skips_previously_committed_files_and_leaves_others_pending(damaged):
    record_ledger_entry(damaged, "a.csv", 1, "started")
    record_ledger_entry(damaged, "other.csv", 1, "committed")
    record_ledger_entry(damaged, "other.csv", 2, "started")
    report = recovery.roll_back_unfinished(damaged.table, damaged.ledger)
    assert_same_rows(report, [("2024-03-01", 1, 1), ("2024-03-02", 2, 1), (None, 1, 1)])
    assert_same_rows(damaged.shown(), OTHER_ROWS)
    assert recovery.roll_back_unfinished(damaged.table, damaged.ledger).isEmpty()
    assert_same_rows(damaged.job().due().drop("size_bytes"), [("a.csv", True)])


def test_registers_only_partitions_of_unfinished_loads(damaged):
    record_ledger_entry(damaged, "a.csv", 1, "started")
    damaged.table.catalog.unregister(["2024-03-02", "2024-03-05", None])
    report = recovery.register_unfinished_days(damaged.table, damaged.ledger)
    expected = [
        ("2024-03-01", 1, False, 1),
        ("2024-03-02", 2, True, 3),
        (None, 1, True, 2),
    ]
    assert_same_rows(report, expected)
    assert "2024-03-05" not in damaged.table.catalog.partitions()


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("name", ["recover", "reprocess"])
def test_each_partition_is_rewritten_once_across_batches(
    feed, monkeypatch, name, large
):
    if large:
        monkeypatch.setattr("daylake.sources.partitioned.REWRITE_BYTES", 0)
        monkeypatch.setattr("daylake.operators.file_sets.LISTED_FILES", 0)
        monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", 0)
    days = ["2024-03-01", "2024-03-02"]
    rewritten = []
    overwrite = feed.table._overwrite
    feed.fill(*(event(day, source_file=source) for day in days for source in "abcdez"))
    for source in "abcde":
        feed.land(source, *(csv_line(day, product_id=2) for day in days))
    feed.ledger.record(feed.landing.files(), 1, "started")

    def spy_overwrite(df):
        rewritten.append(sorted(feed.table.keys_of(df)))
        overwrite(df)

    monkeypatch.setattr(feed.table, "_overwrite", spy_overwrite)
    if name == "recover":
        recovery.recover(feed.job(files_per_batch=1))
    else:
        recovery.reprocess_days(
            feed.job(files_per_batch=1), *map(date.fromisoformat, days)
        )
    assert rewritten == ([[day] for day in days] if large else [days])
    assert_same_rows(
        feed.shown(), [(day, product) for day in days for product in (1, *[2] * 5)]
    )


def test_rows_without_source_file_are_not_duplicated_and_can_be_backfilled(feed):
    feed.fill_without_sources(event(product_id=1), event(product_id=9))
    feed.land("a.csv", csv_line(product_id=1))
    feed.mark("a.csv.check")
    feed.ledger.import_markers(feed.ledger.dated_markers())
    before = (feed.files(), feed.history())
    day = date(2024, 3, 1)
    with pytest.raises(UntracedRowsError, match="a.csv has records on 2024-03-01"):
        recovery.reload_files(feed.job())
    with pytest.raises(UntracedRowsError):
        recovery.reprocess_days(feed.job(), day, day)
    assert feed.job().run() == [] and (feed.files(), feed.history()) == before
    assert backfill_source_files(feed.job()) == {"2024-03-01"}
    feed.land("a.csv", csv_line(product_id=2))
    recovery.reload_files(feed.job())
    assert_same_rows(feed.shown(), [("2024-03-01", 2), ("2024-03-01", 9)])


def test_backfill_matches_duplicates_one_to_one_after_interruption(feed, monkeypatch):
    monkeypatch.setattr("daylake.sources.partitioned.REWRITE_BYTES", 0)
    monkeypatch.setattr("daylake.plans.adoption._COPIES_PER_PIECE", 2)
    duplicates = [event()] * 3 + [event("junk", product_id=2)] * 5
    feed.fill_without_sources(*duplicates, event("2024-03-09"))
    with feed.table.writing("a loader that files rows under the wrong day"):
        mispartitioned_df = (
            feed.table.stored(["2024-03-01"]).limit(1).drop("partition_key")
        )
        feed.table.append(
            mispartitioned_df.selectExpr("*", "'20240302' AS partition_key")
        )
    feed.land("b", *[csv_line()] * 5, *[csv_line("junk", product_id=2)] * 2)
    feed.land("B", *[csv_line()] * 3)
    feed.land("A unmarked", csv_line(), csv_line("2024-03-09"))
    feed.mark("b.check", "B")
    before = feed.table.rows().collect()
    untouched = list_partition_files(feed, "2024-03-09")
    with stopped_mid_overwrite(feed.output_dir):
        backfill_source_files(feed.job())
    assert backfill_source_files(feed.job(files_per_batch=1)) == {"20240302", None}
    assert backfill_source_files(feed.job()) == set()
    source_counts = feed.table.stored().groupBy("product_id", "source_file").count()
    assert_same_rows(
        source_counts,
        [(1, "B", 3), (1, "b", 1), (1, None, 1), (2, "b", 2), (2, None, 3)],
    )
    assert_same_rows(feed.table.rows(), before)
    assert untouched < feed.files()


def test_backfill_shuffles_unmatched_rows_only_for_matching(spark, feed, monkeypatch):
    monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", 0)
    feed.fill_without_sources(*(event(product_id=n) for n in range(2_000)))
    feed.land("a.csv", csv_line(product_id=1))
    feed.mark("a.csv.check")
    assert (
        count_shuffled_rows(spark, lambda: backfill_source_files(feed.job()))
        < 2 * 2_000 + 50
    )
    source_counts = feed.table.stored().groupBy("source_file").count()
    assert_same_rows(source_counts, [("a.csv", 1), (None, 1_999)])


def test_backfill_preserves_filter_false_positives(feed, monkeypatch):
    monkeypatch.setattr("daylake.sources.probing.FILTER_WORDS", 1)
    feed.fill_without_sources(*[event(product_id=n) for n in range(200)] * 2)
    feed.fill(*(event(product_id=n, source_file="z.csv") for n in range(200)))
    feed.land("a.csv", *(csv_line(product_id=n) for n in range(100)))
    feed.mark("a.csv.check")
    backfill_source_files(feed.job())
    expected = [(n, name) for n in range(200) for name in ("z.csv", None)]
    expected += [(n, "a.csv" if n < 100 else None) for n in range(200)]
    assert_same_rows(feed.table.stored().select("product_id", "source_file"), expected)


def test_export_delivers_each_commit_exactly_once_after_failure(damaged, monkeypatch):
    def inject_failure(*_):
        raise InjectedFailure

    export = IncrementalExport(damaged.table, str(damaged.root / "deliveries"))
    record_ledger_entry(damaged, "a.csv", 1, "committed")
    record_ledger_entry(damaged, "other.csv", 1, "started")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr("daylake.sources.storage.Location.rename", inject_failure)
        export.deliver(damaged.ledger.entries)
    assert export.rows().isEmpty() and export.deliver(damaged.ledger.entries) == 1
    recovery.reload_files(damaged.job())
    assert [export.deliver(damaged.ledger.entries) for _ in range(2)] == [2, 3]
    exported = export.rows().select("run_no", "batch_id", "partition_key", "product_id")
    assert_same_rows(
        exported,
        [(1, 1, *row) for row in OLD_ROWS] + [(2, 2, *row) for row in NEW_ROWS],
    )
