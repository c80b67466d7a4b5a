"""Per-task memory usage must not grow with table size."""

from __future__ import annotations

from datetime import date

import pytest

from daylake.models.recommendations import recommend
from daylake.operators.enrich import enrich
from daylake.plans import deletion, recovery
from daylake.plans.compaction import compact
from daylake.plans.merge import merge_events
from daylake.plans.rezone import repair_event_times
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.settings import SCAN_BYTES, small_scan_tasks
from daylake.streaming.carts import CartConversions
from daylake.streaming.runner import read_event_stream
from daylake.streaming.totals import HourlyTotals
from tests.builders import event, make_events_df, csv_line, settings, get_stage_metrics
from tests.compare import assert_same_rows


@pytest.fixture
def sort_memory(spark, monkeypatch):
    """Record the peak execution memory of each stage that writes rows to a partitioned table."""
    original_write = PartitionedTable._write
    peak_memory = []

    def spy_write(table, df, mode):
        stages = get_stage_metrics(spark, lambda: original_write(table, df, mode))
        peak_memory.extend(
            stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
        )

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    return peak_memory


@pytest.fixture
def filled(feed, sort_memory):
    """Seed one partition with a row from each of two files and land a new version of the first."""
    feed.fill(event(product_id=1), event(product_id=2, user_id=8, source_file="b.csv"))
    feed.land("a.csv", csv_line(product_id=3))
    sort_memory.clear()
    return feed


def visible_product_ids(feed):
    return sorted(product for _, product in feed.shown())


def test_recovery_writes_without_sorting(filled, sort_memory):
    recovery.recover(filled.job())
    assert set(sort_memory) == {0} and visible_product_ids(filled) == [2, 3]


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(
    spark, feed, monkeypatch
):
    monkeypatch.setattr("daylake.sources.settings._OPEN_FILES", 2)
    rows = [(f"2024-03-0{1 + n % 5}", n) for n in range(20)]
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        feed.fill(*(event(day, product_id=n) for day, n in rows))
    assert_same_rows(feed.shown(), rows)
    assert len(feed.files()) == 5


@pytest.mark.parametrize(("given", "used"), [("1g", SCAN_BYTES), ("1k", 1_024)])
def test_scan_partition_size_is_capped_but_never_increased(spark, given, used):
    key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {key: given}):
        with small_scan_tasks(spark):
            assert spark.conf.get(key) == str(used)
        assert spark.conf.get(key) == given


@pytest.fixture
def rows_per_task(spark, monkeypatch):
    """Return a function measuring an action's highest per-stage average of shuffle rows per task.

    The action runs with one configured shuffle partition and a target of 200 rows per task.
    """
    monkeypatch.setattr("daylake.sources.settings.ROWS_PER_TASK", 200)

    def measure(action):
        with settings(spark, {"spark.sql.shuffle.partitions": 1}):
            stages = [
                stage
                for stage in get_stage_metrics(spark, action)
                if stage.shuffleReadRecords()
            ]
        return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)

    return measure


def test_merge_scales_tasks_with_event_count(spark, feed, rows_per_task):
    source_df = make_events_df(spark, [event(product_id=n) for n in range(2_000)])
    assert rows_per_task(lambda: merge_events(feed.table, source_df)) <= 200
    assert visible_product_ids(feed) == list(range(2_000))


def test_cart_matching_scales_tasks_with_event_count(spark, tmp_path, rows_per_task):
    carts = CartConversions(spark, str(tmp_path / "carts"))
    events = [
        event(kind=kind, product_id=n)
        for n in range(1_000)
        for kind in ("cart", "purchase")
    ]
    assert rows_per_task(lambda: carts.add(make_events_df(spark, events))) <= 200
    assert carts.rows().filter("purchased_at = carted_at").count() == 1_000


def test_recommend_scales_tasks_with_candidate_count(spark, rows_per_task):
    events = make_events_df(
        spark, [event(user_id=n, product_id=n % 20) for n in range(100)]
    )
    recs = []
    max_rows = rows_per_task(
        lambda: recs.extend(recommend(events, date(2024, 4, 1)).collect())
    )
    assert max_rows <= 250 and len(recs) == 1_000


def test_hourly_totals_stream_writes_without_sorting(spark, tmp_path, sort_memory):
    make_events_df(spark, [event()] * 3).write.parquet(
        input_dir := str(tmp_path / "in")
    )
    totals = HourlyTotals(spark, str(tmp_path / "totals"))
    totals.start(
        read_event_stream(spark, input_dir), str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert set(sort_memory) == {0} and totals.rows().first().n_events == 3


def test_user_erasure_writes_without_sorting(spark, filled, sort_memory):
    deletion.erase_users(filled.table, spark.sql("SELECT 7 AS user_id"))
    assert set(sort_memory) == {0} and visible_product_ids(filled) == [2]


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable automatic broadcast joins and the broadcasting of deletion keys."""
    monkeypatch.setattr("daylake.plans.deletion.BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_bulk_user_erasure_scales_tasks_with_row_count(
    feed, no_broadcasts, rows_per_task
):
    feed.fill(*(event(product_id=n, user_id=n) for n in range(2_000)))
    requests = feed.spark.range(100).toDF("user_id")
    assert rows_per_task(lambda: deletion.erase_users(feed.table, requests)) <= 200
    assert visible_product_ids(feed) == list(range(100, 2_000))


def test_event_time_repair_writes_without_sorting(spark, feed, sort_memory):
    with feed.table.writing("a loader with the wrong zone"):
        feed.table.append(enrich(make_events_df(spark, [event("01 20:00:00")]), "UTC"))
    sort_memory.clear()
    repair_event_times(feed.table)
    assert set(sort_memory) == {0} and feed.shown() == [("2024-03-02", 1)]


def test_deduplication_scales_tasks_with_row_count(feed, monkeypatch, rows_per_task):
    monkeypatch.setattr("daylake.plans.deletion.BROADCAST_KEYS", 0)
    feed.fill(*[event(product_id=n) for n in range(1_000)] * 2)
    assert rows_per_task(lambda: deletion.deduplicate(feed.table)) <= 200
    assert visible_product_ids(feed) == list(range(1_000))


def test_reload_writes_without_sorting(filled, sort_memory):
    recovery.reload_files(filled.job())
    assert set(sort_memory) == {0} and visible_product_ids(filled) == [2, 3]


def test_bulk_reload_scales_tasks_with_row_count(
    feed, monkeypatch, no_broadcasts, rows_per_task
):
    monkeypatch.setattr("daylake.operators.file_sets.LISTED_FILES", 0)
    monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", 0)
    rows = [(f"2024-03-0{1 + n % 2}", n) for n in range(2_000)]
    feed.fill(
        *(event(day, product_id=n, source_file=f"{n // 2}.csv") for day, n in rows)
    )
    feed.fill(event("2024-03-03", source_file="0.csv"))
    feed.fill_without_sources(*[event("2024-03-02", product_id=-1)] * 2)
    feed.land("0.csv", csv_line(product_id=2_000))
    assert rows_per_task(lambda: recovery.reload_files(feed.job())) <= 200
    assert_same_rows(
        feed.shown(), [*rows[2:], *[("2024-03-02", -1)] * 2, ("2024-03-01", 2_000)]
    )
    assert feed.table.catalog.partitions() == {"2024-03-01", "2024-03-02"}
    assert len(feed.files()) == 2


def test_rollback_writes_without_sorting(filled, sort_memory):
    filled.ledger.record(filled.landing.files(), 1, "started")
    recovery.roll_back_unfinished(filled.table, filled.ledger)
    assert set(sort_memory) == {0} and visible_product_ids(filled) == [2]


def test_compaction_writes_without_sorting(filled, sort_memory):
    filled.fill(event(product_id=4))
    sort_memory.clear()
    assert compact(filled.table) == {"2024-03-01"}
    assert set(sort_memory) == {0} and visible_product_ids(filled) == [1, 2, 4]
