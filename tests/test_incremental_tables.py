"""Test incrementally updated tables, both batch and streaming, against a full recomputation."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import LongType

from daylake import EventTable, LandingFolder
from daylake.operators.enrich import enrich
from daylake.plans.derived import DailySummary, ProductCatalog
from daylake.schema import EVENT_COLUMNS
from daylake.sources.snapshot import read_events
from daylake.streaming import runner
from daylake.streaming.carts import CartConversions
from daylake.streaming.ingest import start_deduplication, start_load
from daylake.streaming.runner import read_event_stream
from daylake.streaming.totals import HourlyTotals
from daylake.streaming.visits import UserVisits
from tests.builders import (
    data_files,
    event,
    make_events_df,
    csv_line,
    settings,
    count_shuffled_rows,
    stopped_mid_append,
    stopped_mid_overwrite,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return enrich(read_events(spark, odd_dir)).collect()


@pytest.fixture(scope="module")
def loads(spark, odd_dir):
    events_df = read_events(spark, odd_dir)
    return [events_df.filter(f"pmod(hash(source_file), 3) = {n}") for n in range(3)]


def group_rows(rows, key, *required_columns):
    groups = defaultdict(list)
    for row in rows:
        if all(row[column] is not None for column in required_columns):
            groups[key(row)].append(row)
    return groups.items()


def valid_price(row):
    return row.price if row.price is not None and 0 <= row.price < math.inf else None


def run_stream_with_replay(
    spark,
    base_dir,
    batches,
    start_query,
    inject_failure=stopped_mid_append,
    maintain=lambda: None,
):
    """Stream the batches with one injected failure, run maintenance, then replay the last batch."""

    def process_available():
        stream_df = read_event_stream(spark, str(base_dir / "in"))
        start_query(stream_df, str(base_dir / "checkpoint")).awaitTermination()

    for index, batch_df in enumerate(batches):
        batch_df.write.mode("append").parquet(str(base_dir / "in"))
        if index == 1:
            with inject_failure(base_dir / "table"):
                process_available()
        process_available()
    maintain()
    for name in ("2", ".2.crc"):
        (base_dir / "checkpoint/commits" / name).unlink()
    process_available()


def compact_and_verify(stream_table):
    """Compact a streaming table and assert that it stores fewer rows but returns the same results."""
    stored_count = stream_table.table.stored().count()
    expected = stream_table.rows().collect()
    assert stream_table.compact()
    assert stream_table.table.stored().count() < stored_count
    assert_same_rows(stream_table.rows(), expected)


def test_daily_summary_matches_full_recomputation(spark, tmp_path, rows, loads):
    summary = DailySummary(spark, str(tmp_path))
    for batch_df in [*loads, loads[0]]:
        summary.add(batch_df)
    expected = []
    for key, group in group_rows(
        rows, lambda row: (row.partition_key, row.category_id)
    ):
        users = {row.user_id for row in group} - {None}
        prices = [
            valid_price(row) or 0.0 for row in group if row.event_type == "purchase"
        ]
        expected.append((*key, len(group), len(users), len(prices), sum(prices, 0.0)))
    assert_same_rows(summary.rows(), expected)
    files_before = data_files(tmp_path / "summary")
    late_df = make_events_df(spark, [event("2001-01-01", source_file="z")])
    assert summary.add(late_df) == {"2001-01-01"}
    assert files_before < data_files(tmp_path / "summary")


@pytest.mark.parametrize("stopped", [stopped_mid_append, stopped_mid_overwrite])
def test_corrected_file_replaces_previous_version_in_summary(spark, tmp_path, stopped):
    def make_batch(*events):
        return make_events_df(spark, list(events))

    summary = DailySummary(spark, str(tmp_path))
    original_events = [
        event(user_id=n, kind="purchase", price=2e9 + 0.1) for n in range(1, 9)
    ]
    summary.add(
        make_batch(
            *original_events, event("2024-03-05"), event(user_id=2, source_file="b")
        )
    )
    corrected_df = make_batch(event(user_id=1), event(None, user_id=None))
    with stopped(tmp_path / "summary"):
        summary.add(corrected_df)
    summary.add(make_batch(event("2024-03-09", source_file="c")))
    other_rows = [(None, "0041", 1, 0, 0, 0.0), ("2024-03-09", "0041", 1, 1, 0, 0.0)]
    for _ in range(2):
        summary.add(corrected_df)
        assert_same_rows(
            summary.rows(), [("2024-03-01", "0041", 2, 2, 0, 0.0), *other_rows]
        )
        summary.compact()
    summary.add(make_batch(), emptied=["a.csv", "b"])
    assert_same_rows(summary.rows(), other_rows[1:])


def test_product_catalog_keeps_latest_non_null_values(spark, tmp_path, rows, loads):
    products = ProductCatalog(spark, str(tmp_path))
    for batch_df in [*loads, loads[0]]:
        products.add(batch_df)
    expected = []
    for product_id, group in group_rows(
        rows, lambda row: row.product_id, "product_id", "event_time_kst"
    ):
        times = [row.event_time_kst for row in group]
        columns = zip(
            *((r.category_id, r.category_code, r.brand, valid_price(r)) for r in group)
        )
        histories = [
            [pair for pair in zip(times, values) if pair[1] is not None]
            for values in columns
        ]
        latest_values = [max(pairs)[1] if pairs else None for pairs in histories]
        expected.append((product_id, *latest_values, min(times), max(times)))
    assert_same_rows(products.rows(), expected)
    compact_and_verify(products)
    files_before = data_files(tmp_path)
    products.add(make_events_df(spark, [event(product_id=n) for n in range(100)]))
    assert files_before < data_files(tmp_path)


@pytest.mark.parametrize(
    "kind", [DailySummary, ProductCatalog, UserVisits, CartConversions]
)
def test_small_late_batch_does_not_shuffle_unrelated_state(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))

    def add_batch(n_rows, time, batch_id):
        events = [event(time, "cart", user_id=n, product_id=n) for n in range(n_rows)]
        batch_df = make_events_df(
            spark, [row | {"source_file": time} for row in events]
        )
        table.add(batch_df, *[batch_id] * (kind is UserVisits))

    add_batch(5_000, "01 01:00:00", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            0 < count_shuffled_rows(spark, lambda: add_batch(3, "01 01:10:00", 1)) < 100
        )


def test_streaming_hourly_totals_match_batch_totals(spark, tmp_path, rows, loads):
    totals = HourlyTotals(spark, str(tmp_path / "table"))
    run_stream_with_replay(spark, tmp_path, loads, totals.start, stopped_mid_overwrite)
    hourly_groups = group_rows(
        rows,
        lambda row: (row.event_time_kst.replace(minute=0, second=0), row.event_type),
        "event_time_kst",
    )
    expected = [
        (*key, len(g), sum(valid_price(row) or 0.0 for row in g))
        for key, g in hourly_groups
    ]
    assert_same_rows(totals.rows(), expected)


def test_streaming_visits_match_batch_sessionization(spark, tmp_path, rows, loads):
    table = UserVisits(spark, str(tmp_path / "table"))
    run_stream_with_replay(
        spark, tmp_path, loads, table.start, maintain=lambda: compact_and_verify(table)
    )
    expected = []
    for user_id, group in group_rows(
        rows, lambda row: row.user_id, "user_id", "event_time_kst"
    ):
        visits = []
        for time, is_purchase in sorted(
            (r.event_time_kst, r.event_type == "purchase") for r in group
        ):
            if not visits or time - visits[-1][2] > timedelta(seconds=1_800):
                visits.append([user_id, time, time, 0, 0])
            visits[-1][2:] = time, visits[-1][3] + 1, visits[-1][4] + is_purchase
        expected += visits
    assert_same_rows(table.rows(), expected)


def test_late_event_merges_multi_day_visits_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = UserVisits(spark, str(tmp_path))
    times = [str(datetime(2024, 3, 1) + timedelta(minutes=30 * n)) for n in range(200)]
    table.add(make_events_df(spark, [event("2024-01-01")]), 0)
    files_before = data_files(tmp_path)
    table.add(
        make_events_df(spark, [event(time) for time in times[:190] + times[191:]]), 1
    )
    assert table.rows().count() == 3
    table.add(make_events_df(spark, [event(times[190])]), 2)
    assert_same_rows(table.rows().select("n_events"), [(1,), (200,)])
    assert files_before < data_files(tmp_path)


def test_streaming_carts_match_first_purchase_within_one_hour(
    spark, tmp_path, rows, loads
):
    carts = CartConversions(spark, str(tmp_path / "table"))
    run_stream_with_replay(
        spark, tmp_path, loads, carts.start, maintain=lambda: compact_and_verify(carts)
    )
    expected = []
    required_columns = "user_session", "product_id", "event_time_kst"
    for key, group in group_rows(
        rows, lambda row: (row.user_session, row.product_id), *required_columns
    ):
        purchase_times = [
            row.event_time_kst for row in group if row.event_type == "purchase"
        ]
        for cart_time in {
            row.event_time_kst for row in group if row.event_type == "cart"
        }:
            in_window = [
                time
                for time in purchase_times
                if cart_time <= time <= cart_time + timedelta(hours=1)
            ]
            expected.append((*key, cart_time, min(in_window, default=None)))
    assert sum(row[3] is not None for row in expected) > 5
    assert_same_rows(carts.rows(), expected)


def test_batch_appends_only_changed_visits_and_carts(spark, tmp_path):
    visits = UserVisits(spark, f"{tmp_path}/v")
    carts = CartConversions(spark, f"{tmp_path}/c")
    initial_events = [
        event(f"01 {hour:02}:00:00", "cart", user_id=hour % 2) for hour in range(24)
    ]
    late_events = [event("01 05:10:00", "purchase", user_id=1)]
    for batch_id, events in enumerate([initial_events, late_events]):
        visits.add(make_events_df(spark, events), batch_id)
        carts.add(make_events_df(spark, events))
    assert (
        visits.table.stored().count()
        == carts.table.stored().count()
        == len(initial_events) + 2
    )
    assert visits.rows().count() == carts.rows().count() == len(initial_events)


def test_streaming_deduplication_writes_each_event_once(
    spark, tmp_path, odd_dir, loads
):
    table = EventTable(spark, str(tmp_path / "table"), id_type=LongType())
    run_stream_with_replay(
        spark,
        tmp_path,
        loads,
        lambda df, checkpoint: start_deduplication(df, table, checkpoint),
    )
    expected_df = read_events(spark, odd_dir).select(*EVENT_COLUMNS).distinct()
    assert_same_rows(table.rows().select(*EVENT_COLUMNS), expected_df)


def test_streaming_load_recovers_from_failure_and_shares_ledger_with_batch_loads(feed):
    checkpoint = str(feed.root / "checkpoint")
    feed.land("scheduled.csv", csv_line(product_id=1))
    feed.job().run()
    feed.land("x[1] %20+.txt", csv_line(product_id=2), csv_line("junk", product_id=3))
    feed.land("k=v/nested.csv", csv_line(product_id=99))
    with pytest.raises(Exception, match="injected stop"):
        start_load(feed.job(stop_after="published"), checkpoint).awaitTermination()
    feed.land("old.csv", csv_line("2020-01-01", product_id=4))
    os.utime(feed.landing_dir / "old.csv", (1e6, 1e6))
    start_load(feed.job(), checkpoint).awaitTermination()
    expected = [("2024-03-01", 1), ("2024-03-01", 2), (None, 3), ("2020-01-01", 4)]
    assert_same_rows(feed.shown(), expected)
    assert feed.job().run() == []


def test_streaming_load_limits_files_per_micro_batch(feed):
    for index in range(3):
        feed.land(f"{index}.csv", csv_line(product_id=index))
    query = start_load(feed.job(files_per_batch=2), str(feed.root / "checkpoint"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]
    assert_same_rows(feed.shown(), [("2024-03-01", index) for index in range(3)])


def test_glob_characters_in_file_names_do_not_cause_excessive_stream_listing(
    spark, tmp_path
):
    names = [f"{n}.csv" for n in range(300)] + ["x" * 128, "x" * 129, "한, !^-.csv"]
    names += [f"{n}{char}.csv" for n in range(3) for char in "[]{}*?\\"]
    (landing_dir := tmp_path / "in").mkdir()
    for name in names:
        (landing_dir / name).write_text(csv_line())
    files_df = LandingFolder(spark, str(landing_dir)).file_stream(1_000_000)
    seen_files = []
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()

    def collect_file_names(batch_df, _batch_id):
        seen_files.extend(row.source_file for row in batch_df.collect())

    runner.start(
        files_df, collect_file_names, str(tmp_path / "checkpoint"), None
    ).awaitTermination()
    assert sorted(seen_files) == sorted(names)
    assert files_discovered.getCount() - count_before < 10 * len(names)
