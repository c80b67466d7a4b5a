from __future__ import annotations

import math
import shutil
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from daylake import EventTable, LeftoverError
from daylake.operators.enrich import enrich
from daylake.plans import deletion
from daylake.plans.compaction import compact
from daylake.plans.merge import merge_events
from daylake.plans.recovery import register_all_days
from daylake.plans.rezone import repair_event_times, copy_to_timezone
from tests.builders import (
    event,
    make_events_df,
    make_df,
    count_shuffled_rows,
    stopped_mid_overwrite,
)
from tests.compare import assert_same_rows


@pytest.fixture(params=["small", "large days", "many keys"])
def any_size(request, monkeypatch):
    """Run with default limits, per-partition rewrites, and key sets too large to broadcast."""
    if request.param == "large days":
        monkeypatch.setattr("daylake.sources.partitioned.REWRITE_BYTES", 0)
    if request.param == "many keys":
        monkeypatch.setattr("daylake.plans.deletion.BROADCAST_KEYS", 0)
        monkeypatch.setattr("daylake.sources.probing.FILTER_WORDS", 1)
        monkeypatch.setattr("daylake.sources.probing._KEYS_PER_WORD", 1)
    return request.param


def files_per_day(feed):
    return Counter(name.split("/")[0].split("=")[1] for name in feed.files())


@pytest.mark.usefixtures("any_size")
def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(feed):
    feed.fill(event("2024-03-09"))
    unaffected_files = feed.files()
    for index in range(3):
        feed.fill(*[event(source_file=f"{index}.csv")] * 2, event("junk"))
    rows_before = feed.table.stored().collect()
    with stopped_mid_overwrite(feed.output_dir):
        compact(feed.table)
    compact(feed.table)
    assert set(files_per_day(feed).values()) == {1} and unaffected_files < feed.files()
    assert_same_rows(feed.table.stored(), rows_before)
    assert feed.table.rows().count() == len(rows_before)
    assert compact(feed.table) == set()


def test_compaction_splits_large_partition_into_files_near_target_size(feed):
    for batch_id in range(8):
        feed.fill(
            *(event(user_session=str(hash((batch_id, n, 0.5)))) for n in range(3_000))
        )
    total_bytes = sum((feed.output_dir / name).stat().st_size for name in feed.files())
    target_bytes = math.ceil(total_bytes / 3)
    assert compact(feed.table, target_bytes) == {"2024-03-01"}
    assert files_per_day(feed) == {"2024-03-01": 3}
    assert all(
        (feed.output_dir / name).stat().st_size < 1.5 * target_bytes
        for name in feed.files()
    )
    assert feed.table.rows().count() == 24_000
    assert compact(feed.table, target_bytes) == set()


def test_deduplication_keeps_min_source_file_and_treats_nulls_as_equal(feed, any_size):
    feed.fill(
        event("2024-03-02", brand=None, category_code="x"),
        event("2024-03-02", brand="x", category_code=None),
        event("2024-03-02 00:00:00", brand="x", category_code=None),
    )
    unaffected_files = feed.files()
    times = "2024-03-01", None
    feed.fill(
        *(event(time, brand=None, source_file=name) for time in times for name in "bBb")
    )
    with stopped_mid_overwrite(feed.output_dir):
        deletion.deduplicate(feed.table)
    if any_size == "large days":
        assert (
            len(deletion.deduplicate(feed.table)) == 1
        ), "only the day after the stopped one"
    assert deletion.deduplicate(feed.table) == set()
    expected = [("2024-03-01", "B"), (None, "B"), *[("2024-03-02", "a.csv")] * 3]
    assert_same_rows(
        feed.table.stored().select("partition_key", "source_file"), expected
    )
    assert unaffected_files < feed.files()


@pytest.mark.usefixtures("any_size")
def test_erasure_removes_all_copies_without_exposing_unregistered_partitions(
    spark, feed
):
    users_by_day = {"01": [7], "02": [7, 8, None], "03": [8], "04": [7, 8]}
    feed.fill(
        *(
            event(f"2024-03-{day}", user_id=user)
            for day in users_by_day
            for user in users_by_day[day]
        )
    )
    feed.table.catalog.unregister(["2024-03-04"])
    unaffected_files = {name for name in feed.files() if "03-03" in name}
    requests_df = make_df(spark, "user_id", [(7,), (7,), (None,), (2**32 + 8,)])
    with stopped_mid_overwrite(feed.output_dir):
        deletion.erase_users(feed.table, requests_df)
    report_df = deletion.erase_users(feed.table, requests_df)
    assert_same_rows(
        report_df, [("2024-03-01", 1, 1), ("2024-03-02", 1, 1), ("2024-03-04", 1, 1)]
    )
    assert deletion.erase_users(feed.table, requests_df).isEmpty()
    arrow_tables = [
        pq.ParquetFile(path).read() for path in feed.output_dir.rglob("*.parquet")
    ]
    rows_per_user = Counter(
        user for table in arrow_tables for user in table["user_id"].to_pylist()
    )
    assert rows_per_user == {8: 3, None: 1}
    assert feed.table.catalog.partitions() == {"2024-03-02", "2024-03-03"}
    assert unaffected_files < feed.files()


def test_retention_drops_expired_partitions_and_keeps_future_and_null_partitions(feed):
    feed.fill(
        *map(event, ["1970-01-01", "2024-02-24", "2024-02-25", "2036-01-01", None])
    )
    feed.table.catalog.register(["2020-01-01", "null"])
    retained_files = {
        name
        for name in feed.files()
        if "=1970" not in name and "=2024-02-24" not in name
    }
    expired = deletion.expire_days(feed.table, date(2024, 3, 25), keep_days=30)
    assert expired == {"1970-01-01", "2020-01-01", "2024-02-24"}
    assert feed.files() == retained_files
    assert feed.table.catalog.partitions() == {"2024-02-25", "2036-01-01", None, "null"}
    assert deletion.expire_days(feed.table, date(2024, 3, 25), keep_days=30) == set()


def test_rewrite_batches_are_ordered_by_partition_date(feed, monkeypatch):
    monkeypatch.setattr("daylake.sources.partitioned.REWRITE_BYTES", 0)
    days = [*(f"2024-03-0{n}" for n in range(1, 8)), None]
    feed.fill(*map(event, days))
    assert feed.table.portions({*days, "absent"}) == [[day] for day in days]


def remove(exc_info):
    """Delete the folders listed in a LeftoverError, simulating manual cleanup by the table owner."""
    for folder in exc_info.value.folders:
        shutil.rmtree(folder.removeprefix("file:"))


@pytest.mark.parametrize("named", [True, False])
def test_retention_raises_until_folders_are_deleted_and_keeps_expired_rows_hidden(
    spark, feed, named
):
    feed.table = EventTable(spark, str(feed.output_dir), feed.name if named else None)
    feed.fill(event("2024-01-01"), event("2024-01-02"))
    for expired in ({"2024-01-01", "2024-01-02"}, set()):
        with pytest.raises(LeftoverError, match="partition_key=2024-01-01") as exc_info:
            deletion.expire_days(feed.table, date(2024, 3, 25), keep_days=30)
        assert exc_info.value.changed == expired
        assert feed.shown() == [] and len(feed.files()) == 2
    feed.keep_unused_folders()
    assert register_all_days(feed.table) == set() and feed.shown() == []
    feed.fill(event("2024-01-01", product_id=2), event("2024-03-25", product_id=3))
    assert_same_rows(feed.shown(), [("2024-01-01", 2), ("2024-03-25", 3)])
    with pytest.raises(LeftoverError) as exc_info:
        deletion.expire_days(feed.table, date(2024, 3, 25), keep_days=30)
    remove(exc_info)
    assert deletion.expire_days(feed.table, date(2024, 3, 25), keep_days=30) == set()
    feed.fill(event("2024-01-02", product_id=4))
    assert_same_rows(feed.shown(), [("2024-01-02", 4), ("2024-03-25", 3)])


def test_erasure_raises_while_copies_remain_on_disk(spark, feed):
    feed.keep_unused_folders()
    feed.fill(event(user_id=7), event("2024-03-05", user_id=7))
    feed.fill(event(user_id=8))
    with stopped_mid_overwrite(feed.output_dir):
        compact(feed.table)
    requests_df = make_df(spark, "user_id", [(7,)])
    for _ in range(2):
        with pytest.raises(
            LeftoverError, match="_rewrites.*partition_key=2024-03-05"
        ) as exc_info:
            deletion.erase_users(feed.table, requests_df)
    assert register_all_days(feed.table) == set()
    remove(exc_info)
    report_df = deletion.erase_users(feed.table, requests_df)
    assert_same_rows(report_df, [("2024-03-01", 1, 1), ("2024-03-05", 1, 1)])
    (remaining_file,) = feed.output_dir.rglob("*.parquet")
    assert pq.ParquetFile(remaining_file).read()["user_id"].to_pylist() == [8]


@pytest.mark.usefixtures("any_size")
def test_merge_inserts_each_missing_event_once(spark, feed):
    existing_events = [event(product_id=1, brand=None), event("junk", product_id=2)]
    feed.fill(*existing_events, *existing_events)
    files_before = feed.files()
    incoming_events = [row | {"source_file": "b.csv"} for row in existing_events] + [
        event("2024-03-05")
    ] * 3
    assert merge_events(feed.table, make_events_df(spark, incoming_events)) == {
        "2024-03-05"
    }
    assert merge_events(feed.table, make_events_df(spark, incoming_events)) == set()
    assert_same_rows(
        feed.shown(), [("2024-03-01", 1), (None, 2)] * 2 + [("2024-03-05", 1)]
    )
    assert files_before < feed.files()


def test_merge_does_not_shuffle_unmatched_target_rows(spark, feed, monkeypatch):
    monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", 0)
    feed.fill(*(event(f"2024-03-0{1 + n % 2}", user_id=n) for n in range(5_000)))
    incoming_df = make_events_df(
        spark, [event(f"2024-03-0{day}", user_id=0) for day in (1, 2)]
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: merge_events(feed.table, incoming_df))
        < 20
    )
    assert feed.table.rows().count() == 5_001


def test_copy_to_timezone_handles_dst_and_propagates_source_deletes(spark, feed):
    feed.fill(
        *map(event, ["10 06:59:59", "10 07:00:00", None]),
        event("09 04:00:00", user_id=9),
    )
    files_before = feed.files()
    copy_args = str(feed.root / "new york"), f"{feed.name}_ny", "America/New_York"
    expected = [
        (datetime(2024, 3, 10, 1, 59, 59), "2024-03-10"),
        (datetime(2024, 3, 10, 3), "2024-03-10"),
        (None, None),
        (datetime(2024, 3, 8, 23), "2024-03-08"),
    ]
    columns = "event_time_local", "partition_key"
    assert_same_rows(
        copy_to_timezone(feed.table, *copy_args).rows().select(*columns), expected
    )
    assert feed.files() == files_before
    deletion.erase_users(feed.table, make_df(spark, "user_id", [(9,)]))
    assert_same_rows(
        copy_to_timezone(feed.table, *copy_args).rows().select(*columns), expected[:3]
    )


def test_copy_to_timezone_rejects_unknown_timezone_and_source_path_as_target(feed):
    with pytest.raises(ValueError, match="Unknown time zone"):
        copy_to_timezone(feed.table, str(feed.root / "other"), None, "America/Gotham")
    with pytest.raises(ValueError, match="outside"):
        copy_to_timezone(feed.table, str(feed.output_dir), None, "UTC")


def test_repair_corrects_rows_loaded_with_wrong_timezone_and_resumes_after_failure(
    spark, feed, any_size
):
    correct_events = [event("02 01:00:00"), event("09 01:00:00"), event("junk")]
    wrong_tz_events = [
        event("01 20:00:00"),
        event("01 20:00:00"),
        event("05 01:00:00"),
        event(None),
    ]
    feed.fill(*correct_events)
    unaffected_files = {name for name in feed.files() if "03-02" not in name}
    with feed.table.writing("a loader with the wrong zone"):
        feed.table.append(enrich(make_events_df(spark, wrong_tz_events), "UTC"))
    with stopped_mid_overwrite(feed.output_dir):
        repair_event_times(feed.table)
    if any_size == "large days":
        assert_same_rows(
            repair_event_times(feed.table), [("2024-03-05", "2024-03-05", 1)]
        )
    assert repair_event_times(feed.table).isEmpty()
    stored_df = feed.table.stored()
    assert_same_rows(
        stored_df,
        enrich(make_events_df(spark, correct_events + wrong_tz_events)).select(
            stored_df.columns
        ),
    )
    assert feed.table.catalog.partitions() == {
        "2024-03-02",
        "2024-03-05",
        "2024-03-09",
        None,
    }
    assert unaffected_files < feed.files()
