from __future__ import annotations

import shutil
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType

from daylake import EventTable, TableMismatchError
from daylake.plans.recovery import register_all_days
from daylake.schema import EVENT_COLUMNS
from daylake.sources.catalog import ExternalTable, list_tables
from tests.builders import event, make_events_df, settings
from tests.compare import assert_same_rows

EVENTS = [
    event("01 14:59:59", product_id=1),
    event("01 15:00:00", product_id=2),
    event("junk"),
]
EXPECTED_ROWS = [("2024-03-01", 1), ("2024-03-02", 2), (None, 1)]


def test_writes_snappy_files_partitioned_by_day_with_internal_columns(feed):
    feed.fill(*EVENTS)
    partitions = {
        name.split("/")[0].removeprefix("partition_key=") for name in feed.files()
    }
    assert partitions == {"2024-03-01", "2024-03-02", "__HIVE_DEFAULT_PARTITION__"}
    for name in feed.files():
        parquet_file = pq.ParquetFile(feed.output_dir / name)
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        assert parquet_file.schema.names[9:] == [
            "event_time_utc",
            "event_time_kst",
            "source_file",
        ]
    assert feed.table.rows().columns == [
        *EVENT_COLUMNS,
        "event_time_kst",
        "partition_key",
    ]
    assert_same_rows(feed.shown(), EXPECTED_ROWS)


def test_dropping_and_recreating_table_preserves_rows(spark, feed):
    feed.fill(*EVENTS)
    spark.sql(f"DROP TABLE {feed.name}")
    feed.table.catalog.declare()
    feed.table.catalog.declare()
    assert_same_rows(feed.shown(), EXPECTED_ROWS)


def test_rejects_existing_table_name_with_different_location_or_schema(spark, feed):
    feed.table.catalog.declare()
    with pytest.raises(TableMismatchError, match="location"):
        EventTable(spark, str(feed.root / "elsewhere"), feed.name).catalog.declare()
    with pytest.raises(TableMismatchError, match="schema"):
        EventTable(
            spark, str(feed.output_dir), feed.name, id_type=LongType()
        ).catalog.declare()


@pytest.mark.parametrize(
    ("aspect", "options"),
    [("zone", {"zone": "UTC"}), ("schema", {"id_type": LongType()})],
)
def test_rejects_writer_with_mismatched_time_zone_or_schema(
    spark, feed, aspect, options
):
    feed.fill(*EVENTS)
    files_before = feed.files()
    feed.table = EventTable(spark, str(feed.output_dir), **options)
    with pytest.raises(TableMismatchError, match=aspect):
        feed.fill(*EVENTS)
    assert feed.files() == files_before


def test_supports_special_characters_in_table_location(spark, feed):
    feed.table = EventTable(spark, str(feed.root / "it's [1] a%20b"), feed.name)
    feed.fill(*EVENTS)
    feed.fill(*EVENTS)
    assert_same_rows(feed.shown(), EXPECTED_ROWS * 2)
    assert feed.table.stored().count() == 6


def test_unregistered_partitions_are_hidden_until_repair(feed):
    feed.fill(*EVENTS)
    files_before = feed.files()
    catalog = feed.table.catalog
    catalog.unregister(["2024-03-02", None])
    catalog.register(["null", "2024-03-01", "a'b/c"])
    assert_same_rows(feed.shown(), EXPECTED_ROWS[:1])
    assert register_all_days(feed.table) == {"2024-03-02", None}
    assert register_all_days(feed.table) == set()
    assert catalog.partitions() == {"2024-03-01", "2024-03-02", None, "null", "a'b/c"}
    assert_same_rows(feed.shown(), EXPECTED_ROWS)
    assert feed.files() == files_before


def test_list_tables_returns_catalog_tables_and_excludes_temp_views(spark, feed):
    spark.sql(f"CREATE DATABASE {feed.name}")
    spark.range(1).createOrReplaceTempView("scribble")
    assert list_tables(spark, feed.name).count() == 0
    feed.table = EventTable(spark, str(feed.output_dir), f"{feed.name}.event")
    feed.fill(*EVENTS)
    assert_same_rows(
        list_tables(spark, feed.name), [("event", True, "partition_key", 11, 3)]
    )


def test_time_range_is_half_open_and_prunes_partitions(feed):
    times = [
        "01 14:59:59",
        "01 15:00:00",
        "2024-03-02T23:59:59+09:00",
        "02 15:00:00",
        "junk",
    ]
    feed.fill(*(event(time, product_id=n) for n, time in enumerate(times)))
    for name in feed.files():
        if "2024-03-02" not in name:
            (feed.output_dir / name).write_text("made unreadable for the test")
    start = datetime(2024, 3, 1, 15)
    end = datetime(2024, 3, 3, tzinfo=timezone(timedelta(hours=9)))
    assert_same_rows(feed.table.between(start, end).select("product_id"), [(1,), (2,)])
    just_after_start = start + timedelta(microseconds=1)
    assert_same_rows(
        feed.table.between(just_after_start, end).select("product_id"), [(2,)]
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, feed):
    event_struct = (
        make_events_df(spark, [event()])
        .drop("user_session")
        .selectExpr("struct(*)")
        .scalar()
    )
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn("e", event_struct)
    events_df = skewed_df.selectExpr("e.*", "md5(string(id)) AS user_session")
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}
    with settings(spark, small_partition_conf), feed.table.writing("a test"):
        assert feed.table.append(feed.table.prepare(events_df)) == {"2024-03-01"}
    assert len(feed.files()) > 2
    assert feed.table.rows().count() == 40_000


def test_leftover_task_output_from_killed_write_is_not_committed(spark, feed):
    feed.table = EventTable(spark, str(feed.output_dir), feed.name)
    feed.fill(EVENTS[0])
    task_dir = (
        feed.output_dir
        / "_temporary/0/task_202403010000_0001_m_000000/partition_key=2024-03-01"
    )
    task_dir.mkdir(parents=True)
    shutil.copy(feed.output_dir / feed.files().pop(), task_dir / "part-killed.parquet")
    feed.fill(*EVENTS[1:])
    assert_same_rows(feed.shown(), EXPECTED_ROWS)


def test_append_without_write_lock_raises(spark, feed):
    with pytest.raises(RuntimeError, match="writing"):
        feed.table.append(feed.table.prepare(make_events_df(spark, EVENTS)))


def test_hive_table_uses_hive_compatible_types_and_ddl(spark, feed):
    table = feed.table = EventTable(spark, str(feed.output_dir), hive=True)
    feed.fill(EVENTS[1])
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        result = table.rows().selectExpr(
            "typeof(event_time_kst)", "string(event_time_kst)"
        )
        assert_same_rows(result, [("timestamp", "2024-03-02 00:00:00")])
    hive_table = ExternalTable(
        feed.name, table.folder, table.shown, table.stored_keys, hive_format=True
    )
    ddl = hive_table.create_statement()
    assert "TIMESTAMP) PARTITIONED BY (partition_key STRING) STORED AS PARQUET" in ddl
    spark._jsparkSession.sessionState().sqlParser().parsePlan(ddl)
