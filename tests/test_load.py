from __future__ import annotations

import dataclasses
import gzip
import os
import random

import pyarrow.parquet as pq
import pytest

from daylake import (
    ClaimError,
    EventTable,
    UnreadableFilesError,
    load_events,
    load_to_folder,
)
from daylake.operators.enrich import enrich
from daylake.plans.rezone import repair_event_times
from daylake.plans.screening import load_by_header, load_validated, quarantine_table
from daylake.sources.hive import ScriptedHiveTable
from daylake.streaming.ingest import run_load
from tests.builders import (
    HEADER,
    InjectedFailure,
    csv_line,
    settings,
    get_stage_metrics,
)
from tests.compare import assert_same_rows

FIRST_LINES = [
    csv_line("01 10:00:00", product_id=1),
    csv_line("01 20:00:00", product_id=2),
    csv_line("junk"),
]
SECOND_LINES = [
    csv_line("02 10:00:00", product_id=3),
    csv_line("02 20:00:00", product_id=4),
] * 2
FIRST_ROWS = [("2024-03-01", 1), ("2024-03-02", 2), (None, 1)]
SECOND_ROWS = [("2024-03-02", 3), ("2024-03-03", 4)] * 2


def load(feed, **options):
    paths = map(str, (feed.landing_dir, feed.output_dir, feed.state_dir))
    return load_events(feed.spark, *paths, feed.name, **options)


def make_quarantine_table(feed):
    return quarantine_table(feed.spark, str(feed.root / "aside"))


LOADERS = {
    "plain": lambda feed: feed.job(files_per_batch=4).run(),
    "validated": lambda feed: load_validated(feed.job(), make_quarantine_table(feed)),
    "by header": lambda feed: load_by_header(feed.job(), make_quarantine_table(feed)),
    "stream": lambda feed: run_load(feed.job(), str(feed.root / "checkpoint")),
}


def test_empty_landing_folder_creates_empty_table(feed):
    assert load(feed) == []
    assert feed.shown() == []


def test_missing_landing_folder_raises_without_side_effects(feed):
    feed.landing_dir = feed.root / "absent"
    with pytest.raises(FileNotFoundError):
        load(feed)
    assert not feed.state_dir.exists() and not feed.output_dir.exists()


def test_late_file_appends_to_existing_partition_and_rerun_is_idempotent(feed):
    feed.land("second.csv", *SECOND_LINES)
    load(feed)
    files_before = feed.files()
    assert_same_rows(feed.shown(), SECOND_ROWS)
    feed.land("first.txt", *FIRST_LINES)
    assert [batch.files for batch in load(feed)] == [("first.txt",)]
    assert files_before < feed.files()
    assert load(feed) == []
    assert_same_rows(feed.shown(), FIRST_ROWS + SECOND_ROWS)


def test_files_are_tracked_by_name_only(feed):
    feed.land("a.csv", *FIRST_LINES)
    load(feed)
    feed.land("a.csv", *SECOND_LINES)
    feed.land("copy of a.csv", *FIRST_LINES)
    load(feed)
    assert_same_rows(feed.shown(), FIRST_ROWS * 2)


def test_skips_files_with_legacy_markers(feed):
    feed.land("a.csv", *FIRST_LINES)
    feed.land("b.csv", *SECOND_LINES)
    feed.mark("a.csv.done", "b.check", "b.csv.check.bak", "gone.csv.check")
    load(feed)
    assert_same_rows(feed.shown(), SECOND_ROWS)


def test_partition_date_uses_configured_timezone(feed):
    feed.land("a.csv", csv_line("01 03:00:00"))
    load(feed, zone="America/New_York")
    assert feed.shown() == [("2024-02-29", 1)]


@pytest.mark.parametrize("way", ["plain", "stream"])
def test_header_only_file_is_committed(feed, way):
    feed.land("a.csv")
    LOADERS[way](feed)
    assert feed.history() == [("a.csv", 1, "committed"), ("a.csv", 1, "started")]


def test_load_to_folder_filters_file_names_and_ignores_own_output(spark, feed):
    feed.land("a_csv", *FIRST_LINES)
    feed.land("b.csv", *SECOND_LINES)
    feed.land("c.csv", *FIRST_LINES)
    feed.land("D.CSV", *FIRST_LINES)
    feed.mark("b.csv.done", "c.csv.check")
    output_path = str(feed.landing_dir / "out.csv")
    table_count = spark.sql("SHOW TABLES").count()
    for _ in range(2):
        load_to_folder(spark, str(feed.landing_dir), output_path, str(feed.state_dir))
    feed.table = EventTable(spark, output_path)
    assert_same_rows(feed.shown(), FIRST_ROWS + SECOND_ROWS)
    assert spark.sql("SHOW TABLES").count() == table_count


@pytest.mark.parametrize(("seed", "files_per_batch"), [(0, 1), (1, 2), (2, 3)])
def test_result_is_independent_of_file_and_batch_boundaries(
    feed, seed, files_per_batch
):
    lines = random.Random(seed).sample(FIRST_LINES + SECOND_LINES, k=7)
    for index in range(4):
        feed.land(f"{index}.csv", *lines[index::4])
    batches = feed.job(files_per_batch=files_per_batch).run()
    assert [batch.batch_id for batch in batches] == list(range(1, len(batches) + 1))
    assert max(len(batch.files) for batch in batches) == files_per_batch
    assert_same_rows(feed.shown(), FIRST_ROWS + SECOND_ROWS)


def test_batches_respect_byte_limit_and_isolate_oversized_files(feed):
    for name, n_rows in {"a": 1, "b": 1, "c": 30, "d": 1}.items():
        feed.land(name, *[csv_line()] * n_rows)
    batches = feed.job(
        bytes_per_batch=2 * (feed.landing_dir / "a").stat().st_size
    ).run()
    assert [batch.files for batch in batches] == [("a", "b"), ("c",), ("d",)]
    assert len(feed.shown()) == 33


def test_loads_into_legacy_table_with_markers_and_no_source_column(spark, feed):
    feed.land("first.csv", *FIRST_LINES)
    feed.mark("first.csv.check")
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        legacy_df = enrich(feed.landing.records()).drop("source_file")
        legacy_df = legacy_df.withColumn(
            "event_time_kst", legacy_df.event_time_kst.cast("timestamp")
        )
        legacy_df.write.parquet(str(feed.output_dir), partitionBy="partition_key")
        feed.table = EventTable(spark, str(feed.output_dir), hive=True)
        feed.land("second.csv", *SECOND_LINES)
        with pytest.raises(InjectedFailure):
            feed.job(stop_after="published").run()
        feed.job().run()
        assert_same_rows(feed.shown(), FIRST_ROWS + SECOND_ROWS)
        assert repair_event_times(feed.table).isEmpty()


@pytest.mark.parametrize("step", ["started", "published", "committed"])
def test_retry_after_failure_at_any_step_matches_clean_load(feed, step):
    feed.land("first.csv", *FIRST_LINES)
    load(feed)
    feed.land("second.csv", *SECOND_LINES)
    with pytest.raises(InjectedFailure):
        feed.job(stop_after=step).run()
    assert (("second.csv", 2, "committed") in feed.history()) == (step == "committed")
    load(feed)
    assert_same_rows(feed.shown(), FIRST_ROWS + SECOND_ROWS)


def test_retry_recovers_rows_after_partition_registration_failure(feed, monkeypatch):
    def inject_failure(*_):
        raise InjectedFailure

    feed.land("first.csv", *FIRST_LINES)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr("daylake.sources.catalog.ExternalTable.register", inject_failure)
        load(feed)
    assert feed.files() and feed.shown() == []
    load(feed)
    assert_same_rows(feed.shown(), FIRST_ROWS)


def test_concurrent_load_is_rejected_at_every_step(feed):
    def assert_concurrent_load_rejected(_step, _batch):
        with pytest.raises(ClaimError, match="already claimed by a load from"):
            load(feed)

    feed.land("first.csv", *FIRST_LINES)
    dataclasses.replace(feed.job(), on_step=assert_concurrent_load_rejected).run()
    assert feed.history() == [
        ("first.csv", 1, "committed"),
        ("first.csv", 1, "started"),
    ]
    assert_same_rows(feed.shown(), FIRST_ROWS)


@pytest.mark.parametrize("way", LOADERS)
def test_blank_headers_tabs_and_wide_lines_cause_no_data_loss(spark, feed, way):
    # These lines are intentionally malformed.
    wide_line = csv_line(product_id=2, brand='"a,b"') + ',"x,y"' * 21_000
    feed.land("blank.csv", csv_line(product_id=1), header="")
    feed.land("odd.csv", *["\t\t", wide_line, "  ", csv_line(product_id=3)] * 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 60_000}):
        LOADERS[way](feed)
    blank_header_rows = [("2024-03-01", 1)]
    valid_rows = [("2024-03-01", 3)] * 2
    malformed_rows = [(None, None), ("2024-03-01", 2)] * 2
    loaded_rows, quarantined_lines = {
        "validated": (blank_header_rows + valid_rows, ["\t\t", wide_line] * 2),
        "by header": (malformed_rows + valid_rows, [""]),
    }.get(way, (blank_header_rows + malformed_rows + valid_rows, []))
    assert_same_rows(feed.shown(), loaded_rows)
    assert_same_rows(
        make_quarantine_table(feed).rows().select("raw_line"),
        [(line,) for line in quarantined_lines],
    )


@pytest.mark.parametrize("way", LOADERS)
def test_unreadable_files_are_reported_and_stay_pending_while_valid_files_load(
    feed, way
):
    # These input files are intentionally corrupted.
    csv_bytes = "\n".join(
        [HEADER, *(csv_line(product_id=n) for n in range(2_000))]
    ).encode()
    compressed = gzip.compress(csv_bytes)
    corrupt_files = {
        "a [1] %20.gz": csv_bytes,
        "c.gz": compressed[: len(compressed) // 2],
        "d.gz": compressed[:-3],
    }
    for name, content in {**corrupt_files, "e.gz": compressed}.items():
        (feed.landing_dir / name).write_bytes(content)
    feed.land("b.csv", csv_line())
    for _ in range(2):
        with pytest.raises(UnreadableFilesError, match="c.gz") as exc_info:
            LOADERS[way](feed)
        assert exc_info.value.files == list(corrupt_files)
        counts_df = feed.table.traced().groupBy("source_file").count()
        assert_same_rows(counts_df, [("b.csv", 1), ("e.gz", 2_000)])
    assert [name for name, _, status in feed.history() if status == "committed"] == [
        "b.csv",
        "e.gz",
    ]
    for name in corrupt_files:
        (feed.landing_dir / name).write_bytes(compressed)
    LOADERS[way](feed)
    assert feed.table.rows().count() == 8_001 and feed.job().due().isEmpty()


def land_compressed(feed, n_copies):
    """Write valid and corrupt gzip files to the landing folder and return both sets of names."""
    # These files are synthetic, and the corruption is intentional.
    csv_bytes = "\n".join(
        [HEADER, *(csv_line(product_id=n) for n in range(200))]
    ).encode()
    compressed = gzip.compress(csv_bytes)
    valid = {"whole": compressed, "void": gzip.compress(b""), "twice": compressed * 2}
    corrupt = {
        "plain": csv_bytes,
        "half": compressed[: len(compressed) // 2],
        "sum": compressed[:-8] + bytes(8),
    }
    for prefix, content in (valid | corrupt).items():
        for n in range(n_copies):
            (feed.landing_dir / f"{prefix} {n}.gz").write_bytes(content)
    return (
        {f"{prefix} {n}.gz" for prefix in cases for n in range(n_copies)}
        for cases in (valid, corrupt)
    )


def test_detects_unreadable_files_without_one_job_per_file(spark, feed):
    (valid_files, corrupt_files), detected = land_compressed(feed, 10), set()
    stages = get_stage_metrics(
        spark,
        lambda: detected.update(
            feed.landing.unreadable([*valid_files, *corrupt_files])
        ),
    )
    assert detected == corrupt_files
    assert 0 < len(stages) <= 5 and not any(stage.numFailedTasks() for stage in stages)


def test_detects_unreadable_files_above_whole_text_size_limit(feed, monkeypatch):
    monkeypatch.setattr("daylake.sources.landing._WHOLE_TEXT_BYTES", 100)
    valid_files, corrupt_files = land_compressed(feed, 1)
    assert feed.landing.unreadable([*valid_files, *corrupt_files]) == corrupt_files


def test_retry_does_not_read_data_files_older_than_failed_load(feed):
    feed.land("first.csv", csv_line("2020-01-01"))
    load(feed)
    old_file = feed.output_dir / feed.files().pop()
    original_bytes = old_file.read_bytes()
    old_file.write_text("made unreadable for the test")
    os.utime(old_file, (1e6, 1e6))
    feed.land("second.csv", *SECOND_LINES)
    for _ in range(2):
        with pytest.raises(InjectedFailure):
            feed.job(stop_after="published").run()
    load(feed)
    old_file.write_bytes(original_bytes)
    feed.table.catalog.refresh()
    assert_same_rows(feed.shown(), [("2020-01-01", 1), *SECOND_ROWS])


def test_pending_files_are_computed_once_across_batches(spark, feed):
    for name in "abc":
        feed.land(name, csv_line())
    row_count = spark.sparkContext.accumulator(0)
    job = feed.job(files_per_batch=1)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    files_df = feed.landing.files()
    assert (
        len(job.run(lambda: job.due(files_df.mapInArrow(count_rows, files_df.schema))))
        == row_count.value
        == 3
    )


def test_hive_load_requires_metastore_or_writes_ddl_script(spark, feed):
    feed.land("a.csv", csv_line("09 17:30:00"), csv_line("junk"))
    with pytest.raises(ValueError, match="no Hive support"):
        load(feed, hive=True)
    assert not feed.output_dir.exists() and not feed.state_dir.exists()
    script = feed.root / "event.hql"
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        load(feed, hive_script=str(script))
    parquet_file = pq.ParquetFile(feed.output_dir / min(feed.files()))
    assert parquet_file.schema.column(10).physical_type == "INT96"
    assert str(parquet_file.read()["event_time_kst"][0]) == "2024-03-10 02:30:00"
    statements = script.read_text()
    for statement in statements.splitlines():
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    for day in ("2024-03-10", "__HIVE_DEFAULT_PARTITION__"):
        assert (
            f"= '{day}') LOCATION 'file:{feed.output_dir}/partition_key={day}'"
            in statements
        )
    assert (
        load(feed, hive_script=str(script)) == [] and script.read_text() == statements
    )
    table = ScriptedHiveTable(spark, str(feed.output_dir), feed.name, str(script))
    with table.writing("a test"):
        table.retire(["2024-03-10"])
    assert (
        "DROP IF EXISTS PARTITION (partition_key = '2024-03-10')" in script.read_text()
    )
