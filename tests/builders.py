"""Test data builders and helpers. All events, names and malformed lines are synthetic."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from daylake import Batch, EventTable, LandingFolder, Ledger, LoadJob
from daylake.schema import EVENT_COLUMNS
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.snapshot import SCHEMAS

HEADER = ",".join(EVENT_COLUMNS)
EVENT_ARROW_SCHEMA = to_arrow_schema(SCHEMAS["shop_events"])


class InjectedFailure(Exception):
    """Raised by a test to simulate a failure."""


def event(
    time: str | None = "01 00:00:00", kind: str | None = "view", **overrides: object
) -> dict:
    """Build an event. A short ``time`` like ``"01 15:00:00"`` is a UTC day/time in March 2024."""
    is_short_form = time is not None and len(time) == 11 and time[2] == " "
    defaults = {
        "event_time": f"2024-03-{time} UTC" if is_short_form else time,
        "event_type": kind,
        "product_id": 1,
        "category_id": "0041",
        "category_code": "home.jar",
        "brand": "acme",
        "price": 2.5,
        "user_id": 7,
        "user_session": "s",
        "source_file": "a.csv",
    }
    return defaults | overrides


def csv_line(time: str | None = "01 00:00:00", **overrides: object) -> str:
    """Build an :func:`event` and format it as a CSV line."""
    fields = event(time, **overrides)
    return ",".join(
        "" if fields[name] is None else str(fields[name]) for name in EVENT_COLUMNS
    )


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(events, EVENT_ARROW_SCHEMA))


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the space-separated ``columns``, inferring types from the values."""
    table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, action)
    )


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each stage of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session the status store evicts skipped stages first. They wrote nothing.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    return stages


def data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of the visible data files under a table directory."""
    return {
        str(path.relative_to(table_dir)) for path in table_dir.glob("*=*/*.parquet")
    }


@contextmanager
def stopped_mid_overwrite(table_dir: Path) -> Iterator[None]:
    """Inject and expect a failure between deleting old partitions and writing new ones."""

    def delete_partitions_and_fail(table, keys: Collection[str | None]) -> None:
        for key in keys:
            partition_name = f"{table.key}={key or '__HIVE_DEFAULT_PARTITION__'}"
            shutil.rmtree(table_dir / partition_name, ignore_errors=True)
        raise InjectedFailure("injected stop")

    def fail_overwrite(table, df: DataFrame) -> None:
        delete_partitions_and_fail(table, table.keys_of(df))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected stop"
    ):
        patch.setattr(PartitionedTable, "_overwrite", fail_overwrite)
        patch.setattr(PartitionedTable, "_empty", delete_partitions_and_fail)
        yield


@contextmanager
def stopped_mid_append(_table_dir: Path) -> Iterator[None]:
    """Inject and expect a failure after an append has written only some of its rows."""
    original_write = PartitionedTable._write

    def write_half_and_fail(table, df: DataFrame, mode: str) -> None:
        original_write(table, df.where("pmod(hash(*), 2) = 0"), mode)
        raise InjectedFailure("injected stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected stop"
    ):
        patch.setattr(PartitionedTable, "_write", write_half_and_fail)
        yield


class LoadHarness:
    """A landing directory, state directory and event table under one temporary directory."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.landing_dir = root / "landing [1] 100%"
        self.output_dir = root / "output"
        self.state_dir = root / "state"
        self.landing_dir.mkdir()
        self.name = f"event_{uuid.uuid4().hex}"
        self.disposed: list[str] = []
        self.table = EventTable(
            spark, str(self.output_dir), self.name, dispose=self._dispose
        )
        self.landing = LandingFolder(spark, str(self.landing_dir))
        self.ledger = Ledger(spark, str(self.state_dir))

    def land(self, name: str, *lines: str, header: str = HEADER) -> None:
        path = self.landing_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8"
        )

    def mark(self, *names: str) -> None:
        self.state_dir.mkdir(exist_ok=True)
        for name in names:
            (self.state_dir / name).touch()

    def job(self, stop_after: str | None = None, **options: object) -> LoadJob:
        def on_step(step: str, _batch: Batch) -> None:
            if step == stop_after:
                raise InjectedFailure("injected stop")

        return LoadJob(
            self.landing, self.table, self.ledger, on_step=on_step, **options
        )

    def fill(self, *events: dict) -> None:
        """Append events directly to the table to simulate an earlier load."""
        with self.table.writing("a test"):
            self.table.append(
                self.table.prepare(make_events_df(self.spark, list(events)))
            )

    def fill_without_sources(self, *events: dict) -> None:
        """Append events with a null ``source_file``, as a legacy loader wrote them."""
        self.fill(*(row | {"source_file": None} for row in events))

    def keep_unused_folders(self) -> None:
        """Reopen the table with the default ``dispose`` callback, which deletes nothing."""
        self.table = EventTable(self.spark, str(self.output_dir), self.name)

    def shown(self) -> list[tuple]:
        """Return the partition key and product ID of each row visible through the catalog."""
        return list(
            map(
                tuple, self.table.rows().select("partition_key", "product_id").collect()
            )
        )

    def history(self) -> list[tuple]:
        return sorted(map(tuple, self.ledger.entries().drop("recorded_at").collect()))

    def files(self) -> set[str]:
        return data_files(self.output_dir)

    def _dispose(self, uri: str) -> None:
        relative_path = Path(uri.removeprefix("file:")).relative_to(self.output_dir)
        self.disposed.append(str(relative_path))
        shutil.rmtree(self.output_dir / relative_path)
