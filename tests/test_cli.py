from __future__ import annotations

import shutil
from datetime import date

import pytest

from daylake import EventTable
from daylake.cli import main
from daylake.cli.questions import REPORTS
from daylake.operators.enrich import enrich
from tests.builders import (
    LoadHarness,
    data_files,
    event,
    make_events_df,
    make_df,
    csv_line,
)
from tests.compare import assert_same_rows

TABLE_ONLY_COMMANDS = {
    "repair",
    "refile",
    "compact",
    "deduplicate",
    "erase",
    "expire",
    "rezone",
    "report",
}
STATEFUL_COMMANDS = {
    "rollback",
    "register",
    "import-markers",
    "compact-ledger",
    "export",
}


def command(harness, name, *args):
    options = ["--output", harness.output_dir, "--table", harness.name]
    if name not in TABLE_ONLY_COMMANDS:
        options += ["--state", harness.state_dir]
    if name not in TABLE_ONLY_COMMANDS | STATEFUL_COMMANDS:
        options += ["--landing", harness.landing_dir]
    return main([name, *map(str, [*options, *args])])


def test_table_lifecycle_from_initial_load_to_expiry(spark, feed, capsys, caplog):
    feed.land(
        "a.csv",
        csv_line("2024-03-01"),
        csv_line("2024-03-02"),
        csv_line("2024-03-02", user_id=9),
    )
    assert command(feed, "pending") == 0
    assert capsys.readouterr().out == "a.csv\n"
    assert command(feed, "load") == 0
    feed.land("b.csv", csv_line("2024-03-02"))
    make_df(spark, "user_id", [(9,)]).write.parquet(str(feed.root / "requests"))
    steps = [
        (["stream"], 4),
        (["recover"], 4),
        (["reload", "a.csv"], 4),
        (["reprocess", "2024-03-01", "2024-03-02"], 4),
        (["rollback"], 4),
        (["register"], 4),
        (["repair"], 4),
        (["refile"], 4),
        (["import-markers"], 4),
        (["adopt"], 4),
        (["export", feed.root / "deliveries"], 4),
        (["compact-ledger"], 4),
        (["load"], 4),
        (["compact"], 4),
        (["deduplicate"], 3),
        (["merge"], 3),
        (["erase", feed.root / "requests"], 2),
    ]
    for args, expected_count in steps:
        assert command(feed, *args) == 0
        assert len(feed.shown()) == expected_count, args
    for summary in ("1 partitions", "0 partitions"):
        assert command(feed, "expire", "2024-03-02", "1") == 1
        assert (
            summary in caplog.messages[-1]
            and "partition_key=2024-03-01" in caplog.messages[-1]
        )
        assert command(feed, "repair") == 0 and len(feed.shown()) == 1
    shutil.rmtree(feed.output_dir / "partition_key=2024-03-01")
    assert command(feed, "expire", "2024-03-02", "1") == 0
    assert command(feed, "rezone", "America/New_York", feed.root / "ny") == 0
    assert EventTable(spark, str(feed.root / "ny")).stored_keys() == {"2024-03-01"}


@pytest.mark.parametrize("option", ["--validate", "--by-header"])
def test_strict_load_quarantines_invalid_input(feed, option):
    feed.land("a.csv", csv_line())
    feed.land("notes.txt", "made up for the test", header="not a header")
    assert command(feed, "load", option, feed.root / "aside") == 0
    assert_same_rows(feed.shown(), [("2024-03-01", 1)])
    assert len(data_files(feed.root / "aside")) == 1


def test_rejected_command_logs_reason_and_exits_nonzero(feed, caplog):
    assert command(feed, "load", "--zone", "Asia/Nowhere") == 1
    assert "Unknown time zone" in caplog.text
    assert command(feed, "report", "daily-counts") == 1
    assert "does not exist" in caplog.text and not feed.output_dir.exists()


def test_commands_skip_unreadable_file_then_log_it_and_exit_nonzero(
    feed, caplog, capsys
):
    feed.land("mislabelled.csv.gz", csv_line(product_id=9))
    steps = [
        (["load"], [1]),
        (["reprocess", "2024-03-01", "2024-03-01"], [2]),
        (["merge"], [2, 3]),
        (["audit", "reconcile"], [2, 3]),
    ]
    for args, product_ids in steps:
        feed.land("sound.csv", csv_line(product_id=product_ids[-1]))
        assert command(feed, *args) == 1 and "mislabelled.csv.gz" in caplog.messages[-1]
        assert_same_rows(
            feed.shown(), [("2024-03-01", product_id) for product_id in product_ids]
        )
    assert "sound.csv" in capsys.readouterr().out


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    harness = LoadHarness(spark, tmp_path_factory.mktemp("loaded"))
    harness.land(
        "a.csv", csv_line("2024-03-01"), csv_line("2024-03-02", kind="purchase")
    )
    harness.job().run()
    return harness


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_live_table_writes_expected_output(spark, loaded, tmp_path, name):
    assert (
        command(
            loaded, "report", name, "--run-day", "2024-03-03", "--to", tmp_path / "out"
        )
        == 0
    )
    events_df = enrich(
        make_events_df(spark, [event("2024-03-01"), event("2024-03-02", "purchase")])
    )
    input_df = events_df.select(loaded.table.traced().columns)
    expected = REPORTS[name](input_df, "Asia/Seoul", date(2024, 3, 3))
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_prints_results_when_table_is_not_in_session_catalog(spark, loaded, capsys):
    spark.sql(f"DROP TABLE {loaded.name}")
    assert command(loaded, "report", "daily-counts", "--since", "2024-03-02") == 0
    assert command(loaded, "audit", "archivable") == 0
    stdout = capsys.readouterr().out
    assert "2024-03-02" in stdout and "2024-03-01" not in stdout and "a.csv" in stdout
