"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import date

from daylake.cli.questions import AUDITS, REPORTS
from daylake.functions.times import DEFAULT_ZONE
from daylake.plans.compaction import TARGET_BYTES
from daylake.plans.load import BYTES_PER_BATCH, FILES_PER_BATCH


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    table_options, state_options, ingest_options = _build_parent_parsers()
    parser = ArgumentParser(
        prog="daylake", description="Load and maintain an event table."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, parent: ArgumentParser, help_text: str
    ) -> ArgumentParser:
        return subparsers.add_parser(
            name, parents=[parent], help=help_text, description=help_text
        )

    load_mode = add_command(
        "load", ingest_options, "load the new files"
    ).add_mutually_exclusive_group()
    load_mode.add_argument(
        "--validate", metavar="FOLDER", help="quarantine bad records in this folder"
    )
    load_mode.add_argument(
        "--by-header", metavar="FOLDER", help="bind by header; list refusals here"
    )
    add_command("pending", ingest_options, "print the files that a load would take")
    stream = add_command("stream", ingest_options, "load files as they land")
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; else catch up and stop"
    )
    add_command(
        "merge", ingest_options, "insert the events of all files that the table lacks"
    )

    add_command(
        "recover",
        ingest_options,
        "load the uncommitted files in place of any rows they left",
    )
    reload = add_command(
        "reload", ingest_options, "load files again in place of their earlier versions"
    )
    reload.add_argument(
        "names", nargs="*", help="the files; all in the landing folder by default"
    )
    reprocess = add_command(
        "reprocess", ingest_options, "rebuild a range of days from the files at hand"
    )
    reprocess.add_argument("first_day", type=date.fromisoformat)
    reprocess.add_argument("last_day", type=date.fromisoformat)
    add_command(
        "rollback", state_options, "delete the rows of files that never committed"
    )
    add_command(
        "register", state_options, "register the days that unfinished loads wrote to"
    )
    add_command(
        "repair", table_options, "register all day folders that the catalog lacks"
    )
    add_command("refile", table_options, "move rows that are filed under the wrong day")

    add_command(
        "import-markers", state_options, "carry old marker files over into the ledger"
    )
    add_command(
        "adopt",
        ingest_options,
        "trace an older loader's rows to the marked files at hand",
    )
    export = add_command(
        "export", state_options, "deliver the rows committed since the last delivery"
    )
    export.add_argument("to", help="the consumer's folder of deliveries")
    add_command("compact-ledger", state_options, "merge the ledger's small files")
    compact = add_command("compact", table_options, "merge small data files")
    compact.add_argument("--target-bytes", type=int, default=TARGET_BYTES)
    add_command("deduplicate", table_options, "keep one row of each event")
    erase = add_command("erase", table_options, "delete all events of some users")
    erase.add_argument("requests", help="a Parquet table with their user_id values")
    expire = add_command(
        "expire",
        table_options,
        "retire old days; fails until their folders are removed",
    )
    expire.add_argument("run_day", type=date.fromisoformat)
    expire.add_argument("keep_days", type=int)
    rezone = add_command(
        "rezone", table_options, "publish the events under the days of another zone"
    )
    rezone.add_argument("to_zone")
    rezone.add_argument("to_output")
    rezone.add_argument("--to-table")

    report = add_command(
        "report", table_options, "answer a question about the loaded events"
    )
    audit = add_command(
        "audit",
        ingest_options,
        "check landing folder, ledger and table against each other",
    )
    for subparser, queries in ((report, REPORTS), (audit, AUDITS)):
        subparser.add_argument(
            "name", choices=queries, metavar="NAME", help=", ".join(queries)
        )
        subparser.add_argument(
            "--to", metavar="FOLDER", help="store as Parquet instead of printing"
        )
    report.add_argument(
        "--run-day", type=date.fromisoformat, help="today in the zone by default"
    )
    report.add_argument(
        "--since", type=date.fromisoformat, help="read no day before this one"
    )
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ArgumentParser, ArgumentParser]:
    """Build parent parsers for the table, state and ingest options, each extending the previous."""
    table_options = ArgumentParser(add_help=False)
    table_options.add_argument(
        "--output", required=True, help="the event table's folder"
    )
    table_options.add_argument(
        "--table", help="its name in the catalog; without one, no catalog is used"
    )
    table_options.add_argument(
        "--zone", default=DEFAULT_ZONE, help="the zone whose days partition it"
    )
    table_options.add_argument(
        "--long-ids", action="store_true", help="its ids are BIGINT, not INT"
    )
    hive_mode = table_options.add_mutually_exclusive_group()
    hive_mode.add_argument(
        "--hive", action="store_true", help="publish it in Hive's metastore"
    )
    hive_mode.add_argument(
        "--hive-script", metavar="FILE", help="write the statements for Hive here"
    )
    state_options = ArgumentParser(add_help=False, parents=[table_options])
    state_options.add_argument(
        "--state", required=True, help="the folder of the ledger and old markers"
    )
    state_options.add_argument(
        "--marker-suffix", default="", help="honour only markers with this ending"
    )
    ingest_options = ArgumentParser(add_help=False, parents=[state_options])
    ingest_options.add_argument(
        "--landing", required=True, help="the folder of CSV files"
    )
    ingest_options.add_argument(
        "--suffix", default="", help="take only file names with this ending"
    )
    ingest_options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    ingest_options.add_argument("--bytes-per-batch", type=int, default=BYTES_PER_BATCH)
    return table_options, state_options, ingest_options
