"""Command-line interface: ``python -m daylake <command> --help``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import daylake
from daylake.cli.commands import run
from daylake.cli.parser import build_parser

logger = logging.getLogger(__name__)

# Errors with self-explanatory messages, logged without a traceback.
_USER_FACING_ERRORS = (
    daylake.ClaimError,
    daylake.LeftoverError,
    daylake.TableMismatchError,
    daylake.UnreadableFilesError,
    daylake.UntracedRowsError,
    FileNotFoundError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it was rejected or incomplete, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daylake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("daylake").config(
        "spark.ui.enabled", "false"
    )
    if args.hive:
        builder = builder.enableHiveSupport().config(
            "spark.sql.session.timeZone", "UTC"
        )
    try:
        run(builder.getOrCreate(), args)
    except _USER_FACING_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
