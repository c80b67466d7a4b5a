"""Column expressions for file names, marker names and key lists."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_file_from_marker(marker_name: Column) -> Column:
    """Return a marker's source file name by stripping the last extension, if any."""
    return F.regexp_replace(marker_name, r"\.[^.]*\z", "")


@cache
def scanned_file() -> Column:
    """Return a scanned row's source file name as it appears in a directory listing.

    Spark percent-encodes the name but leaves plus signs literal, so they are escaped first to
    stop ``url_decode`` from turning them into spaces.
    """
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def sql_string_literal(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal, escaping quotes and ``${...}`` variables."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def null_safe_isin(column: str, values: Collection[str | None]) -> Column:
    """Check whether a string column is in ``values``, with ``None`` matching null.

    The result is never null. The list is sent to the JVM as a single SQL string because
    ``Column.isin`` makes one call per value.
    """
    literals = ", ".join(
        sorted(sql_string_literal(value) for value in values if value is not None)
    )
    predicate = (
        f"`{column}` IS NOT NULL AND `{column}` IN ({literals})"
        if literals
        else "false"
    )
    return F.expr(
        f"`{column}` IS NULL OR ({predicate})" if None in values else predicate
    )


MARKER_SOURCE_FILE_SQL = r"regexp_replace(marker_name, '\.[^.]*$', '')"
