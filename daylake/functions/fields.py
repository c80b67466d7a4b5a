"""Parse CSV lines into typed event columns.

Spark's CSV parser is only used to split lines. Numeric casts are applied afterwards, so files,
stored lines and header-mapped reads share the same rules, and an invalid number nulls only its
own field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from daylake.schema import EVENT_COLUMNS, NUMERIC_COLUMNS, event_schema

RAW_FIELDS_SCHEMA = ", ".join(f"{name} STRING" for name in EVENT_COLUMNS)
CORRUPT_RECORD_COLUMN = "misshapen"

# Spark's CSV parser fails on a line with more fields than maxColumns, so leave some headroom.
_SPARE_FIELDS = 4096
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+")?[^,]*+'


def typed_columns(field_template: str = "{}") -> list[Column]:
    """Return the nine typed event columns.

    ``field_template`` is formatted with each column name to get the SQL for its raw string value.
    """
    columns = []
    for field in event_schema():
        raw_sql = field_template.format(field.name)
        typed_sql = (
            _number(raw_sql, field.dataType)
            if field.name in NUMERIC_COLUMNS
            else raw_sql
        )
        columns.append(F.expr(f"{typed_sql} AS {field.name}"))
    return columns


def _number(expr: str, data_type: DataType) -> str:
    """Build SQL that parses a plain decimal number and returns null for any other string.

    Spark's casts also accept padding, ``NaN``, ``12f`` and ``0x1p3``. Checking the first and last
    characters and searching for disallowed ones rejects those more cheaply than a regex.
    """
    disallowed_chars = "xX" if data_type == DoubleType() else "."
    # Signs, the decimal point and digits all fall in the code point range ["+", ":").
    checks = [
        f"{expr} >= '+'",
        f"{expr} < ':'",
        f"right({expr}, 1) BETWEEN '.' AND '9'",
    ]
    checks += [f"NOT contains({expr}, '{char}')" for char in disallowed_chars]
    return f"if({' AND '.join(checks)}, try_cast({expr} AS {data_type.simpleString()}), NULL)"


def split_record(line: Column) -> Column:
    """Parse a line into a struct of strings, setting ``misshapen`` unless it has nine fields."""
    schema = f"{RAW_FIELDS_SCHEMA}, {CORRUPT_RECORD_COLUMN} STRING"
    return _split(line, schema, len(EVENT_COLUMNS))


def split_fields(df: DataFrame, n_fields: int) -> DataFrame:
    """Replace ``line_text`` with a ``fields`` array of its first ``n_fields`` values."""
    names = [f"field_{position}" for position in range(n_fields)]
    schema = ", ".join(f"{name} STRING" for name in names)
    parsed = df.withColumn("fields", _split(F.col("line_text"), schema, n_fields)).drop(
        "line_text"
    )
    return parsed.withColumn(
        "fields", F.expr(f"array(fields.{', fields.'.join(names)})")
    )


def _split(line: Column, schema: str, n_fields: int) -> Column:
    """Parse a CSV line, truncated to ``n_fields + 1`` fields if it could exceed ``maxColumns``."""
    max_columns = n_fields + _SPARE_FIELDS
    prefix = F.regexp_extract(
        line, f"(?s)^(?:{_FIELD_PATTERN},){{0,{n_fields}}}+{_FIELD_PATTERN}", 0
    )
    safe_line = F.when(F.octet_length(line) < max_columns, line).otherwise(prefix)
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "maxColumns": str(max_columns),
    }
    return F.from_csv(safe_line, schema, options)


def parse_header_names(line: Column) -> Column:
    """Split a header line into trimmed, lowercase column names, removing any byte order mark."""
    return F.transform(
        F.split(F.lower(F.regexp_replace(line, "^\ufeff", "")), ","), _trim
    )


def _trim(name: Column) -> Column:
    return F.trim(name)


# DuckDB equivalents: split line_text, cast the fields list to typed columns, parse header names.
FIELDS_SQL = r"""
list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), ''))"""
TYPED_COLUMNS_SQL = r"""
fields[1] AS event_time,
fields[2] AS event_type,
try_cast(regexp_extract(fields[3], '^[+-]?\d+$') AS INT) AS product_id,
fields[4] AS category_id,
fields[5] AS category_code,
fields[6] AS brand,
try_cast(regexp_extract(fields[7], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS price,
try_cast(regexp_extract(fields[8], '^[+-]?\d+$') AS INT) AS user_id,
fields[9] AS user_session"""
HEADER_NAMES_SQL = r"""
list_transform(string_split(lower(regexp_replace(line_text, '^\x{FEFF}', '')), ','),
               lambda name: trim(name, ' '))"""
