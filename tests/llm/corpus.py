"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "kept",
        "keep_id",
        "count",
        "key",
        "bucket",
        "text_key",
        "fingerprint",
        "cell",
    ),
    *(
        "component_id",
        "score",
        "predicted",
        "label",
        "toxic",
        "lines",
        "licence",
        "spans",
        "found",
    ),
    *(
        "overlaps",
        "tokens",
        "lot",
        "payload",
        "first_id",
        "block",
        "address",
        "name",
        "winner",
    ),
    "_metadata",
)


def random_text(n_words: int, seed: int = 0) -> str:
    """Generate random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdfgklmnprst", k=5)) for _ in range(n_words)
    )


LONG_TEXT = random_text(120_000, seed=99)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 ... 34 !?"),
    (5, "A repeated row of plain words."),
    (5, "A repeated row of plain words."),
    (5, random_text(30, seed=1)),
    (None, random_text(30, seed=2)),
    (None, random_text(30, seed=3)),
    (-(2**63), "Größe İstanbul 日本語のテキスト 😀 é\x00 "),
    (2**63 - 1, LONG_TEXT),
]


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_documents(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, plus columns with conflicting names."""
    names = columns.split()
    schema = pa.schema(
        {name: pa.string() if i else pa.int64() for i, name in enumerate(names)}
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(_table(schema, rows)).withColumns(extra_columns)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def make_labels(spark: SparkSession, column: str, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), column: pa.int32()})
    return spark.createDataFrame(_table(schema, rows))


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
