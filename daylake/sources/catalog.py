"""Manage external tables and their partitions in the Spark catalog or a Hive metastore."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylake.functions.names import sql_string_literal
from daylake.sources.frames import empty_frame
from daylake.sources.storage import Location

PartitionKey = str | None

# The value that Spark and Hive use for a null partition key in directory names and the catalog.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SET_DEFAULT_PARTITION_SQL = "SET hive.exec.default.partition.name="
_PARTITIONS_PER_STATEMENT = 500
_LISTING_SCHEMA = "table_name STRING, is_external BOOLEAN, partition_column STRING, n_columns INT, n_rows BIGINT"


class TableMismatchError(RuntimeError):
    """Raised when the existing table at a name or location differs from the expected definition."""


def parse_partition_key(partition_name: str) -> PartitionKey:
    """Parse the key from a partition name such as ``partition_key=2024-03-01``."""
    value = unquote(partition_name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)} AS JSON").first()[
            0
        ]
    )


@dataclass(frozen=True)
class ExternalTable:
    """Catalog entry for an external Parquet table partitioned by the schema's last column.

    ``stored_keys`` returns the keys of the partition directories that belong to the table, which
    may be a subset of those in storage.
    """

    name: str
    folder: Location
    schema: StructType
    stored_keys: Callable[[], set[PartitionKey]]
    hive_format: bool = False

    @property
    def key(self) -> str:
        return self.schema.fieldNames()[-1]

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def create_statement(self) -> str:
        """Generate the CREATE TABLE statement from the schema, so the two stay in sync."""
        if self.hive_format:
            columns = StructType(self.schema.fields[:-1]).toDDL()
            layout = f"PARTITIONED BY ({self.key} STRING) STORED AS PARQUET"
        else:
            columns = self.schema.toDDL()
            layout = f"USING parquet PARTITIONED BY ({self.key})"
        return (
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {_quote_identifier(self.name)} ({columns}) {layout} "
            f"LOCATION {sql_string_literal(self.folder.path)}"
        )

    def script(self, dropped: Iterable[PartitionKey] = ()) -> Iterator[str]:
        """Yield idempotent HiveQL to create the table, add stored partitions and drop stale ones."""
        yield self.create_statement()
        stored_keys = self.stored_keys()
        for key in sorted(stored_keys.union(dropped), key=str):
            value = NULL_PARTITION if key is None else key
            location = sql_string_literal(f"{self.folder}/{self.key}={value}")
            action = f"ADD IF NOT EXISTS {self._spec(value)} LOCATION {location}"
            action = (
                action if key in stored_keys else f"DROP IF EXISTS {self._spec(value)}"
            )
            statement = f"ALTER TABLE {_quote_identifier(self.name)} {action}"
            if key is None:
                # Hive rejects its default partition name in DDL, so override it temporarily.
                yield from (
                    f"{_SET_DEFAULT_PARTITION_SQL}__none__",
                    statement,
                    f"{_SET_DEFAULT_PARTITION_SQL}{NULL_PARTITION}",
                )
            else:
                yield statement

    def declare(self, discover: bool = True) -> None:
        """Create the table if it does not exist; otherwise validate its definition.

        A new table reads as empty until its partitions are registered, so ``discover`` registers
        any existing partition directories.
        """
        if self.spark.catalog.tableExists(_quote_identifier(self.name)):
            self._verify()
            return
        self.folder.make_folder()
        self.spark.sql(self.create_statement())
        if discover and (keys := self.stored_keys()):
            self.register(keys)

    def rows(self) -> DataFrame:
        """Read the registered partitions as a DataFrame."""
        return self.spark.table(_quote_identifier(self.name))

    def partitions(self) -> set[PartitionKey]:
        """Return the partition keys registered in the catalog."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {_quote_identifier(self.name)}"
        ).collect()
        return {parse_partition_key(row[0]) for row in partition_rows}

    def register(self, keys: Iterable[PartitionKey]) -> None:
        """Register partitions at their default locations in batches, skipping existing ones."""
        for specs in self._specs(keys):
            self.spark.sql(
                f"ALTER TABLE {_quote_identifier(self.name)} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        self.refresh()

    def unregister(self, keys: Iterable[PartitionKey]) -> None:
        """Drop partitions from the catalog. The table is external, so the data files are kept."""
        for specs in self._specs(keys):
            self.spark.sql(
                f"ALTER TABLE {_quote_identifier(self.name)} DROP IF EXISTS {', '.join(specs)}"
            )
        self.refresh()

    def repair(self) -> set[PartitionKey]:
        """Register stored partitions that are missing from the catalog and return their keys."""
        missing_keys = self.stored_keys() - self.partitions()
        self.register(missing_keys)
        return missing_keys

    def refresh(self) -> None:
        """Invalidate the session's cached file listings for the table."""
        self.spark.catalog.refreshTable(_quote_identifier(self.name))

    def _spec(self, value: str) -> str:
        return f"PARTITION ({self.key} = {sql_string_literal(value)})"

    def _specs(self, keys: Iterable[PartitionKey]) -> Iterator[list[str]]:
        values = sorted({NULL_PARTITION if key is None else key for key in keys})
        specs = [self._spec(value) for value in values]
        for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
            yield specs[start : start + _PARTITIONS_PER_STATEMENT]

    def _verify(self) -> None:
        metadata = _describe_table(self.spark, self.name)
        location = (
            metadata.get("location") and Location(self.spark, metadata["location"]).path
        )
        checks = {
            "type": (metadata.get("type"), "EXTERNAL"),
            "location": (location, self.folder.path),
            "partitioning": (metadata.get("partition_columns"), [self.key]),
            "schema": (self.rows().schema.simpleString(), self.schema.simpleString()),
        }
        for attribute, (actual, expected) in checks.items():
            if actual != expected:
                raise TableMismatchError(
                    f"Table {self.name} exists with {attribute} {actual}, but {expected} is needed"
                )


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """List a namespace's tables with their type, partitioning, column count and visible row count."""

    def summarize_table(table_name: str) -> DataFrame:
        qualified_name = f"{namespace}.{table_name}"
        metadata = _describe_table(spark, qualified_name)
        partition_columns = ",".join(metadata.get("partition_columns", [])) or None
        return spark.table(_quote_identifier(qualified_name)).select(
            F.lit(table_name).alias("table_name"),
            F.lit(metadata["type"] == "EXTERNAL").alias("is_external"),
            F.lit(partition_columns).cast("string").alias("partition_column"),
            F.lit(len(metadata["columns"])).alias("n_columns"),
            F.count("*").alias("n_rows"),
        )

    table_rows = spark.sql(f"SHOW TABLES IN {_quote_identifier(namespace)}").collect()
    summaries = [
        summarize_table(row.tableName) for row in table_rows if not row.isTemporary
    ]
    return reduce(DataFrame.union, summaries, empty_frame(spark, _LISTING_SCHEMA))
