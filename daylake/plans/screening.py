"""Validated loads that quarantine records or files that don't match the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.fields import (
    CORRUPT_RECORD_COLUMN,
    parse_header_names,
    split_record,
    typed_columns,
)
from daylake.functions.times import parse_epoch_seconds
from daylake.plans.load import Batch, LoadJob
from daylake.schema import EVENT_COLUMNS, NUMERIC_COLUMNS, SOURCE_COLUMN
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.storage import Dispose, ScratchDir, report_unused


def quarantine_table(
    spark: SparkSession,
    location: str,
    name: str | None = None,
    dispose: Dispose = report_unused,
) -> PartitionedTable:
    """Return the table of quarantined lines and their source files, partitioned by reason."""
    schema = "source_file STRING, raw_line STRING, reason STRING"
    return PartitionedTable(spark, location, schema, name, dispose=dispose)


def validate_records(records_df: DataFrame) -> DataFrame:
    """Parse each ``line_text`` and set ``reason`` to its first validation failure, if any.

    The reasons are ``field_count`` (not exactly nine fields), ``bad_time`` and ``bad_number`` (an
    unparseable numeric field). Rejected records keep their ``raw_line``.
    """
    fields = F.col("fields")
    split_df = records_df.withColumn("fields", split_record(F.col("line_text")))
    parsed_df = split_df.select("*", *typed_columns("fields.{}"))
    unparsed_values = [
        F.when(F.col(name).isNull(), fields[name]) for name in NUMERIC_COLUMNS
    ]
    reason = (
        F.when(fields[CORRUPT_RECORD_COLUMN].isNotNull(), "field_count")
        .when(parse_epoch_seconds(F.col("event_time")).isNull(), "bad_time")
        .when(F.coalesce(*unparsed_values).isNotNull(), "bad_number")
    )
    raw_line = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("raw_line")
    return parsed_df.withColumn("reason", reason).select(
        *EVENT_COLUMNS, SOURCE_COLUMN, "reason", raw_line
    )


def load_validated(job: LoadJob, quarantine: PartitionedTable) -> list[Batch]:
    """Load the valid records from the pending files and quarantine the rest.

    The files are parsed once, and both outputs are written before a batch commits.
    """
    with ScratchDir(job.table.spark, "checked") as scratch:

        def read_batch(batch: Batch) -> DataFrame:
            scratch.remove(scratch.path("records"))
            validated_df = scratch.save(
                validate_records(job.landing.record_lines(batch.files)), "records"
            )
            with quarantine.writing("a validated load"):
                batch.write(
                    quarantine, validated_df.filter(F.col("reason").isNotNull())
                )
            return validated_df.filter(F.col("reason").isNull())

        return job.run(read=read_batch)


def with_column_positions(headers_df: DataFrame) -> DataFrame:
    """Add one column per event column with its first position in ``line_text``; null if absent."""
    parsed_df = headers_df.withColumn("names", parse_header_names(F.col("line_text")))
    positions = {
        c: F.expr(f"int(nullif(array_position(names, '{c}'), 0))")
        for c in EVENT_COLUMNS
    }
    return parsed_df.withColumns(positions).drop("names")


def load_by_header(job: LoadJob, quarantine: PartitionedTable) -> list[Batch]:
    """Load the pending files, mapping fields to columns using each file's header.

    Missing columns are null and unknown ones are dropped. A file without an ``event_time`` column
    is recorded in ``quarantine`` with its first line. Files with different layouts are read
    together by joining each record to its file's column positions.
    """
    with ScratchDir(job.table.spark, "layouts") as scratch:

        def read_batch(batch: Batch) -> DataFrame:
            headers_df = job.landing.first_lines(batch.files)
            scratch.remove(scratch.path("layouts"))
            layouts_df = scratch.save(with_column_positions(headers_df), "layouts")
            missing_event_time = F.col("event_time").isNull()
            rejection_columns = {
                "raw_line": F.col("line_text"),
                "reason": F.lit("no_event_time"),
            }
            with quarantine.writing("a load by header"):
                batch.write(
                    quarantine,
                    layouts_df.filter(missing_event_time).withColumns(
                        rejection_columns
                    ),
                )
            # Safe to broadcast: one name and nine integers per file, bounded by files_per_batch.
            valid_layouts_df = layouts_df.filter(~missing_event_time).select(
                SOURCE_COLUMN, *EVENT_COLUMNS
            )
            max_position = (
                valid_layouts_df.agg(F.max(F.greatest(*EVENT_COLUMNS))).first()[0] or 1
            )
            records_df = job.landing.record_fields(batch.files, max_position)
            joined_df = records_df.join(F.broadcast(valid_layouts_df), SOURCE_COLUMN)
            return joined_df.select(
                *typed_columns("try_element_at(fields, {})"), SOURCE_COLUMN
            )

        return job.run(read=read_batch)
