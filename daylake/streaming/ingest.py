"""Streaming ingestion into the event table, deduplicated by file name or by content."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daylake.plans.load import LoadJob, UnreadableFilesError
from daylake.plans.merge import merge_events
from daylake.sources.event_table import EventTable
from daylake.sources.settings import shared_listing_tasks
from daylake.streaming.runner import LOCK_TIMEOUT_SECONDS, start

logger = logging.getLogger(__name__)


def start_load(
    job: LoadJob, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each new CSV file to the event table exactly once.

    Micro-batches use the same reader and ledger as scheduled loads, so a replayed batch skips
    committed files and replaces partially loaded ones, and a table can switch between the two
    modes. An unreadable file is logged and left pending for a later load; the stream continues.
    """

    def write_batch(new_files: DataFrame, _batch_id: int) -> None:
        try:
            job.run(lambda: job.due(new_files), patience=LOCK_TIMEOUT_SECONDS)
        except UnreadableFilesError as error:
            logger.error("%s", error)

    if job.table.catalog:
        job.table.catalog.declare()
    # Spark rejects a checkpoint with different sources. The ledger makes a fresh checkpoint safe.
    checkpoint = f"{checkpoint_dir}/by-name"
    return start(
        job.landing.file_stream(job.files_per_batch), write_batch, checkpoint, interval
    )


def run_load(job: LoadJob, checkpoint_dir: str, interval: str | None = None) -> None:
    """Run :func:`start_load` until the stream terminates, then retry unreadable files once.

    Raises:
        UnreadableFilesError: Some files are still unreadable. All other files were loaded.
    """
    with shared_listing_tasks(job.table.spark):
        start_load(job, checkpoint_dir, interval).awaitTermination()
    job.run(lambda: job.due().filter("replace"), patience=LOCK_TIMEOUT_SECONDS)


def start_deduplication(
    events: DataFrame,
    table: EventTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each distinct event once, however late its duplicates arrive."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_events(table, batch, LOCK_TIMEOUT_SECONDS)

    return start(events, write_batch, checkpoint_dir, interval)
