"""Load CSV event logs into day-partitioned Parquet tables and maintain them with Spark."""

from daylake.plans.load import (
    Batch,
    LoadJob,
    UnreadableFilesError,
    load_events,
    load_to_folder,
)
from daylake.plans.replacement import UntracedRowsError
from daylake.sources.catalog import TableMismatchError
from daylake.sources.claims import ClaimError
from daylake.sources.event_table import EventTable
from daylake.sources.landing import LandingFolder
from daylake.sources.ledger import Ledger
from daylake.sources.partitioned import LeftoverError

__all__ = [
    "Batch",
    "ClaimError",
    "EventTable",
    "LandingFolder",
    "Ledger",
    "LeftoverError",
    "LoadJob",
    "TableMismatchError",
    "UnreadableFilesError",
    "UntracedRowsError",
    "load_events",
    "load_to_folder",
]
