"""Lease-based file lock that enforces a single writer per table.

Concurrent loads would pick up the same pending files, and a rewrite concurrent with an append
would drop the appended rows. To prevent this, a writer exclusively creates a lock file and renews
its lease periodically. If the run is killed, the lease expires. The next run then marks the lock as
expired and moves on to the next lock number, so no manual cleanup is needed.

Requires a file system with atomic file creation, such as HDFS or a POSIX file system.
"""

from __future__ import annotations

import logging
import threading
import time

from py4j.protocol import Py4JError

from daylake.sources.storage import ExclusiveFile, Location

logger = logging.getLogger(__name__)

LEASE_SECONDS = 600.0
_RENEWALS_PER_LEASE = 10
_POLL_SECONDS = 1.0


class ClaimError(RuntimeError):
    """Raised when another run holds the lock or has taken it over."""


class TableLock:
    """Context manager that holds an exclusive write lock on a table.

    Args:
        lock_dir: Directory containing the table's lock files.
        purpose: Description of the operation, shown to runs that fail to acquire the lock.
        patience: Seconds to wait for the lock before raising :class:`ClaimError`.
        lease: Seconds without renewal after which a lock is considered expired.
    """

    def __init__(
        self,
        lock_dir: Location,
        purpose: str,
        patience: float = 0.0,
        lease: float = LEASE_SECONDS,
    ):
        self._folder = lock_dir
        self._holder = (
            f"{purpose} in application {lock_dir.spark.sparkContext.applicationId}"
        )
        self._patience = patience
        self._lease = lease
        self._number = 0
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> TableLock:
        self._folder.make_folder()
        self._file = self._acquire()
        self._file.location.write_text(self._holder)
        self._renewer.start()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._released.set()
        self._renewer.join()
        self._file.remove()

    def check(self) -> None:
        """Raise :class:`ClaimError` if the lease expired and another run took over the lock."""
        if self._lapse_mark().exists():
            raise ClaimError(
                f"The claim of {self._holder} on {self._folder} has lapsed"
            )

    def renewed_at(self) -> float:
        """Return the time of the last lease renewal, according to the file system's clock."""
        return self._file.location.modified_at()

    def _lapse_mark(self) -> Location:
        return self._folder / f"{self._number}.lapsed"

    def _acquire(self) -> ExclusiveFile:
        deadline = time.monotonic() + self._patience
        while True:
            while self._lapse_mark().exists():
                self._number += 1
            lock_file = self._folder / f"{self._number}.claim"
            try:
                return ExclusiveFile(lock_file)
            except FileExistsError:
                holder, lease_age = _inspect_lock(lock_file)
            if lease_age > self._lease:
                logger.warning(
                    "Taking over from %s, silent for %.0f seconds", holder, lease_age
                )
                self._lapse_mark().write_text(self._holder)
            elif time.monotonic() < deadline:
                time.sleep(_POLL_SECONDS)
            else:
                raise ClaimError(
                    f"The table and its pending files are already claimed by {holder}. "
                    f"Run again when it ends, or {self._lease:.0f} seconds after it was killed. "
                    f"Its claim is {lock_file}."
                )

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._lease / _RENEWALS_PER_LEASE):
            try:
                self._file.location.write_text(self._holder)
            except Py4JError:
                logger.exception(
                    "Could not renew %s; trying again", self._file.location
                )


def _inspect_lock(lock_file: Location) -> tuple[str, float]:
    """Return the lock holder and seconds since renewal. A lock being modified counts as active."""
    try:
        return (
            lock_file.read_text() or "another run",
            time.time() - lock_file.modified_at(),
        )
    except Py4JError:
        return "another run", 0.0
