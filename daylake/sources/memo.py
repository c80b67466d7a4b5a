"""A small, crash-safe key-value store for table metadata."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from daylake.sources.storage import Location


def read_json(location: Location) -> Any:
    """Parse a small JSON file, or return ``None`` if it is missing, empty or truncated."""
    try:
        return json.loads(location.read_text())
    except json.JSONDecodeError:
        return None


class MetadataStore:
    """A single-writer JSON key-value store.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, directory: Location):
        self._folder = directory

    def get(self, key: str, default: Any = None) -> Any:
        return self.facts().get(key, default)

    def facts(self) -> dict[str, Any]:
        return self._latest()[1]

    def update(self, changes: Mapping[str, Any]) -> None:
        """Apply all changes atomically. A value of ``None`` deletes its key."""
        version, current = self._latest()
        updated = {
            key: value
            for key, value in {**current, **changes}.items()
            if value is not None
        }
        if updated != current:
            self._file(version + 1).write_text(json.dumps([version + 1, updated]))

    def _file(self, version: int) -> Location:
        return self._folder / f"{version % 2}.json"

    def _latest(self) -> tuple[int, dict[str, Any]]:
        snapshots = (
            [read_json(self._file(slot)) for slot in (0, 1)]
            if self._folder.exists()
            else []
        )
        return max(
            filter(None, snapshots), key=lambda snapshot: snapshot[0], default=(0, {})
        )
