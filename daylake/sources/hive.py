"""Publish the event table to Hive through a HiveQL script when no metastore is available."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession

from daylake.functions.times import DEFAULT_ZONE
from daylake.sources.catalog import ExternalTable, PartitionKey
from daylake.sources.event_table import EventTable
from daylake.sources.storage import Location


class ScriptedHiveTable(EventTable):
    """An event table with Hive-compatible types whose writers keep a HiveQL script up to date.

    The script is idempotent: it creates the table and adds each daily partition at its location.
    It is derived from the partition directories, so the next writer repairs a truncated script.

    Args:
        name: The Hive table name.
        script: Path of the script file, outside the table directory.
        options: Additional arguments for :class:`~daylake.sources.event_table.EventTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        script: str,
        zone: str = DEFAULT_ZONE,
        **options: object,
    ):
        super().__init__(spark, location, None, zone, hive=True, **options)
        self.script = Location(spark, script)
        self._entry = ExternalTable(
            name, self.folder, self.shown, self.stored_keys, True
        )

    def retire(self, keys: Collection[PartitionKey]) -> None:
        dropped_keys = {*self.memo.get("dropped", []), *keys}
        self.memo.update({"dropped": sorted(dropped_keys, key=str)})
        super().retire(keys)
        self._write_script()

    def _declare(self) -> None:
        super()._declare()
        self._write_script()

    def _register(self, keys: set[PartitionKey]) -> set[PartitionKey]:
        self._write_script()
        return keys

    def _write_script(self) -> None:
        statements = self._entry.script(dropped=self.memo.get("dropped", []))
        script_text = "".join(f"{statement};\n" for statement in statements)
        if script_text != self.script.read_text():
            self.script.write_text(script_text)
