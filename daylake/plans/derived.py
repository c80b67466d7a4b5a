"""Tables derived from the events and updated incrementally with each load.

Loads may arrive in any order and may be replayed: the result matches a full recomputation.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE, epoch_to_local_ntz
from daylake.functions.values import PURCHASE, is_type, revenue, valid_price
from daylake.operators.enrich import filter_valid_events, with_day
from daylake.operators.file_sets import FileSet
from daylake.plans.compaction import compact
from daylake.schema import PARTITION_COLUMN, SOURCE_COLUMN
from daylake.sources.catalog import PartitionKey
from daylake.sources.frames import text_frame
from daylake.sources.partitioned import PartitionedTable
from daylake.sources.probing import BloomFilterProbe
from daylake.sources.storage import Location, ScratchDir, escape_glob

_GROUP = (PARTITION_COLUMN, "category_id")
_TOTALS = ("n_events", "n_purchases", "revenue")
_PRODUCT_ATTRIBUTE_TYPES = {
    "category_id": "STRING",
    "category_code": "STRING",
    "brand": "STRING",
    "price": "DOUBLE",
}


class DailySummary:
    """Events, distinct users, purchases and revenue per day and category.

    Distinct user counts are not additive across loads, so a narrow state table stores partial
    aggregates per file, day and category: one row per user, plus a totals row with a null user.
    Loads are numbered, and each appends only the deltas for its files, with a weight of 1 or -1.
    Replays are therefore idempotent, and a corrected file retracts its previous version. The summary
    is then adjusted for added and removed users. Only the stored partial aggregates of the affected
    users and groups are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        zone: str = DEFAULT_ZONE,
    ):
        self.zone = zone
        self.table = PartitionedTable(
            spark,
            f"{location}/summary",
            "category_id STRING, n_events BIGINT, n_users BIGINT, n_purchases BIGINT, "
            "revenue DOUBLE, partition_key STRING",
            name,
            properties={"zone": zone},
        )
        self._parts = PartitionedTable(
            spark,
            f"{location}/parts",
            "source_file STRING, category_id STRING, user_id BIGINT, n_events BIGINT, "
            "n_purchases BIGINT, revenue DOUBLE, weight INT, load_no BIGINT, partition_key STRING",
        )
        self._file_days = Location(spark, f"{location}/file-days")

    def add(
        self, events: DataFrame, emptied: Collection[str] = ()
    ) -> set[PartitionKey]:
        """Apply a load of complete source files, new or corrected, and return the updated days.

        ``emptied`` lists the files whose corrected version has no events.
        """
        table, operation = self.table, "a summary update"
        with (
            table.writing(operation),
            self._parts.writing(operation),
            ScratchDir(table.spark, "summary") as scratch,
        ):
            partials = scratch.save(self._parts_of(events), "parts")
            file_days = scratch.save(
                partials.select(SOURCE_COLUMN, PARTITION_COLUMN).distinct(), "reached"
            )
            file_names = file_days.select(SOURCE_COLUMN).union(
                text_frame(table.spark, SOURCE_COLUMN, emptied)
            )
            files = FileSet(file_names.distinct())
            old_days = self._swap_days(files, file_days)
            # Days stay pending until the summary is updated, so the next load recovers an interrupted run.
            days = old_days.union(
                table.keys_of(file_days), table.memo.get("open days", [])
            )
            load_no = table.memo.get("last load", 0) + 1
            table.memo.update({"last load": load_no, "open days": list(days)})
            deltas = _compute_deltas(
                partials, files.own_rows(self._parts.stored(old_days))
            )
            self._parts.append(deltas.withColumn("load_no", F.lit(load_no)))
            summary = self._catch_up(days, table.memo.get("summed up to", 0), scratch)
            return table.replace(
                days, summary, facts={"summed up to": load_no, "open days": None}
            )

    def rows(self) -> DataFrame:
        """Return the current summary."""
        return self.table.rows().select(
            PARTITION_COLUMN, *self.table.schema.fieldNames()[:-1]
        )

    def compact(self) -> set[PartitionKey]:
        """Compact the state table's small files and drop retracted partial aggregates."""
        with self.table.writing("a compaction of the summary's parts"):
            is_applied = F.col("load_no") <= self.table.memo.get("summed up to", 0)

            def consolidate_applied(partials: DataFrame) -> DataFrame:
                consolidated = _consolidate_deltas(
                    partials.filter(is_applied)
                ).withColumn("load_no", F.lit(0))
                return consolidated.unionByName(partials.filter(~is_applied))

            return compact(self._parts, condense=consolidate_applied)

    def _parts_of(self, events: DataFrame) -> DataFrame:
        totals = zip(
            _TOTALS,
            (F.count("*"), F.count_if(is_type(PURCHASE)), revenue()),
            strict=True,
        )
        file_keys = [*_GROUP, SOURCE_COLUMN]
        user_keys = [*_GROUP, SOURCE_COLUMN, "user_id"]
        dated_events = with_day(events, self.zone).withColumn(
            PARTITION_COLUMN, F.col("day").cast("string")
        )
        partials = dated_events.groupingSets([file_keys, user_keys], *user_keys).agg(
            *(
                F.when(F.grouping("user_id") == 1, value).alias(name)
                for name, value in totals
            )
        )
        return partials.dropna(how="all", subset=["user_id", "n_events"])

    def _swap_days(self, files: FileSet, file_days: DataFrame) -> set[PartitionKey]:
        """Append ``file_days`` to the file-to-day index and return the files' previously indexed days."""
        self._file_days.make_folder()
        reader = self.table.spark.read.schema(file_days.schema)
        index = reader.parquet(escape_glob(self._file_days.path))
        old_days = self.table.keys_of(files.own_rows(index))
        file_days.write.mode("append").parquet(self._file_days.path)
        return old_days

    def _catch_up(
        self, days: set[PartitionKey], last_applied_load: int, scratch: ScratchDir
    ) -> DataFrame:
        """Return the summary for ``days``, updated with all deltas after ``last_applied_load``."""
        pending = self._parts.stored(days).filter(F.col("load_no") > last_applied_load)
        candidates = BloomFilterProbe(
            self._parts, pending, F.xxhash64("category_id", "user_id"), scratch
        ).rows()
        weights = candidates.groupBy(*_GROUP, "user_id", *_TOTALS).agg(
            F.expr(f"sum(if(load_no <= {last_applied_load}, weight, 0)) AS before"),
            F.expr("sum(weight) AS after"),
        )
        changes = weights.groupBy(*_GROUP).agg(
            F.expr(
                "sum(int(after > 0) - int(before > 0)) FILTER (WHERE n_events IS NULL) n_users"
            ),
            *(F.expr(f"sum(after * {name}) AS new_{name}") for name in _TOTALS),
        )
        combined = self.table.stored(days).unionByName(
            changes, allowMissingColumns=True
        )
        summary = combined.groupBy(*_GROUP).agg(
            F.expr("zeroifnull(sum(n_users)) AS n_users"),
            *(
                F.expr(f"coalesce(max(new_{name}), max({name}), 0) AS {name}")
                for name in _TOTALS
            ),
        )
        return summary.filter("n_events <> 0 OR n_users <> 0")


def _consolidate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the weights of identical partial aggregates and drop those that net to zero."""
    grouped = deltas.groupBy(*_GROUP, SOURCE_COLUMN, "user_id", *_TOTALS)
    return grouped.agg(F.sum("weight").alias("weight")).filter("weight <> 0")


def _compute_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the weighted deltas that turn the ``old`` partial aggregates into the ``new`` ones."""
    retractions = old.withColumn("weight", -F.col("weight")).drop("load_no")
    return _consolidate_deltas(
        new.withColumn("weight", F.lit(1)).unionByName(retractions)
    )


class ProductCatalog:
    """Each product's latest known category, brand and valid price, with first and last seen times.

    Every attribute is stored with its event time, so a late-arriving row cannot overwrite a newer
    value. Ties within a second resolve to the greatest value. The merge is order-independent and
    idempotent, so a load only appends one row per product, and rows are merged on read.

    Args:
        n_buckets: The number of partitions, which must stay the same for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        zone: str = DEFAULT_ZONE,
        n_buckets: int = 8,
    ):
        self.zone = zone
        self.buckets = n_buckets
        attribute_fields = [
            f"{name} STRUCT<instant BIGINT, value {data_type}>"
            for name, data_type in _PRODUCT_ATTRIBUTE_TYPES.items()
        ]
        self.table = PartitionedTable(
            spark,
            location,
            f"product_id BIGINT, {', '.join(attribute_fields)}, first_instant BIGINT, last_instant BIGINT, "
            "bucket STRING",
            properties={"bucket count": n_buckets},
        )

    def add(self, events: DataFrame) -> None:
        """Append one row per product in ``events``, without reading or rewriting existing data."""
        attribute_exprs = [
            f"if({name} IS NULL, NULL, struct(instant, {name} AS value)) AS {name}"
            for name in _PRODUCT_ATTRIBUTE_TYPES
        ]
        updates = (
            filter_valid_events(events, "product_id")
            .withColumn("price", valid_price())
            .selectExpr(
                "bigint(product_id) AS product_id",
                *attribute_exprs,
                "instant AS first_instant",
                "instant AS last_instant",
            )
        )
        with self.table.writing("a product update"):
            self.table.append(self._latest(updates))

    def rows(self) -> DataFrame:
        """Return the current record for each product."""
        return self._latest(self.table.rows()).select(
            "product_id",
            *(F.col(f"{name}.value").alias(name) for name in _PRODUCT_ATTRIBUTE_TYPES),
            epoch_to_local_ntz(F.col("first_instant"), self.zone).alias("first_seen"),
            epoch_to_local_ntz(F.col("last_instant"), self.zone).alias("last_seen"),
        )

    def compact(self) -> set[PartitionKey]:
        """Compact fragmented buckets, leaving one row per product."""
        return compact(self.table, condense=self._latest)

    def _latest(self, updates: DataFrame) -> DataFrame:
        return updates.groupBy("product_id").agg(
            *(F.max(name).alias(name) for name in _PRODUCT_ATTRIBUTE_TYPES),
            F.min("first_instant").alias("first_instant"),
            F.max("last_instant").alias("last_instant"),
            F.expr(f"string(pmod(xxhash64(product_id), {self.buckets})) AS bucket"),
        )
