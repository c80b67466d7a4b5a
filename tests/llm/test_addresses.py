from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daylake.llm.addresses import row_address, is_addressable, join_by_address
from daylake.sources.storage import materialize
from tests.builders import get_final_plan, settings
from tests.compare import assert_same_rows


@pytest.fixture
def docs(spark, tmp_path):
    spark.range(0, 400, 1, 3).write.option("parquet.block.size", 100).parquet(
        f"{tmp_path}/a b"
    )
    return spark.read.parquet(f"{tmp_path}/a b")


def test_only_simple_file_scans_are_addressable(spark, docs, tmp_path):
    assert is_addressable(docs) and is_addressable(
        docs.filter("id > 3").selectExpr("id + 1")
    )
    duplicate_scan = spark.read.parquet(*[f"{tmp_path}/a b"] * 2)
    exploded = docs.select(F.explode(F.array("id", "id")))
    unsupported = [
        duplicate_scan,
        exploded,
        docs.union(docs),
        docs.filter("rand() < 0.5"),
        spark.range(3),
    ]
    assert not any(map(is_addressable, unsupported))


@pytest.mark.parametrize("way", ["broadcast", "fetched", "shuffled"])
def test_join_by_address_matches_rows_and_shuffles_only_as_fallback(
    spark, docs, monkeypatch, way
):
    monkeypatch.setattr("daylake.llm.addresses._BLOCK_ROWS", 50)
    monkeypatch.setattr("daylake.llm.addresses._SHARD_ROWS", 3)
    if way != "broadcast":
        monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", 0)
    if way == "shuffled":
        monkeypatch.setattr("daylake.llm.addresses.can_reach", lambda _: False)
    matched_ids = range(0, 200, 3)
    lookup_df = docs.filter(F.col("id").isin(*matched_ids)).select(
        row_address(docs), F.expr("-id AS fact")
    )
    lookup_df = materialize(lookup_df, "facts")
    expected = {
        "inner": [(n, -n) for n in matched_ids],
        "left": [(n, -n if n in matched_ids else None) for n in range(400)],
        "anti": [(n,) for n in range(400) if n not in matched_ids],
    }
    split_conf = {"spark.sql.files.maxPartitionBytes": 500}
    with settings(spark, {**split_conf, "spark.sql.autoBroadcastJoinThreshold": -1}):
        for how, rows in expected.items():
            joined = join_by_address(docs, lookup_df, how).drop("address")
            assert ("Exchange hashpartitioning" in get_final_plan(joined)) == (
                way == "shuffled"
            )
            assert_same_rows(joined, rows)
