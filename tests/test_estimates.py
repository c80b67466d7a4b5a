"""Check that sketches, samples and ranks match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from daylake.functions.values import VALID_PRICE_SQL
from daylake.operators.enrich import TIMED_EVENTS_SQL
from daylake.reports import products, sessions, sketches
from daylake.sources.snapshot import read_events
from tests.compare import assert_same_rows, connect


def test_approx_active_users_are_within_5_percent(spark, snapshot_dir):
    exact = connect(snapshot_dir).sql(f"""
        SELECT grain, date_trunc(grain, day)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {TIMED_EVENTS_SQL})
        WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimates = sorted(sketches.approx_active_users(spark, snapshot_dir).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.approx_users == pytest.approx(expected[3], rel=0.05, abs=2)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, snapshot_dir):
    exact = connect(snapshot_dir).sql(f"""
        SELECT category_id, list(price ORDER BY price) FROM shop_events
        WHERE {VALID_PRICE_SQL} IS NOT NULL GROUP BY ALL""")
    prices_by_category = dict(exact.fetchall())
    for row in sketches.approx_price_quantiles(spark, snapshot_dir).collect():
        prices = prices_by_category.pop(row.category_id)
        assert row.n_prices == len(prices) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in prices
            assert (
                bisect_left(prices, row[name]) <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[name]) >= (quantile - 0.005) * len(prices) - 1
            )
    assert not prices_by_category


def test_quantiles_merge_across_tasks_when_input_exceeds_sketch_capacity(spark):
    n_rows = 2_000_000
    df = spark.range(0, n_rows, 1, 12).selectExpr(
        "'c' AS category_id", "double(id) AS price"
    )
    (row,) = sketches.estimate_price_quantiles(df).collect()
    for name, quantile in sketches.QUANTILES.items():
        assert row[name].is_integer() and row[name] / n_rows == pytest.approx(
            quantile, abs=0.005
        )


def assert_heavy_keys(rows, column, values):
    counts = Counter(str(value) for value in values if value is not None)
    total = counts.total()
    estimates = {
        row.key_value: row.approx_rows for row in rows if row.column_name == column
    }
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.005 * total
        assert abs(estimate - counts[value]) <= 0.005 * total


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, snapshot_dir):
    heavy_hitters = sketches.approx_heavy_keys(spark, snapshot_dir).collect()
    events = read_events(spark, snapshot_dir).toArrow()
    for column in sketches.KEY_COLUMNS:
        assert_heavy_keys(heavy_hitters, column, events[column].to_pylist())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "if(id % 100 = 0, -1, if(id % 250 = 1, -2, if(id < 4000, -3, id)))"
    df = spark.range(0, 300_000, 1, 12).selectExpr(f"{key_expr} AS key")
    heavy_hitters = sketches.find_heavy_keys(df, ["key"]).collect()
    assert_heavy_keys(heavy_hitters, "key", df.toArrow()["key"].to_pylist())
    assert {row.key_value for row in heavy_hitters} == {"-1", "-3"}


def test_sampling_is_deterministic_and_keeps_10_percent_of_sessions_intact(
    spark, snapshot_dir
):
    events_df = read_events(spark, snapshot_dir).drop("source_file")
    all_rows = events_df.collect()
    sample = sessions.sample_sessions(spark, snapshot_dir).collect()
    sampled_ids = {row.user_session for row in sample}
    total = len({row.user_session for row in all_rows} - {None})
    assert (
        None not in sampled_ids
        and abs(len(sampled_ids) - total / 10) <= 1 + 1.5 * total**0.5
    )
    assert_same_rows(
        sample, [row for row in all_rows if row.user_session in sampled_ids]
    )
    carts_df = sessions.sample_by_session(
        events_df.filter("event_type = 'cart'").repartition(3)
    )
    assert_same_rows(carts_df, [row for row in sample if row.event_type == "cart"])


def test_product_rank_matches_exact_pagerank(spark, snapshot_dir):
    edges = connect(snapshot_dir).sql(f"""
        SELECT lag(product_id) OVER (PARTITION BY user_session ORDER BY utc, product_id), product_id
        FROM (SELECT DISTINCT user_session, utc, product_id FROM {TIMED_EVENTS_SQL}
              WHERE event_type = 'view')
        WHERE COLUMNS(*) IS NOT NULL""").fetchall()
    index = {
        product: n for n, product in enumerate(sorted({target for _, target in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for source, target in edges:
        if source not in (None, target):
            weights[index[source], index[target]] += 1
    damped_transitions = (
        0.85 * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    )
    exact = np.linalg.solve(
        np.eye(len(index)) - damped_transitions.T, np.ones(len(index))
    )
    ranked = sorted(products.product_rank(spark, snapshot_dir).collect())
    assert [row.product_id for row in ranked] == list(index)
    assert [row.n_sources for row in ranked] == list((weights > 0).sum(axis=0))
    assert [row.score for row in ranked] == pytest.approx(
        list(exact / exact.sum()), rel=1e-3
    )
