"""Compare every snapshot query expressible in SQL against its reference SQL, run in DuckDB."""

from __future__ import annotations

import re

import pytest

from daylake.audits import (
    days,
    files,
    history,
    lineage,
    reconciliation,
    time_forms,
    volume,
)
from daylake.models import crawlers
from daylake.operators import enrich, listing, load_state
from daylake.reports import activity, conversion, customers, products, sales, sessions
from tests.builders import get_final_plan
from tests.compare import assert_matches_sql

QUERIES = [
    (enrich.enrich_events, enrich.ENRICH_EVENTS_SQL),
    (enrich.touched_partitions, enrich.TOUCHED_PARTITIONS_SQL),
    (enrich.strip_utc_suffix, enrich.STRIP_UTC_SUFFIX_SQL),
    (enrich.parse_event_time, enrich.PARSE_EVENT_TIME_SQL),
    (enrich.format_utc, enrich.FORMAT_UTC_SQL),
    (enrich.utc_to_local, enrich.UTC_TO_LOCAL_SQL),
    (enrich.local_day_key, enrich.LOCAL_DAY_KEY_SQL),
    (listing.pending_files, listing.PENDING_FILES_SQL),
    (listing.source_suffix_filter, listing.SOURCE_SUFFIX_FILTER_SQL),
    (load_state.ledger_state, load_state.LEDGER_STATE_SQL),
    (files.header_check, files.HEADER_CHECK_SQL),
    (files.overlapping_files, files.OVERLAPPING_FILES_SQL),
    (files.edited_files, files.MODIFIED_FILES_SQL),
    (reconciliation.reconcile_load, reconciliation.RECONCILE_LOAD_SQL),
    (reconciliation.resend_diff, reconciliation.RESEND_DIFF_SQL),
    (reconciliation.archivable_files, reconciliation.ARCHIVABLE_FILES_SQL),
    (lineage.file_state_audit, lineage.FILE_STATE_AUDIT_SQL),
    (lineage.day_rebuild_coverage, lineage.DAY_REBUILD_COVERAGE_SQL),
    (time_forms.time_form_census, time_forms.TIME_FORMAT_COUNTS_SQL),
    (days.partition_audit, days.PARTITION_AUDIT_SQL),
    (days.daily_column_profile, days.DAILY_COLUMN_PROFILE_SQL),
    (history.arrival_lateness, history.ARRIVAL_LATENESS_SQL),
    (history.load_batch_history, history.LOAD_BATCH_HISTORY_SQL),
    (volume.hourly_volume_alerts, volume.HOURLY_VOLUME_ALERTS_SQL),
    (activity.daily_event_counts, activity.DAILY_EVENT_COUNTS_SQL),
    (activity.rolling_active_users, activity.ROLLING_ACTIVE_USERS_SQL),
    (activity.retention_cohorts, activity.RETENTION_COHORTS_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.sessionize_events, sessions.SESSIONIZE_EVENTS_SQL),
    (conversion.purchase_funnel, conversion.PURCHASE_FUNNEL_SQL),
    (conversion.abandoned_carts, conversion.ABANDONED_CARTS_SQL),
    (sales.category_revenue_rollup, sales.CATEGORY_REVENUE_ROLLUP_SQL),
    (sales.top_products_per_day, sales.TOP_PRODUCTS_PER_DAY_SQL),
    (sales.weekly_brand_share, sales.WEEKLY_BRAND_SHARE_SQL),
    (products.price_history, products.PRICE_HISTORY_SQL),
    (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.buyer_value_scores, customers.BUYER_VALUE_SCORES_SQL),
    (customers.linked_accounts, customers.LINKED_ACCOUNTS_SQL),
    (crawlers.automated_traffic_detection, crawlers.AUTOMATED_TRAFFIC_DETECTION_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql_and_has_scalable_plan(
    spark, snapshot_dir, query, sql
):
    result = query(spark, snapshot_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|ExistingRDD", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert_matches_sql(result, sql, snapshot_dir)


@pytest.mark.parametrize(
    "query", [sessions.sessionize_events, conversion.abandoned_carts]
)
def test_salting_preserves_results(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr("daylake.operators.joins.HEAVY_ROWS", 1)
    result = query(spark, sample_dir)
    assert "SPARK_PARTITION_ID" in get_final_plan(result)
    assert_matches_sql(result, dict(QUERIES)[query], sample_dir)
