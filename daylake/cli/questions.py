"""Registries of the reports and audits that the CLI runs on a live table, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from daylake.audits import (
    checksums,
    days,
    files,
    history,
    lineage,
    reconciliation,
    time_forms,
    volume,
)
from daylake.models import crawlers, forecast, propensity, recommendations, segments
from daylake.operators.load_state import get_file_states
from daylake.plans.load import LoadJob
from daylake.reports import (
    activity,
    conversion,
    customers,
    products,
    sales,
    sessions,
    sketches,
)

# Each report takes the events DataFrame, the table's time zone and the run date.
REPORTS: dict[str, Callable[[DataFrame, str, date], DataFrame]] = {
    "daily-counts": lambda df, zone, _: activity.count_by_day(df, zone),
    "active-users": lambda df, zone, _: activity.count_active_users(df, zone),
    "retention": lambda df, zone, _: activity.measure_retention(df, zone),
    "sessions": lambda df, zone, _: sessions.summarize_sessions(df, zone),
    "visits": lambda df, zone, _: sessions.sessionize(df, zone=zone),
    "session-sample": lambda df, *_: sessions.sample_by_session(df),
    "funnel": lambda df, zone, _: conversion.measure_funnel(df, zone),
    "abandoned-carts": lambda df, zone, _: conversion.find_abandoned_carts(df, zone),
    "categories": lambda df, *_: sales.roll_up_categories(df),
    "best-sellers": lambda df, zone, _: sales.rank_best_sellers(df, zone=zone),
    "brand-shares": lambda df, zone, _: sales.compute_brand_share(df, zone),
    "price-history": lambda df, zone, _: products.build_price_history(df, zone),
    "price-quantiles": lambda df, *_: sketches.estimate_price_quantiles(df),
    "bought-together": lambda df, *_: products.find_product_pairs(df),
    "product-rank": lambda df, *_: products.compute_product_page_rank(df),
    "buyer-scores": lambda df, zone, day: customers.score_buyers(df, day, zone),
    "linked-accounts": lambda df, *_: customers.cluster_accounts(df),
    "segments": lambda df, *_: segments.segment_users(df),
    "crawlers": lambda df, *_: crawlers.score_sessions(df),
    "propensity": lambda df, zone, day: propensity.score_propensity(df, day, zone),
    "recommendations": lambda df, zone, day: recommendations.recommend(
        df, day, zone=zone
    ),
    "forecast": lambda df, zone, day: forecast.forecast_week(df, day, zone),
    "heavy-keys": lambda df, *_: sketches.find_heavy_keys(df),
    "column-profile": lambda df, zone, _: days.profile_columns(df, zone),
    "time-forms": lambda df, *_: time_forms.count_time_formats(df),
    "checksums": lambda df, zone, _: checksums.checksum_days(df, zone),
    "volume-alerts": lambda df, zone, day: volume.find_volume_anomalies(
        df, datetime.combine(day, time()), zone
    ),
}

AUDITS: dict[str, Callable[[LoadJob], DataFrame]] = {
    "ledger": lambda job: get_file_states(job.ledger.entries()),
    "headers": lambda job: files.check_headers(job.landing.first_lines()),
    "overlaps": lambda job: files.find_overlapping_files(job.landing.record_lines()),
    "edited": lambda job: files.find_modified_files(
        job.landing.files(), job.ledger.entries()
    ),
    "batches": lambda job: history.summarize_batches(
        job.table.traced(), job.ledger.entries()
    ),
    "lateness": lambda job: history.measure_lateness(
        job.table.traced(), job.ledger.entries(), job.table.zone
    ),
    "reconcile": lambda job: reconciliation.reconcile(
        job.table.traced(), job.landing.records(), job.landing.files()
    ),
    "changes": lambda job: reconciliation.diff_versions(
        job.table.traced(), job.landing.records(), job.landing.files()
    ),
    "archivable": lambda job: reconciliation.find_archivable_files(
        job.table.traced(),
        job.landing.records(),
        job.landing.files(),
        job.ledger.entries(),
    ),
    "files": lambda job: lineage.audit_file_states(
        job.table.traced(),
        job.landing.files(),
        job.ledger.entries(),
        job.ledger.markers(),
    ),
    "coverage": lambda job: lineage.measure_coverage(
        job.table.traced(), job.landing.files(), job.table.zone
    ),
}
