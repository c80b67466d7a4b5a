"""Models are evaluated on a holdout week, which must not leak into training."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from daylake.models import crawlers, forecast, propensity, recommendations, segments
from daylake.operators.enrich import filter_valid_events, with_day
from daylake.sources.snapshot import read_events
from tests.builders import event, make_events_df
from tests.compare import assert_same_rows

FIRST_DAY = date(2024, 3, 18)
WEEK = [FIRST_DAY + timedelta(n) for n in range(7)]


def products_by_user(events, day_filter):
    user_products = defaultdict(set)
    key_columns = "user_id", "product_id"
    for row in (
        filter_valid_events(events, *key_columns).select(*key_columns, "day").collect()
    ):
        if day_filter(row.day):
            user_products[row.user_id].add(row.product_id)
    return user_products


def collect_recommendations(spark, data_dir):
    recs = defaultdict(list)
    for row in sorted(
        recommendations.product_recommendations(spark, data_dir).collect()
    ):
        recs[row.user_id].append(row.product_id)
        assert row.place == len(recs[row.user_id])
    return recs


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (propensity.score_propensity, "bought"),
        (recommendations.recommend, "none"),
        (forecast.forecast_week, "actual_events"),
    ],
)
def test_holdout_week_does_not_affect_predictions(spark, sample_dir, model, outcome):
    events = read_events(spark, sample_dir)
    train_df = with_day(events).where(f"day < '{FIRST_DAY}'").select(events.columns)
    assert_same_rows(
        model(events, FIRST_DAY).drop(outcome), model(train_df, FIRST_DAY).drop(outcome)
    )


def test_propensity_scores_and_labels_every_training_user(spark, snapshot_dir):
    rows = filter_valid_events(read_events(spark, snapshot_dir), "user_id").collect()
    event_counts = Counter(row.user_id for row in rows if row.day < FIRST_DAY)
    buyers = {
        row.user_id for row in rows if row.day in WEEK and row.event_type == "purchase"
    }
    scored = propensity.purchase_propensity(spark, snapshot_dir)
    expected = [
        (user, n_events, user in buyers) for user, n_events in event_counts.items()
    ]
    assert_same_rows(scored.drop("score"), expected)
    assert all(0 <= row.score <= 1 for row in scored.collect())


def test_propensity_meets_minimum_auc(spark, sample_dir):
    scored = propensity.purchase_propensity(spark, sample_dir).toPandas()
    n_buyers = scored.bought.sum()
    n_non_buyers = (~scored.bought).sum()
    u_statistic = (
        scored.score.rank()[scored.bought].sum() - n_buyers * (n_buyers + 1) / 2
    )
    assert u_statistic / (n_buyers * n_non_buyers) >= 0.65


def test_recommends_up_to_ten_unseen_products_per_user(spark, snapshot_dir):
    history = products_by_user(
        read_events(spark, snapshot_dir), lambda day: day < FIRST_DAY
    )
    all_products = set().union(*history.values())
    recs = collect_recommendations(spark, snapshot_dir)
    assert set(recs) <= set(history)
    for user, seen in history.items():
        assert set(recs[user]) <= all_products - seen
        assert (
            len(set(recs[user])) == len(recs[user]) == min(10, len(all_products - seen))
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    events = read_events(spark, sample_dir)
    history = products_by_user(events, lambda day: day < FIRST_DAY)
    holdout = products_by_user(events, lambda day: day in WEEK)
    user_counts = Counter(product for seen in history.values() for product in seen)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    model_recs = collect_recommendations(spark, sample_dir)
    returning = history.keys() & holdout.keys()
    baseline = {
        user: [p for p in popular if p not in history[user]][:10] for user in returning
    }
    hits = [
        sum(bool(holdout[user] & set(recs[user])) for user in returning)
        for recs in (model_recs, baseline)
    ]
    assert hits[0] >= 1.5 * hits[1]


def test_segments_explain_most_of_the_variance(spark, snapshot_dir):
    users = segments.user_segments(spark, snapshot_dir).toPandas()
    events = read_events(spark, snapshot_dir).dropna(subset="user_id").toPandas()
    assert sorted(users.user_id) == sorted(set(events.user_id))
    assert users.n_carts.sum() == (events.event_type == "cart").sum()
    assert (
        users.n_sessions.sum() == events.groupby("user_id").user_session.nunique().sum()
    )
    assert set(users.segment) <= set(range(5))
    assert (users.groupby(list(segments.ACTIVITY_COLUMNS)).segment.nunique() == 1).all()
    features = np.log1p(users[list(segments.ACTIVITY_COLUMNS)])
    inertia = (
        ((features - features.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    events = [event(user_id=1), event(user_id=2), *[event(user_id=3)] * 9]
    actual = segments.segment_users(make_events_df(spark, events)).select(
        "user_id", "segment"
    )
    assert_same_rows(actual, [(1, 0), (2, 0), (3, 1)])


def test_forecast_covers_every_hour_and_beats_mean_baseline(spark, snapshot_dir):
    events = filter_valid_events(read_events(spark, snapshot_dir))
    daily_counts = Counter(row.day for row in events.select("day").collect())
    week = (
        forecast.hourly_volume_forecast(spark, snapshot_dir)
        .toPandas()
        .sort_values("hour_start")
    )
    assert list(week.hour_start) == [
        datetime(2024, 3, 18) + timedelta(hours=n) for n in range(168)
    ]
    assert week.actual_events.sum() == sum(daily_counts[day] for day in WEEK)
    assert np.isfinite(week.forecast).all() and (week.forecast >= 0).all()
    if week.actual_events.sum() >= 2_000:
        mean = sum(daily_counts[FIRST_DAY - timedelta(n)] for n in range(1, 29)) / (
            28 * 24
        )
        errors = [
            (week.actual_events - pred).abs().mean() for pred in (week.forecast, mean)
        ]
        assert errors[0] <= 0.9 * errors[1]


def test_forecast_uses_old_history_but_favors_recent_days(spark):
    def forecast_monday(events):
        week = forecast.forecast_week(make_events_df(spark, events), FIRST_DAY)
        return week.where("forecast > 0").orderBy("hour_start").first()[::2]

    old_events = [event("2023-01-02 01:00:00")] * 6 + [event("2023-01-09 01:00:00")] * 6
    assert forecast_monday(old_events) == (datetime(2024, 3, 18, 10), 6)
    assert forecast_monday(old_events + [event("11 01:00:00")] * 2) == (
        datetime(2024, 3, 18, 10),
        2,
    )


def test_flags_crawlers_but_not_active_shoppers_or_redelivered_rows(spark):
    def make_session_events(session, interval_seconds, n_products):
        times = [
            datetime(2024, 3, 1) + timedelta(seconds=n * interval_seconds)
            for n in range(90)
        ]
        return [
            event(str(time), user_session=session, product_id=n % n_products)
            for n, time in enumerate(times)
        ]

    crawler_events = [
        *make_session_events("crawler", 2, 90),
        event("1970-01-01", user_session="crawler"),
    ]
    redelivered = [event(user_session="retry")] * 500
    human_events = [
        *make_session_events("shopper", 40, 35),
        *redelivered,
        event(user_session=None),
    ]
    events = make_events_df(spark, crawler_events + human_events)
    flags = crawlers.score_sessions(events).select("user_session", "is_automated")
    assert_same_rows(flags, [("crawler", True), ("shopper", False), ("retry", False)])
    assert_same_rows(
        crawlers.remove_crawler_sessions(events), make_events_df(spark, human_events)
    )
