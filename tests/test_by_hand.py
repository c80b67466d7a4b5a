"""Test query boundary conditions on small inputs against hand-computed results.

Times passed to ``event`` are UTC. Seoul is UTC+9, so its date rolls over at 15:00 UTC.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from daylake.audits import days, time_forms, volume
from daylake.operators import enrich, listing
from daylake.reports import activity, conversion, customers, products, sales, sessions
from tests.builders import event
from tests.compare import assert_same_rows
from tests.odd_snapshot import write_snapshot

ANY_TIME = datetime(2024, 1, 1)
NAN = float("nan")


def seoul_time(time_of_day, day=1):
    return datetime.fromisoformat(f"2024-03-{day:02} {time_of_day}")


def purchase(time="01 00:00:00", **overrides):
    return event(time, "purchase", **overrides)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on a snapshot of the given events and tables."""

    def run_query(query, *events, **tables):
        rows = [tuple(row.values()) for row in events]
        return query(spark, write_snapshot(tmp_path, {"shop_events": rows, **tables}))

    return run_query


def test_marker_matching_strips_exactly_one_extension(ask):
    statuses = {
        **{
            "a.csv": "pending",
            "a.csv.check": "marked",
            "b.csv": "marked",
            "B.csv": "pending",
        },
        **{"dotless": "marked", "_x/y": "nested", "_b.csv": "hidden", ".x": "hidden"},
    }
    files = [(name, False, 1, ANY_TIME) for name in statuses]
    files += [("_folder", True, 0, ANY_TIME), ("a", False, 0, ANY_TIME)]
    markers = [
        (name, ANY_TIME)
        for name in ("a.csv.check.bak", "a.check", "b.csv.x", "dotless")
    ]
    result = ask(listing.pending_files, landing_files=files, load_markers=markers * 2)
    expected = [*statuses.items(), ("_folder", "directory"), ("a", "empty")]
    assert_same_rows(result.drop("size_bytes"), expected)


def test_suffix_filter_is_case_sensitive_and_does_not_require_dot(ask):
    names = ["a.csv", "a_csv", "A.CSV", "a.csv.tmp", "_a.csv", "d/a.csv"]
    files = [(name, False, 3, ANY_TIME) for name in names] + [
        ("folder.csv", True, 3, ANY_TIME)
    ]
    result = ask(listing.source_suffix_filter, landing_files=files)
    assert_same_rows(result, [("a.csv", 3), ("a_csv", 3)])


def test_strips_one_trailing_utc_suffix(ask):
    cases = {
        "t UTC": "t",
        "t UTC UTC": "t UTC",
        "t utc": "t utc",
        "t UTC\n": "t UTC\n",
        None: None,
    }
    assert_same_rows(
        ask(enrich.strip_utc_suffix, *map(event, cases)), list(cases.items())
    )


def test_partition_audit_reports_ok_hidden_empty_and_missing(ask):
    events = [
        event("2024-02-12"),
        event("2024-02-12", source_file="b"),
        event("31 15:00:00"),
    ]
    registered = [(key, ANY_TIME) for key in ("2024-02-12", "2024-03-31", "null")]
    result = ask(
        days.partition_audit, *events, event("junk"), catalog_partitions=registered
    )
    expected = [
        ("2024-02-12", True, 2, 2, "ok"),
        ("2024-03-31", True, 0, 0, "empty"),
        ("2024-04-01", False, 1, 1, "hidden"),
        ("null", False, 0, 0, "empty"),
        (None, False, 1, 1, "hidden"),
    ]
    assert_same_rows(result.filter("status <> 'missing'"), expected)
    assert result.filter("status = 'missing' AND expected").count() == 18 + 31 - 2


def test_profile_treats_empty_string_as_non_null_and_measures_length_in_code_points(
    ask,
):
    events = [
        event(brand=brand, category_id=None) for brand in ("", "😀😀", "😀😀", None)
    ]
    result = ask(days.daily_column_profile, *events).drop("partition_key", "n_rows")
    expected = [("brand", 1, 2, 2), ("category_id", 4, 0, None), ("price", 0, 1, None)]
    assert_same_rows(
        result.filter("column_name IN ('brand', 'category_id', 'price')"), expected
    )
    assert result.count() == 9


def test_hourly_volume_alert_thresholds_are_exclusive(ask):
    baseline = [
        event(f"{day} 0{hour}:00:00") for day in range(20, 24) for hour in range(5)
    ] * 8
    counts = enumerate([0, 1, 2, 24, 25])
    last_day = [
        event(f"24 0{hour}:59:59") for hour, n_events in counts for _ in range(n_events)
    ]
    expected = [
        (seoul_time("09:00", 24), 0, 8, "drop"),
        (seoul_time("10:00", 24), 1, 8, "drop"),
        (seoul_time("13:00", 24), 25, 8, "spike"),
    ]
    assert_same_rows(ask(volume.hourly_volume_alerts, *baseline, *last_day), expected)


def test_time_format_counts_group_valid_and_invalid_dates(ask):
    events = [event("2024-02-29"), event("2023-02-29", source_file="Z"), event(None)]
    expected = [("9999-99-99", 2, 1, 2, "Z"), (None, 1, 1, 1, "a.csv")]
    assert_same_rows(ask(time_forms.time_form_census, *events), expected)


def test_daily_counts_roll_over_at_seoul_midnight_and_match_event_types_exactly(ask):
    day1 = [
        event("01 14:59:59"),
        event(kind="View", user_id=None),
        event(kind="cart", user_id=8),
    ]
    day2 = [
        purchase("01 15:00:00", price=price) for price in (2.5, 2.5, -1.0, NAN, None)
    ]
    expected = [
        ("2024-03-01", 3, 1, 1, 0, 2, 1, 0.0),
        ("2024-03-02", 5, 0, 0, 5, 1, 1, 5.0),
        (None, 1, 1, 0, 0, 1, 0, 0.0),
    ]
    result = ask(
        activity.daily_event_counts, *day1, *day2, event("junk", user_session=None)
    )
    assert_same_rows(result, expected)


def test_active_users_leave_rolling_windows_after_7_and_28_days(ask):
    events = [event(f"2024-03-{day:02}", user_id=day) for day in (1, 7, 8, 28, 29)]
    expected = [
        ("2024-03-01", 1, 1, 1, 1),
        ("2024-03-07", 1, 2, 2, 1),
        ("2024-03-08", 1, 2, 3, 1),
        ("2024-03-28", 1, 1, 4, 1),
        ("2024-03-29", 2, 3, 4, 1),
    ]
    result = ask(activity.rolling_active_users, *events, event("2024-03-29", user_id=7))
    assert_same_rows(result, expected)


def test_cohort_week_starts_on_monday_in_seoul(ask):
    sunday = [event("03 14:59:59", user_id=user) for user in (1, 2, 2)]
    monday = [event("03 15:00:00", user_id=user) for user in (1, 3, None)]
    expected = [
        (date(2024, 2, 26), 0, 2, 2, 1.0),
        (date(2024, 2, 26), 1, 1, 2, 0.5),
        (date(2024, 3, 4), 0, 1, 1, 1.0),
    ]
    assert_same_rows(ask(activity.retention_cohorts, *sunday, *monday), expected)


def test_session_first_product_breaks_ties_by_lowest_product_id(ask):
    tied = [event("01 00:00:05", product_id=product) for product in (9, 4)]
    others = [
        event(product_id=None),
        purchase("02 00:00:00", user_id=8),
        purchase("junk"),
    ]
    expected = [("s", seoul_time("09:00"), seoul_time("09:00", 2), 4, 2, 3, 4, 2.5)]
    assert_same_rows(ask(sessions.session_summary, *tied, *others), expected)


def test_gap_of_exactly_30_minutes_does_not_start_new_visit(ask):
    times = ["01 14:45:00", "01 15:15:00", "01 15:45:01", "01 15:45:01", "junk"]
    result = ask(sessions.sessionize_events, *map(event, times), event(user_id=None))
    start1 = seoul_time("23:45")
    start2 = seoul_time("00:45:01", 2)
    expected = [
        (start1, 1, start1),
        (seoul_time("00:15", 2), 1, start1),
        *[(start2, 2, start2)] * 2,
    ]
    assert_same_rows(
        result.select("event_time_kst", "visit_no", "visit_start"), expected
    )


def test_funnel_treats_steps_in_same_second_as_ordered(ask):
    step_seconds_by_product = {1: (5, 5, 5), 2: (5, 4, 6), 3: (5, 7, 6)}
    events = [
        event(f"01 00:00:0{second}", event_type, product_id=product)
        for product, seconds in step_seconds_by_product.items()
        for event_type, second in zip(
            ("view", "cart", "purchase"), seconds, strict=True
        )
    ]
    result = ask(
        conversion.purchase_funnel, *events, purchase(user_session="never viewed")
    )
    assert_same_rows(result, [("2024-03-01", 3, 2, 1, 1 / 3)])


def test_cart_is_not_abandoned_if_purchased_or_removed_in_same_second(ask):
    carts = [event("01 00:00:05", "cart", product_id=product) for product in (1, 2, 3)]
    closing = [
        purchase("01 00:00:05"),
        event("01 00:00:05", "remove_from_cart", product_id=2),
    ]
    abandoned = [purchase("01 00:00:04"), event("01 00:00:05", "cart", price=4.0)]
    abandoned += [event(f"01 00:00:0{second}") for second in (5, 6, 6)]
    events = carts + closing + [row | {"product_id": 3} for row in abandoned]
    assert_same_rows(
        ask(conversion.abandoned_carts, *events),
        [(7, 3, seoul_time("09:00:05"), 4.0, 2)],
    )


def test_revenue_rollup_includes_empty_and_null_category_levels(ask):
    codes = ["a..c", "a", None]
    events = [
        purchase(category_code=code, user_id=user) for user, code in enumerate(codes)
    ]
    expected = [
        (0, None, 3, 3, 7.5),
        (1, None, 1, 1, 2.5),
        (1, "a", 2, 2, 5.0),
        (2, "a.", 1, 1, 2.5),
        (3, "a..c", 1, 1, 2.5),
    ]
    assert_same_rows(ask(sales.category_revenue_rollup, *events, event()), expected)


def test_top_products_breaks_tie_at_rank_10_by_lowest_product_id(ask):
    events = [purchase(product_id=product) for product in (*range(1, 13), 12)]
    result = ask(
        sales.top_products_per_day, *events, event(product_id=11), event(product_id=99)
    )
    expected = list(enumerate([12, 11, 1, 2, 3, 4, 5, 6, 7, 8], start=1))
    assert_same_rows(result.select("place", "product_id"), expected)


def test_brand_share_ignores_case_and_padding_and_is_null_for_zero_total(ask):
    events = [purchase(brand=brand) for brand in (" É ", "é", "É", "  ")]
    free_purchase = purchase("03 15:00:00", category_code=".jar", price=0.0)
    expected = [
        (date(2024, 2, 26), "home", "é", 3, 7.5, 0.75),
        (date(2024, 2, 26), "home", None, 1, 2.5, 0.25),
        (date(2024, 3, 4), "", "acme", 1, 0.0, None),
    ]
    assert_same_rows(ask(sales.weekly_brand_share, *events, free_purchase), expected)


def test_reverting_to_earlier_price_starts_new_period(ask):
    observations = [(1, 2.0), (2, 2.0), (3, 2.0), (3, 5.0), (4, -1.0), (5, 2.0)]
    events = [
        event(f"01 00:00:0{second}", price=price) for second, price in observations
    ]
    expected = [
        (1, seoul_time("09:00:01"), seoul_time("09:00:03"), 2.0),
        (1, seoul_time("09:00:03"), seoul_time("09:00:05"), 5.0),
        (1, seoul_time("09:00:05"), None, 2.0),
    ]
    assert_same_rows(ask(products.price_history, *events), expected)


def test_spend_rounds_half_up_and_includes_large_prices(ask):
    events = [
        *[purchase("25 14:59:59", user_id=1, price=1.005)] * 2,
        purchase("25 15:00:00", user_id=1),
        purchase("20 00:00:00", user_id=2, price=2e16),
        purchase("20 00:00:00", user_id=3, price=NAN),
    ]
    expected = [
        (1, 0, 2, 202, 4, 4, 2),
        (2, 5, 1, 2 * 10**18, 1, 1, 4),
        (3, 5, 1, 0, 1, 1, 1),
    ]
    assert_same_rows(ask(customers.buyer_value_scores, *events), expected)


@pytest.mark.parametrize("prices", [[1e300], [5e16, 5e16]])
def test_spend_overflow_raises(ask, prices):
    with pytest.raises(Exception, match="User 7's spend overflows"):
        ask(customers.buyer_value_scores, *(purchase(price=price) for price in prices))
