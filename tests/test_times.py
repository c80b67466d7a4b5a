from __future__ import annotations

import re
from contextlib import suppress
from datetime import UTC, datetime, timedelta, timezone
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings, strategies

from daylake.functions.times import parse_epoch_seconds
from daylake.operators.enrich import enrich, filter_valid_events
from tests import builders
from tests.builders import event, make_events_df
from tests.compare import assert_same_rows

# (input string, expected UTC time, expected Seoul time)
VALID_TIMES = [
    ("2019-10-01 14:59:59 UTC", "2019-10-01 14:59:59", "2019-10-01 23:59:59"),
    ("2019-10-01 15:00:00 UTC", "2019-10-01 15:00:00", "2019-10-02 00:00:00"),
    ("2019-12-31 15:00:00 UTC", "2019-12-31 15:00:00", "2020-01-01 00:00:00"),
    ("2020-02-28 15:00:00", "2020-02-28 15:00:00", "2020-02-29 00:00:00"),
    (
        "2019-10-01 14:59:59.9999999999 UTC",
        "2019-10-01 14:59:59",
        "2019-10-01 23:59:59",
    ),
    ("1969-12-31 23:59:59.5", "1969-12-31 23:59:59", "1970-01-01 08:59:59"),
    ("2019-10-01", "2019-10-01 00:00:00", "2019-10-01 09:00:00"),
    ("2019-10-01 UTC", "2019-10-01 00:00:00", "2019-10-01 09:00:00"),
    ("2019-10-01T15:00:00Z", "2019-10-01 15:00:00", "2019-10-02 00:00:00"),
    ("2019-10-01 15:00:00+09:00", "2019-10-01 06:00:00", "2019-10-01 15:00:00"),
    ("2019-10-01 15:00:00-00:30 UTC", "2019-10-01 15:30:00", "2019-10-02 00:30:00"),
    ("2019-10-01 15:00:00+18:00", "2019-09-30 21:00:00", "2019-10-01 06:00:00"),
    ("1988-07-01 14:00:00 UTC", "1988-07-01 14:00:00", "1988-07-02 00:00:00"),
    ("2020-03-08 02:30:00 UTC", "2020-03-08 02:30:00", "2020-03-08 11:30:00"),
    ("2020-03-07 17:30:00 UTC", "2020-03-07 17:30:00", "2020-03-08 02:30:00"),
    ("9999-01-01 00:00:00 UTC", "9999-01-01 00:00:00", "9999-01-01 09:00:00"),
]
INVALID_TIMES = [
    *(
        None,
        "",
        "junk",
        "12:00:00",
        "1707785833903",
        "01/03/2024 04:48:40",
        "2019",
        "2019-1-1",
    ),
    *(
        "2019-02-30 00:00:00 UTC",
        "2019-10-01 24:00:00",
        "2019-10-01 23:59:60",
        "0000-01-01",
    ),
    *(
        "2019-10-01 15:00",
        "2019-10-01 15:00:00.",
        "2019-10-01 15:00:00 utc",
        " 2019-10-01",
    ),
    *(
        "2019-10-01 UTC UTC",
        "2019-10-01 15:00:00 UTC\n",
        "2019-10-01 15:00:00 Asia/Seoul",
    ),
    *(
        "2019-10-01 15:00:00+18:01",
        "2019-10-01 15:00:00+09:60",
        "2019-10-01 15:00:00+0900",
    ),
]


def enrich_timestamps(spark, timestamps, zone="Asia/Seoul"):
    events = make_events_df(
        spark, [event(event_time=text) for text in timestamps]
    ).select("event_time")
    return enrich(events, zone)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Seoul", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_config(spark, session_zone, ansi):
    expected = [
        (text, utc, datetime.fromisoformat(kst), kst[:10])
        for text, utc, kst in VALID_TIMES
    ]
    expected += [(text, None, None, None) for text in INVALID_TIMES]
    session_conf = {
        "spark.sql.session.timeZone": session_zone,
        "spark.sql.ansi.enabled": ansi,
    }
    with builders.settings(spark, session_conf):
        assert_same_rows(
            enrich_timestamps(spark, [row[0] for row in expected]), expected
        )


FIXED_OFFSET_TIMEZONES = strategies.integers(-18 * 60, 18 * 60).map(
    lambda n: timezone(timedelta(minutes=n))
)
AWARE_DATETIMES = strategies.datetimes(
    datetime(1970, 1, 1), datetime(2100, 1, 1), timezones=FIXED_OFFSET_TIMEZONES
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(AWARE_DATETIMES, min_size=30, max_size=60),
    strategies.sampled_from(["Asia/Seoul", "America/New_York", "Asia/Kathmandu"]),
)
def test_iso_timestamp_parsing_matches_standard_library(spark, datetimes, zone):
    expected = []
    for dt in datetimes:
        local = dt.astimezone(ZoneInfo(zone)).replace(microsecond=0, tzinfo=None)
        utc = dt.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")
        expected.append((dt.isoformat(), utc, local, str(local.date())))
    assert_same_rows(
        enrich_timestamps(spark, [row[0] for row in expected], zone), expected
    )


@pytest.mark.parametrize("zone", ["Mars/Olympus", "", "../etc", "Asia"])
def test_unknown_time_zone_raises(spark, zone):
    with pytest.raises(ValueError, match="Unknown time zone"):
        enrich_timestamps(spark, [], zone)


def test_mutated_timestamps_match_strict_reference_parser(spark):
    canonical = "2024-03-01 12:30:45 UTC"
    characters = "09 +-:.TZ\té"
    edits = list(product(range(len(canonical)), characters))
    timestamps = {
        canonical[:i] + char_i + canonical[i + 1 : j] + char_j + canonical[j + 1 :]
        for (i, char_i), (j, char_j) in product(edits, edits)
        if i < j
    }
    timestamps |= {
        "0000-03-01 12:30:45 UTC",
        "2024-3-1 1:1:1+9:00 UTC",
        "2024-03-01 12:30:45 UTC ",
    }
    parsed_df = enrich_timestamps(spark, timestamps).select(
        "event_time", "event_time_utc"
    )
    assert dict(parsed_df.collect()) == {
        text: parse_timestamp_strict(text) for text in timestamps
    }


def parse_timestamp_strict(text):
    stripped = text.removesuffix(" UTC")
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", stripped
    ):
        with suppress(ValueError):
            dt = datetime.fromisoformat(stripped)
            offset = dt.utcoffset() or timedelta()
            return str(dt.replace(microsecond=0, tzinfo=None) - offset)
    return None


def test_filters_on_derived_columns_do_not_reparse_timestamps(spark):
    def count_casts(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("try_cast")

    events = spark.range(1).selectExpr("string(id) AS event_time")
    filtered_df = (
        filter_valid_events(events)
        .filter("day > '2024-01-01'")
        .select("instant", "day")
    )
    assert (
        count_casts(filtered_df)
        == count_casts(events.select(parse_epoch_seconds(events.event_time)))
        > 0
    )
