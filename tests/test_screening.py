"""The malformed lines and headers in these tests are synthetic."""

from __future__ import annotations

import pytest

from daylake.plans.screening import load_by_header, load_validated, quarantine_table
from tests.builders import HEADER, InjectedFailure, csv_line
from tests.compare import assert_same_rows

VALID_LINES = [
    csv_line(product_id=1, price=-1),
    csv_line(product_id=None, brand='"a,b"', user_session=None),
]
INVALID_LINES = {
    csv_line() + ",": "field_count",
    "junk,view": "field_count",
    csv_line("junk", price="free"): "bad_time",
    csv_line(None): "bad_time",
    HEADER: "bad_time",
    csv_line(price="free"): "bad_number",
    csv_line(user_id=2**31): "bad_number",
}


@pytest.fixture
def aside(spark, feed):
    return quarantine_table(spark, str(feed.root / "aside"))


@pytest.mark.parametrize("stop_after", ["started", "published", "committed"])
def test_each_record_is_loaded_or_quarantined_exactly_once(feed, aside, stop_after):
    feed.land("a b.csv", *VALID_LINES, *INVALID_LINES, "", *INVALID_LINES)
    with pytest.raises(InjectedFailure):
        load_validated(feed.job(stop_after), aside)
    load_validated(feed.job(), aside)
    assert_same_rows(feed.shown(), [("2024-03-01", 1), ("2024-03-01", None)])
    assert_same_rows(
        aside.rows(),
        [("a b.csv", *rejection) for rejection in INVALID_LINES.items()] * 2,
    )


@pytest.mark.parametrize("files_per_batch", [2, 10])
def test_columns_are_mapped_by_header_name(feed, aside, files_per_batch):
    feed.land("plain.csv", csv_line(product_id=1, brand="x"))
    feed.land(
        "moved.csv",
        '"y,z",2,2024-03-02',
        "short",
        header="﻿ Brand ,PRODUCT_ID,event_time",
    )
    feed.land(
        "twice.csv",
        "3,4,2024-03-03,,",
        header="product_id,product_id,event_time,,device",
    )
    feed.land("wide.csv", "," * 30 + "2024-03-04", header="x," * 30 + "event_time")
    feed.land("z.csv", csv_line(), header=HEADER.replace(",", ";"))
    for _ in range(2):
        load_by_header(feed.job(files_per_batch=files_per_batch), aside)
    expected = [
        ("2024-03-01", 1, "x"),
        ("2024-03-02", 2, "y,z"),
        (None, None, "short"),
        ("2024-03-03", 3, None),
        ("2024-03-04", None, None),
    ]
    assert_same_rows(
        feed.table.rows().select("partition_key", "product_id", "brand"), expected
    )
    assert_same_rows(
        aside.rows(), [("z.csv", HEADER.replace(",", ";"), "no_event_time")]
    )
