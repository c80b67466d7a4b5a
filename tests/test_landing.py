from __future__ import annotations

import pytest

from daylake import LandingFolder
from tests.builders import HEADER, get_final_plan, csv_line, settings
from tests.compare import assert_same_rows

LOADABLE_NAMES = [
    "a.csv",
    "b c.csv",
    "x[1].csv",
    "p%20q+r.csv",
    "{a,b}*.csv",
    "주문.csv",
    "xcsv",
    "U.CSV",
]


@pytest.fixture
def mixed(feed):
    ignored_names = [
        "_h.csv",
        ".h.csv",
        "k=v/n.csv",
        "output/o.csv",
        "_k=v.csv",
        "c.csv._COPYING_",
    ]
    for name in LOADABLE_NAMES + ignored_names:
        feed.land(name, csv_line())
    (feed.landing_dir / "empty.csv").touch()
    return feed


def test_lists_only_visible_non_empty_top_level_files(mixed):
    size_bytes = len(f"{HEADER}\n{csv_line()}\n")
    files_df = mixed.landing.files().select("source_file", "size_bytes")
    assert_same_rows(files_df, [(name, size_bytes) for name in LOADABLE_NAMES])


def test_suffix_filter_is_case_sensitive_and_does_not_require_dot(spark, mixed):
    files_df = (
        LandingFolder(spark, str(mixed.landing_dir), "csv")
        .files()
        .select("source_file")
    )
    assert_same_rows(files_df, [(name,) for name in LOADABLE_NAMES if name != "U.CSV"])


@pytest.mark.parametrize("names", [None, LOADABLE_NAMES, LOADABLE_NAMES[2:5]])
def test_records_preserve_exact_source_file_name(mixed, names):
    records_df = mixed.landing.records(names).select("source_file")
    assert_same_rows(records_df, [(name,) for name in names or LOADABLE_NAMES])


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="landing folder"):
        LandingFolder(spark, str(tmp_path / "absent"))


def test_keeps_malformed_records_and_nulls_only_invalid_fields(feed):
    # These lines are intentionally malformed.
    cases = {
        "t,view,1,0011,,,1.5,7,s": ("t", "view", 1, "0011", None, None, 1.5, 7, "s"),
        't, v ,+2,c,"","x,\\"y\\"",1e2,-7,s': (
            "t",
            " v ",
            2,
            "c",
            None,
            'x,"y"',
            100.0,
            -7,
            "s",
        ),
        "t,v,2147483648,c,a,x,abc,7.0,s": (
            "t",
            "v",
            None,
            "c",
            "a",
            "x",
            None,
            None,
            "s",
        ),
        "t,v, 3,c,a,x,12f,7,s,extra": ("t", "v", None, "c", "a", "x", None, 7, "s"),
        "t,v,5": ("t", "v", 5, *[None] * 6),
        ",,,,,,,,": (None,) * 9,
    }
    feed.land("a.csv", *cases, "", "   ", *cases, header="anything at all")
    assert_same_rows(feed.landing.records().drop("source_file"), [*cases.values()] * 2)
    assert_same_rows(
        feed.landing.record_lines(), [("a.csv", line) for line in cases] * 2
    )


def test_file_split_across_tasks_skips_only_header(spark, feed):
    feed.land("big.csv", *(csv_line(product_id=n) for n in range(500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        records_df = feed.landing.records()
        assert records_df.rdd.getNumPartitions() > 10
        assert_same_rows(records_df.select("product_id"), [(n,) for n in range(500)])
        assert_same_rows(feed.landing.first_lines(), [("big.csv", HEADER)])


def test_multi_file_task_skips_first_line_of_each_file_without_shuffle(spark, feed):
    for index, header in enumerate(["", "\t", "  ", csv_line(), HEADER] * 4):
        feed.land(f"{index}.csv", *[csv_line()] * index, header=header)
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        "spark.sql.files.minPartitionNum": 2,
    }
    with settings(spark, conf):
        names_df = feed.landing.records().select("source_file")
        assert (
            "Exchange" not in get_final_plan(names_df)
            and names_df.rdd.getNumPartitions() < 20
        )
        assert_same_rows(names_df, [(f"{n}.csv",) for n in range(20) for _ in range(n)])


def test_listing_is_paginated_and_non_recursive(mixed, monkeypatch):
    monkeypatch.setattr("daylake.sources.storage.LISTING_PAGE", 4)
    for name in ("again", "and again"):
        (mixed.landing_dir / "output" / name).symlink_to(mixed.landing_dir / "output")
    assert max(map(len, mixed.landing.folder.listing())) == 4
    assert_same_rows(
        mixed.landing.files().select("source_file"),
        [(name,) for name in LOADABLE_NAMES],
    )
