"""Tests for licence detection. The copyright holders used here are fictitious."""

from __future__ import annotations

import hashlib
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from daylake.llm import licences
from daylake.llm.licence_texts import TEXTS
from tests.builders import get_final_plan
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    make_documents,
    make_numbered_documents,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan(spark, texts):
    return licences.scan_licences(
        make_numbered_documents(spark, texts), licences.built_in_catalog(spark)
    )


def test_canonical_text_normalizes_insignificant_differences(spark):
    cases = {
        "The LICENCE, (as-is)!": "the license as is",
        "Copyright (c) 2020 A. Person\r\n * © Someone\r// (C) 1999 Other\rTerms": "terms",
        "keep the above\ncopyright notice of the copyright\nowner": (
            "keep the above copyright notice of the copyright holder"
        ),
        "1. First\n (b) Second\n * Third\n2.0 stays": "first second third 2 0 stays",
        "sub-license & sublicence, https://x.org": "sub license and sub license http x org",
        "Copyright 2020 X\nAll rights reserved.\nGPL-2.0+ Ünï": "gpl 2 0+ ünï",
        " ...\n\n": "",
    }
    canonical = licences.canonical_text(licences.normalize_lines(F.col("text")))
    result = make_numbered_documents(spark, list(cases)).select(
        "doc_id", canonical.alias("canonical")
    )
    assert collect_by_id(result, "canonical") == list(cases.values())


@pytest.mark.parametrize("broadcast_keys", [10**6, 0])
def test_full_text_match_ignores_formatting_but_rejects_modified_terms(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("daylake.operators.joins.BROADCAST_KEYS", broadcast_keys)
    mit = TEXTS["MIT"]
    copyright_header = "Copyright (c) 2021 Made Up Ltd.\nAll rights reserved.\n"
    variants = [
        f"The MIT License (MIT)\n\n{copyright_header}{mit}",
        textwrap.indent(textwrap.fill(mit, 50), " * ").replace(
            "sublicense", "sub-licence"
        ),
    ]
    modified = [mit.replace("without", "with"), f"{mit} Do no evil.", mit[:-40]]
    texts = (
        [copyright_header + text.upper() for text in TEXTS.values()]
        + variants
        + modified
    )
    assert collect_by_id(scan(spark, texts), "licence") == [
        *TEXTS,
        "MIT",
        "MIT",
        None,
        None,
        None,
    ]


def test_notices_match_only_whole_lines_anywhere_in_text(spark):
    texts = [
        f"{LONG_TEXT}\n# SPDX-License-Identifier: MIT\nText is available under CC BY-SA 3.0\n"
        * 2,
        "This is not released under the MIT License.",
        "Licensed under the Apache Licence, Version 1.1.",
    ]
    assert collect_by_id(scan(spark, texts), "notices") == [
        ["CC-BY-SA-3.0", "MIT"],
        [],
        [],
    ]


def test_reads_catalog_from_directory(spark, tmp_path):
    files = {"Mine 1.0+": "Use it\nfreely.", "Other": "USE IT FREELY", "Blank": "..."}
    for name, text in files.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_numbered_documents(spark, ["use it, freely", "", None])
    result = licences.scan_licences(docs, licences.read_catalog(spark, str(tmp_path)))
    assert collect_by_id(result, "licence") == ["Mine 1.0+", None, None]
    assert (
        collect_by_id(result, "canonical_sha256")[0]
        == hashlib.sha256(b"use it freely").hexdigest()
    )


def test_edge_case_rows_match_no_licence(spark, rows):
    result = licences.scan_licences(
        make_documents(spark, rows), licences.built_in_catalog(spark)
    )
    assert_same_rows(
        result.drop("canonical_sha256"), [(row[0], None, []) for row in set(rows)]
    )


def test_query_finds_all_notices_without_python_udfs(spark, sample_dir, sample_texts):
    result = licences.document_licences(spark, sample_dir).select("doc_id", "notices")
    expected = [
        (
            doc_id,
            sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES}),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert sum(len(notices) for _, notices in expected) > 10
    assert not re.search("Python|Pandas|Arrow|RDD", get_final_plan(result))
    assert_same_rows(result, expected)
