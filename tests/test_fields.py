"""Test numeric parsing against a reference implementation on exhaustive short synthetic strings."""

from __future__ import annotations

import re
from itertools import product

import pytest

from daylake.functions.fields import typed_columns
from daylake.sources.frames import text_frame
from tests.builders import settings

CHARACTERS = "09+-.eExpfd /_\t\x7f\u0663"
LONG_INPUTS = ["0x1p3", "0X1.8P1", "NaN", "-Infinity", "inf", "1e999", "0" * 30 + "7"]
INT_BOUNDARIES = [str(sign * 2**31 + offset) for sign in (1, -1) for offset in (-1, 0)]


def reference_parse_int(text):
    is_int32 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def reference_parse_float(text):
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if match else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_decimal_literals_as_numbers(spark, ansi):
    short_inputs = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product(CHARACTERS, repeat=size)
    ]
    inputs = short_inputs + LONG_INPUTS + INT_BOUNDARIES
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = text_frame(spark, "text", inputs).repartition(8)
        typed_df = raw_df.select("text", *typed_columns("text")).select(
            "text", "user_id", "price"
        )
        actual = {text: (user_id, price) for text, user_id, price in typed_df.collect()}
    assert actual == {
        text: (reference_parse_int(text), reference_parse_float(text))
        for text in inputs
    }
