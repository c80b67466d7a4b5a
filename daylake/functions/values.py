"""Definitions of valid prices, purchases and revenue, shared by all reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
CART = "cart"
REMOVE = "remove_from_cart"
PURCHASE = "purchase"


@cache
def is_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


@cache
def valid_price() -> Column:
    """Return ``price`` if finite and non-negative, else null. Spark sorts NaN above infinity."""
    price = F.col("price")
    return F.when((price >= 0) & (price < float("inf")), price)


def total(amount: Column) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


@cache
def revenue() -> Column:
    """Sum the valid prices of a group's purchase events."""
    return total(F.when(is_type(PURCHASE), valid_price()))


# DuckDB equivalents.
VALID_PRICE_SQL = "if(isfinite(price) AND price >= 0, price, NULL)"
REVENUE_SQL = f"coalesce(sum({VALID_PRICE_SQL}) FILTER (event_type = 'purchase'), 0)"
