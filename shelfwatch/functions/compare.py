"""Tolerant comparisons used by change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default tolerances of the alert comparison: absolute and relative to the newer value.
ABS_TOL = 1e-8
REL_TOL = 1e-5


def is_close(previous: Column, new: Column) -> Column:
    """True when ``|previous - new| <= 1e-8 + 1e-5 * |new|``.

    The tolerance scales with the newer value, so 99,999 then 100,000 is equal
    but 100,000 then 99,999 is not. NaN equals nothing. Spark orders NaN above
    every number, so NaN operands are excluded explicitly rather than relying
    on the comparison. Null operands give null.
    """
    p = previous.cast("double")
    n = new.cast("double")
    within = F.abs(p - n) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(n)
    return F.when(F.isnan(p) | F.isnan(n), F.lit(False)).otherwise(within)


def price_changed(previous: Column, new: Column) -> Column:
    """Current prices differ beyond tolerance; a NaN on either side is a change."""
    return F.coalesce(~is_close(previous, new), F.lit(True))


def inventory_changed(previous: Column, new: Column) -> Column:
    """Inventory comparison that treats null as a value.

    null then null is unchanged; null against a number is a change; two numbers
    are compared like prices.
    """
    return (
        F.when(previous.isNull() & new.isNull(), F.lit(False))
        .when(previous.isNull() | new.isNull(), F.lit(True))
        .otherwise(~is_close(previous, new))
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values and nulls pass through."""
    return F.when(~F.isnan(c), c)
