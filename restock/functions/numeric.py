"""Numeric column expressions: guarded division and the report's rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column, default: float = 0.0) -> Column:
    """a / b, with a zero divisor (which would give NaN or +-inf) mapped to `default`."""
    return F.coalesce(F.try_divide(a, b), F.lit(default))


def no_negative_zero(c: Column) -> Column:
    """Replace -0.0 by 0.0 so that results print and compare as plain zero."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round_half_even(c: Column) -> Column:
    """Round to a whole number with halves to even: 2.5 -> 2.0, 3.5 -> 4.0."""
    return no_negative_zero(F.bround(c.cast("double"), 0))


def round2_exact(c: Column) -> Column:
    """Round to two decimals from the exact binary value of a double.

    10.02 * 0.75 is stored as 7.514999..., so it rounds to 7.51, as a decimal
    calculator working on the stored value does; `round`/`bround` would give 7.52.
    The fixed pattern of `format_number` (no grouping) does exactly this.
    """
    return F.call_function("format_number", c, F.lit("0.00")).cast("double")


def truncate_long(c: Column) -> Column:
    """Truncate a double toward zero into a long."""
    return c.cast("long")
