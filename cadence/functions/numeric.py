"""Exact decimal arithmetic for rounded ratios and means.

Spark's ``avg`` over decimals rounds the quotient to a fixed scale before any
later ``round``, and ``avg`` over integers is a double. Both can move a value
that sits just below a half across it. These helpers compute
``round(num / den, scale)`` with halves away from zero using exact integral
division on decimals, so the result is the correctly rounded exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.columns import col_of

_WIDE = "decimal(38,0)"


def _wide(c: Column) -> Column:
    return c.cast(_WIDE)


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` places, halves away from zero.

    ``num`` must be integral and ``den`` a positive integer. NULL when either is
    NULL or ``den`` is not positive. Returns decimal(38, scale).
    """
    n = _wide(col_of(num))
    d = _wide(col_of(den))
    factor = _wide(F.lit(10**scale))
    two = _wide(F.lit(2))
    # floor((2 * 10^s * |n| + d) / (2 * d)) is |n| / d * 10^s rounded half up.
    magnitude = _wide(two * factor * F.abs(n) + d)
    quotient = F.when(d > 0, F.call_function("div", magnitude, _wide(two * d)))
    signed = _wide(F.when(n < 0, -quotient).otherwise(quotient))
    return (signed / factor).cast(f"decimal(38,{scale})")


def exact_mean(values: Column | str, scale_in: int, scale_out: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded to ``scale_out`` places.

    ``scale_in`` is the column's decimal scale (0 for integers); the sum is
    scaled to an integer before the exact division. NULL when no value is present.
    """
    v = col_of(values)
    scale_fix = 10**scale_in
    scaled_sum = _wide(F.sum(v.cast(f"decimal(38,{scale_in})")) * F.lit(scale_fix))
    return rounded_ratio(scaled_sum, F.count(v) * F.lit(scale_fix), scale_out)
