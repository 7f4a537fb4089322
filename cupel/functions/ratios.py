"""Ratios rounded to one decimal place without floating-point error.

With doubles, 23 / 80 is 28.749999...% and would round to 28.7. These functions return 28.8.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an exact numeric by a positive one, rounding half away from zero.

    Division by zero returns null.
    """
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    tenths = F.call_function(
        "div", numerator * 20 + rounding_offset, F.nullifzero(denominator * 2)
    )
    return tenths / 10


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is zero or null."""
    return F.coalesce(rounded_ratio(part * 100, total), F.lit(0.0))
