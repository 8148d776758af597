"""Exact comparisons of ratios of counts.

In floating point, 0.07 * 100 exceeds 7, which would drop an itemset exactly at the threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

Ratio = float | Fraction

_COUNT_DECIMAL_TYPE = "decimal(19,0)"
_SCALE_FACTOR = 10**18


def to_exact_ratio(ratio: Ratio) -> Fraction:
    """Convert a ratio between 0 and 1 to an exact fraction, e.g. 0.07 to 7/100."""
    fraction = Fraction(str(ratio)).limit_denominator(_SCALE_FACTOR)
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, got {ratio}.")
    return fraction


def meets_min_ratio(count: Column, total: Column, min_ratio: Ratio) -> Column:
    """Return whether ``count / total >= min_ratio``."""
    fraction = to_exact_ratio(min_ratio)
    return (
        count.cast(_COUNT_DECIMAL_TYPE) * fraction.denominator
        >= total.cast(_COUNT_DECIMAL_TYPE) * fraction.numerator
    )


def min_count_for_ratio(total: int, min_ratio: Ratio) -> int:
    """Return the smallest count that is at least ``min_ratio * total``."""
    return math.ceil(to_exact_ratio(min_ratio) * total)


def min_count_for_ratio_col(total: Column, min_ratio: Ratio) -> Column:
    """Compute :func:`min_count_for_ratio` for a column of totals."""
    fraction = to_exact_ratio(min_ratio)
    ceil_numerator = total.cast(_COUNT_DECIMAL_TYPE) * fraction.numerator + (
        fraction.denominator - 1
    )
    return F.call_function("div", ceil_numerator, F.lit(fraction.denominator))


def ratio_sort_key(count: Column, total: Column) -> Column:
    """Return a sort key for ``count / total`` that stays exact beyond double precision.

    The key has 36 decimal places, enough to distinguish any two ratios of counts below 10**18.
    """
    scaled = count.cast(_COUNT_DECIMAL_TYPE) * _SCALE_FACTOR
    remainder = (scaled % total).cast(_COUNT_DECIMAL_TYPE) * _SCALE_FACTOR
    return F.struct(
        F.call_function("div", scaled, total), F.call_function("div", remainder, total)
    )
