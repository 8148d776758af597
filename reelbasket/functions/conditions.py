"""Helpers for combining named conditions. Null conditions are treated as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions in ascending order."""
    names = [F.when(conditions[name], name) for name in sorted(conditions)]
    return F.array_compact(F.array(*names).cast("array<string>"))
