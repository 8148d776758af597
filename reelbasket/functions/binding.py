"""Naming a value inside an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    An expression that a lambda mentions is evaluated again for every element, and the optimiser
    may inline a named column there. Over a long array, that would be quadratic.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
