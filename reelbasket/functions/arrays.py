"""Set operations on arrays. Sets are sorted, distinct and null-free, so they compare by value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_or_empty(values: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(values, F.array())


def to_sorted_set(values: Column) -> Column:
    """Return the distinct non-null elements in ascending order. A null array becomes empty."""
    return F.sort_array(F.array_except(array_or_empty(values), F.array(F.lit(None))))


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values of a group in ascending order."""
    return F.sort_array(F.collect_set(value))


def collect_union(values: Column | str) -> Column:
    """Aggregate the arrays of a group into their sorted union."""
    return to_sorted_set(F.flatten(F.collect_list(values)))


def contains_all(values: Column, required: Column) -> Column:
    return F.size(F.array_except(required, values)) == 0


def subset_masks(values: Column, proper: bool = False) -> Column:
    """Return a bitmask for each non-empty subset, excluding the full set if ``proper`` is true."""
    min_mask = F.lit(1).cast("long")
    max_mask = F.call_function("shiftleft", min_mask, F.size(values)) - (
        2 if proper else 1
    )
    return array_or_empty(F.when(max_mask >= min_mask, F.sequence(min_mask, max_mask)))


def subset_from_mask(values: Column, mask: Column) -> Column:
    """Return the elements whose bit is set in ``mask``, preserving order."""
    return F.filter(values, lambda _, position: F.getbit(mask, position) == 1)


def leave_one_out_subsets(values: Column) -> Column:
    """Return all subsets that omit exactly one element of ``values``."""
    return F.transform(values, lambda element: F.array_remove(values, element))
