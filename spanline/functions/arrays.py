"""Array column operators (set difference, flattening, maxima, keyed lookup)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_FOUND = "not found"


def symmetric_difference(a: Column, b: Column) -> Column:
    """Distinct values in exactly one of two arrays, ascending (empty when equal)."""
    return F.array_sort(F.array_union(F.array_except(a, b), F.array_except(b, a)))


def largest(a: Column) -> Column:
    """Greatest element; null for an empty array."""
    return F.array_max(a)


def keyed_lookup(keys: Column, values: Column, key: Column) -> Column:
    """Value at the first position of ``keys`` equal to ``key`` (searching the whole
    array), null when that value is null, and 'not found' when no key matches."""
    pos = F.array_position(keys, key)
    return F.when(pos == 0, F.lit(NOT_FOUND)).otherwise(F.try_element_at(values, pos.cast("int")))


def sorted_values(values: Column) -> Column:
    """Ascending values with nulls kept, last. Values arrive wrapped in structs
    ``(missing, v)`` so that ``collect_list`` keeps nulls and the sort puts them last."""
    return F.transform(F.array_sort(values), lambda s: s["v"])


def wrap_value(c: Column) -> Column:
    return F.struct(c.isNull().alias("missing"), c.alias("v"))
