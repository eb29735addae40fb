"""Column expressions for arrays that may be null or contain nulls."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_length(items: Column | str) -> Column:
    """Return the array length including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def array_or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def distinct_values(items: Column | str) -> Column:
    """Deduplicate an array and drop nulls, preserving the order of first occurrence."""
    return F.array_except(items, F.array(F.lit(None)))


def non_null_ids(ids: Column | str) -> Column:
    """Drop nulls from a numeric array and mark its elements non-nullable, which lets Spark sort it much faster."""
    return F.transform(F.array_compact(ids), lambda x: F.coalesce(x, F.lit(0)))


def join_with_commas(items: Column) -> Column:
    """Join the non-null elements into a comma-separated string. A null array yields an empty string."""
    return F.array_join(array_or_empty(items.cast("array<string>")), ",")


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array, passed to Spark as a single literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def string_array(values: Sequence[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
