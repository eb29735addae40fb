"""Arithmetic expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard_distance(
    intersection_size_col: str = "n_shared", union_size_col: str = "n_united"
) -> Column:
    """Compute the Jaccard distance from the intersection and union sizes of two sets."""
    return 1 - F.col(intersection_size_col) / F.col(union_size_col)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(values), F.lit(0))
