"""Count the IDs in an array and sort them by frequency without exploding the array.

An ID and its count are packed into one integer, ``id - count * base``, where ``base`` exceeds every ID.
A plain ascending numeric sort therefore orders packed values by count descending, then by ID. An ID on
its own is a valid packed value with count 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklace.functions.ratios import integer_divide


def run_end_offsets(ids_col: str) -> Column:
    """Return the exclusive end offset of each run of equal IDs in the sorted array ``ids_col``."""
    offsets = F.sequence(F.lit(1), F.size(ids_col))
    return F.filter(
        offsets, lambda end: ~F.get(ids_col, end - 1).eqNullSafe(F.get(ids_col, end))
    )


def run_lengths(offsets_col: str) -> Column:
    """Count the occurrences of each distinct ID from a column of ``run_end_offsets``."""
    return F.transform(
        offsets_col, lambda end, run_idx: _run_length(offsets_col, end, run_idx)
    )


def pack_id_counts(ids_col: str, offsets_col: str, base: int) -> Column:
    """Return packed (ID, count) values, most frequent first, from a sorted array and its ``run_end_offsets``."""

    def pack_run(end: Column, run_idx: Column) -> Column:
        # The value is never null, but coalesce marks it non-nullable, which lets Spark sort the array much faster.
        return F.coalesce(
            F.get(ids_col, end - 1)
            - _run_length(offsets_col, end, run_idx).cast("long") * base,
            F.lit(0),
        )

    return F.sort_array(F.transform(offsets_col, pack_run))


def unpack_id(packed: Column, base: int) -> Column:
    """Extract the ID from a packed value."""
    return F.pmod(packed, F.lit(base))


def unpack_count(packed: Column, base: int) -> Column:
    """Extract the count from a packed value."""
    return integer_divide(base - 1 - packed, base)


def _run_length(offsets_col: str, end: Column, run_idx: Column) -> Column:
    return end - F.coalesce(F.get(offsets_col, run_idx - 1), F.lit(0))
