"""Look up term ids map-side, using hash fingerprints that take a fraction of the memory of the terms."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.arrays import unflatten_like

# Serialise this module's code with the task, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS_PER_BATCH = 2**17


def fingerprint(term: Column) -> Column:
    """Hash a term to 128 bits: a lookup ``key`` and a ``check`` hash to detect key collisions."""
    return F.struct(
        F.xxhash64(term).alias("key"), F.xxhash64(F.lit(1), term).alias("check")
    )


def build_id_lookup(table: DataFrame) -> Callable[[str], Column]:
    """Build a function that maps an array column of terms to their ids, with null for terms not in ``table``.

    ``table`` must have a bounded, non-zero number of ``term`` and ``tid`` rows. Each row is broadcast as 20 bytes.
    """
    fingerprints = table.select(
        fingerprint(F.col("term")).alias("print"), F.col("tid").cast("int")
    ).select("print.*", "tid")
    broadcast = table.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in fingerprints.toArrow().sort_by("key")]
    )

    @F.arrow_udf("array<bigint>")
    def lookup_ids(fingerprint_lists: pa.Array) -> pa.Array:
        keys, checks = (
            field.to_numpy() for field in fingerprint_lists.flatten().flatten()
        )
        return unflatten_like(
            fingerprint_lists, find_ids(keys, checks, *broadcast.value)
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    lookup_udf = lookup_ids.asNondeterministic()
    return lambda terms: lookup_udf(F.transform(terms, fingerprint))


def find_ids(
    keys: np.ndarray,
    checks: np.ndarray,
    known_keys: np.ndarray,
    known_checks: np.ndarray,
    known_ids: np.ndarray,
) -> pa.Array:
    """Return the one-based id of each fingerprint, or null if it is not found.

    ``known_keys`` must be sorted in ascending order and may contain duplicates.
    """
    ids = np.zeros(len(keys), np.int64)
    for start in range(0, len(keys), KEYS_PER_BATCH):
        pending = start + np.argsort(keys[start : start + KEYS_PER_BATCH])
        positions = np.searchsorted(known_keys, keys[pending])
        while len(pending):
            has_key = (positions < len(known_keys)) & (
                known_keys.take(positions, mode="clip") == keys[pending]
            )
            pending = pending[has_key]
            positions = positions[has_key]
            is_match = known_checks[positions] == checks[pending]
            ids[pending[is_match]] = known_ids[positions[is_match]]
            pending = pending[~is_match]
            positions = positions[~is_match] + 1
    return pa.array(ids, mask=ids == 0)
