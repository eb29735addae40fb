"""Deterministic pseudorandom values and MinHash. Results depend only on the inputs, never on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_PRECISION_BITS = 53


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic 64-bit hash of ``seed`` and ``keys``."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Map ``seeded_hash`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        seeded_hash(seed, *keys), 64 - DOUBLE_PRECISION_BITS
    ) / float(2**DOUBLE_PRECISION_BITS)


def min_hashes(terms: Column | str, n_hashes: int, seed: int = 0) -> Column:
    """Compute a MinHash signature of length ``n_hashes`` for a non-empty array without nulls.

    Two signatures match at any given position with probability equal to the Jaccard similarity of their sets.
    A shorter signature is a prefix of a longer one.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_hashes - 1)),
        lambda hash_idx: F.array_min(
            F.transform(terms, lambda term: seeded_hash(seed, hash_idx, term))
        ),
    )


def minhash_band_keys(
    terms: Column | str, n_bands: int, band_width: int, seed: int = 0
) -> Column:
    """Compute one LSH bucket key for each band of ``band_width`` MinHash values.

    Sets with Jaccard similarity ``s`` share at least one key with probability ``1 - (1 - s**band_width)**n_bands``.
    """
    signatures = [min_hashes(terms, n_bands, seed + row) for row in range(band_width)]
    return F.transform(F.arrays_zip(*signatures), lambda band: F.xxhash64(band))
