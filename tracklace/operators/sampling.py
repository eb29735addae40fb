"""Deterministic sampling for quick experiments."""

from pyspark.sql import DataFrame

from tracklace.functions.hashing import seeded_uniform
from tracklace.functions.tracks import has_track


def sample_playlists(playlists: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each playlist that has at least one track with probability ``fraction``.

    Selection depends only on ``seed`` and the pid, so results are reproducible regardless of partitioning, and a
    larger fraction returns a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return playlists.filter((seeded_uniform(seed, "pid") < fraction) & has_track())
