"""Tests that MinHash join candidates are prefiltered before their full term sets are shuffled."""

from fractions import Fraction

from tests.builders import create_term_sets_df
from tests.comparisons import rows
from tracklace.operators.similarity.threshold import LshBands, ThresholdJoin


def test_candidate_pairs_are_prefiltered_before_joining_full_sets(spark, stages):
    small_sets = {1: set(range(70)), 2: set(range(29, 99)), 3: set(range(50, 120))}
    # These two sets are just within the distance threshold and large enough to cause many fingerprint collisions.
    large_sets = {4: set(range(7_000)), 5: set(range(2_999, 9_999))}
    sets_df = create_term_sets_df(spark, small_sets | large_sets)
    candidates_df = spark.createDataFrame(
        [(1, 2), (1, 3), (4, 5)], "pid_a long, pid_b long"
    )
    similar_pairs_df = ThresholdJoin(Fraction(3, 5), LshBands()).measure(
        candidates_df, sets_df, sets_df
    )
    assert rows(similar_pairs_df) == [(1, 2, 41, 99), (4, 5, 4_001, 9_999)]
    assert rows(stages[-1]) == [(1, 2), (4, 5)]
