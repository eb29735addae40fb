"""Test which data is shuffled between PageRank iterations."""

import pytest

from tests.builders import create_df, playlist
from tests.comparisons import get_shuffle_columns
from tracklace.operators import joins
from tracklace.operators.sequences import compute_pagerank


@pytest.mark.parametrize("hot_key_rows", [1, joins.HOT_KEY_ROWS])
def test_pagerank_iterations_shuffle_scores_but_not_edges(
    spark, monkeypatch, stages, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    scores_df = compute_pagerank(
        create_df(spark, [playlist(1, "a b a c a - b")]), n_steps=2, damping=0.5
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {"a": 5 / 12, "b": 7 / 24, "c": 7 / 24}
    )
    iteration_stages = [stage for stage in stages if "step" in stage.columns]
    assert not [
        columns
        for columns in get_shuffle_columns(*iteration_stages)
        if "share" in columns
    ]
