"""Test that approximate reports, which have no exact SQL equivalent, stay within their error tolerances."""

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparisons import rows, fetch_sql_rows
from tracklace.functions.tracks import track_uris
from tracklace.operators.sampling import sample_playlists
from tracklace.queries import (
    continuations,
    continuations_sql,
    profiles,
)
from tracklace.queries.shared_sql import (
    BIGRAMS_CTE,
    ENTRIES_CTE,
    EXACT_NEIGHBOURS_CTE,
    TRACK_OVERLAPS_CTE,
)
from tracklace.sources.store import Workspace
from tracklace.sources.tables import Tables

ARTIST_DISTANCES_SQL = f"""WITH {ENTRIES_CTE},
artist_sets AS (
    SELECT source, pid, artist_uri, count(*) OVER (PARTITION BY source, pid) AS size
    FROM all_entries WHERE artist_uri IS NOT NULL GROUP BY source, pid, artist_uri)
SELECT q.pid, c.pid AS recpid, 1 - count(*) / (q.size + c.size - count(*))
FROM artist_sets q JOIN artist_sets c USING (artist_uri) WHERE q.source = 'trial' AND c.source = 'corpus'
GROUP BY q.pid, c.pid, q.size, c.size"""
FEATURE_DISTANCES_SQL = f"WITH {EXACT_NEIGHBOURS_CTE} SELECT pid, recpid, 1 - n_shared / n_united FROM feature_overlaps"
CORPUS_DISTANCES_SQL = f"""WITH {TRACK_OVERLAPS_CTE}
SELECT pid, recpid, distance FROM track_overlaps WHERE source = 'corpus' AND pid <> recpid"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, *rest in pairs:
        groups[key].append(tuple(rest))
    return groups


def test_approximate_continuations_are_close_to_exact_results(spark, sample_dir):
    exact = fetch_sql_rows(continuations_sql.CONTINUE_PLAYLISTS_SQL, sample_dir)
    approximate = rows(continuations.continue_playlists_approx(spark, sample_dir))
    assert [row[:2] for row in approximate] == sorted(row[:2] for row in exact)
    assert len(
        {(row[0], row[2]) for row in approximate} & {(row[0], row[2]) for row in exact}
    ) >= 0.7 * len(exact)
    for tracks in group_pairs(approximate).values():
        votes = [track[-1] for track in tracks]
        assert votes == sorted(votes, reverse=True)


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    item_queries = {
        kind: f"SELECT {kind}_uri AS item FROM entries"
        for kind in ("track", "artist", "album")
    }
    item_queries["bigram"] = "SELECT [first_uri, second_uri] AS item FROM bigrams"
    counts_by_kind = {
        kind: counts
        for kind, *counts in profiles.approx_distinct_counts(spark, data_dir).collect()
    }
    assert counts_by_kind.keys() == item_queries.keys()
    for kind, subquery in item_queries.items():
        sql = f"WITH {BIGRAMS_CTE} SELECT count(item), count(DISTINCT item) FROM ({subquery})"
        [(n_total, n_distinct)] = fetch_sql_rows(sql, data_dir)
        assert counts_by_kind[kind] == [n_total, pytest.approx(n_distinct, rel=0.03)]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    measure_queries = {
        "length": "SELECT coalesce(len(tracks), 0) FROM playlists",
        "followers": "SELECT num_followers FROM playlists WHERE num_followers IS NOT NULL",
        "track_entries": f"WITH {ENTRIES_CTE} SELECT tf FROM track_counts",
    }
    quantiles = group_pairs(rows(profiles.approx_popularity_quantiles(spark, data_dir)))
    for measure, sql in measure_queries.items():
        values = [value for (value,) in fetch_sql_rows(sql, data_dir)]
        assert [percentile for percentile, _ in quantiles[measure]] == list(
            profiles.PERCENTILES
        )
        for percentile, estimate in quantiles[measure]:
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (percentile + 0.5) / 100 * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percentile - 0.5) / 100 * len(values) - 1
            )


def test_samples_are_deterministic_and_nested(spark, data_dir):
    corpus = Tables(spark, data_dir).corpus
    eligible_pids = set(
        fetch_sql_rows(
            f"WITH {ENTRIES_CTE} SELECT pid FROM entries WHERE track_uri IS NOT NULL",
            data_dir,
        )
    )
    sampled_pids = rows(sample_playlists(corpus, 1 / 3, seed=1), "pid")
    assert (
        set(rows(profiles.playlist_sample(spark, data_dir), "pid"))
        <= set(sampled_pids)
        <= eligible_pids
    )
    assert len(sampled_pids) == pytest.approx(
        len(eligible_pids) / 3, abs=2 * math.sqrt(len(eligible_pids))
    )
    assert (
        rows(sample_playlists(corpus.repartition(7), 1 / 3, seed=1), "pid")
        == sampled_pids
    )
    assert rows(sample_playlists(corpus, 1 / 3, seed=2), "pid") != sampled_pids


def test_sample_has_expected_size_and_saves_full_records(
    spark, sample_dir, workspace, monkeypatch
):
    monkeypatch.setattr(Workspace, "temporary", lambda *_: workspace)
    pids = [pid for (pid,) in rows(profiles.playlist_sample(spark, sample_dir), "pid")]
    assert 3 <= len(pids) <= 20
    assert rows(workspace.read("playlists")) == rows(
        Tables(spark, sample_dir).corpus.filter(F.col("pid").isin(pids))
    )


def test_backfill_tracks_are_shuffled_per_playlist(spark, sample_dir):
    backfill_uris = {
        uri
        for _, uri, _ in fetch_sql_rows(
            continuations_sql.BACKFILL_TRACKS_SQL, sample_dir
        )
    }
    actual = rows(
        continuations.shuffled_backfill(spark, sample_dir),
        "pid",
        "fill_rank",
        "track_uri",
    )
    rankings_by_pid = group_pairs(actual)
    assert (
        len(set(map(tuple, rankings_by_pid.values())))
        == Tables(spark, sample_dir).challenge.count()
    )
    for ranking in rankings_by_pid.values():
        ranks, uris = zip(*ranking)
        assert (ranks, set(uris)) == (
            tuple(range(1, len(backfill_uris) + 1)),
            backfill_uris,
        )
    for ranks in group_pairs((uri, rank) for _, rank, uri in actual).values():
        assert mean(rank for (rank,) in ranks) / len(backfill_uris) == pytest.approx(
            0.5, abs=0.15
        )
