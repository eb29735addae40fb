"""Tests for corpus upserts, vocabulary refreshes, and the profiling and evaluation output tables."""

from tests.builders import BASE_EPOCH_SECONDS, create_df, playlist, update
from tests.comparisons import rows
from tracklace.operators.voting import fit_track_vocabulary
from tracklace.plans import maintenance, profiling
from tracklace.plans.evaluation import evaluate
from tracklace.settings import DEFAULTS, Settings
from tracklace.sources.schemas import PLAYLIST_UPDATE

STORED_PLAYLISTS = [
    playlist(pid, "a b c", "stored", modified_at=BASE_EPOCH_SECONDS)
    for pid in (1, 2, 3)
] + [playlist(4, "c")]
UPDATES = [
    update(1, 1, "older", hour=-1),
    update(2, 2, "d d", hour=0),
    update(3, 3, "undated", hour=None),
    update(4, 4, "", hour=None),
    update(6, 5, "d a", hour=1),
    update(5, 5, "tied", hour=1),
]


def test_merge_updates_is_idempotent(spark, workspace):
    maintenance.store_corpus(create_df(spark, STORED_PLAYLISTS), workspace)
    for _ in range(2):
        merged_df = maintenance.merge_updates(
            create_df(spark, UPDATES * 2, PLAYLIST_UPDATE), workspace
        )
        assert rows(merged_df, "pid", "name") == [
            (1, "stored"),
            (2, "v2"),
            (3, "stored"),
            (4, "v4"),
            (5, "v6"),
        ]
        assert workspace.table("corpus").version == 2


def test_vocabulary_refresh_matches_full_refit(spark, workspace):
    maintenance.store_corpus(create_df(spark, STORED_PLAYLISTS), workspace)
    maintenance.refresh_vocabulary(workspace)
    for batches in ([UPDATES[:4], UPDATES[4:]], [], [[update(9, 2, "b", hour=5)]]):
        for batch in batches:
            maintenance.merge_updates(
                create_df(spark, batch, PLAYLIST_UPDATE), workspace
            )
        expected_vocabulary = fit_track_vocabulary(workspace.read("corpus"), DEFAULTS)
        assert rows(maintenance.refresh_vocabulary(workspace).table) == rows(
            expected_vocabulary.table
        )


def test_profiling_writes_ranked_counts(spark, workspace):
    corpus_df = create_df(
        spark,
        [playlist(1, "b a b - c", "x", num_tracks=5), playlist(2, "b a", num_tracks=3)],
    )
    assert rows(profiling.profile_corpus(corpus_df, workspace)) == [
        (2, 0, 7, 3.5, 5, 3, 3, 3, 1)
    ]
    assert rows(workspace.read("track_chart")) == [
        ("a", 2, 2, 2),
        ("b", 3, 2, 1),
        ("c", 1, 1, 3),
    ]
    assert rows(workspace.read("artist_chart"), "pop_rank", "artist_uri")[0] == (
        1,
        "by-b",
    )
    assert rows(workspace.read("bigram_chart")) == [("a", "b", 1, 2), ("b", "a", 2, 1)]

    profiling.check_corpus(corpus_df, workspace)
    expected_counts = dict.fromkeys(
        ["missing_uri", "no_name", "repeated_track", "wrong_count"], 1
    )
    assert workspace.read_report("playlists_per_problem") == expected_counts


def test_held_out_tracks_do_not_leak_into_search(spark, workspace):
    corpus_df = create_df(
        spark,
        [
            playlist(1, "s a a b"),
            playlist(2, "s a b"),
            playlist(3, "x y"),
            playlist(4, "x y"),
        ],
    )
    eval_df = create_df(spark, [playlist(1, "s x y b a")])
    scores_df = evaluate(
        corpus_df, eval_df, workspace, Settings(seeds=1, list_length=1)
    )
    assert rows(scores_df, "n_neighbours", "n_held_out", "n_hits", "n_unranked") == [
        (2, 4, 1, 2)
    ]
    assert [
        n for _, n in rows(workspace.read("rank_histogram"), "bin_no", "frequency")
    ] == [1, *[0] * 9, 1]
