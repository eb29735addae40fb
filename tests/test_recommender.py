"""End-to-end tests for the batch jobs, using a corpus small enough to verify by hand."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import create_df, playlist, write_parquet
from tests.comparisons import rows
from tracklace.operators.voting import rank_all_tracks
from tracklace.plans import jobs, recommend, search
from tracklace.settings import Settings
from tracklace.sources import schemas
from tracklace.sources.submission import read_lists_csv

# The vocabulary order is a, b, c, d, e, y, z.
CORPUS = [
    playlist(1, "a b c c"),
    playlist(2, "a b d"),
    playlist(3, "a b c d e"),
    playlist(4, "a e once"),
    playlist(5, "y z"),
    playlist(6, "z y"),
    playlist(7, "single"),
]
CHALLENGE = [
    playlist(11, "d"),
    playlist(12, "y z"),
    playlist(13, None),
    playlist(14, "unheard"),
]
SETTINGS = Settings(neighbours=2, list_length=3, filler_length=4)
EXPECTED_SUBMISSION = (
    "team_info,main,us\n\n\n11, a, b, c\n12, a, b, c\n13, a, b, c\n14, a, b, c\n"
)


@pytest.fixture
def inputs(tmp_path):
    corpus_path = write_parquet(tmp_path / "corpus.parquet", CORPUS, schemas.PLAYLIST)
    return corpus_path, write_parquet(
        tmp_path / "challenge.parquet", CHALLENGE, schemas.CHALLENGE_PLAYLIST
    )


def read_exported_text(workspace, name):
    return "".join(
        part.read_text()
        for part in sorted(Path(workspace.exported(name)).glob("part-*"))
    )


def fail(*_, **__):
    raise InterruptedError


def test_recommender_job_writes_submission_from_json_inputs(spark, tmp_path, workspace):
    (tmp_path / "slices").mkdir()
    (tmp_path / "slices" / "all.json").write_text("\n".join(map(json.dumps, CORPUS)))
    (tmp_path / "challenge.json").write_text(
        json.dumps({"playlists": CHALLENGE}, indent=1)
    )
    paths = (str(tmp_path / "slices"), str(tmp_path / "challenge.json"), workspace.root)

    recommendations_df = jobs.recommender_job(
        spark, *paths, "main,us", settings=SETTINGS
    )
    assert rows(recommendations_df, "pid", "votes") == [
        (11, [2, 2, 1]),
        (12, [0, 0, 0]),
        (13, [0, 0, 0]),
        (14, [0, 0, 0]),
    ]
    assert rows(workspace.read("neighbour_lists")) == [
        (11, [2, 3]),
        (12, [5, 6]),
        (13, []),
        (14, []),
    ]
    assert read_exported_text(workspace, "submission") == EXPECTED_SUBMISSION

    jobs.recommender_job(spark, *paths, "main,us", settings=SETTINGS)
    assert (
        workspace.table("input_corpus").version
        == workspace.table("recommendations").version
        == 1
    )


@pytest.mark.parametrize("exact", [True, False])
def test_interrupted_job_resumes_without_repeating_search(
    spark, inputs, workspace, monkeypatch, exact
):
    def run_job(settings=SETTINGS):
        return jobs.recommender_job(
            spark, *inputs, workspace.root, "main,us", exact=exact, settings=settings
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(recommend, "validate_lists", fail)
        run_job()
    partial_output_path = (
        Path(workspace.table("recommendations").path)
        / "v000001-stopped"
        / "part-0.parquet"
    )
    write_parquet(partial_output_path, [{"pid": 11}], schemas.NEIGHBOUR_LIST)

    monkeypatch.setattr(search, "fit_features", fail)
    run_job()
    assert read_exported_text(workspace, "submission") == EXPECTED_SUBMISSION
    with pytest.raises(InterruptedError):
        run_job(replace(SETTINGS, neighbours=3))


def test_hot_tracks_job_reads_search_job_output(spark, inputs, workspace):
    corpus_path, challenge_path = inputs
    jobs.search_job(
        spark, corpus_path, challenge_path, workspace.root, settings=SETTINGS
    )
    csv_df = read_lists_csv(
        spark, workspace.exported("neighbour_lists_csv"), "recpl", "bigint"
    )
    assert (
        rows(csv_df)
        == rows(workspace.read("neighbour_lists"))
        == [(11, [2, 3]), (12, [5, 6]), (13, []), (14, [])]
    )

    hot_tracks_df = jobs.hot_tracks_job(
        spark,
        corpus_path,
        workspace.table("neighbour_lists").path,
        workspace.root,
        settings=SETTINGS,
    )
    csv_df = read_lists_csv(
        spark, workspace.exported("hot_tracks_csv"), "tracks", "string"
    )
    assert (
        rows(csv_df)
        == rows(hot_tracks_df, "pid", "tracks")
        == [(11, list("abdce")), (12, list("yz")), (13, []), (14, [])]
    )


def test_funnel_reports_playlist_count_at_each_step(spark, inputs, tmp_path, workspace):
    saved_lists = [
        {"pid": 11, "recpl": [1, 1, 4]},
        {"pid": 12, "recpl": [5]},
        {"pid": 13, "recpl": [7, None]},
    ]
    lists_path = write_parquet(
        tmp_path / "lists.parquet", saved_lists, schemas.NEIGHBOUR_LIST
    )
    long_list_settings = replace(SETTINGS, list_length=9)
    result_df = jobs.submission_job(
        spark,
        *inputs,
        lists_path,
        workspace.root,
        "main,us",
        settings=long_list_settings
    )

    assert rows(result_df)[0] == (11, list("acbe"), [2, 2, 1, 1])
    assert workspace.read_report("funnel") == {
        "challenge_playlists": 4,
        "searched": 3,
        "with_neighbours": 3,
        "with_ranked_tracks": 2,
        "with_new_tracks": 1,
        "served": 4,
    }


def test_validation_rejects_invalid_recommendations(spark):
    challenge_df = create_df(spark, [playlist(pid, "seed") for pid in range(1, 7)])
    invalid_lists = {
        1: ["a", "b"],
        2: ["a"],
        3: ["a", ""],
        4: ["a", "a"],
        5: ["a", "seed"],
        9: ["a", "b"],
    }
    lists_df = spark.createDataFrame(
        list(invalid_lists.items()), "pid long, tracks array<string>"
    )
    with pytest.raises(recommend.InvalidRecommendations) as exc_info:
        recommend.validate_lists(lists_df, challenge_df, ["a", "b"], length=2)
    assert str(exc_info.value).count("1 playlists") == 6


def test_resume_search_preserves_saved_lists_and_is_idempotent(
    spark, workspace, monkeypatch
):
    saved_df = create_df(
        spark,
        [{"pid": 11, "recpl": [7, None, 99]}] * 2 + [{"pid": 14}],
        schemas.NEIGHBOUR_LIST,
    )

    def resume():
        return search.resume_search(
            create_df(spark, CORPUS),
            create_df(spark, CHALLENGE),
            saved_df,
            set(),
            workspace,
            SETTINGS,
        )

    saved_rows = [(11, [7, 99], "saved"), (14, [], "saved")]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(search, "nearest_neighbours", fail)
        resume()
    assert rows(workspace.read("completed_lists")) == saved_rows

    expected_rows = sorted(
        [*saved_rows, (12, [5, 6], "searched"), (13, [], "searched")]
    )
    assert rows(resume()) == expected_rows
    monkeypatch.setattr(search, "nearest_neighbours", fail)
    assert rows(resume()) == expected_rows
    assert workspace.table("completed_lists").version == 2


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="neighbours"):
        Settings(neighbours=0)


def test_rare_tracks_rank_last_when_votes_are_tied(spark):
    neighbours_df = spark.createDataFrame(
        [(11, 1), (11, 4), (13, 7)], "pid long, recpid long"
    )
    ranked_df = rank_all_tracks(neighbours_df, create_df(spark, CORPUS), SETTINGS)
    assert rows(ranked_df, "pid", "track_rank", "track_uri", "votes", "tid") == [
        (11, 1, "a", 2, 1),
        (11, 2, "c", 2, 3),
        (11, 3, "b", 1, 2),
        (11, 4, "e", 1, 5),
        (11, 5, "once", 1, None),
        (13, 1, "single", 1, None),
    ]
