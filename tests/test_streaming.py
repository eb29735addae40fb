"""Test that each streaming job recovers correctly from a failure injected mid-batch, just after a commit."""

import json
import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import create_df, playlist, update, write_parquet
from tests.comparisons import rows
from tracklace.settings import Settings
from tracklace.sources import files, schemas
from tracklace.streaming import updates
from tracklace.streaming.batches import run_available_now, stream_parquet
from tracklace.streaming.requests import Recommender, serve_recommendations
from tracklace.streaming.slices import ingest_slices

UPDATE_BATCHES = [
    [
        update(1, 1, "a a b", hour=1),
        update(2, 2, "b", hour=2),
        update(2, 2, "b", hour=2),
    ],
    [
        update(3, 1, "c b", hour=30),
        update(4, 3, "d", hour=None, delay=31),
        update(1, 1, "a a b", hour=1),
    ],
    [
        update(5, 1, "old", hour=3, delay=48.5),
        update(6, 2, "b c -", hour=2, delay=48),
        update(7, 3, None, hour=50),
    ],
]


def feed(spark, input_dir, batches, schema):
    for batch_id, batch in enumerate(batches):
        os.utime(
            write_parquet(input_dir / f"{batch_id}.parquet", batch, schema),
            (1000 + batch_id, 1000 + batch_id),
        )
    return stream_parquet(spark, str(input_dir), schema, files_per_batch=1)


@pytest.fixture
def update_feed(spark, tmp_path):
    return feed(spark, tmp_path / "feed", UPDATE_BATCHES, schemas.PLAYLIST_UPDATE)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    def fail_and_restart(make_writer, after_commit):
        create_text = files.create_text
        commit_counter = count(1)

        def commit_then_fail(*args):
            create_text(*args)
            if next(commit_counter) == after_commit:
                raise InterruptedError

        monkeypatch.setattr(files, "create_text", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_available_now(make_writer())
        run_available_now(make_writer())

    return fail_and_restart


def test_slices_are_loaded_exactly_once(tmp_path, workspace, run_with_a_stop):
    input_dir = tmp_path / "slices"
    input_dir.mkdir()

    def write_slice(pid):
        # The second line is intentionally truncated.
        (input_dir / f"{pid}.json").write_text(
            json.dumps(playlist(pid, "a -")) + '\n{"pid":\n{}\n'
        )

    write_slice(1)
    write_slice(2)
    (input_dir / "1.json.bak").write_text('{"pid": 1}')
    run_with_a_stop(lambda: ingest_slices(str(input_dir), workspace, 1), after_commit=7)
    write_slice(3)
    run_available_now(ingest_slices(str(input_dir), workspace, 1))

    assert rows(workspace.read("playlists"), "pid") == [(1,), (2,), (3,)]
    assert workspace.read("rejected_lines").count() == 6
    assert rows(workspace.read("load_report")) == [
        (f"{pid}.json", 1, 1, 1, 2, pid, pid) for pid in (1, 2, 3)
    ]


def test_stream_handles_empty_directory_and_hidden_files(tmp_path, workspace):
    input_dir = tmp_path / "slices"
    input_dir.mkdir()
    for names in ([], ["_b.json"], [".c.json", "_b.json", "a.json"]):
        for name in names:
            (input_dir / name).write_text('{"pid": 1}')
        run_available_now(ingest_slices(str(input_dir), workspace, 5))
        assert rows(workspace.read("load_report"), "file_name", "n_loaded") == [
            (name, 1) for name in names
        ]


def test_slice_with_old_modification_time_is_loaded(tmp_path, workspace):
    input_dir = tmp_path / "slices"
    input_dir.mkdir()
    (input_dir / "new.json").write_text('{"pid": 1}')
    run_available_now(ingest_slices(str(input_dir), workspace, 1))
    (input_dir / "restored.json").write_text('{"pid": 2}')
    os.utime(input_dir / "restored.json", (1000, 1000))
    run_available_now(ingest_slices(str(input_dir), workspace, 1))
    assert rows(workspace.read("playlists"), "pid") == [(1,), (2,)]


@pytest.mark.parametrize("after_commit", [3, 4])
def test_keeps_latest_playlist_versions(
    update_feed, workspace, run_with_a_stop, after_commit
):
    run_with_a_stop(
        lambda: updates.keep_current_versions(update_feed, workspace), after_commit
    )
    current_df = workspace.read("current_playlists")
    assert rows(current_df, "pid", "update_id", "n_versions") == [
        (1, 3, 3),
        (2, 6, 2),
        (3, 7, 2),
    ]


@pytest.mark.parametrize("after_commit", [3, 4])
def test_track_counts_retract_superseded_versions(
    update_feed, workspace, run_with_a_stop, after_commit
):
    run_with_a_stop(
        lambda: updates.keep_track_counts(update_feed, workspace), after_commit
    )
    assert rows(updates.live_track_counts(workspace)) == [("b", 2, 2), ("c", 2, 2)]


@pytest.fixture
def distant_time_zone(spark):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.mark.parametrize("after_commit", [4, 5, 6])
def test_daily_artist_counts_use_utc(
    update_feed, workspace, run_with_a_stop, distant_time_zone, after_commit
):
    run_with_a_stop(
        lambda: updates.count_daily_artists(update_feed, workspace), after_commit
    )
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert rows(updates.get_daily_top_artists(workspace, 2)) == [
        (first_day, 1, "by-b", 3),
        (first_day, 2, "by-a", 1),
        (second_day, 1, "by-b", 1),
        (second_day, 2, "by-c", 1),
    ]
    assert rows(workspace.read("set_aside_updates"), "update_id", "reason") == [
        (4, "undated"),
        (5, "late"),
    ]


def test_updates_are_counted_regardless_of_file_arrival_time(
    spark, tmp_path, workspace
):
    recent = update(9, 1, "a", hour=9000)
    old = update(1, 2, "b", hour=1)
    late = update(2, 3, "c", hour=1, delay=99)
    batches = [[recent], [recent], [old, late], [late, old]]
    run_available_now(
        updates.count_daily_artists(
            feed(spark, tmp_path / "feed", batches, schemas.PLAYLIST_UPDATE), workspace
        )
    )
    assert rows(
        updates.get_daily_top_artists(workspace, 5), "artist_uri", "n_updates"
    ) == [("by-a", 1), ("by-b", 1)]
    assert rows(workspace.read("set_aside_updates"), "update_id") == [(2,)]


def test_requests_are_served_exactly_once_and_independently(
    spark, tmp_path, workspace, run_with_a_stop
):
    corpus = create_df(
        spark,
        [
            playlist(1, "a b"),
            playlist(2, "a b"),
            playlist(3, "a y z"),
            playlist(4, "y z"),
        ],
    )
    recommender = Recommender.prepare(
        corpus, set(), workspace, Settings(neighbours=1, list_length=2)
    )
    batches = [[playlist(7, "a"), playlist(8, None)], [playlist(9, "y")]]
    requests = feed(spark, tmp_path / "feed", batches, schemas.CHALLENGE_PLAYLIST)
    run_with_a_stop(
        lambda: serve_recommendations(requests, recommender, workspace), after_commit=1
    )
    assert rows(workspace.read("answers")) == [
        (7, 1, "b", 1),
        (7, 2, "y", 0),
        (8, 1, "a", 0),
        (8, 2, "b", 0),
        (9, 1, "z", 1),
        (9, 2, "a", 0),
    ]
