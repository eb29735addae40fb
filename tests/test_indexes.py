"""Test that saved indexes match fresh searches, reflect updates, and read only the partitions a request needs."""

import re

import pytest

from tests.builders import BASE_EPOCH_SECONDS, create_df, playlist, update, write_tables
from tests.comparisons import plan_of, rows
from tracklace.cli import main
from tracklace.queries import updates
from tracklace.settings import Settings
from tracklace.sources import store
from tracklace.sources.store import Workspace
from tracklace.sources.tables import Tables
from tracklace.streaming.requests import Recommender


def test_refreshed_index_excludes_superseded_versions_without_reading_corpus(
    tmp_path, workspace
):
    corpus = [
        playlist(pid, "a b" if pid < 4 else "c", modified_at=BASE_EPOCH_SECONDS)
        for pid in range(6)
    ]
    update_rows = [
        update(1, 1, "c", hour=1),
        update(2, 2, None, hour=1),
        update(3, 3, "c", hour=-1),
    ]
    update_rows += [update(4, 9, "b a", hour=0)]
    challenge = [playlist(7, "a b"), playlist(8, "")]
    write_tables(
        tmp_path,
        playlists=corpus,
        playlist_updates=update_rows,
        challenge_playlists=challenge,
    )
    table_path = Tables(workspace.spark, str(tmp_path)).path
    index_dir = tmp_path / "index"

    main(["index", "--corpus", table_path("playlists"), "--index", str(index_dir)])
    (tmp_path / "playlists.parquet").write_text("damaged on purpose")
    refresh_args = [
        "refresh-index",
        "--index",
        str(index_dir),
        "--updates",
        table_path("playlist_updates"),
    ]
    main(refresh_args)
    index_files = sorted(index_dir.rglob("*"))
    main(refresh_args)
    main(
        [
            "search-index",
            f"--index={index_dir}",
            "--challenge",
            table_path("challenge_playlists"),
            "--output",
            workspace.root,
        ]
    )
    assert rows(workspace.read("neighbour_lists")) == [(7, [0, 3, 9]), (8, [])]
    assert sorted(index_dir.rglob("*")) == index_files
    with pytest.raises(FileExistsError):
        main(
            [
                "index",
                "--corpus",
                table_path("trial_playlists"),
                "--index",
                str(index_dir),
            ]
        )


def test_single_request_prunes_shard_and_track_list_partitions(
    spark, tmp_path, monkeypatch, stages
):
    monkeypatch.setattr(store, "BUCKET_ROWS", 20)
    corpus = create_df(
        spark,
        [
            playlist(pid, f"hit a{pid // 2} b{pid // 2} c{pid // 2}")
            for pid in range(400)
        ],
    )
    index_workspace = Workspace(spark, str(tmp_path), "unchanged")
    settings = Settings(neighbours=2, list_length=1)
    Recommender.prepare(corpus, set(), index_workspace, settings, shard_terms=100)
    assert index_workspace.read_report("shard_layout")["n_shards"] == 32

    stages.clear()
    recommendations_df = Recommender.prepare(
        None, set(), index_workspace, settings
    ).answer(create_df(spark, [playlist(1, "hit a77 b77")]))
    assert rows(recommendations_df) == [(1, 1, "c77", 2)]
    plans = "".join(map(plan_of, [*stages, recommendations_df]))
    scans = re.findall(
        r"FileScan parquet \[[^]]*\b(terms|tids)#.*PartitionFilters: \[([^]]*)", plans
    )
    assert {column for column, _ in scans} == {"terms", "tids"}
    for column, partition_filters in scans:
        assert (
            "_bucket" in partition_filters
            and partition_filters.count(",") < {"terms": 5, "tids": 2}[column]
        )
