"""Test the command-line interface."""

import json

import pytest

from tests.builders import playlist, update, write_parquet
from tests.comparisons import rows
from tracklace.cli import main
from tracklace.queries.catalogue import REPORTS
from tracklace.sources import schemas
from tracklace.sources.tables import Tables


def test_list_prints_every_report_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(REPORTS)


def test_saves_report_as_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "report",
            "duplicate_seeds",
            "--data",
            odd_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(
        REPORTS["duplicate_seeds"](spark, odd_dir)
    )


def test_applies_setting_overrides(spark, odd_dir, workspace):
    table_path = Tables(spark, odd_dir).path
    input_args = [
        "--corpus",
        table_path("playlists"),
        "--challenge",
        table_path("challenge_playlists"),
    ]
    main(["search", *input_args, "--output", workspace.root, "--set", "neighbours=3"])
    assert max(rows(workspace.read("neighbours"), "neighbour_rank")) == (3,)


@pytest.mark.parametrize(
    ("command", "inputs", "output"),
    [
        ("vectorise", ["challenge"], "challenge_vectors"),
        ("complete", ["challenge", "neighbours"], "completed_lists"),
        ("train names", ["trials"], "name_suggestions"),
        ("evaluate --search approximate", ["trials"], "scores"),
        ("themes", [], "playlist_themes"),
    ],
)
def test_commands_write_output_tables(
    spark, odd_dir, workspace, command, inputs, output
):
    table_names = {
        "challenge": "challenge_playlists",
        "neighbours": "neighbour_lists",
        "trials": "trial_playlists",
    }
    table_path = Tables(spark, odd_dir).path
    input_args = [f"--{option}={table_path(table_names[option])}" for option in inputs]
    main(
        [
            *command.split(),
            "--corpus",
            table_path("playlists"),
            *input_args,
            "--output",
            workspace.root,
        ]
    )
    assert not workspace.read(output).isEmpty()


def test_rejects_unknown_settings(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "hot-tracks",
                "--corpus",
                "a",
                "--neighbours",
                "b",
                "--output",
                "c",
                "--set",
                "speed=9",
            ]
        )
    assert "speed=9" in capsys.readouterr().err


def test_streamed_slices_can_be_merged_with_updates(tmp_path, workspace):
    (tmp_path / "slices").mkdir()
    (tmp_path / "slices" / "first.json").write_text(json.dumps(playlist(1, "a b")))
    updates_path = write_parquet(
        tmp_path / "updates.parquet",
        [update(1, 2, "b", hour=0)],
        schemas.PLAYLIST_UPDATE,
    )
    main(
        [
            "stream",
            "slices",
            "--input",
            str(tmp_path / "slices"),
            "--output",
            workspace.root,
        ]
    )
    main(
        [
            "merge",
            "--corpus",
            workspace.table("playlists").path,
            "--updates",
            updates_path,
            "--output",
            workspace.root,
        ]
    )
    assert rows(workspace.read("track_vocabulary")) == [("b", 2, 2, 1)]


def test_scores_externally_supplied_recommendations(tmp_path, workspace):
    recommendations = [{"pid": 1, "tracks": ["a", "b"], "votes": [3, 0]}]
    held_out = [{"pid": 1, "track_uri": "a"}, {"pid": 2, "track_uri": "a"}]
    recommendations = write_parquet(
        tmp_path / "lists.parquet", recommendations, schemas.FINISHED_LIST
    )
    held_out = write_parquet(
        tmp_path / "withheld.parquet", held_out, schemas.WITHHELD_TRACK
    )
    main(
        [
            "score",
            "--lists",
            recommendations,
            "--withheld",
            held_out,
            "--output",
            workspace.root,
        ]
    )
    assert rows(workspace.read("scores")) == [
        (1, 1, 2, 1, 1, 1, 1, 0),
        (2, 1, 0, 0, 0, 0, 0, 51),
    ]
