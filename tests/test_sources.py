"""Tests for file ingestion and table storage. The malformed lines and documents are synthetic test data."""

import hashlib
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import create_df, playlist
from tests.comparisons import rows
from tracklace.cli import main
from tracklace.plans.ingest import load_challenge, load_corpus, ingest_delivery
from tracklace.scratch import ensure_scratch_dir
from tracklace.sources import checksums, store
from tracklace.sources.files import fingerprint
from tracklace.sources.inputs import open_corpus
from tracklace.sources.json_files import read_slices
from tracklace.sources.schemas import MANIFEST_ROW
from tracklace.sources.submission import format_header_line
from tracklace.sources.tables import Tables

EXPECTED_STATUS_BY_LINE = {
    '{"pid": 1, "name": "caf\\u00e9", "extra": {"a": [1]}, "tracks": [null, {"track_uri": "a"}]}': "loaded",
    ' {"name": 2024, "pid": 9223372036854775807, "error": "none"} ': "loaded",
    '{"pid": null}': "no_pid",
    "{}": "no_pid",
    '{"pid": 2, "name": "cut': "malformed",
    '{"pid": 2} and more': "malformed",
    '{"pid": 2}{"pid": 3}': "malformed",
    '{"pid": 2},{"pid": 3}': "malformed",
    '{"pid": 2}]}': "malformed",
    '{"pid":2}],"x":[1': "malformed",
    '{"pid":3}],"closed":true} junk': "malformed",
    '{"pid":2}],"values":[{},{"pid":3}': "malformed",
    '[{"pid": 2}]': "malformed",
    "{'pid': 2}": "malformed",
    "null": "malformed",
    "17": "malformed",
    '""': "malformed",
    "plain text": "malformed",
    '{"pid": "2"}': "malformed",
    '{"pid": ""}': "malformed",
    '{"pid": 2.5}': "malformed",
    '{"pid": true}': "malformed",
    '{"pid": 9223372036854775808}': "malformed",
    '{"num_edits": "many"}': "malformed",
    '{"pid": 2, "tracks": "none"}': "malformed",
    '{"pid": 2, "tracks": ""}': "malformed",
    '{"pid": 2, "tracks": {}}': "malformed",
    '{"pid": 2, "tracks": [{}, 5]}': "malformed",
    '{"pid": 2, "tracks": [[]]}': "malformed",
}


def write_input_files(input_dir):
    input_dir.mkdir()
    return input_dir


def test_each_line_is_loaded_or_rejected(tmp_path, workspace):
    input_dir = write_input_files(tmp_path / "slices")
    (input_dir / "a b+[1]%20.json").write_text(
        "\r\n".join([*EXPECTED_STATUS_BY_LINE, "", " \t"])
    )
    (input_dir / "leftover.JSON").write_text('{"pid": 5}')

    for _ in range(2):
        load_corpus(str(input_dir), workspace)
        assert rows(
            workspace.read("playlists"), "file_name", "pid", "name", "tracks.track_uri"
        ) == [
            ("a b+[1]%20.json", 1, "café", [None, "a"]),
            ("a b+[1]%20.json", 2**63 - 1, "2024", None),
        ]
        rejected = sorted(
            (line, status)
            for line, status in EXPECTED_STATUS_BY_LINE.items()
            if status != "loaded"
        )
        assert rows(workspace.read("rejected_lines"), "bad_line", "status") == rejected


def test_max_files_reads_first_files_by_name(spark, tmp_path):
    for pid, name in enumerate(["c.json", "a[0].json", "b.json", "a.txt", "_z.json"]):
        (tmp_path / name).write_text(json.dumps({"pid": pid}))
    sorted_files = [("_z.json",), ("a[0].json",), ("b.json",)]
    for n_files in (1, 3):
        assert (
            rows(read_slices(spark, str(tmp_path), max_files=n_files), "file_name")
            == sorted_files[:n_files]
        )


def test_hidden_and_unusually_named_files_are_loaded(tmp_path, workspace):
    input_dir = write_input_files(tmp_path / "delivery")
    slices = [".c.json", "_b 1%.json", "_k=v.json", "a.json"]
    others = ["_d", "b.JSON", "c.txt", "e.gz", "f._COPYING_"]
    for name in slices + others:
        (input_dir / name).write_text('{"pid": 1, "playlists": [{}]}')
    (input_dir / "empty.json").touch()

    load_corpus(str(input_dir), workspace)
    load_challenge(str(input_dir), workspace)
    assert rows(workspace.read("playlists"), "file_name") == [
        (name,) for name in slices
    ]
    assert rows(workspace.read("challenge_playlists"), "file_name") == [
        (name,) for name in sorted(slices + others)
    ]
    assert rows(workspace.read("unreadable_files")) == [("empty.json",)]


def test_empty_directory_loads_no_challenge_playlists(tmp_path, workspace):
    load_challenge(str(write_input_files(tmp_path / "documents")), workspace)
    assert workspace.read("challenge_playlists").isEmpty()


def test_directory_without_slices_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("{}")
    with pytest.raises(FileNotFoundError, match="no .json file"):
        read_slices(spark, str(tmp_path))


def test_malformed_challenge_files_are_rejected_entirely(tmp_path, workspace):
    valid_json = json.dumps(
        {"date": 1, "playlists": [playlist(1, "a", ""), None, {"note": "x"}]}, indent=2
    )
    contents = {
        "good": valid_json.replace("\n", "\r\n"),
        "empty": '{"playlists": []}',
        "absent": "{}",
        "cut": valid_json[:-9],
        "doubled": valid_json + valid_json,
        "mistyped": '{"playlists": [{"pid": 2}, {"pid": 3, "num_samples": "five"}]}',
    }
    input_dir = write_input_files(tmp_path / "documents")
    for name, content in contents.items():
        (input_dir / f"{name}.json").write_text(content)

    load_challenge(str(input_dir), workspace)
    loaded = rows(
        workspace.read("challenge_playlists"), "file_name", "item_no", "pid", "name"
    )
    assert loaded == [
        ("good.json", 0, 1, ""),
        ("good.json", 1, None, None),
        ("good.json", 2, None, None),
    ]
    assert rows(workspace.read("unreadable_files")) == [
        ("cut.json",),
        ("doubled.json",),
        ("mistyped.json",),
    ]


def test_open_corpus_deduplicates_by_pid(tmp_path, workspace):
    input_dir = write_input_files(tmp_path / "slices")
    records = [
        playlist(1, "a", "old", modified_at=1),
        playlist(1, "b", "new", modified_at=2),
        {"name": "no pid"},
    ]
    (input_dir / "slice.json").write_text("\n".join(map(json.dumps, records * 2)))
    assert rows(open_corpus(str(input_dir), workspace), "pid", "name") == [(1, "new")]

    load_corpus(str(input_dir), workspace)
    assert rows(
        open_corpus(workspace.table("playlists").path, workspace), "pid", "name"
    ) == [(1, "new")]


def test_verify_reports_all_altered_missing_and_unlisted_files(
    spark, tmp_path, workspace
):
    input_dir = write_input_files(tmp_path / "delivery")
    missing_names = [f"gone{n:02}" for n in range(30)]
    for name in ("sound", "changed", "extra"):
        (input_dir / f"{name}.json").write_text(name)
    digest = hashlib.md5(b"sound").hexdigest().upper()
    manifest = "".join(
        f"{digest}  data/{name}.json\n" for name in ("sound", "changed", *missing_names)
    )
    (tmp_path / "sums").write_text(f"{manifest}\n{digest[1:]}  extra.json\n")

    with pytest.raises(SystemExit, match="damaged_files"):
        main(
            [
                "verify",
                "--input",
                str(input_dir),
                "--manifest",
                str(tmp_path / "sums"),
                "--output",
                workspace.root,
            ]
        )
    assert rows(workspace.read("damaged_files"), "file_name", "status") == [
        ("changed.json", "altered"),
        ("extra.json", "unlisted"),
        *[(f"{name}.json", "missing") for name in missing_names],
    ]
    counts = {"altered": 1, "missing": 30, "ok": 1, "unlisted": 1}
    assert workspace.read_report("verification") == {
        "verdict": "FAILED",
        "files": counts,
        "ignored_manifest_rows": 1,
    }


def test_checksums_match_raw_bytes_for_files_above_row_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(checksums, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(checksums, "CHUNK_BYTES", 7)
    sizes = {
        "empty": 0,
        "small.json": 100,
        "large 100%.json": 101,
        "_hidden.json": 250,
        "archive.gz": 200,
    }
    contents = {name: bytes(range(size)) for name, size in sizes.items()}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    try:
        actual = rows(checksums.compute_checksums(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert actual == sorted(
        (name, len(content), hashlib.md5(content).hexdigest())
        for name, content in contents.items()
    )


def test_ingest_delivery_builds_validated_corpus(spark, tmp_path, workspace):
    input_dir = write_input_files(tmp_path / "delivery")
    records_by_file = {
        "_a.json": [
            playlist(1, "a", "newest", modified_at=2),
            playlist(2, "a", "earlier file"),
            {"name": "no pid"},
        ],
        "b.json": [
            playlist(1, "a", "undated"),
            playlist(2, "z", "earlier line"),
            playlist(2, "b b", "last line"),
        ],
        "c.json": [playlist(3, "a", "altered file")],
        "d.txt": [playlist(4, "a", "other ending")],
    }
    manifest = [
        {"file_name": "e.json", "md5": "0" * 32},
        {"file_name": "c.json", "md5": "0" * 32},
    ]
    for name, records in records_by_file.items():
        (input_dir / name).write_text("\n".join(map(json.dumps, records)))
        manifest.append(
            {
                "file_name": name,
                "md5": hashlib.md5((input_dir / name).read_bytes()).hexdigest(),
            }
        )

    for _ in range(2):
        ingest_delivery(
            str(input_dir), create_df(spark, manifest, MANIFEST_ROW), workspace
        )
        corpus = open_corpus(workspace.table("corpus").path, workspace)
        assert rows(corpus, "pid", "name", "tracks.track_uri") == [
            (1, "newest", ["a"]),
            (2, "last line", ["b", "b"]),
        ]
    assert rows(workspace.read("origins")) == [(1, "_a.json", 2), (2, "b.json", 3)]
    reasons = {"c.json": "altered", "d.txt": "not_json", "e.json": "missing"}
    assert rows(workspace.read("rejected_files")) == list(reasons.items())
    assert rows(workspace.read("rejected_lines")) == [
        ("_a.json", "no_pid", '{"name": "no pid"}')
    ]
    assert rows(workspace.read("totals"), "n_playlists", "n_entries", "n_tracks") == [
        (2, 3, 2)
    ]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    workspace.save("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        workspace.save(
            "numbers", spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert rows(workspace.read("numbers")) == [(0,), (1,), (2,)]
    with pytest.raises(FileNotFoundError):
        workspace.read("never_written")


def test_upserts_replace_by_key_and_are_compacted(spark, workspace):
    table = workspace.table("keyed", key="id")
    expected = {}
    for step in range(store.MAX_PARTS + 2):
        table.upsert(
            spark.range(step, step + 3).withColumn("step", F.lit(step)), tag=step
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
    assert rows(workspace.read("keyed")) == sorted(expected.items())
    assert (len(table.folders), table.tag) == (2, step)

    removed, added = table.changes(1, 3)
    assert (rows(removed), rows(added)) == (
        [(1, 0), (2, 0)],
        [(1, 1), (2, 2), (3, 2), (4, 2)],
    )
    removed, added = table.changes(1, table.version)
    assert (rows(removed), rows(added)) == (
        rows(table.read(1))[1:],
        rows(table.read())[1:],
    )


@pytest.mark.parametrize("key", ["id", None])
def test_small_appends_do_not_rewrite_large_table(spark, workspace, key):
    table = workspace.table("numbers", key)
    table.replace(spark.range(30_000))
    base_dir = table.folders[0]
    for step in range(1, store.MAX_PARTS + 2):
        table.append(spark.range(-step, 1 - step))
    assert (table.folders[0], len(table.folders), table.read().count()) == (
        base_dir,
        3,
        30_000 + step,
    )


def test_lookup_prunes_buckets_by_key(spark, workspace, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_ROWS", 100)
    table = workspace.table("keyed", key="id")
    table.replace(spark.range(1000).withColumn("step", F.lit(0)))
    table.upsert(spark.range(300).withColumn("step", F.lit(1)))
    assert table.read().columns == ["id", "step"]

    data_files = Path(table.path).rglob("*.parquet")
    unmatched_files = [
        file
        for file in data_files
        if not {7, 700} & set(pq.read_table(file)["id"].to_pylist())
    ]
    assert len(unmatched_files) >= 16
    for file in unmatched_files:
        file.write_text("damaged on purpose")
    assert rows(
        table.look_up(spark.createDataFrame([(7,), (7,), (700,)], "id int"))
    ) == [(7, 1), (700, 0)]


def test_fingerprint_changes_with_files_and_parameters(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    original = fingerprint(spark, [str(tmp_path)], 5)
    assert (
        fingerprint(spark, [str(tmp_path)], 5)
        == original
        != fingerprint(spark, [str(tmp_path)], 6)
    )
    (tmp_path / "a").write_text("12")
    assert fingerprint(spark, [str(tmp_path)], 5) != original


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))

    set_dir_calls = []
    context.setCheckpointDir = set_dir_calls.append
    assert (
        ensure_scratch_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    assert set_dir_calls == ["/shared"]


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [("hdfs://host/shared/1", []), ("file:/other/1", ["hdfs:///shared"])],
)
def test_checkpoint_dir_is_reset_only_when_it_differs_from_config(in_use, changes):
    set_dir_calls = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: in_use,
        setCheckpointDir=set_dir_calls.append,
    )
    ensure_scratch_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    assert set_dir_calls == changes


def test_tables_can_be_queried_in_sql(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    tables.register_views("playlists")
    assert (
        spark.sql("SELECT count(*) FROM playlists").first()[0] == tables.corpus.count()
    )


def test_submission_header_is_single_line():
    assert (
        format_header_line("main,us")
        == format_header_line("team_info,main,us")
        == "team_info,main,us"
    )
    with pytest.raises(ValueError, match="single line"):
        format_header_line("main\nus")
