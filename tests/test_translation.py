"""Test list element lookups against large tables, checking the results and which columns are shuffled."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.comparisons import assert_same_table, rows, run_sql, get_shuffle_columns
from tests.test_reports_against_sql import get_reference_sql
from tracklace.operators import joins, translation
from tracklace.queries.catalogue import REPORTS


@pytest.fixture
def shuffles_of(spark, odd_dir, monkeypatch, stages):
    """Run a report with a low broadcast threshold, check it against reference SQL and return its shuffle columns."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 8)

    def run_report(report_name):
        result = REPORTS[report_name](spark, odd_dir)
        assert_same_table(
            result.toArrow(), run_sql(get_reference_sql(report_name), odd_dir)
        )
        return get_shuffle_columns(*stages, result)

    return run_report


@pytest.mark.parametrize("block_elements", [1, 4, 100])
def test_map_list_elements_preserves_order_duplicates_and_nulls(
    spark, monkeypatch, block_elements
):
    monkeypatch.setattr(translation, "BLOCK_ELEMENTS", block_elements)
    input_rows = [
        (1, ["b", None, "new", "a", "b"], ["a"]),
        (2, None, []),
        (3, [], None),
        *[(None, ["a"], ["b"])] * 2,
    ]
    lists_df = spark.createDataFrame(
        input_rows, "pid long, one array<string>, other array<string>"
    ).coalesce(2)
    lookup_tables = {
        "one": spark.createDataFrame([("a", 1), ("b", 2)]),
        "other": spark.createDataFrame([("a", 7)]),
    }
    assert rows(translation.map_list_elements(lists_df, lookup_tables)) == [
        *[(None, [1], [None])] * 2,
        (1, [2, None, None, 1, 2], [7]),
        (2, None, []),
        (3, [], None),
    ]


def test_continuation_does_not_shuffle_uris_with_votes(shuffles_of):
    assert not [
        columns
        for columns in shuffles_of("continue_playlists")
        if {"votes", "track_uri"} <= columns
    ]


def test_hot_track_lists_do_not_shuffle_uris_with_votes(shuffles_of):
    assert not [
        columns
        for columns in shuffles_of("hot_track_lists")
        if {"votes", "track_uri"} <= columns
    ]


def test_submission_does_not_shuffle_uris_with_votes(shuffles_of):
    assert not [
        columns
        for columns in shuffles_of("continuation_submission")
        if {"votes", "track_uri"} <= columns
    ]


def test_rare_track_ranking_does_not_shuffle_uris_with_votes(shuffles_of):
    assert not [
        columns
        for columns in shuffles_of("hot_tracks_with_rare")
        if {"votes", "track_uri"} <= columns
    ]


def test_dictionary_encoding_emits_block_keys_in_small_batches(monkeypatch):
    monkeypatch.setattr(
        translation.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    keys = [str(i) for i in range(100_000)]
    _, *batches = translation._dictionary_encode_blocks(
        iter([pa.record_batch({"terms": [keys]})]), ["terms"]
    )
    assert max(map(len, batches)) < 40_000
    dictionary = pa.Table.from_batches(batches)
    assert (dictionary["key"].to_pylist(), dictionary["code"].to_pylist()) == (
        keys,
        list(range(100_000)),
    )
