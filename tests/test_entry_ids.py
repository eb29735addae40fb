"""Test ID encoding of corpus entries when the dictionaries are too large to broadcast."""

from tests.builders import create_df, playlist
from tests.comparisons import rows, get_shuffle_columns
from tracklace.operators import joins
from tracklace.plans.encoding import encode_entry_ids


def test_encodes_entry_ids_without_shuffling_uris(spark, workspace, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    entries_df = encode_entry_ids(
        create_df(spark, [playlist(1, "b - a b"), playlist(2, None), playlist(3, "c")]),
        workspace,
    )
    assert rows(entries_df) == [
        (1, 0, "b", "on-by-b", "by-b", 0, 0, 0),
        (1, 2, "a", "on-by-a", "by-a", 1, 1, 1),
        (1, 3, "b", "on-by-b", "by-b", 0, 0, 0),
        (3, 0, "c", "on-by-c", "by-c", 2, 2, 2),
    ]
    assert not [
        columns for columns in get_shuffle_columns(entries_df) if "track_uri" in columns
    ]
