"""Column expressions for a playlist's nested ``tracks`` array. The array, its entries and their fields are nullable."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklace.functions.lists import list_length, array_or_empty
from tracklace.functions.names import name_tokens


def track_uris() -> Column:
    """Return the track URI of each entry in playlist order, with null for missing URIs."""
    return array_or_empty("tracks.track_uri")


def artist_uris() -> Column:
    """Return the artist URI of each entry in playlist order, with null for missing URIs."""
    return array_or_empty("tracks.artist_uri")


def album_uris() -> Column:
    """Return the album URI of each entry in playlist order, with null for missing URIs."""
    return array_or_empty("tracks.album_uri")


def entry_count() -> Column:
    """Count the entries, including nulls. Only one nested field is read, so the scan can prune the others."""
    return list_length("tracks.track_uri")


def has_track() -> Column:
    """Check whether any entry has a non-null track URI."""
    return F.exists(track_uris(), lambda uri: uri.isNotNull())


def feature_terms(stop_words: Collection[str]) -> Column:
    """Return a playlist's search features: track URIs, artist URIs and name tokens, including duplicates."""
    return F.concat(track_uris(), artist_uris(), name_tokens(stop_words))


def joined_track_uris() -> Column:
    """Join the non-null track URIs into a comma-separated string in playlist order."""
    return F.array_join(track_uris(), ",")


def track_bigrams() -> Column:
    """Return space-separated pairs of consecutive track URIs, with null where either URI is missing."""
    next_uris = F.slice(track_uris(), 2, F.size(track_uris()))
    return F.zip_with(
        track_uris(),
        next_uris,
        lambda uri, next_uri: F.concat(uri, F.lit(" "), next_uri),
    )
