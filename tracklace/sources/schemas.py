"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ENTRY = _struct(
    track_uri=TEXT, track_name=TEXT, artist_uri=TEXT, artist_name=TEXT, album_uri=TEXT
)

PLAYLIST = _struct(
    pid=INTEGER,
    name=TEXT,
    modified_at=INTEGER,
    num_edits=INTEGER,
    num_followers=INTEGER,
    num_tracks=INTEGER,
    tracks=ArrayType(ENTRY),
)

CHALLENGE_PLAYLIST = _struct(
    pid=INTEGER,
    name=TEXT,
    num_holdouts=INTEGER,
    num_samples=INTEGER,
    num_tracks=INTEGER,
    tracks=ArrayType(ENTRY),
)

CHALLENGE_DOCUMENT = _struct(playlists=ArrayType(CHALLENGE_PLAYLIST))

PLAYLIST_UPDATE = StructType(
    _struct(update_id=INTEGER, arrived_at=TimestampNTZType()).fields + PLAYLIST.fields
)

NEIGHBOUR_LIST = _struct(pid=INTEGER, recpl=ArrayType(INTEGER))

FINISHED_LIST = _struct(pid=INTEGER, tracks=ArrayType(TEXT), votes=ArrayType(INTEGER))

WITHHELD_TRACK = _struct(pid=INTEGER, track_uri=TEXT)

FILE_LINE = _struct(file_name=TEXT, line_no=INTEGER, line=TEXT)

FILE_BODY = _struct(file_name=TEXT, body=TEXT)

MANIFEST_ROW = _struct(file_name=TEXT, md5=TEXT)

STOP_WORD = _struct(word=TEXT)
