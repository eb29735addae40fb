"""Test data builders. All names, URIs and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklace.sources import schemas
from tracklace.sources.tables import TABLE_SCHEMAS

BASE_DATETIME = datetime(2024, 1, 1)
BASE_EPOCH_SECONDS = 1_704_067_200

EDGE_CASE_NAMES = [
    None,
    "",
    "   ",
    "the",
    "Gym",
    "gym ",
    "GYM  mix",
    "gym gym gym",
    "g y m",
    "r e w i n d",
    "of A B",
    "x y z\n",
    "late\tshift",
    "no break",
    "café",
    "café",
    "cafe",
    "caffè",
    "\U0001f3a7 beat",
    "～ beat",
    "beat\U0001f3a7",
    "don't stop",
    "c++ (live)",
    "t1",
]
STOP_WORDS = ["the", "of", "a", "don't", "c++"]


def entry(track_uri: str | None, artist_uri: str | None = None) -> dict:
    """Build a playlist entry, deriving the remaining fields from the track URI."""
    artist_uri = artist_uri or f"by-{track_uri}"
    return {
        "track_uri": track_uri,
        "track_name": f"Song {track_uri}",
        "artist_uri": artist_uri,
        "artist_name": artist_uri.title(),
        "album_uri": f"on-{artist_uri}",
    }


def playlist(
    pid: int, tracks: str | list | None, name: str | None = None, **fields
) -> dict:
    """Build a playlist row. ``tracks`` may be a string of space-separated URIs, with ``-`` for a null entry."""
    if isinstance(tracks, str):
        tracks = [None if uri == "-" else entry(uri) for uri in tracks.split()]
    return {"pid": pid, "name": name, "tracks": tracks, **fields}


def update(
    update_id: int, pid: int, tracks: str | None, hour: float | None, delay: float = 0
) -> dict:
    """Build an update with an event time ``hour`` hours after ``BASE_DATETIME``, arriving ``delay`` hours later."""
    modified_at = None if hour is None else BASE_EPOCH_SECONDS + int(hour * 3600)
    arrived_at = BASE_DATETIME + timedelta(hours=(hour or 0) + delay)
    return playlist(
        pid,
        tracks,
        f"v{update_id}",
        update_id=update_id,
        modified_at=modified_at,
        arrived_at=arrived_at,
    )


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.PLAYLIST
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_term_sets_df(
    spark: SparkSession, term_sets: dict[int, set[int]]
) -> DataFrame:
    """Create a DataFrame of term sets with the input schema of the similarity operators."""
    rows = [
        {"pid": pid, "terms": sorted(terms), "size": len(terms)}
        for pid, terms in term_sets.items()
    ]
    return create_df(
        spark, rows, StructType.fromDDL("pid long, terms array<long>, size int")
    )


def random_sets(
    seed: int, n_sets: int, n_terms: int = 150, longest: int = 40
) -> dict[int, set[int]]:
    """Generate sets of widely varying sizes with Zipf-distributed terms, so low term ids are the most frequent."""
    rng = random.Random(seed)
    weights = [1 / term for term in range(1, n_terms + 1)]
    sizes = [round(longest ** rng.random()) for _ in range(n_sets)]
    return {
        pid: set(rng.choices(range(1, n_terms + 1), weights, k=size))
        for pid, size in enumerate(sizes)
    }


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, with nulls, duplicates, ties and extreme values wherever they are allowed."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_random_entry() -> dict | None:
        track_id = int(90 ** rng.random())
        fields = entry(
            f"{rng.choice('tttT')}{track_id}",
            f"a{track_id // 3 + (rng.random() < 0.05)}",
        )
        fields["track_name"] += rng.choice(["", "", "", " "])
        return maybe_null({name: maybe_null(value) for name, value in fields.items()})

    def make_random_playlist(pid: int, lengths: list[int]) -> dict:
        tracks = [make_random_entry() for _ in range(rng.choice(lengths))]
        numeric_fields = {
            "modified_at": BASE_EPOCH_SECONDS + 86_400 * rng.randrange(3),
            "num_edits": 4,
            "num_followers": rng.choice([1, 2, 50, -(2**62), 2**62]),
            "num_tracks": len(tracks) + rng.choice([0, 0, 0, 2, -1]),
            "num_samples": len(tracks) + rng.choice([0, 0, 1]),
            "num_holdouts": rng.randrange(28),
        }
        fields = {name: maybe_null(value) for name, value in numeric_fields.items()}
        return playlist(pid, maybe_null(tracks), rng.choice(EDGE_CASE_NAMES), **fields)

    corpus = [
        make_random_playlist(pid, [0, 1, 2, 3, 5, 8, 13, 30])
        for pid in [*range(-3, 130), 2**40, 2**63 - 1]
    ]
    corpus += [playlist(pid, "t1 t2 t3 t2", "Gym") for pid in range(200, 260)]
    corpus += [
        playlist(300, "lonely lonely"),
        playlist(301, "- -"),
        playlist(302, "t1"),
    ]
    challenge = [make_random_playlist(pid, [0, 1, 5, 10]) for pid in range(25)]
    challenge += [
        playlist(30, "new new"),
        playlist(31, "t1"),
        playlist(32, "t2"),
        playlist(2**41, None),
    ]

    updates = []
    for update_id in range(70):
        row = make_random_playlist(
            rng.choice([0, 0, 0, *range(10), 500, 501, 2**42]), [0, 2, 6]
        )
        delay = timedelta(days=rng.randrange(5), microseconds=rng.randrange(2))
        updates += [
            {**row, "update_id": update_id, "arrived_at": BASE_DATETIME + delay}
        ] * rng.choice([1, 1, 2])

    ids = [row["pid"] for row in corpus] + [None, None, 999]
    neighbours = [
        {"pid": pid, "recpl": maybe_null(rng.choices(ids, k=rng.choice([0, 2, 40])))}
        for pid in range(3, 29)
    ]
    neighbours += [
        *neighbours[:4],
        {"pid": 30, "recpl": [999, None]},
        {"pid": 31, "recpl": [302]},
        {"pid": 32, "recpl": [300]},
    ]

    tracks_csv = ", ".join(f"{track_id:036d}" for track_id in range(500))
    lines = [
        "team_info,main,x",
        "",
        "  ",
        f"1, {tracks_csv}",
        f'"2, {tracks_csv}"',
        f"2,{tracks_csv},",
        "31, t1,t1 , ,\tt1",
        '"',
        '""',
    ]
    lines += [
        '" 007 "',
        '4"',
        '5", x',
        "x, y",
        ",",
        "9" * 19 + ", a",
        "-3, a",
        "٣, a",
        "77, a",
        "\t",
    ]
    return {
        "playlists": corpus,
        "challenge_playlists": challenge,
        "trial_playlists": [
            make_random_playlist(pid, [0, 4, 7, 15, 40]) for pid in range(20)
        ],
        "playlist_updates": updates,
        "neighbour_lists": neighbours,
        "draft_lines": [
            {"file_name": "draft.csv", "line_no": n, "line": line}
            for n, line in enumerate(lines, 1)
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
