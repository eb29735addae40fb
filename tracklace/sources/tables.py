"""Read the input tables, stored as ``<name>.parquet`` in a single directory."""

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tracklace.sources import schemas

TABLE_SCHEMAS = {
    "playlists": schemas.PLAYLIST,
    "challenge_playlists": schemas.CHALLENGE_PLAYLIST,
    "trial_playlists": schemas.PLAYLIST,
    "playlist_updates": schemas.PLAYLIST_UPDATE,
    "neighbour_lists": schemas.NEIGHBOUR_LIST,
    "slice_lines": schemas.FILE_LINE,
    "slice_manifest": schemas.MANIFEST_ROW,
    "challenge_files": schemas.FILE_BODY,
    "draft_lines": schemas.FILE_LINE,
    "stop_words": schemas.STOP_WORD,
}

MAX_STOP_WORDS = 10_000


class Tables:
    """The input tables in a data directory, each read with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS``."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def register_views(self, *names: str) -> None:
        """Register the named tables, or all tables by default, as temporary views with the same names."""
        for name in names or TABLE_SCHEMAS:
            self.read(name).createOrReplaceTempView(name)

    @property
    def corpus(self) -> DataFrame:
        """The training playlists."""
        return self.read("playlists")

    @property
    def challenge(self) -> DataFrame:
        """The playlists to generate recommendations for, with their seed tracks."""
        return self.read("challenge_playlists")

    @property
    def trials(self) -> DataFrame:
        """Complete playlists held out from the corpus for evaluation."""
        return self.read("trial_playlists")

    @property
    def updates(self) -> DataFrame:
        """The change feed of new and updated playlists."""
        return self.read("playlist_updates")

    @property
    def neighbour_lists(self) -> DataFrame:
        """Precomputed nearest-neighbour search results."""
        return self.read("neighbour_lists")

    @cached_property
    def stop_words(self) -> frozenset[str]:
        """The stop words to remove from names."""
        return read_stop_words(self.spark, self.path("stop_words"))


def read_stop_words(spark: SparkSession, path: str | None = None) -> frozenset[str]:
    """Read stop words from the Parquet table at ``path``, defaulting to Spark's English list if no path is given.

    The words are embedded in the query plan as a literal, so tables over ``MAX_STOP_WORDS`` rows are rejected.
    """
    if path is None:
        return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    rows = (
        spark.read.schema(schemas.STOP_WORD)
        .parquet(path)
        .dropna()
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} holds more than {MAX_STOP_WORDS} stop words")
    return frozenset(row.word for row in rows)
