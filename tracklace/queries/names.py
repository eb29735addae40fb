"""Queries on playlist names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.functions.lists import list_length
from tracklace.functions.names import (
    clean_name,
    name_tokens,
    split_on_whitespace,
    words,
)
from tracklace.operators.popularity import (
    find_frequent_names,
    count_playlists_by_name,
    get_top_tracks_by_name,
)
from tracklace.operators.ranking import rank_rows
from tracklace.operators.reshaping import unpivot, union_with_tag
from tracklace.operators.similarity.spelling import find_words_one_edit_apart
from tracklace.operators.vocabulary import Vocabulary
from tracklace.settings import DEFAULTS
from tracklace.sources.tables import Tables


def clean_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's cleaned name (spaced-out letters joined) and its search tokens."""
    tables = Tables(spark, data_dir)
    names = tables.corpus.select(
        "pid",
        clean_name().alias("clean_name"),
        name_tokens(tables.stop_words).alias("kept"),
    )
    return names.withColumns(
        {"tokens": F.array_join("kept", " "), "n_tokens": list_length("kept")}
    ).drop("kept")


def name_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words that appear in at least two playlist names by frequency. Only case is normalised."""
    vocabulary = Vocabulary.fit(
        Tables(spark, data_dir).corpus, words(), min_df=DEFAULTS.min_df
    )
    return vocabulary.table.select(
        F.col("term").alias("word"), "tf", "df", F.col("tid").alias("word_rank")
    )


def name_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playlist names by frequency, ignoring case and spacing. The top names form natural categories."""
    return rank_rows(
        count_playlists_by_name(Tables(spark, data_dir).corpus),
        [F.desc("n_playlists"), "name_key"],
        "pop_rank",
    ).rows


def name_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent tracks per shared playlist name, as recommendations for title-only playlists."""
    return get_top_tracks_by_name(Tables(spark, data_dir).corpus, DEFAULTS.list_length)


def name_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count distribution of corpus and challenge playlist names, before and after cleaning."""
    tables = Tables(spark, data_dir)
    stages = {
        "plain": list_length(split_on_whitespace()),
        "clean": list_length(name_tokens(tables.stop_words)),
    }
    sources = {"corpus": tables.corpus, "challenge": tables.challenge}
    lengths = union_with_tag(
        "source",
        {
            name: unpivot(df, "stage", stages, "n_tokens")
            for name, df in sources.items()
        },
    )
    return lengths.groupBy("source", "stage", "n_tokens").agg(
        F.count("*").alias("n_playlists")
    )


def frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names used by more than 1% of the corpus or of the challenge set. The counts are exact."""
    tables = Tables(spark, data_dir)
    names_by_source = {
        "corpus": find_frequent_names(tables.corpus, percent=1),
        "challenge": find_frequent_names(tables.challenge, percent=1),
    }
    return union_with_tag("source", names_by_source).withColumnRenamed(
        "n_playlists", "estimate"
    )


def similar_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of playlist name words at edit distance 1, which exact token matching misses."""
    return find_words_one_edit_apart(Tables(spark, data_dir).corpus)
