"""Find word pairs at Levenshtein distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.functions.names import words
from tracklace.operators.entries import term_counts


def find_words_one_edit_apart(playlists: DataFrame, min_length: int = 4) -> DataFrame:
    """Return each pair ``word_a < word_b`` in playlist names at edit distance 1, with each word's playlist count.

    The join key is a position and the word with the character at that position deleted. For a substitution, both
    words have the same deletion variant at the same position. For an insertion, the variant is the shorter word.
    The join only matches true pairs, and each key is shared by at most one word per character of the alphabet.
    """
    counts = (
        term_counts(playlists, words())
        .filter(F.length("term") >= min_length)
        .select("term", "df")
    )
    positions = counts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("term") + 1))
    )
    # A key on the unmodified word marks an insertion point, where a longer word may have an extra character.
    variant = F.overlay("term", F.lit(""), "place", 1)
    deletions = positions.filter(F.col("place") <= F.length("term")).withColumn(
        "key", F.xxhash64("place", variant)
    )
    insertions = positions.withColumn("key", F.xxhash64("place", "term"))
    candidates = deletions.alias("a").join(
        deletions.union(insertions).alias("b").hint("merge"), "key"
    )
    a = F.struct("a.term", "a.df")
    b = F.struct("b.term", "b.df")
    first, second = F.least(a, b), F.greatest(a, b)
    return (
        candidates.filter(F.levenshtein("a.term", "b.term", 1) == 1)
        .select(
            first["term"].alias("word_a"),
            second["term"].alias("word_b"),
            first["df"].alias("playlists_a"),
            second["df"].alias("playlists_b"),
        )
        .distinct()
    )
