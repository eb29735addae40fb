"""Normalise and tokenise free-text playlist names."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match space-separated letters: a pair inside the name, and three at the end of the name.
SPACED_PAIR_PATTERN = r" (\w) (\w) "
SPACED_SUFFIX_PATTERN = r"(\w) (\w) (\w)\z"

ASCII_WHITESPACE_PATTERN = r"\s+"


def split_on_whitespace(name: Column | str = "name") -> Column:
    """Split a name on ASCII whitespace and drop empty tokens. A null name yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(name, F.lit("")), ASCII_WHITESPACE_PATTERN), ""
    )


def words(name: Column | str = "name") -> Column:
    """Split a name into lowercase words, preserving order, duplicates, punctuation and stop words."""
    return split_on_whitespace(F.lower(name))


def name_key(name: Column | str = "name") -> Column:
    """Normalise the case and whitespace of a name. A null or blank name yields an empty string."""
    return F.array_join(words(name), " ")


def clean_name(name: Column | str = "name") -> Column:
    """Trim a name and collapse space-separated letters, so ``r e w i n d`` becomes ``rewind``."""
    trimmed = F.trim(F.coalesce(name, F.lit("")))
    return F.regexp_replace(
        F.regexp_replace(trimmed, SPACED_PAIR_PATTERN, "$1$2"),
        SPACED_SUFFIX_PATTERN,
        "$1$2$3",
    )


def name_tokens(stop_words: Collection[str], name: Column | str = "name") -> Column:
    """Tokenise the cleaned name and remove stop words, preserving order and duplicates.

    Stop words are removed with a regex because filtering the array would prevent whole-stage code generation.
    """
    stop_word_pattern = "|".join(
        re.escape(word)
        for word in sorted(stop_words)
        if re.fullmatch(r"\S+", word, re.ASCII)
    )
    return split_on_whitespace(
        F.regexp_replace(
            F.lower(clean_name(name)), rf"(?<!\S)(?:{stop_word_pattern})(?!\S)", ""
        )
    )
