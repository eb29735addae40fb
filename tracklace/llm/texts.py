"""Utilities for splitting and counting words, and for processing texts in size-bounded Arrow batches."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklace.arrays import slice_by_size
from tracklace.operators.joins import lookup_join
from tracklace.scratch import materialise, materialise_and_count

# Words are delimited by ASCII whitespace only.
WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum length of a vocabulary word, in letters.
MAX_WORD_LENGTH = 24
# Captures the longest substring at each position that could be a lowercase word.
WORD_LOOKAHEAD_PATTERN = rf"(?=([^\x00-\x60\x7B-\x7F]{{1,{MAX_WORD_LENGTH}}}))"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
TEXT_BATCH_BYTES = 2**20
COUNTING_BATCH_BYTES = 8 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split a text into words, in order. Splitting on a single character avoids regex matching."""
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        WHITESPACE_CHARS.strip(" "),
        text,
    )
    return F.array_remove(F.split(normalised, " "), "")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from a text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE_CHARS, text)


def prepare_task_input(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` and ``text`` for Python tasks, replacing null texts and invalid UTF-8.

    Also sets the session's Arrow batch byte limit if it is unset. With long texts, Spark's default batches use
    hundreds of megabytes of off-heap memory, both in the executor and in each Python worker.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs.select(
        *passthrough_cols, F.make_valid_utf8(text_or_empty()).alias("text")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    passthrough_cols: list[Column | str],
    batch_fn: Callable[[pa.Array], Mapping[str, object]],
    output_ddl: str,
    max_batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts, returning ``passthrough_cols`` and the ``output_ddl`` columns per row."""
    inputs = prepare_task_input(docs, *passthrough_cols)
    schema = StructType(
        inputs.drop("text").schema.fields + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_batch_bytes):
            values = dict(zip(batch.column_names, batch.columns))
            yield pa.RecordBatch.from_pydict(
                {**values, **batch_fn(values["text"])}, schema=arrow_schema
            )

    return inputs.mapInArrow(map_partition, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all ``texts``, and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return tokens.filter(is_word), np.diff(word_offsets[token_lists.offsets.to_numpy()])


def count_common_words(docs: DataFrame, one_in: int = 500_000) -> dict[str, int]:
    """Return only the common word counts from ``count_repeated_words``."""
    return count_repeated_words(docs, one_in)[0]


def count_repeated_words(
    docs: DataFrame, one_in: int = 500_000
) -> tuple[dict[str, int], DataFrame]:
    """Count lowercased alphabetic words, and split those that occur at least twice into common and rare words.

    Words longer than ``MAX_WORD_LENGTH`` are ignored. A word is common if its relative frequency is at least
    ``1 / one_in``. At most ``one_in`` words can qualify, so they fit in each task's memory regardless of corpus size.

    Returns:
        A dict of common word counts, most frequent first, and a DataFrame of each rare ``word`` with its count ``n``.
    """

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, COUNTING_BATCH_BYTES):
            raw_words, counts = split_words(batch["text"])[0].value_counts().flatten()
            words = pc.utf8_lower(pc.ascii_trim(raw_words, string.punctuation))
            is_word = pc.and_(
                pc.utf8_is_alpha(words),
                pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH),
            )
            word_counts = pa.table({"word": words, "n": counts}).filter(is_word)
            sums = word_counts.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from sums.select(["word", "n_sum"]).to_batches()

    partial_counts = prepare_task_input(docs).mapInArrow(
        count_batch_words, "word string, n_sum long"
    )
    counts, total = materialise_and_count(
        partial_counts.groupBy("word").agg(F.sum("n_sum").alias("n")), F.col("n")
    )
    repeated = counts.where(F.col("n") >= 2)
    is_common = F.col("n") >= total / one_in
    common = (
        repeated.where(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    return dict(zip(*common.to_pydict().values())), repeated.where(~is_common)


def with_substring_matches(
    df: DataFrame, column: str, words: DataFrame, n_words: int
) -> DataFrame:
    """Add a ``words_within`` map column with the entries of ``words`` that occur as substrings of ``column``.

    ``words`` has ``n_words`` rows, each with a unique ``word`` and one value. It is joined to the texts' substrings.
    """
    indexed = materialise(df.withColumn("row_no", F.monotonically_increasing_id()))
    candidates = F.explode(
        F.array_distinct(F.regexp_extract_all(column, F.lit(WORD_LOOKAHEAD_PATTERN)))
    ).alias("stretch")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("stretch")),
        lambda length: F.left("stretch", length),
    )
    substrings = indexed.select("row_no", candidates).select(
        "row_no", F.explode(prefixes).alias("word")
    )
    matches = lookup_join(substrings, words, "word", spread_by="row_no", n_rows=n_words)
    match_map = F.map_from_entries(F.collect_set(F.struct(*words.columns))).alias(
        "words_within"
    )
    return indexed.join(
        matches.groupBy("row_no").agg(match_map).hint("merge"), "row_no", "left"
    ).drop("row_no")


def words_within(batch: pa.RecordBatch) -> dict[str, int]:
    """Merge the ``with_substring_matches`` results for all rows of a batch into one dict."""
    return {
        word: value
        for entries in batch["words_within"].drop_null().to_pylist()
        for word, value in entries
    }
