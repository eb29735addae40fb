"""Apply a filter's keep/drop verdicts to its input documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.operators.joins import with_join_hint
from tracklace.scratch import materialise_and_count


def row_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, to distinguish rows even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def filter_documents(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``row_key`` has at least one ``kept`` verdict.

    If ``once`` is set, rows are also deduplicated by ``row_key``. Texts are shuffled only if there are too many
    rejected or duplicate keys to broadcast.
    """
    by_key = verdicts.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_keys, n_flagged = materialise_and_count(
        by_key.filter(~F.col("kept") | (F.col("n_rows") > 1) & once)
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("document"))
    kept_docs = keyed_docs.join(
        with_join_hint(flagged_keys, n_flagged), "row_key", "left_anti"
    )
    duplicate_keys = flagged_keys.filter("kept")
    if once and not duplicate_keys.isEmpty():
        duplicates = keyed_docs.join(
            with_join_hint(duplicate_keys, n_flagged), "row_key", "left_semi"
        )
        kept_docs = kept_docs.union(duplicates.dropDuplicates(["row_key"]))
    return kept_docs.select("document.*")
