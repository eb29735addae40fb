"""Sort-based exact deduplication using only DataFrame operations.

The normalised content is range-partitioned on sampled boundaries. Spark sorts each range externally, which makes
duplicates adjacent, and each row is compared in full with the previous one. Equality never depends on a hash.

Each boundary is a fixed-width key made of a content prefix, a digest prefix and a salt. To avoid partition skew, the
digest lets a boundary separate texts with a common prefix, and the salt lets it split a large duplicate group. Groups
split across ranges are merged afterwards by sorting the first row of each partial group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklace.llm.selection import filter_documents, row_key
from tracklace.llm.texts import text_or_empty, remove_whitespace
from tracklace.operators.joins import with_join_hint
from tracklace.operators.partitioning import MAX_TASKS, get_shuffle_partitions
from tracklace.operators.ranking import rank_rows
from tracklace.scratch import materialise, materialise_and_count

PREFIX_BYTES, DIGEST_BYTES, SALT_BYTES = 24, 8, 4
KEY_PREFIX_BYTES = PREFIX_BYTES + DIGEST_BYTES
KEY_BYTES = KEY_PREFIX_BYTES + SALT_BYTES

DOCUMENTS_PER_RANGE = 50_000
SAMPLES_PER_RANGE = 50


def find_exact_duplicates(docs: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the longest original text, breaking ties by smallest ``doc_id`` with nulls last.
    Null, empty and blank texts form one group. Fully identical rows also count as duplicates, so only one of them is
    marked ``kept``. Empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        n_ranges: The approximate number of range partitions, derived from the row count by default. Does not affect
            results.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of the
        normalised text, and ``row_key``.
    """
    boundaries = _sample_range_boundaries(docs, n_ranges)
    partitioned = _assign_ranges(_normalise_and_hash(docs), boundaries).repartitionById(
        len(boundaries) + 1, "range_no"
    )
    needs_merge = F.col("content").isNotNull()
    groups, n_boundary_groups = materialise_and_count(
        _assign_duplicate_groups(partitioned, "range_no", F.col("at_border")),
        needs_merge.cast("long"),
    )

    boundary_groups = groups.filter(needs_merge).withColumnRenamed("run_no", "part_no")
    dedup_result = F.struct("keep_id", "group_size", "kept")
    merged_groups = _assign_duplicate_groups(
        boundary_groups, "text_sha256", F.lit(False)
    ).select("range_no", F.col("part_no").alias("run_no"), dedup_result.alias("whole"))
    final_result = F.coalesce("whole", dedup_result)
    return groups.join(
        with_join_hint(merged_groups, n_boundary_groups), ["range_no", "run_no"], "left"
    ).select(
        "doc_id",
        final_result["keep_id"].alias("keep_id"),
        final_result["group_size"].alias("group_size"),
        (F.col("kept") & final_result["kept"]).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs), once=True)


def _normalise_and_hash(docs: DataFrame) -> DataFrame:
    """Compute each row's normalised ``content``, its digest and its range partitioning ``key``."""
    text = text_or_empty()
    normalised = docs.select(
        "doc_id",
        row_key(),
        F.length(text).alias("n_chars"),
        F.lit(1).alias("group_size"),
        remove_whitespace(text).cast("binary").alias("content"),
    )
    salt = F.md5(F.concat_ws(":", "doc_id", F.spark_partition_id()))
    range_key = F.concat(
        F.rpad("content", PREFIX_BYTES, F.lit(b"\0")),
        F.substring(F.unhex("text_sha256"), 1, DIGEST_BYTES),
        F.substring(F.unhex(salt), 1, SALT_BYTES),
    )
    return normalised.withColumn("text_sha256", F.sha2("content", 256)).withColumn(
        "key", range_key
    )


def _sample_range_boundaries(docs: DataFrame, n_ranges: int | None) -> list[bytes]:
    """Return evenly spaced keys from a sorted sample. Only these keys (about ``MAX_TASKS`` at most) are collected."""
    n_docs = docs.count()
    n_ranges = min(
        n_ranges or max(get_shuffle_partitions(docs), n_docs // DOCUMENTS_PER_RANGE),
        MAX_TASKS,
    )
    sample = docs.select("doc_id", "text").sample(
        min(1.0, n_ranges * SAMPLES_PER_RANGE / max(n_docs, 1)), seed=0
    )
    ranking = rank_rows(
        materialise(_normalise_and_hash(sample).select("key")), ["key"], "place"
    )
    boundary_rows = ranking.rows.filter(
        F.col("place") % (ranking.size // n_ranges + 1) == 0
    )
    return sorted({bytes(row.key) for row in boundary_rows.collect()})


def _assign_ranges(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Assign ``range_no`` by binary search, and flag rows that may have duplicates in other ranges as ``at_border``."""
    packed_boundaries = F.lit(b"".join(boundaries))

    def get_lower_bound(range_no: Column, width: int) -> Column:
        return F.when(
            range_no.between(1, len(boundaries)),
            F.substring(packed_boundaries, (range_no - 1) * KEY_BYTES + 1, width),
        )

    def advance_search(range_no: Column, step: Column) -> Column:
        return F.when(
            F.col("key") >= get_lower_bound(range_no + step, KEY_BYTES), range_no + step
        ).otherwise(range_no)

    steps = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])
    at_boundary = F.exists(
        F.array("range_no", F.col("range_no") + 1),
        lambda range_no: F.substring("key", 1, KEY_PREFIX_BYTES).eqNullSafe(
            get_lower_bound(range_no, KEY_PREFIX_BYTES)
        ),
    )
    with_ranges = df.withColumn(
        "range_no", F.aggregate(steps, F.lit(0), advance_search)
    )
    return with_ranges.withColumn("at_border", at_boundary).drop("key")


def _assign_duplicate_groups(
    df: DataFrame, partition_col: str, keep_content: Column
) -> DataFrame:
    """Sort the rows within each ``partition_col`` value and assign the same ``run_no`` to rows with equal content.

    The first row of each group is marked ``kept`` and supplies the ``keep_id``; ``group_size`` is summed per group.
    ``content`` is set to null, except in first rows where ``keep_content`` is true.
    """
    content_window = Window.partitionBy(partition_col).orderBy(
        "content", F.desc("n_chars"), F.asc_nulls_last("doc_id"), "row_key"
    )
    is_group_start = ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    flagged = df.withColumns(
        {"kept": is_group_start, "place": F.row_number().over(content_window)}
    )
    pruned = flagged.withColumn(
        "content", F.when(F.col("kept") & keep_content, F.col("content"))
    )

    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_window = Window.partitionBy(partition_col, "run_no")
    return pruned.withColumn(
        "run_no", F.count_if("kept").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.min(F.when(F.col("kept"), F.col("doc_id"))).over(group_window),
            "group_size": F.sum("group_size").over(group_window),
        }
    )
