"""Rank rows without shuffling an entire table or group into a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklace.functions.lists import long_array
from tracklace.operators.partitioning import partition_groups_round_robin
from tracklace.scratch import materialise


@dataclass(frozen=True)
class Ranking:
    """A ranked DataFrame with its row count and total weight."""

    rows: DataFrame
    size: int
    total_weight: int


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    weight: str | None = None,
) -> Ranking:
    """Add a consecutive, 1-based global row number as ``rank_col``. ``order_by`` must leave no ties.

    Rows are range-partitioned, sorted and checkpointed, which fixes the partition boundaries. Only one summary row
    per partition is collected, giving the offsets that convert positions within a partition into global ranks. If
    a ``weight`` column is given, ``running_weight`` holds its cumulative sum, including the current row.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialise(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed_df.groupBy("_range")
        .agg(F.min("_place"), F.count("*"), F.sum(weight or F.lit(1)))
        .collect()
    )

    n_partitions = 1 + max((row["_range"] for row in partition_stats), default=0)
    rank_offsets = [0] * n_partitions
    weight_offsets = [0] * n_partitions
    total_rows = total_weight = 0
    for partition_id, first_row_id, n_rows, partition_weight in sorted(partition_stats):
        rank_offsets[partition_id], weight_offsets[partition_id] = (
            total_rows + 1 - first_row_id,
            total_weight,
        )
        total_rows = total_rows + n_rows
        total_weight = total_weight + partition_weight

    ranked_df = indexed_df.withColumn(
        rank_col, F.col("_place") + long_array(rank_offsets)[F.col("_range")]
    )
    if weight:
        cumulative_window = (
            Window.partitionBy("task", "_range")
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        weight_offset = long_array(weight_offsets)[F.col("_range")]
        running_weight = weight_offset + F.sum(weight).over(cumulative_window)
        ranked_df = (
            partition_groups_round_robin(ranked_df, F.col("_range"), n_partitions)
            .withColumn("running_weight", running_weight)
            .drop("task")
        )
    return Ranking(ranked_df.drop("_range", "_place"), total_rows, total_weight)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this window group limit before the shuffle, so even a skewed group shuffles at most
    ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= limit)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )
