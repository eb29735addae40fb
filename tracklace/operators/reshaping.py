"""Reshape DataFrames: explode arrays, unpivot columns and collect rows into arrays."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.functions.lists import array_or_empty


def explode_with_position(
    df: DataFrame, array_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per non-null array element: ``keep_cols``, the 0-based ``pos`` and the value as ``output_col``.

    Uses ``posexplode_outer`` because, for ``posexplode``, Spark adds a non-empty filter that evaluates a derived
    array a second time.
    """
    return df.select(
        *keep_cols, F.posexplode_outer(array_col).alias("pos", output_col)
    ).filter(F.col(output_col).isNotNull())


def collect_ranked_lists(
    playlists_df: DataFrame,
    ranked_df: DataFrame,
    rank_col: str,
    *keep_cols: str,
    **array_cols: str,
) -> DataFrame:
    """Collect the ranked rows of each ``pid`` in ``playlists_df`` into arrays ordered by ``rank_col``.

    Each keyword argument maps an output array to its source column. Playlists with no ranked rows get empty arrays.
    ``keep_cols`` lists additional columns to keep from ``playlists_df``.
    """
    sorted_structs = F.sort_array(
        F.collect_list(F.struct(rank_col, *array_cols.values()))
    ).alias("in_order")
    joined_df = playlists_df.select("pid", *keep_cols).join(
        ranked_df.groupBy("pid").agg(sorted_structs).hint("merge"), "pid", "left"
    )
    array_exprs = [
        array_or_empty(f"in_order.{column}").alias(name)
        for name, column in array_cols.items()
    ]
    return joined_df.select("pid", *keep_cols, *array_exprs)


def unpivot(
    df: DataFrame,
    label_col: str,
    values: Mapping[str, Column],
    value_col: str = "value",
) -> DataFrame:
    """Return one row per input row and entry of ``values``, with the entry's key in ``label_col``."""
    stack_args = [
        column for key, value in values.items() for column in (F.lit(key), value)
    ]
    return df.select(
        F.stack(F.lit(len(values)), *stack_args).alias(label_col, value_col)
    )


def union_with_tag(tag_col: str, dfs_by_tag: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames by name, adding each one's tag as a leading ``tag_col``. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def fill_missing_labels(
    df: DataFrame, label_col: str, labels: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return exactly one row per label, filling missing ``count_cols`` with 0. Labels in ``df`` must be unique."""
    labels_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    return labels_df.join(df.hint("merge"), label_col, "left").fillna(
        0, subset=list(count_cols)
    )
