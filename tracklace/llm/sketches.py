"""Mergeable quantile sketches (DDSketch) stored as DataFrames.

A sketch counts non-negative values in logarithmic bins (Masson, Rim and Lee, 2019). It has at most a few thousand
rows, estimates any quantile within ``RELATIVE_ERROR``, and merges by summing counts. Results are therefore independent
of partitioning and row order, and even a very large group shuffles only one small sketch per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BIN_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values, including zero, are clamped to the lowest bin.
MIN_VALUE = 1e-9


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-null values per group of ``keys``, as rows of ``bin`` and count ``n``."""
    bin_index = F.ceil(F.log(BIN_GROWTH, F.greatest(value_col, F.lit(MIN_VALUE))))
    counts = df.groupBy(
        *keys, F.when(F.col(value_col).isNotNull(), bin_index).alias("bin")
    ).agg(F.count("*").alias("n"))
    return counts.filter(F.col("bin").isNotNull())


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch with ``keys``, ``n_values`` and a quantile column per entry in ``probabilities``."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate_bin(acc: Column, entry: Column) -> Column:
            updated = entry.withField("n", acc["n"] + entry["n"])
            return F.when(
                acc["n"] < probability * F.col("n_values"), updated
            ).otherwise(acc)

        bin_index = F.aggregate(
            "bins",
            F.col("bins")[0].withField("n", F.lit(0).cast("long")),
            accumulate_bin,
        )["bin"]
        return F.pow(F.lit(BIN_GROWTH), bin_index) * (1 - RELATIVE_ERROR)

    bins = F.sort_array(F.collect_list(F.struct("bin", "n")))
    histograms = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), bins.alias("bins")
    )
    return histograms.select(
        *keys,
        "n_values",
        *[estimate_quantile(p).alias(name) for name, p in probabilities.items()]
    )
