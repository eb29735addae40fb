"""Partitioning helpers for cases where adaptive query execution cannot infer the workload from data size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prime, so that group ids with a fixed stride map to different tasks.
MAX_TASKS = 99_991
SMALL_BYTES_PER_CORE = 32 * 2**20


def get_core_count(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core, for small inputs that are about to fan out heavily."""
    return df.repartition(get_core_count(df), *keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` without scanning it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to be small enough that a full scan or shuffle has negligible cost."""
    return estimate_size_bytes(df) < SMALL_BYTES_PER_CORE * get_core_count(df)


def repartition_if_small(playlists: DataFrame) -> DataFrame:
    """Repartition playlists by pid only if the input is small enough that a single task may have read it all."""
    return playlists.repartition("pid") if is_small(playlists) else playlists


def partition_groups_round_robin(
    df: DataFrame, group_id: Column, n_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin, storing the partition id in a new ``task`` column.

    Intended for a few expensive groups, which hash partitioning would distribute unevenly.
    """
    n_tasks = min(n_groups, MAX_TASKS)
    assigned = df.withColumn("task", F.pmod(group_id, F.lit(n_tasks)).cast("int"))
    return assigned.repartitionById(max(n_tasks, get_core_count(df)), "task")
