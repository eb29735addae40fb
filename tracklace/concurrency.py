"""Run independent job steps concurrently, so cores left idle by one step can be used by the others."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tracklace.scratch import ensure_scratch_dir

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run ``funcs`` in a thread pool and return their results in order.

    If one fails, its exception is raised after the others finish. The threads inherit the caller's job group and
    tags, so cancelling the job cancels them all.
    """
    ensure_scratch_dir(spark)
    with ThreadPoolExecutor(max(1, len(funcs))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item using ``run_concurrently``. Intended for a small number of ``items``."""
    return run_concurrently(spark, *[partial(func, item) for item in items])
