"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_scratch_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure that checkpoints have a home.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tracklace-")
    if (
        not checkpoint_dir
        or urlparse(scratch_dir).path.strip("./") not in checkpoint_dir
    ):
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for jobs with no explicit output location."""
    return f"{ensure_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch directory and return it with its lineage truncated."""
    ensure_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise_and_count(
    frame: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and, in the same pass, count its rows or sum ``weight`` if given."""
    observation = Observation()
    checkpointed = materialise(
        frame.observe(
            observation, (F.count("*") if weight is None else F.sum(weight)).alias("n")
        )
    )
    return checkpointed, observation.get["n"] or 0


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across writes and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
