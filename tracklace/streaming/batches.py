"""Shared micro-batch utilities for streaming jobs.

After a restart, Spark may replay the last micro-batch with the same batch ID and rows. Every table commit is tagged
with its batch ID, so a job can skip tables that already contain the batch. These idempotent writes provide
exactly-once semantics.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tracklace.scratch import materialise
from tracklace.sources.files import create_stream_reader
from tracklace.sources.store import Table, Workspace


def stream_parquet(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, oldest file first."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def for_each_batch(
    stream: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return an unstarted, checkpointed stream writer that calls ``process_batch`` with each micro-batch and its ID.

    Each batch is fully materialised once, even if ``process_batch`` skips it, so that streaming state is updated.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{workspace.root}/_progress/{checkpoint_name}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(materialise(batch_df), batch_id)
    )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to ``table``."""
    last_batch_id = table.tag
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} already holds batch {last_batch_id}, but the stream is at batch {batch_id}"
        )
    return last_batch_id != batch_id


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
