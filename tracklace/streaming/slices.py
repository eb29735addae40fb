"""Ingest JSON-lines slices as they land in a folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklace.functions.lists import list_length
from tracklace.sources import deliveries, json_files
from tracklace.sources.schemas import FILE_LINE
from tracklace.sources.store import Workspace
from tracklace.streaming.batches import for_each_batch, is_batch_pending


def ingest_slices(
    input_dir: str, workspace: Workspace, files_per_batch: int
) -> DataStreamWriter:
    """Append each file's valid lines to ``playlists``, the rest to ``rejected_lines``, and a row to ``load_report``.

    Missing tables are created before the stream starts. Hidden files are staged at startup and after every batch.
    """
    spark = workspace.spark
    staging_dir = f"{workspace.root}/hidden_slices"
    table_transforms = {
        workspace.table("playlists"): json_files.loaded_playlists,
        workspace.table("rejected_lines"): json_files.rejected_lines,
        workspace.table("load_report"): load_report,
    }

    def stage_hidden_slices() -> None:
        deliveries.stage_hidden_files(
            spark,
            deliveries.list_hidden_files(spark, input_dir, json_files.JSON_GLOB),
            staging_dir,
        )

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        for table, transform in table_transforms.items():
            if is_batch_pending(table, batch_id):
                table.append(transform(parsed), batch_id)
        stage_hidden_slices()

    for table, transform in table_transforms.items():
        if not table.version:
            table.replace(
                transform(
                    json_files.parse_slice_lines(
                        spark.createDataFrame([], FILE_LINE).limit(0)
                    )
                )
            )
    stage_hidden_slices()
    return for_each_batch(
        json_files.stream_slices(spark, input_dir, staging_dir, files_per_batch),
        workspace,
        "slices",
        process_batch,
    )


def load_report(parsed: DataFrame) -> DataFrame:
    """Summarise ``parse_slice_lines`` output per file: line counts by status, track entry count and pid range."""
    statuses = (json_files.LOADED, json_files.NO_PID, json_files.MALFORMED)
    return parsed.groupBy("file_name").agg(
        *[
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in statuses
        ],
        F.sum(list_length("playlist.tracks")).alias("n_entries"),
        F.min("playlist.pid").alias("min_pid"),
        F.max("playlist.pid").alias("max_pid"),
    )
