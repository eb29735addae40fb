"""Read delivered files, including those that Spark treats as hidden.

Spark's readers skip empty files and names that start with ``_`` or ``.``. Senders may use any file name, so the
executors copy hidden files to a staging directory under names that Spark will read.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from fnmatch import fnmatchcase
from posixpath import basename

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.scratch import new_scratch_path
from tracklace.sources import files

# Prefix and suffix added to the file name of a staged copy.
COPY_MARKER = "~"


def read_delivery(
    spark: SparkSession,
    path: str,
    pattern: str,
    read_fn: Callable[..., DataFrame],
    max_files: int | None = None,
) -> DataFrame:
    """Read a file, or the files in a directory that match the glob ``pattern``, adding ``file_name`` to each row.

    ``read_fn`` is a ``DataFrameReader`` method, such as ``spark.read.text``. If ``max_files`` is set, only the first
    ``max_files`` files in name order are read.
    """
    if max_files is None and files.is_dir(spark, path):
        visible, hidden = [path], list_hidden_files(spark, path, pattern)
    else:
        selected = sorted(list_delivered_files(spark, path, pattern))[:max_files]
        hidden = {
            file for file in selected if re.search(files.HIDDEN_NAME, basename(file))
        }
        visible = [files.escape_glob(file) for file in selected if file not in hidden]
    staging_dirs = (
        [stage_hidden_files(spark, hidden, new_scratch_path(spark, "hidden"))]
        if hidden
        else []
    )
    return union_with_file_names(
        read_fn(visible, pathGlobFilter=pattern),
        read_fn(staging_dirs, pathGlobFilter="*"),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and binary ``content`` of a file, or of every file in a directory."""
    contents = read_delivery(
        spark, path, "*", spark.read.format("binaryFile").load
    ).select("file_name", "content")
    empty = [
        basename(file)
        for file, size in list_delivered_files(spark, path, "*").items()
        if not size
    ]
    if not empty:
        return contents
    return contents.union(
        spark.createDataFrame(
            pa.table({"file_name": empty, "content": [b""] * len(empty)})
        )
    )


def list_delivered_files(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, int]:
    """Return sizes by path for a single file, or for the files in a directory that match the glob ``pattern``."""
    return files.get_file_sizes(
        spark, f"{path}/{pattern}" if files.is_dir(spark, path) else path
    )


def list_hidden_files(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the files in a directory that match the glob ``pattern`` but that Spark skips as hidden."""
    hidden = files.get_file_sizes(spark, f"{directory}/{files.HIDDEN_NAMES}")
    return [file for file in hidden if fnmatchcase(basename(file), pattern)]


def stage_hidden_files(
    spark: SparkSession, paths: Collection[str], staging_dir: str
) -> str:
    """Atomically copy each file not yet staged to ``staging_dir`` on the executors, and return the directory."""
    files.ensure_dir(spark, staging_dir)
    targets = {
        path: f"{staging_dir}/{COPY_MARKER}{basename(path)}{COPY_MARKER}"
        for path in paths
    }
    pending = [
        {"source": files.to_uri(spark, source), "target": files.to_uri(spark, target)}
        for source, target in targets.items()
        if not files.exists(spark, target)
    ]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for transfer in (row for batch in batches for row in batch.to_pylist()):
            file_system, target = pyarrow.fs.FileSystem.from_uri(transfer["target"])
            temp_path = f"{target.rpartition('/')[0]}/.{uuid.uuid4().hex}"
            pyarrow.fs.copy_files(
                transfer["source"], temp_path, destination_filesystem=file_system
            )
            file_system.move(temp_path, target)
        yield from ()

    if pending:
        transfers = spark.createDataFrame(pa.Table.from_pylist(pending)).repartition(
            len(pending)
        )
        transfers.mapInArrow(copy_partition, "source string").write.format("noop").mode(
            "append"
        ).save()
    return staging_dir


def union_with_file_names(originals: DataFrame, staged: DataFrame) -> DataFrame:
    """Union rows from delivered files and their ``stage_hidden_files`` copies, adding the original ``file_name``.

    Large files are read in multiple splits; ``split_start`` is the byte offset of the split containing the row.
    """
    file_name = files.source_file_name()
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    original_rows = originals.select("*", file_name.alias("file_name"), split_start)
    staged_rows = staged.select(
        "*", F.substring(file_name, 2, F.length(file_name) - 2), split_start
    )
    return original_rows.filter(~F.col("file_name").rlike(files.HIDDEN_NAME)).union(
        staged_rows
    )
