"""Verify delivered files against their checksum manifest."""

import hashlib
from collections.abc import Iterator, Mapping
from posixpath import basename

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.operators.partitioning import MAX_TASKS
from tracklace.sources.deliveries import list_delivered_files, read_delivery
from tracklace.sources.files import to_uri

OK = "ok"
MISSING = "missing"
UNLISTED = "unlisted"
ALTERED = "altered"

# Matches a line of ``md5sum`` output: the digest, a space, a mode indicator, and a path ending in the file name.
MANIFEST_LINE = r"^(\S+) [ *](?:.*/)?(.+)$"

# Files up to WHOLE_FILE_BYTES are read as a single value. Larger files are streamed in chunks of CHUNK_BYTES.
WHOLE_FILE_BYTES = 128 * 2**20
CHUNK_BYTES = 8 * 2**20


def read_md5sums(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``md5sum`` output into a manifest with one ``file_name`` and ``md5`` row per non-blank line."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    md5, file_name = (
        F.regexp_extract("value", MANIFEST_LINE, group) for group in (1, 2)
    )
    return lines.select(file_name.alias("file_name"), md5.alias("md5"))


def has_valid_checksum() -> Column:
    """Return whether a manifest row's ``md5`` is 32 hexadecimal digits. Verification ignores other rows."""
    return F.coalesce(F.col("md5").rlike(r"\A\p{XDigit}{32}\z"), F.lit(False))


def verify_checksums(
    spark: SparkSession, folder: str, manifest: DataFrame
) -> DataFrame:
    """Return the ``status``, size, and expected and actual checksums of each file in the folder or the manifest.

    A file listed with multiple checksums is ``altered`` if any of them differs from the actual checksum.
    """
    checksums = F.array_join(F.sort_array(F.collect_set(F.lower("md5"))), ",")
    expected = (
        manifest.filter(has_valid_checksum())
        .groupBy("file_name")
        .agg(checksums.alias("expected_md5"))
    )
    status = (
        F.when(F.col("actual_md5").isNull(), MISSING)
        .when(F.col("expected_md5").isNull(), UNLISTED)
        .when(F.col("actual_md5") != F.col("expected_md5"), ALTERED)
        .otherwise(OK)
    )
    joined = expected.join(compute_checksums(spark, folder), "file_name", "full")
    return joined.select(
        "file_name", status.alias("status"), "n_bytes", "expected_md5", "actual_md5"
    )


def compute_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``n_bytes`` and ``actual_md5`` for every file, using bounded memory at any file size."""
    # Spark pushes the ``length`` filter down, so excluded files are never opened. It also skips empty files.
    contents = read_delivery(spark, folder, "*", spark.read.format("binaryFile").load)
    digests = contents.filter(F.col("length").between(1, WHOLE_FILE_BYTES)).select(
        "file_name",
        F.col("length").alias("n_bytes"),
        F.md5("content").alias("actual_md5"),
    )
    sizes = list_delivered_files(spark, folder, "*")
    remaining_sizes = {
        path: size for path, size in sizes.items() if not 1 <= size <= WHOLE_FILE_BYTES
    }
    return (
        digests.union(_compute_checksums_in_chunks(spark, remaining_sizes))
        if remaining_sizes
        else digests
    )


def _compute_checksums_in_chunks(
    spark: SparkSession, sizes: Mapping[str, int]
) -> DataFrame:
    def compute_md5(uri: str, n_bytes: int) -> str:
        md5 = hashlib.md5()
        if n_bytes:
            file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
            with file_system.open_input_stream(path, compression=None) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    md5.update(chunk)
        return md5.hexdigest()

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = map(
                compute_md5, batch["uri"].to_pylist(), batch["n_bytes"].to_pylist()
            )
            yield batch.drop_columns("uri").append_column(
                "actual_md5", pa.array(digests, pa.string())
            )

    rows = [
        {"file_name": basename(path), "n_bytes": size, "uri": to_uri(spark, path)}
        for path, size in sizes.items()
    ]
    files_df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(
        min(len(rows), MAX_TASKS)
    )
    return files_df.mapInArrow(
        add_checksums, "file_name string, n_bytes long, actual_md5 string"
    )
