"""Small-file utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import hashlib
import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# File names that Spark's readers silently skip, as a glob pattern and as a regular expression.
HIDDEN_NAMES = "{_*,.*,*._COPYING_}"
HIDDEN_NAME = r"^[_.]|\._COPYING_$"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern, keyed by full path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = [
        status
        for status in file_system.globStatus(hadoop_path) or ()
        if status.isFile()
    ]
    return {status.getPath().toString(): status.getLen() for status in matches}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?{}\[\]\\])", r"\\\1", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def create_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age, since restored files may have old timestamps.

    By default, Spark skips files modified more than a week before the newest file.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def source_file_name() -> Column:
    """Return the percent-decoded name of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def fingerprint(spark: SparkSession, paths: list[str], *parameters: object) -> str:
    """Hash ``parameters`` together with the names, sizes and modification times of the files under ``paths``."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    hash_sum = listing.agg(
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()[0]
    hidden_sizes = [
        sorted(get_file_sizes(spark, f"{path}/{HIDDEN_NAMES}").items())
        for path in paths
    ]
    return hashlib.sha256(
        repr((paths, hash_sum, hidden_sizes, parameters)).encode()
    ).hexdigest()
