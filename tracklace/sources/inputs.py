"""Read job inputs from versioned tables, plain Parquet or delivered JSON files.

Jobs require unique pids and scan their input several times, a few columns at a time. Delivered files are neither
deduplicated nor columnar, and the tables ingested from them retain duplicate pids. These inputs are therefore
deduplicated by pid and saved as a stage in the job's workspace before use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklace.operators.ranking import top_per_group
from tracklace.sources import files, json_files, schemas
from tracklace.sources.checksums import read_md5sums
from tracklace.sources.store import Table, Workspace


def open_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a versioned table, falling back to plain Parquet with the given schema."""
    table = Table(spark, path)
    return table.read() if table.version else spark.read.schema(schema).parquet(path)


def open_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a checksum manifest from a ``.parquet`` table or a text file in ``md5sum`` format."""
    is_table = path.rstrip("/").endswith(".parquet")
    return (
        open_table(spark, path, schemas.MANIFEST_ROW)
        if is_table
        else read_md5sums(spark, path)
    )


def open_corpus(
    path: str, workspace: Workspace, stage: str = "input_corpus"
) -> DataFrame:
    """Read playlists from a table or JSON Lines slices, keeping the latest record per pid for delivered data."""
    if _is_json(workspace.spark, path):
        playlists = json_files.loaded_playlists(
            json_files.read_slices(workspace.spark, path)
        )
    else:
        playlists = open_table(workspace.spark, path, schemas.PLAYLIST)
    if _has_file_name_column(playlists):
        playlists = workspace.stage(
            stage,
            lambda: _deduplicate_by_pid(playlists, F.desc_nulls_last("modified_at")),
        )
    return playlists.select(schemas.PLAYLIST.names)


def open_challenge(
    path: str, workspace: Workspace, stage: str = "input_challenge"
) -> DataFrame:
    """Read challenge playlists from a table or JSON documents, keeping the first record per pid for delivered data."""
    if _is_json(workspace.spark, path):
        playlists = json_files.explode_challenge_playlists(
            json_files.read_challenge_documents(workspace.spark, path)
        )
    else:
        playlists = open_table(workspace.spark, path, schemas.CHALLENGE_PLAYLIST)
    if _has_file_name_column(playlists):
        playlists = workspace.stage(
            stage,
            lambda: _deduplicate_by_pid(
                playlists, F.col("file_name"), F.col("item_no")
            ),
        )
    return playlists.select(schemas.CHALLENGE_PLAYLIST.names)


def _is_json(spark: SparkSession, path: str) -> bool:
    return (
        path.endswith(".json")
        or files.count_matches(spark, f"{path.rstrip('/')}/{json_files.JSON_GLOB}") > 0
    )


def _has_file_name_column(playlists: DataFrame) -> bool:
    return "file_name" in playlists.columns


def _deduplicate_by_pid(playlists: DataFrame, *order_by: Column) -> DataFrame:
    sort_keys = [*order_by, F.xxhash64(*playlists.columns)]
    return top_per_group(
        playlists.dropna(subset="pid"), ["pid"], sort_keys, 1, "place"
    ).drop("place", "file_name")
