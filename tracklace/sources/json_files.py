"""Read raw playlist data: JSON Lines slices of the corpus and multi-line challenge documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tracklace.sources import deliveries, files, schemas

JSON_GLOB = "*.json"
LOADED = "loaded"
NO_PID = "no_pid"
MALFORMED = "malformed"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json(
    df: DataFrame, input_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``; null unless it is exactly one object matching ``schema``.

    Spark's JSON parser stops after the first value and returns partial results for malformed input. To detect both
    cases, the text is wrapped in an array between two sentinel objects containing its hash. Only a single complete
    value leaves both sentinels in position, and the hash prevents the input from forging one.
    """
    item_schema = StructType([*schema.fields, StructField("_seal", StringType())])
    envelope = (
        StructType().add("values", ArrayType(item_schema)).add("error", StringType())
    )
    digest = F.xxhash64(input_col).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"values":['),
        F.concat_ws(",", sentinel, input_col, sentinel),
        F.lit("]}"),
    )
    # The generator blocks predicate pushdown, which would make downstream filters parse the JSON again.
    parsed = df.select(
        "*",
        F.explode(F.array(F.from_json(wrapped, envelope, STRICT_JSON_OPTIONS))).alias(
            output_col
        ),
    )
    items = F.col(output_col)["values"]
    has_sentinels = (
        (F.size(items) == 3)
        & (F.get(items, 0)["_seal"] == digest)
        & (F.get(items, 2)["_seal"] == digest)
    )
    is_valid = F.col(output_col)["error"].isNull() & has_sentinels
    return parsed.withColumn(
        output_col, F.when(is_valid, F.get(items, 1).dropFields("_seal"))
    )


def parse_slice_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each non-blank ``line`` into a ``status`` and, if the status is ``loaded``, a ``playlist`` struct.

    ``file_name`` and ``passthrough_cols`` are preserved.
    """
    parsed = parse_json(
        lines.filter(F.col("line").rlike(r"\S")), "line", schemas.PLAYLIST, "playlist"
    )
    has_pid = F.col("playlist.pid").isNotNull()
    status = (
        F.when(has_pid, LOADED)
        .when(F.col("playlist").isNull(), MALFORMED)
        .otherwise(NO_PID)
    )
    return parsed.select(
        "file_name",
        *passthrough_cols,
        status.alias("status"),
        F.when(has_pid, F.col("playlist")).alias("playlist"),
        F.when(~has_pid, F.col("line")).alias("bad_line"),
    )


def loaded_playlists(parsed: DataFrame) -> DataFrame:
    """Return ``file_name`` and the playlist columns for the valid rows from ``parse_slice_lines``."""
    return parsed.filter(F.col("status") == LOADED).select("file_name", "playlist.*")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return ``file_name``, ``status`` and ``bad_line`` for the rejected rows from ``parse_slice_lines``."""
    return parsed.filter(F.col("status") != LOADED).drop("playlist")


def read_slices(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Apply ``parse_slice_lines`` to the ``.json`` files at ``path``, or to the first ``max_files`` in name order."""
    if not files.count_matches(
        spark, path if path.endswith(".json") else f"{path}/{JSON_GLOB}"
    ):
        raise FileNotFoundError(f"{path} holds no .json file")
    if max_files is not None and max_files < 1:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    return parse_slice_lines(read_slice_lines(spark, path, max_files))


def read_slice_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read each raw ``line`` and its ``file_name`` from the ``.json`` files at ``path``, if any."""
    lines = deliveries.read_delivery(spark, path, JSON_GLOB, spark.read.text, max_files)
    return lines.withColumnRenamed("value", "line")


def stream_slices(
    spark: SparkSession, input_dir: str, staging_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``.json`` files arriving in ``input_dir`` through ``parse_slice_lines``.

    Hidden files are picked up once ``deliveries.stage_hidden_files`` has copied them to ``staging_dir``.
    """
    originals = (
        files.create_stream_reader(spark, files_per_batch)
        .option("pathGlobFilter", JSON_GLOB)
        .text(input_dir)
    )
    lines = deliveries.union_with_file_names(
        originals, files.create_stream_reader(spark, files_per_batch).text(staging_dir)
    )
    return parse_slice_lines(lines.withColumnRenamed("value", "line"))


def read_challenge_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every file at ``path``, regardless of name, as ``file_name`` and a ``document`` struct (null if invalid)."""
    bodies = deliveries.read_whole_files(spark, path).select(
        "file_name", F.col("content").cast("string").alias("body")
    )
    return parse_json(bodies, "body", schemas.CHALLENGE_DOCUMENT, "document").drop(
        "body"
    )


def explode_challenge_playlists(documents: DataFrame) -> DataFrame:
    """Explode challenge documents into one row per playlist: ``file_name``, zero-based ``item_no`` and its fields."""
    items = documents.select(
        "file_name", F.posexplode("document.playlists").alias("item_no", "playlist")
    )
    return items.select("file_name", F.col("item_no").cast("long"), "playlist.*")
