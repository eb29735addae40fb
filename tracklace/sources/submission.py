"""Read and write ordered lists in the submission format and as CSV.

A submission consists of a ``team_info`` header, two blank lines, and one ``pid, uri, uri, ...`` line per playlist.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.functions.lists import join_with_commas, array_or_empty

HEADER_PREFIX = "team_info"
SEPARATOR = ", "
QUOTE = '"'


def format_submission_line(tracks_col: str = "tracks") -> Column:
    """Format ``pid`` and an array of track URIs as a submission line."""
    return F.concat_ws(SEPARATOR, F.col("pid").cast("string"), tracks_col)


def format_header_line(team_info: str) -> str:
    """Format the submission header. ``team_info`` is the text after the prefix, such as ``main,team name,contact``."""
    if "\n" in team_info or "\r" in team_info:
        raise ValueError("team_info must be a single line")
    return f"{HEADER_PREFIX},{team_info.removeprefix(f'{HEADER_PREFIX},')}"


def write_submission(
    df: DataFrame, team_info: str, output_dir: str, is_sorted: bool = False
) -> None:
    """Write a submission sorted by pid. Concatenating the part files in name order gives the complete file.

    Set ``is_sorted`` if ``df`` is already sorted by pid, to skip the sort and its shuffle.
    """
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(f"{format_header_line(team_info)}\n\n")
    )
    lines = header.toDF("pid", "line").union(df.select("pid", format_submission_line()))
    (lines if is_sorted else lines.orderBy(F.asc_nulls_first("pid"))).select(
        "line"
    ).write.text(output_dir)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines, and add the ``quoted`` and ``pid`` columns.

    A line is quoted if it starts or ends with a double quote. The pid is null unless the first field is numeric.
    """
    line = F.col("line")
    digits = F.regexp_extract(line, r'\A"? *([0-9]{1,18}) *(?:,|"?\z)', 1)
    return lines.filter(
        (F.ltrim(line) != "") & ~line.startswith(HEADER_PREFIX)
    ).withColumns(
        {
            "quoted": line.startswith(QUOTE) | line.endswith(QUOTE),
            "pid": digits.try_cast("long"),
        }
    )


def parse_line_items() -> Column:
    """Return the trimmed fields of ``line`` after the first, excluding any quotes around the line."""
    line = F.col("line")
    unquoted = F.when(line.endswith(QUOTE), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return F.transform(
        F.slice(F.split(unquoted, ","), 2, F.octet_length(line)),
        lambda field: F.trim(field),
    )


def write_lists_csv(
    df: DataFrame, array_col: str, output_dir: str, compression: str | None = None
) -> None:
    """Write ``pid`` and an array column as CSV with a header, serialising the array as one comma-separated field."""
    serialised = df.select("pid", join_with_commas(F.col(array_col)).alias(array_col))
    serialised.write.csv(output_dir, header=True, escape='"', compression=compression)


def read_lists_csv(
    spark: SparkSession, input_dir: str, array_col: str, element_type: str
) -> DataFrame:
    """Read CSV files written by ``write_lists_csv``."""
    df = spark.read.csv(
        input_dir, schema=f"pid bigint, {array_col} string", header=True, escape='"'
    )
    return df.withColumn(
        array_col,
        array_or_empty(F.split(array_col, ",").cast(f"array<{element_type}>")),
    )
