"""From raw documents to packed training sequences: filter, de-duplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input schema, including any extra columns. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklace.llm.exact_dedup import drop_exact_duplicates
from tracklace.llm.mixing import mix_sources
from tracklace.llm.quality_rules import drop_low_quality
from tracklace.llm.queries import (
    RECIPE,
    SHINGLE_WORDS,
    SIMHASH_RADIUS,
    build_packing_plan,
    pipeline_settings,
    read_table,
    build_training_sequences,
)
from tracklace.llm.simhash import drop_near_duplicates
from tracklace.session import create_session, create_local_session
from tracklace.sources.files import fingerprint
from tracklace.sources.store import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_RADIUS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning one row per sampled copy with only its sampled words. Ids are unchanged."""
    return mix_sources(docs, RECIPE).texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to training sequences. A document that appears twice is packed twice."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result as Parquet for the next.

    Tables are written to ``output`` if given, otherwise to the session's shared directory. With ``output``, a rerun
    resumes after the last completed stage, unless the documents, settings or tokenizer have changed.
    """
    workspace = (
        _create_resumable_workspace(spark, sf_dir, output)
        if output
        else Workspace.temporary(spark, "corpus")
    )
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline, then write and return the ``sequences`` table of token ids used for training."""
    plan = run(spark, sf_dir, output)
    workspace = _create_resumable_workspace(spark, sf_dir, output)
    return workspace.stage(
        "sequences",
        lambda: build_training_sequences(workspace.read("source_mixing"), plan),
    )


def _create_resumable_workspace(
    spark: SparkSession, sf_dir: str, output: str
) -> Workspace:
    return Workspace(
        spark,
        output,
        fingerprint(spark, [f"{sf_dir}/documents.parquet"], pipeline_settings()),
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the workspace for the tables of the stages and the sequences",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    args = parser.parse_args()
    write_sequences(
        create_local_session(args.local) if args.local else create_session(),
        args.data,
        args.output,
    )


if __name__ == "__main__":
    main()
