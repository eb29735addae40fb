"""Reports that run each text operator with its production settings on a directory of tables.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html), each stored as ``<name>.parquet``.
"""

import hashlib
import os
from collections.abc import Sequence
from dataclasses import asdict
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklace.llm.backoff import score_documents
from tracklace.llm.exact_dedup import find_exact_duplicates
from tracklace.llm.language_id import LanguageIdentifier
from tracklace.llm.mixing import Recipe, Source, mix_sources
from tracklace.llm.packing import assemble_sequences, pack
from tracklace.llm.quality_classifier import QualityClassifier
from tracklace.llm.quality_rules import SIGNALS, evaluate_quality
from tracklace.llm.secret_scan import BASE_PATTERNS, scan_secrets, format_spans
from tracklace.llm.simhash import find_near_duplicates
from tracklace.llm.texts import count_repeated_words
from tracklace.llm.tokens import tokenise
from tracklace.llm.url_filter import ALLOW, BLOCK, classify_urls
from tracklace.operators.joins import lookup_join

MIN_QUALITY_SCORE = 0.7

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

SHINGLE_WORDS, SIMHASH_RADIUS = 4, 4

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0

SOURCE_WEIGHTS = (3, 1, 2)


def _weights_in_turn(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


RECIPE = Recipe(_weights_in_turn, volume=1.5, max_epochs=2)


def pipeline_settings() -> tuple:
    """Return the settings that determine how documents map to sequences, as values that are stable across runs."""
    mix_config = asdict(RECIPE) | {"weights": SOURCE_WEIGHTS}
    tokenizer_hash = hashlib.sha256(Path(_tokenizer_path()).read_bytes()).hexdigest()
    return (
        SIGNALS,
        SHINGLE_WORDS,
        SIMHASH_RADIUS,
        mix_config,
        tokenizer_hash,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a quarter of the labels held out, then score every document."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("row_key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document. Words that repeat in the corpus are treated as easy to guess."""
    docs = read_table(spark, data_dir)
    common_words, rare_words = count_repeated_words(docs)
    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scan_secrets(docs, common_words, rare_words=rare_words).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL. Hostnames are segmented using a vocabulary built from the page texts."""
    pages = read_table(spark, data_dir, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    common_words, rare_words = count_repeated_words(page_texts)
    verdicts = classify_urls(pages, URL_RULES, common_words, rare_words=rare_words)
    return verdicts.withColumn("host_words", F.array_join("host_words", " "))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every piece of every tokenised document to a training sequence."""
    return build_packing_plan(read_table(spark, data_dir))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack(
        _tokenise_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise ``docs`` and build the sequences planned by ``build_packing_plan``; see ``packing.assemble_sequences``.

    The job fails if the documents and tokenizer no longer reproduce a planned piece with a matching checksum.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("piece_key")
    tokens = (
        _tokenise_with_checksums(docs, tokenizer_dir)
        .select(join_key, "ids")
        .dropDuplicates(["piece_key"])
        .hint("merge")
    )
    joined = lookup_join(
        plan.select("*", join_key),
        tokens,
        "piece_key",
        spread_by="sequence_id",
        how="left",
    )
    ids = F.coalesce(
        "ids",
        F.raise_error(
            "the plan was made from other documents or with another tokenizer"
        ),
    )
    return assemble_sequences(joined.withColumn("ids", ids))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using leave-one-out trigram counts."""
    return score_documents(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics. Kept documents pass the base rules and are in range for their language and source."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("out_of_range", ",").alias("out_of_range"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    usage = mix_sources(read_table(spark, data_dir), RECIPE).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with a fifth of them held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, n_folds=5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


REPORTS = {
    report.__name__: report
    for report in (
        quality_scores,
        exact_copies,
        secret_findings,
        url_verdicts,
        near_copies,
        packed_pieces,
        backoff_scores,
        quality_verdicts,
        source_mix,
        document_languages,
    )
}


def _tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _tokenise_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    pieces = tokenise(
        docs, _tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
