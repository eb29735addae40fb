"""Data quality reports for the corpus, the challenge set and a draft submission."""

from pyspark.sql import DataFrame, SparkSession

from tracklace.operators.audit import (
    audit_lines,
    find_conflicting_uris,
    find_coverage_problems,
    find_duplicate_tracks,
)
from tracklace.plans.profiling import check_corpus
from tracklace.settings import DEFAULTS
from tracklace.sources.store import Workspace
from tracklace.sources.submission import parse_lines
from tracklace.sources.tables import Tables


def corpus_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each corpus playlist for a missing name, an invalid declared length, missing URIs and duplicate tracks."""
    return check_corpus(
        Tables(spark, data_dir).corpus, Workspace.temporary(spark, "check")
    )


def uri_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URIs with conflicting metadata in the corpus, which would cause join fan-out in name lookups."""
    return find_conflicting_uris(Tables(spark, data_dir).corpus)


def duplicate_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate seed tracks within each challenge playlist."""
    return find_duplicate_tracks(Tables(spark, data_dir).challenge)


def submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each draft submission line for length, blank or malformed tracks, duplicates and leaked seeds."""
    tables = Tables(spark, data_dir)
    return audit_lines(
        parse_lines(tables.read("draft_lines")), tables.challenge, DEFAULTS.list_length
    )


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pids that are missing from the draft submission, duplicated in it, or not in the challenge set."""
    tables = Tables(spark, data_dir)
    return find_coverage_problems(
        parse_lines(tables.read("draft_lines")), tables.challenge
    )
