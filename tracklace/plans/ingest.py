"""Ingest raw JSON files into typed tables and quarantine unreadable input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklace.concurrency import run_concurrently
from tracklace.operators.joins import with_join_hint
from tracklace.operators.ranking import top_per_group
from tracklace.plans.profiling import check_corpus, compute_corpus_totals
from tracklace.scratch import cached
from tracklace.sources import checksums, json_files
from tracklace.sources.schemas import PLAYLIST
from tracklace.sources.store import Workspace

VERDICT_OK, VERDICT_FAILED = "OK", "FAILED"


def load_corpus(
    input_dir: str, workspace: Workspace, max_files: int | None = None
) -> None:
    """Load JSON Lines slices into the tables ``playlists`` and ``rejected_lines``. The load is idempotent."""
    with cached(
        json_files.read_slices(workspace.spark, input_dir, max_files)
    ) as parsed:
        workspace.save("playlists", json_files.loaded_playlists(parsed))
        workspace.save("rejected_lines", json_files.rejected_lines(parsed))


def load_challenge(input_dir: str, workspace: Workspace) -> None:
    """Load challenge documents into the tables ``challenge_playlists`` and ``unreadable_files``."""
    with cached(
        json_files.read_challenge_documents(workspace.spark, input_dir)
    ) as documents:
        workspace.save(
            "challenge_playlists", json_files.explode_challenge_playlists(documents)
        )
        workspace.save(
            "unreadable_files", documents.filter("document IS NULL").select("file_name")
        )


def verify_delivery(
    input_dir: str, manifest: DataFrame, workspace: Workspace
) -> DataFrame:
    """Verify every file in a directory against a checksum manifest; write and return ``file_checks``.

    Files that are not ``ok`` are also listed in ``damaged_files``. The ``verification`` report counts files by status
    and ignored manifest rows. Its verdict is ``FAILED`` if any file is missing or altered.
    """
    checks = workspace.save(
        "file_checks", checksums.verify_checksums(workspace.spark, input_dir, manifest)
    )
    workspace.save("damaged_files", checks.filter(F.col("status") != checksums.OK))
    status_counts = dict(sorted(checks.groupBy("status").count().collect()))
    verdict = (
        VERDICT_FAILED
        if status_counts.keys() & {checksums.MISSING, checksums.ALTERED}
        else VERDICT_OK
    )
    n_ignored = manifest.filter(~checksums.has_valid_checksum()).count()
    workspace.report(
        "verification",
        {
            "verdict": verdict,
            "files": status_counts,
            "ignored_manifest_rows": n_ignored,
        },
    )
    return checks


def ingest_delivery(
    input_dir: str, manifest: DataFrame, workspace: Workspace
) -> DataFrame:
    """Verify, load and deduplicate a directory of slices; write and return the validated ``corpus`` table.

    Only ``.json`` files with a matching checksum are loaded. All others, including missing files, are listed in
    ``rejected_files`` with a ``reason``. Invalid lines go to ``rejected_lines``. The latest version of each pid is
    kept, with ties broken by last file and then last line; ``origins`` records its ``file_name`` and ``n_versions``.
    ``problems`` and ``totals`` hold data quality issues and summary counts. The job is idempotent.
    """
    checks = verify_delivery(input_dir, manifest, workspace)
    failed_check = F.col("status") != checksums.OK
    is_not_json = ~F.col("file_name").endswith(".json")
    classified_files = checks.select(
        "file_name",
        F.when(failed_check, F.col("status"))
        .when(is_not_json, "not_json")
        .alias("reason"),
    )
    workspace.save("rejected_files", classified_files.dropna())

    # Ids increase within an input split, so (split offset, id) gives the line order within a file.
    line_position = F.struct("split_start", F.monotonically_increasing_id()).alias(
        "place"
    )
    lines = json_files.read_slice_lines(workspace.spark, input_dir).select(
        "file_name", "line", line_position
    )
    accepted_lines = lines.join(
        with_join_hint(classified_files.dropna(), classified_files.count()),
        "file_name",
        "left_anti",
    )
    with cached(json_files.parse_slice_lines(accepted_lines, "place")) as parsed:
        workspace.save(
            "rejected_lines", json_files.rejected_lines(parsed.drop("place"))
        )
        versions = parsed.filter(F.col("status") == json_files.LOADED).select(
            "file_name", "place", "playlist.*"
        )
        sort_order = [
            F.desc_nulls_last(name) for name in ("modified_at", "file_name", "place")
        ]
        latest_versions = top_per_group(versions, ["pid"], sort_order, 1, "age")
        version_counts = versions.groupBy("pid").agg(F.count("*").alias("n_versions"))
        lineage = latest_versions.select("pid", "file_name").join(version_counts, "pid")
        workspace.save_all(
            corpus=latest_versions.select(PLAYLIST.names), origins=lineage
        )

    corpus = workspace.read("corpus")
    run_concurrently(
        workspace.spark,
        lambda: check_corpus(corpus, workspace),
        lambda: workspace.save("totals", compute_corpus_totals(corpus)),
    )
    return corpus
