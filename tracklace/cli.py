"""Command-line interface. Each command is a function whose docstring is its help text."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tracklace.plans import (
    encoding,
    evaluation,
    ingest,
    jobs,
    maintenance,
    profiling,
    rehearsal,
    training,
)
from tracklace.plans.indexes import BucketIndex
from tracklace.plans.search import resume_search
from tracklace.queries.catalogue import REPORTS
from tracklace.session import create_session, create_local_session
from tracklace.settings import Settings
from tracklace.sources import schemas
from tracklace.sources.files import fingerprint
from tracklace.sources.inputs import (
    open_challenge,
    open_corpus,
    open_manifest,
    open_table,
)
from tracklace.sources.store import Workspace
from tracklace.sources.tables import read_stop_words
from tracklace.streaming import updates
from tracklace.streaming.batches import run_available_now, stream_parquet
from tracklace.streaming.requests import Recommender, serve_recommendations
from tracklace.streaming.slices import ingest_slices

MODELS = {
    "names": training.suggest_names,
    "artists": training.suggest_artists,
    "tracks": training.suggest_tracks,
}
UPDATE_STREAMS = {
    "versions": updates.keep_current_versions,
    "track-counts": updates.keep_track_counts,
    "daily-artists": updates.count_daily_artists,
}

ARGUMENTS = {
    "name": {
        "choices": REPORTS,
        "metavar": "name",
        "help": "a report that the list command shows",
    },
    "model": {"choices": MODELS},
    "job": {"choices": ["slices", *UPDATE_STREAMS, "requests"]},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--save": {
        "help": "a new folder for the result as Parquet; without it, the first rows are printed"
    },
    "--input": {"required": True, "help": "the folder that the files are delivered to"},
    "--output": {"required": True, "help": "the workspace of the job"},
    "--corpus": {
        "required": True,
        "help": "playlists, as a table or as JSON-lines slices",
    },
    "--challenge": {
        "required": True,
        "help": "challenge playlists, as a table or as JSON documents",
    },
    "--trials": {
        "required": True,
        "help": "whole playlists that are not in the corpus",
    },
    "--neighbours": {"required": True, "help": "a table of saved neighbour lists"},
    "--updates": {"required": True, "help": "a table of new and edited playlists"},
    "--manifest": {
        "required": True,
        "help": "checksums as md5sum writes them, or a .parquet table of them",
    },
    "--index": {"required": True, "help": "the workspace of a saved search index"},
    "--lists": {
        "required": True,
        "help": "a table of finished lists, such as recommendations",
    },
    "--withheld": {"required": True, "help": "a table of pid and track_uri"},
    "--team-info": {
        "required": True,
        "help": "the header of the submission, such as 'main,team name,contact'",
    },
    "--stop-words": {
        "help": "a Parquet table of stop words; by default, Spark's English ones"
    },
    "--search": {"choices": ["exact", "approximate"], "default": "exact"},
    "--seed-choice": {"choices": ["first", "popular", "random"], "default": "first"},
    "--max-files": {
        "type": int,
        "help": "load only this many files, the first in name order",
    },
    "--against": {"help": "for the requests job, the corpus that answers them"},
    "--files-per-batch": {"type": int, "default": 1000},
    "--follow": {
        "action": "store_true",
        "help": "keep waiting for new files; otherwise stop when all are done",
    },
}


def report(spark: SparkSession, options: Namespace) -> None:
    """Run one of the built-in reports."""
    result = REPORTS[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def verify(spark: SparkSession, options: Namespace) -> None:
    """Verify input files against the checksum manifest and list any that are missing, unlisted or modified."""
    workspace = Workspace(spark, options.output)
    ingest.verify_delivery(
        options.input, open_manifest(spark, options.manifest), workspace
    )
    if workspace.read_report("verification")["verdict"] == ingest.VERDICT_FAILED:
        raise SystemExit(
            f"Some files are missing or altered; see {workspace.table('damaged_files').path}"
        )


def intake(spark: SparkSession, options: Namespace) -> None:
    """Verify input files, load the valid slices, deduplicate playlists and validate the resulting corpus."""
    ingest.ingest_delivery(
        options.input,
        open_manifest(spark, options.manifest),
        Workspace(spark, options.output),
    )


def load_corpus(spark: SparkSession, options: Namespace) -> None:
    """Load JSON Lines slices into a table and quarantine invalid lines."""
    ingest.load_corpus(
        options.input, Workspace(spark, options.output), options.max_files
    )


def load_challenge(spark: SparkSession, options: Namespace) -> None:
    """Load challenge documents into a table and list unreadable files."""
    ingest.load_challenge(options.input, Workspace(spark, options.output))


def profile(spark: SparkSession, options: Namespace) -> None:
    """Validate a corpus and write its summary statistics and ranked counts."""
    workspace = Workspace(spark, options.output)
    corpus = open_corpus(options.corpus, workspace)
    profiling.check_corpus(corpus, workspace)
    profiling.profile_corpus(corpus, workspace).show(vertical=True)


def vectorise(spark: SparkSession, options: Namespace) -> None:
    """Write the feature vocabulary and a sparse vector for each corpus and challenge playlist."""
    workspace = Workspace(spark, options.output)
    stop_words = read_stop_words(spark, options.stop_words)
    corpus = open_corpus(options.corpus, workspace)
    challenge = open_challenge(options.challenge, workspace)
    encoding.vectorise_corpus(corpus, stop_words, workspace, _settings(options))
    encoding.vectorise_challenge(challenge, stop_words, workspace, _settings(options))


def search(spark: SparkSession, options: Namespace) -> None:
    """Find and save the nearest neighbours of the challenge playlists."""
    jobs.search_job(
        spark,
        options.corpus,
        options.challenge,
        options.output,
        **_search_options(options),
    )


def index(spark: SparkSession, options: Namespace) -> None:
    """Build and save a MinHash index of the corpus."""
    workspace = Workspace(spark, options.index)
    stop_words = read_stop_words(spark, options.stop_words)
    BucketIndex.build(
        open_corpus(options.corpus, workspace),
        stop_words,
        workspace,
        _settings(options),
    )


def refresh_index(spark: SparkSession, options: Namespace) -> None:
    """Upsert new and updated playlists into a saved index."""
    BucketIndex.load(Workspace(spark, options.index)).merge(
        open_table(spark, options.updates, schemas.PLAYLIST_UPDATE)
    )


def search_index(spark: SparkSession, options: Namespace) -> None:
    """Find and save the nearest neighbours of the challenge playlists using a saved index."""
    output = Workspace(spark, options.output)
    BucketIndex.load(Workspace(spark, options.index)).search(
        open_challenge(options.challenge, output), output
    )


def complete(spark: SparkSession, options: Namespace) -> None:
    """Reuse saved neighbour lists and search only for the challenge playlists that lack one."""
    workspace = Workspace(spark, options.output)
    stop_words = read_stop_words(spark, options.stop_words)
    corpus = open_corpus(options.corpus, workspace)
    challenge = open_challenge(options.challenge, workspace)
    saved_neighbours = open_table(spark, options.neighbours, schemas.NEIGHBOUR_LIST)
    resume_search(
        corpus, challenge, saved_neighbours, stop_words, workspace, _settings(options)
    )


def hot_tracks(spark: SparkSession, options: Namespace) -> None:
    """Rank all tracks in the saved neighbourhoods."""
    jobs.hot_tracks_job(
        spark,
        options.corpus,
        options.neighbours,
        options.output,
        settings=_settings(options),
    )


def submit(spark: SparkSession, options: Namespace) -> None:
    """Build a submission from saved neighbour lists."""
    inputs = (options.corpus, options.challenge, options.neighbours)
    jobs.submission_job(
        spark, *inputs, options.output, options.team_info, settings=_settings(options)
    )


def recommend(spark: SparkSession, options: Namespace) -> None:
    """Build a submission from the corpus and challenge set, resuming a previous run if one exists."""
    inputs = (options.corpus, options.challenge)
    jobs.recommender_job(
        spark, *inputs, options.output, options.team_info, **_search_options(options)
    )


def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the recommender on tracks held out from the test playlists."""
    workspace = Workspace(spark, options.output)
    corpus = open_corpus(options.corpus, workspace)
    test_set = open_corpus(options.trials, workspace, "input_trials")
    exact = options.search == "exact"
    scores = evaluation.evaluate(
        corpus, test_set, workspace, _settings(options), options.seed_choice, exact
    )
    scores.describe("n_neighbours", "n_held_out", "recall").show()


def rehearse(spark: SparkSession, options: Namespace) -> None:
    """Simulate the full challenge on the test playlists and score the recommendations by seed count."""
    workspace = Workspace(spark, options.output)
    stop_words = read_stop_words(spark, options.stop_words)
    corpus = open_corpus(options.corpus, workspace)
    test_set = open_corpus(options.trials, workspace, "input_trials")
    rehearsal.rehearse(corpus, test_set, stop_words, workspace, _settings(options))
    workspace.read("mean_scores").orderBy("n_seeds").show()


def score(spark: SparkSession, options: Namespace) -> None:
    """Score recommendation lists against a table of held-out tracks."""
    recommendations = open_table(spark, options.lists, schemas.FINISHED_LIST)
    held_out = open_table(spark, options.withheld, schemas.WITHHELD_TRACK)
    scores = rehearsal.score_lists(
        recommendations, held_out, _settings(options).list_length
    )
    Workspace(spark, options.output).save("scores", scores).describe(
        "r_precision", "ndcg", "clicks"
    ).show()


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a model, predict on the test playlists and compare the results with a baseline."""
    workspace = Workspace(spark, options.output)
    corpus = open_corpus(options.corpus, workspace)
    test_set = open_corpus(options.trials, workspace, "input_trials")
    MODELS[options.model](corpus, test_set, workspace)


def themes(spark: SparkSession, options: Namespace) -> None:
    """Cluster the playlists into broad themes."""
    workspace = Workspace(spark, options.output)
    training.discover_themes(open_corpus(options.corpus, workspace), workspace)
    workspace.read("themes").orderBy("theme").show(truncate=70)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge updates into the stored corpus and refresh its vocabulary. The first run stores the given corpus."""
    workspace = Workspace(spark, options.output)
    if not workspace.table("corpus").version:
        maintenance.store_corpus(open_corpus(options.corpus, workspace), workspace)
    maintenance.merge_updates(
        open_table(spark, options.updates, schemas.PLAYLIST_UPDATE), workspace
    )
    maintenance.refresh_vocabulary(workspace, _settings(options))


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the JSON slices, or the Parquet updates or requests, that land in a directory."""
    workspace = Workspace(spark, options.output)
    batch_size = options.files_per_batch
    if options.job == "slices":
        writer = ingest_slices(options.input, workspace, batch_size)
    elif options.job in UPDATE_STREAMS:
        input_stream = stream_parquet(
            spark, options.input, schemas.PLAYLIST_UPDATE, batch_size
        )
        writer = UPDATE_STREAMS[options.job](input_stream, workspace)
    elif options.against:
        stop_words = read_stop_words(spark, options.stop_words)
        settings = _settings(options)
        model_workspace = Workspace(
            spark,
            options.output,
            fingerprint(spark, [options.against], sorted(stop_words), settings),
        )
        recommender = Recommender.prepare(
            open_corpus(options.against, model_workspace),
            stop_words,
            model_workspace,
            settings,
        )
        input_stream = stream_parquet(
            spark, options.input, schemas.CHALLENGE_PLAYLIST, batch_size
        )
        writer = serve_recommendations(input_stream, recommender, workspace)
    else:
        raise SystemExit("The requests job needs --against.")

    if options.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    report: ["name", "--data", "--save"],
    verify: ["--input", "--manifest", "--output"],
    intake: ["--input", "--manifest", "--output"],
    load_corpus: ["--input", "--output", "--max-files"],
    load_challenge: ["--input", "--output"],
    profile: ["--corpus", "--output"],
    vectorise: ["--corpus", "--challenge", "--output", "--stop-words"],
    search: ["--corpus", "--challenge", "--output", "--search", "--stop-words"],
    index: ["--corpus", "--index", "--stop-words"],
    refresh_index: ["--index", "--updates"],
    search_index: ["--index", "--challenge", "--output"],
    complete: ["--corpus", "--challenge", "--neighbours", "--output", "--stop-words"],
    hot_tracks: ["--corpus", "--neighbours", "--output"],
    submit: ["--corpus", "--challenge", "--neighbours", "--output", "--team-info"],
    recommend: [
        "--corpus",
        "--challenge",
        "--output",
        "--team-info",
        "--search",
        "--stop-words",
    ],
    evaluate: ["--corpus", "--trials", "--output", "--seed-choice", "--search"],
    rehearse: ["--corpus", "--trials", "--output", "--stop-words"],
    score: ["--lists", "--withheld", "--output"],
    train: ["model", "--corpus", "--trials", "--output"],
    themes: ["--corpus", "--output"],
    merge: ["--corpus", "--updates", "--output"],
    stream: [
        "job",
        "--input",
        "--output",
        "--against",
        "--stop-words",
        "--files-per-batch",
        "--follow",
    ],
}
CONFIGURABLE_COMMANDS = (
    vectorise,
    search,
    index,
    complete,
    hot_tracks,
    submit,
    recommend,
    evaluate,
    rehearse,
    score,
    merge,
    stream,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "tracklace", description="Playlist analysis and continuation on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made reports.").set_defaults(
        run=None
    )
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        if command in CONFIGURABLE_COMMANDS:
            setting_names = ", ".join(field.name for field in fields(Settings))
            subparser.add_argument(
                "--set",
                type=_setting,
                action="append",
                default=[],
                metavar="NAME=N",
                help=setting_names,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    if options.run is None:
        for name, report_fn in REPORTS.items():
            print(f"{name:31}{report_fn.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tracklace").setLevel(logging.INFO)
    options.run(
        create_local_session(options.local) if options.local else create_session(),
        options,
    )
    return 0


def _setting(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    if name not in {field.name for field in fields(Settings)} or not value.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a setting and a whole number"
        )
    return name, int(value)


def _settings(options: Namespace) -> Settings:
    return Settings(**dict(options.set))


def _search_options(options: Namespace) -> dict:
    return {
        "stop_words": options.stop_words,
        "exact": options.search == "exact",
        "settings": _settings(options),
    }
