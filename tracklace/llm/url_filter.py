"""Filter the pages of a corpus by URL alone.

Explicit rules take precedence. Other URLs are classified by multinomial naive Bayes over the words of the host and
path, after names such as ``bestonlinecasino`` have been segmented into words. No labelled pages are needed: hosts
containing a *seed word* are the positive (block) examples and all others the negative (allow) ones, so words that
co-occur with the seeds also raise a URL's block score. A blocklist of any size can supply more positive examples.

Segmentation and scoring run once per distinct host and distinct normalised path, and each word counts once per
host. A host with a third of all pages therefore neither skews a task nor biases the model.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.llm.segmentation import Segmenter
from tracklace.llm.texts import text_or_empty, with_substring_matches, words_within
from tracklace.operators.joins import lookup_join
from tracklace.scratch import materialise, materialise_and_count

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, pornography, pill and piracy sites.
SEED_WORDS = tuple("""
    casino casinos bet bets betting poker slots jackpot roulette gambling
    adult porn porno xxx sex escort escorts nude hentai
    pills viagra cialis steroids payday warez keygen
    """.split())

# Common words in site names, and harmless words that contain a seed word as a substring.
SITE_WORDS = tuple("""
    www blog mail news shop store forum wiki docs web site online net home page best top free cheap buy win live hot
    my the and for get now new big world city club games play bonus money video music book books school example
    better between beta alphabet alphabets diabetes elizabeth tibet essex sussex middlesex spills adulthood specialist
    """.split())

# Minimum relative frequency of each of the words above in the unigram model.
LISTED_WORD_SHARE = 1e-4

# Interpolation weight of the pooled word distribution in each class's distribution.
SMOOTHING = 0.1

NARROW_ROW_BYTES = 16


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    word_counts: Mapping[str, int],
    seed_words: Sequence[str] = SEED_WORDS,
    threshold: float = 0.5,
    unwanted_hosts: DataFrame | None = None,
    rare_words: DataFrame | None = None,
) -> DataFrame:
    """Classify every page as ``allow`` or ``block``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path extends to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A URL with no letters in
    either scores 0, as do all URLs if no host contains a seed word. Null and duplicate ids are preserved. Empty input
    returns no rows.

    Args:
        pages: ``page_id`` and ``url``.
        rules: The verdict for each ``host/path``. A rule matches its host and all subdomains by path prefix.
            The longest rule wins, with ties broken by the longer host.
        word_counts: The unigram model for segmenting names, such as ``texts.count_common_words`` of the pages' text.
        threshold: The ``block_score`` above which a page with no matching rule is blocked.
        unwanted_hosts: Lowercase ``host`` values to use as extra positive examples if they occur in ``pages``. They
            train the model but do not act as rules. Null and duplicate rows have no effect.
        rare_words: Additional ``word`` and count ``n`` rows for the unigram model, such as the output of
            ``texts.count_repeated_words``. The table can be any size.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule`` or null, ``verdict``, the model's probability
        ``block_score``, and ``host_words``.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lower_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    urls = pages.select("page_id", lower_host.alias("host"), path.alias("path"))
    urls = materialise(
        urls.withColumns(
            {
                "host_name": _extract_letter_runs("host"),
                "path_name": _extract_letter_runs("path"),
            }
        )
    )

    distinct_names = urls.select(
        F.explode(F.array("host_name", "path_name")).alias("name")
    ).distinct()
    segmented = _segment_names(
        distinct_names, word_counts, rare_words, [*seed_words, *SITE_WORDS]
    )
    names, n_names = materialise_and_count(segmented, _estimate_row_weight("name"))

    weights, n_weights, prior = _fit_word_weights(
        _extract_host_words(urls, names, n_names, seed_words, unwanted_hosts)
    )
    words = names.withColumn("word", F.explode_outer("words"))
    weighted = lookup_join(
        words, weights, "word", spread_by="name", how="left", n_rows=n_weights
    )
    name_weights = materialise(
        names.join(
            weighted.groupBy("name").agg(F.sum("weight").alias("weight")), "name"
        )
    )
    for part in ("host", "path"):
        lookup = name_weights.toDF(f"{part}_name", f"{part}_words", f"{part}_weight")
        urls = lookup_join(
            urls, lookup, f"{part}_name", spread_by="page_id", n_rows=n_names
        )

    log_odds = prior + F.coalesce(
        F.col("host_weight") + F.col("path_weight"), "host_weight", "path_weight"
    )
    block_score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    scored = urls.withColumns(
        {"block_score": block_score, "fit": _match_longest_rule(rules)}
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "block_score",
        "host_words",
    )


def _estimate_row_weight(column: str) -> Column:
    """Estimate row size in units of ``NARROW_ROW_BYTES``, to avoid broadcasting a table with few but large rows."""
    return F.ceil((F.octet_length(column) + 1) / NARROW_ROW_BYTES)


def _extract_letter_runs(column: str) -> Column:
    """URL-decode ``column`` and return its runs of letters, lowercased and separated by spaces."""
    decoded = F.url_decode(F.regexp_replace(column, r"%(?!\p{XDigit}{2})", " "))
    return F.trim(F.regexp_replace(F.lower(decoded), r"\P{L}+", " "))


def _segment_names(
    names: DataFrame,
    counts: Mapping[str, int],
    rare_words: DataFrame | None,
    listed_words: list[str],
) -> DataFrame:
    """Segment each ``name`` into ``words`` with a unigram model of ``counts``, ``rare_words`` and ``listed_words``."""
    n_rare = n_rare_occurrences = 0
    if rare_words is not None:
        is_listed = F.col("word").isin(listed_words)
        rare_words = rare_words.select("word", "n")
        counts, rare_words = {
            **dict(rare_words.filter(is_listed).collect()),
            **counts,
        }, rare_words.filter(~is_listed)
        n_rare, n_rare_occurrences = rare_words.agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
        ).first()
    if n_rare:
        names = with_substring_matches(names, "name", rare_words, n_rare)
    min_count = max(
        1.0, LISTED_WORD_SHARE * (sum(counts.values()) + n_rare_occurrences)
    )
    base_segmenter = Segmenter(
        {
            **counts,
            **{word: max(counts.get(word, 0), min_count) for word in listed_words},
        },
        n_rare_occurrences,
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segmenter = (
                base_segmenter.knowing(words_within(batch))
                if n_rare
                else base_segmenter
            )
            runs = [name.split() for name in batch["name"].to_pylist()]
            words_by_run = {run: segmenter.split(run) for run in set().union(*runs)}
            words = [
                [word for run in name_runs for word in words_by_run[run]]
                for name_runs in runs
            ]
            yield batch.select(["name"]).append_column(
                "words", pa.array(words, pa.list_(pa.string()))
            )

    return names.mapInArrow(segment_batches, "name string, words array<string>")


def _extract_host_words(
    urls: DataFrame,
    names: DataFrame,
    n_names: int,
    seed_words: Sequence[str],
    unwanted_hosts: DataFrame | None,
) -> DataFrame:
    """Return one row per ``host`` and distinct ``word`` in its URLs, with the host's ``is_unwanted`` label."""
    host_paths = urls.select("host", "host_name", "path_name").distinct()
    for part, salt_column in (("host", "path_name"), ("path", "host")):
        lookup = names.toDF(f"{part}_name", f"{part}_words")
        host_paths = lookup_join(
            host_paths, lookup, f"{part}_name", spread_by=salt_column, n_rows=n_names
        )
    is_unwanted = F.exists("host_words", lambda word: word.isin(*seed_words))
    if unwanted_hosts is not None:
        blocklist = unwanted_hosts.select(
            "host", F.lit(True).alias("listed")
        ).distinct()
        host_paths = lookup_join(
            host_paths, blocklist, "host", spread_by="path_name", how="left"
        )
        is_unwanted |= F.col("listed").isNotNull()
    word = F.explode(F.concat("host_words", "path_words")).alias("word")
    return materialise(
        host_paths.select("host", is_unwanted.alias("is_unwanted"), word).distinct()
    )


def _fit_word_weights(host_words: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the log-odds ``weight`` of each ``word``, that table's size-weighted row count, and the prior log-odds."""
    class_counts = host_words.groupBy("is_unwanted").agg(
        F.count("*").alias("n_uses"), F.count_distinct("host").alias("n_hosts")
    )
    totals = {row.is_unwanted: row for row in class_counts.collect()}
    if True not in totals:
        return host_words.select("word", F.lit(0.0).alias("weight")).limit(0), 0, 0.0

    def estimate_likelihood(label: bool) -> Column:
        class_freq = F.count_if(F.col("is_unwanted") == label) / (
            totals[label].n_uses if label in totals else 1
        )
        return (1 - SMOOTHING) * class_freq + SMOOTHING * F.count("*") / sum(
            row.n_uses for row in totals.values()
        )

    weights = host_words.groupBy("word").agg(
        F.log(estimate_likelihood(True) / estimate_likelihood(False)).alias("weight")
    )
    n_allowed = totals[False].n_hosts if False in totals else 0
    return *materialise_and_count(weights, _estimate_row_weight("word")), log(
        (totals[True].n_hosts + 1) / (n_allowed + 1)
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` that matches ``host`` and ``path``, with its ``verdict``."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        parts = re.fullmatch(r"([^/A-Z]+)(/.*)", rule)
        if not parts or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule {rule} must be a lower-case host and a path, and say allow or block"
            )
        is_match = F.concat(F.lit("."), "host").endswith(f".{parts[1]}") & F.col(
            "path"
        ).startswith(parts[2])
        cases.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule string, verdict string>"))
