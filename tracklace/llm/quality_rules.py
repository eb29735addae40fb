"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

An outlier in one source can be normal in another: code is full of symbols, and German has long words. Each signal
therefore gets a quantile sketch per *stratum*, a (language, source) pair, and a document is rejected only if it falls
far outside its stratum's interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a clean source.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.llm.selection import filter_documents, row_key
from tracklace.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from tracklace.llm.texts import WORD_PATTERN, text_or_empty, extract_words
from tracklace.operators.joins import lookup_join
from tracklace.scratch import materialise, materialise_and_count

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
DIGIT_PATTERN = r"\p{N}"
PUNCTUATION_PATTERN = r"[\p{P}\p{S}]"
PLAIN_TEXT_PATTERN = r"[a-z\x20]+"

# Base rules, applied in every stratum.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

QUANTILES = {"d1": 0.1, "q1": 0.25, "q3": 0.75, "d9": 0.9}


class Signal(NamedTuple):
    """A ratio of two counts from ``measure`` that is checked against adaptive limits.

    Attributes:
        least_spread: Minimum spread, used when the IQR is smaller. Without it, a stratum in which most documents have
            no symbols would reject every document that has one.
        two_sided: Whether low values are rejected as well as high ones.
        tail_spread: Cap on the interdecile range, which replaces a smaller IQR because quartiles miss traits found in
            only a minority of documents. The cap stops a large share of low-quality text from inflating the limits.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False
    tail_spread: float = 0.0


SIGNALS = (
    Signal("symbols_per_word", "n_symbols", "n_words", 0.03, tail_spread=0.06),
    Signal("duplicate_line_share", "n_dup_lines", "n_lines", 0.12, tail_spread=0.15),
    Signal("capital_share", "n_capitals", "word_chars", 0.05, tail_spread=0.1),
    Signal("digit_share", "n_digits", "word_chars", 0.14, tail_spread=0.2),
    Signal("punctuation_share", "n_punctuation", "word_chars", 0.05, tail_spread=0.1),
    Signal("echoed_word_share", "n_echoed_words", "n_words", 0.06, tail_spread=0.12),
    Signal("mean_word_length", "word_chars", "n_words", 1.0, two_sided=True),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_stratum: int = 100,
) -> DataFrame:
    """Compute metrics for every document and check them against the base rules and its stratum's limits.

    A null language or source is treated as a regular value. Null and empty texts have all counts 0 and fail the base
    rules. Every row is evaluated and counted, even with a null or duplicate id. Limits are inclusive. Empty input
    returns no rows.

    Args:
        docs: DataFrame with ``doc_id``, ``text``, ``lang`` and ``source``.
        signals: The ratios to compute limits for.
        iqr_multiplier: Allowed distance beyond the quartiles, in multiples of the adjusted IQR; see ``Signal``.
        min_stratum: A stratum with fewer values falls back to its language's limits, then to corpus-wide limits.

    Returns:
        The columns from ``measure``, the names of the signals that are ``out_of_range``, and the ``kept`` flag.
    """
    metrics = materialise(measure(docs))
    limits, n_limits = materialise_and_count(
        compute_adaptive_limits(metrics, signals, iqr_multiplier, min_stratum),
        F.size("limits"),
    )
    with_limits = lookup_join(
        metrics.withColumn("stratum", _stratum()),
        limits,
        "stratum",
        "row_key",
        "left",
        n_limits,
    )

    def is_out_of_range(name: Column, value: Column) -> Column:
        return ~value.between(
            F.col("limits")[name]["low"], F.col("limits")[name]["high"]
        )

    out_of_range = F.map_keys(F.map_filter(_signal_values(signals), is_out_of_range))
    evaluated = with_limits.select(*metrics.columns, out_of_range.alias("out_of_range"))
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_range") == 0)
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    return filter_documents(docs, evaluate_quality(docs))


def measure(docs: DataFrame) -> DataFrame:
    """Compute each text's counts and ``base_failed`` flag. All expressions are row-level, so there is no shuffle.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of an earlier line, ``n_repeat_words``
    counts words covered by a repeated n-gram of ``REPEAT_WINDOW`` words, and ``n_echoed_words`` counts words equal to
    the previous word.
    """
    text = text_or_empty()
    # Most characters match no counted class, so strip them once and scan only the remainder for each count.
    special_chars = F.regexp_replace(text, PLAIN_TEXT_PATTERN, "")
    lines = F.filter(F.split(text, r"\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("marks", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("marks", F.lit(UPPERCASE_PATTERN)),
        "n_digits": F.regexp_count("marks", F.lit(DIGIT_PATTERN)),
        "n_punctuation": F.regexp_count("marks", F.lit(PUNCTUATION_PATTERN)),
        "n_echoed_words": F.size(
            F.filter("words", lambda word, idx: word == F.get("words", idx - 1))
        ),
    }
    doc_cols = ["doc_id", "lang", "source"]
    parsed = docs.select(
        *doc_cols,
        row_key(),
        special_chars.alias("marks"),
        extract_words(text).alias("words"),
        lines.alias("lines")
    )
    metrics = parsed.select(
        *doc_cols,
        "row_key",
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def compute_adaptive_limits(
    metrics: DataFrame,
    signals: Sequence[Signal],
    iqr_multiplier: float,
    min_stratum: int,
) -> DataFrame:
    """Compute the ``limits`` of each ``stratum``: a map from signal name to its ``low`` and ``high`` bounds."""
    values = metrics.select(
        "lang", "source", F.explode(_signal_values(signals)).alias("signal", "value")
    )
    sketches = materialise(
        build_sketches(values, ["lang", "source", "signal"], "value")
    )

    def compute_quantiles(name: str, *keys: str) -> DataFrame:
        estimates = estimate_quantiles(merge_sketches(sketches, keys), keys, QUANTILES)
        return estimates.select(*keys, F.struct("n_values", *QUANTILES).alias(name))

    join_key = F.struct("lang", "signal").alias("pool")
    stratum_stats = compute_quantiles("own", "lang", "source", "signal").select(
        "*", join_key
    )
    lang_stats = compute_quantiles("of_language", "lang", "signal").select(
        join_key, "of_language"
    )
    all_stats = stratum_stats.join(lang_stats, "pool").join(
        F.broadcast(compute_quantiles("of_corpus", "signal")), "signal"
    )

    eligible_stats = [
        F.when(F.col(name)["n_values"] >= min_stratum, F.col(name))
        for name in ("own", "of_language")
    ]
    quantiles = F.coalesce(*eligible_stats, "of_corpus")
    min_spread = _build_signal_map(signals, lambda signal: F.lit(signal.least_spread))[
        F.col("signal")
    ]
    tail_spread = _build_signal_map(signals, lambda signal: F.lit(signal.tail_spread))[
        F.col("signal")
    ]
    interdecile_range = F.least(quantiles["d9"] - quantiles["d1"], tail_spread)
    margin = iqr_multiplier * F.greatest(
        quantiles["q3"] - quantiles["q1"], interdecile_range, min_spread
    )
    is_two_sided = F.col("signal").isin(
        [signal.name for signal in signals if signal.two_sided]
    )
    low = F.when(is_two_sided, quantiles["q1"] - margin).otherwise(0.0)
    high = quantiles["q3"] + margin
    entry = F.struct("signal", F.struct(low.alias("low"), high.alias("high")))
    return all_stats.groupBy(_stratum().alias("stratum")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("limits")
    )


def _stratum() -> Column:
    return F.struct("lang", "source")


def _build_signal_map(
    signals: Sequence[Signal], value_fn: Callable[[Signal], Column]
) -> Column:
    return F.map_from_arrays(
        F.lit([signal.name for signal in signals]), F.array(*map(value_fn, signals))
    )


def _signal_values(signals: Sequence[Signal]) -> Column:
    return _build_signal_map(
        signals, lambda signal: F.try_divide(signal.count, signal.per)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Most texts have no duplicate window hashes and short-circuit to 0. Otherwise the windows are sorted and compared by
    value, so hash collisions cannot affect the result and a long text costs O(n log n).
    """

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def has_equal_neighbour(entry: Column, idx: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, idx - 1)["window"],
                F.get(sorted_entries, idx + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, has_equal_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, idx: F.least(
                F.get(starts, idx + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def build_entry(start: Column) -> Column:
        window = F.concat_ws(" ", *[words[start + n] for n in range(REPEAT_WINDOW)])
        return F.struct(window.alias("window"), start.alias("start"))

    def count_repeats(hashes: Column) -> Column:
        entries = F.transform(F.sequence(F.lit(0), n_windows - 1), build_entry)
        may_repeat = F.size(F.array_distinct(hashes)) < n_windows
        return F.when(
            may_repeat,
            _evaluate_once(
                _evaluate_once(F.sort_array(entries), find_repeat_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    n_windows = F.size(words) - REPEAT_WINDOW + 1
    windows = F.arrays_zip(
        *[F.slice(words, n + 1, n_windows) for n in range(REPEAT_WINDOW)]
    )
    return F.when(
        n_windows > 1,
        _evaluate_once(
            F.transform(windows, lambda window: F.xxhash64(window)), count_repeats
        ),
    ).otherwise(0)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), fn)[0]
