"""Detect and mask credentials in documents.

Three base patterns are reported regardless of guessability. Other values in a credential context are reported only if
they are hard to guess, which separates real passwords from placeholders and ordinary words that follow a keyword.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklace.llm.guess_cost import COMMON_WORDS, LEET_TRANSLATION, GuessCostEstimator
from tracklace.llm.texts import (
    map_texts,
    split_batches,
    prepare_task_input,
    with_substring_matches,
    words_within,
)
from tracklace.operators.ranking import rank_rows


class SecretPattern(NamedTuple):
    """A pattern for one kind of secret. ``shortest`` is the minimum length of a match's ``value`` group."""

    kind: str
    regex: str
    shortest: int


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)

HARD_TO_GUESS = "hard_to_guess"

# Credential contexts: assignments, SQL, prose, XML, command-line options, authorisation headers and URLs.
# Quoted values are matched first, so that a value containing spaces is scored and masked as a whole.
KEYWORD_REGEX = r"(?i:pass(?:word|wd|phrase|code|wort)|\bpass|pwd|secret|token|credentials?|(?:api|access|private|secret)[_ -]?key)"
VALUE_REGEX = r"""["']?(?P<value>[^\s"']*[^\s"'.,;:)])"""
ASSIGNMENT_REGEX = (
    rf"""{KEYWORD_REGEX}["']?(?:[ \t]*(?:=>|:=|[:=])[ \t]*| (?:is|was):? )"""
)
QUOTED_VALUE_PREFIX_REGEX = (
    rf"(?:{ASSIGNMENT_REGEX}|--{KEYWORD_REGEX} |PASSWORD |(?i:identified by) )"
)
CREDENTIAL_CONTEXT_REGEXES = (
    *(
        rf"{QUOTED_VALUE_PREFIX_REGEX}{quote}(?P<value>[^{quote}\r\n]+){quote}"
        for quote in "\"'"
    ),
    rf"{ASSIGNMENT_REGEX}{VALUE_REGEX}",
    rf"{KEYWORD_REGEX}>(?P<value>[^\s<>]+)</",
    rf"--{KEYWORD_REGEX} {VALUE_REGEX}",
    rf" (?:-u|--user) [^\s:/]+:{VALUE_REGEX}",
    rf"(?:Bearer|Authorization: Basic) {VALUE_REGEX}",
    r"://[^\s/:@]+:(?P<value>[^\s/@]+)@",
)

VALUE_REGEXES = (
    *(pattern.regex for pattern in BASE_PATTERNS),
    *CREDENTIAL_CONTEXT_REGEXES,
)

# Texts that do not match this have no findings. It runs on whole batches, so few texts reach the per-row Python code.
PREFILTER_REGEX = "|".join(regex.replace("?P<value>", "?:") for regex in VALUE_REGEXES)

FINDINGS_SCHEMA = "findings array<struct<kind string, start long, end long, log10_guesses double, segments array<string>>>"


class Finding(NamedTuple):
    """A secret at code point offsets ``[start, end)``, with the guess cost and ``segments`` of its value."""

    kind: str
    start: int
    end: int
    log10_guesses: float
    segments: list[str]


def scan_secrets(
    docs: DataFrame,
    words: Iterable[str] = (),
    min_log10_guesses: float = 8.0,
    mask: str = "<SECRET>",
    rare_words: DataFrame | None = None,
) -> DataFrame:
    """Find and mask secrets in every text. Only candidate texts are shuffled, and only when using ``rare_words``.

    A base finding spans the full match of its pattern and may overlap findings of other kinds. A ``hard_to_guess``
    finding spans a value not already fully covered. Findings are sorted by start offset, then by pattern order. Null
    and empty texts have no findings. Null and duplicate ids are passed through. Empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        words: Lowercase words an attacker would try, most likely first, e.g. from ``texts.count_common_words``.
        min_log10_guesses: Minimum guess cost for reporting a value found in a credential context.
        mask: Replacement for each contiguous span of secrets in ``masked_text``.
        rare_words: Additional ``word`` rows with counts ``n``, e.g. from ``texts.count_repeated_words``. They are
            ranked after ``words``, by descending count and then by word. The table can be any size.

    Returns:
        One row per input row, with ``doc_id``, ``findings`` and ``masked_text`` (null if there are no findings).
    """
    base_estimator = GuessCostEstimator(words)
    output_ddl = f"{FINDINGS_SCHEMA}, masked_text string"

    def scan_texts(
        texts: pa.Array, estimator: GuessCostEstimator = base_estimator
    ) -> dict[str, list]:
        findings = [[]] * len(texts)
        masked = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_REGEX)
        ).to_pylist():
            text = texts[row].as_py()
            if row_findings := _find_secrets(text, estimator, min_log10_guesses):
                findings[row], masked[row] = row_findings, mask.join(
                    _split_around_findings(text, row_findings)
                )
        return {"findings": findings, "masked_text": masked}

    if rare_words is None or rare_words.isEmpty():
        return map_texts(docs, ["doc_id"], scan_texts, output_ddl)

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = scan_texts(
                batch["text"], base_estimator.followed_by(words_within(batch))
            )
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], **results}, schema=arrow_schema
            )

    ranked = rank_rows(
        rare_words.where(~F.col("word").isin(COMMON_WORDS)),
        [F.desc("n"), "word"],
        "rank",
    )
    candidates = map_texts(
        docs, ["doc_id"], _candidates, "text string, plain_values string"
    )
    with_ranks = with_substring_matches(
        candidates, "plain_values", ranked.rows.select("word", "rank"), ranked.size
    )
    return prepare_task_input(with_ranks, "doc_id", "words_within").mapInArrow(
        scan_partition, schema
    )


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated string of ``kind:start:end`` entries."""
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")


def _candidates(texts: pa.Array) -> dict[str, object]:
    """Blank out texts that fail the prefilter, and extract the normalised values ``_find_secrets`` may score."""
    is_candidate = pc.match_substring_regex(texts, PREFILTER_REGEX)
    normalised_values = [None] * len(texts)
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        text = texts[row].as_py()
        values = {
            match["value"]
            for regex in VALUE_REGEXES
            for match in re.finditer(regex, text, re.ASCII)
        }
        normalised_values[row] = " ".join(sorted(values)).translate(LEET_TRANSLATION)
    return {
        "text": pc.if_else(is_candidate, texts, ""),
        "plain_values": normalised_values,
    }


def _find_secrets(
    text: str, estimator: GuessCostEstimator, min_log10_guesses: float
) -> list[Finding]:
    findings, covered = [], bytearray(len(text))

    def add_finding(
        kind: str, start: int, end: int, estimate: tuple[float, list[str]]
    ) -> None:
        findings.append(Finding(kind, start, end, *estimate))
        covered[start:end] = b"\1" * (end - start)

    for pattern in BASE_PATTERNS:
        for match in re.finditer(pattern.regex, text, re.ASCII):
            if len(match["value"]) >= pattern.shortest:
                add_finding(
                    pattern.kind, *match.span(), estimator.cheapest(match["value"])
                )
    for context_regex in CREDENTIAL_CONTEXT_REGEXES:
        for match in re.finditer(context_regex, text, re.ASCII):
            is_new = covered.find(0, *match.span("value")) >= 0
            if (
                is_new
                and (estimate := estimator.cheapest(match["value"]))[0]
                >= min_log10_guesses
            ):
                add_finding(HARD_TO_GUESS, *match.span("value"), estimate)
    return sorted(findings, key=lambda finding: finding.start)


def _split_around_findings(text: str, findings: list[Finding]) -> Iterator[str]:
    """Yield the text before, between and after ``findings``, merging overlapping and adjacent spans."""
    yield text[: findings[0].start]
    span_end = findings[0].end
    for finding in findings[1:]:
        if finding.start > span_end:
            yield text[span_end : finding.start]
        span_end = max(span_end, finding.end)
    yield text[span_end:]
