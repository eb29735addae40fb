"""Test base findings against reference regexes, and guess cost estimation. All credentials here are fake test data."""

import hashlib
import re
from functools import cache

import pytest

from tests.comparisons import rows
from tests.llm.answers import read_column_by_id
from tests.llm.corpora import (
    document,
    documents,
    make_edge_case_documents,
    write_corpus,
)
from tracklace.llm import guess_cost, queries
from tracklace.llm.guess_cost import GuessCostEstimator
from tracklace.llm.secret_scan import scan_secrets
from tracklace.llm.texts import count_common_words, count_repeated_words
from tracklace.operators import joins

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef01234567"
TEXTS_WITH_SECRETS = [
    f'\U0001f3a7 é token = "{HEX}" and {ACCESS_KEY}, {ACCESS_KEY[:-1]} {HEX[:-1]} {HEX.upper()}',
    f"'API_KEY'  :'{ACCESS_KEY}{HEX}' apikey=abcde passwd=abcdef",
    "token=token=abcdef secret=token:abcdefgh to\u212aen=abcdefgh password\t=abcdefgh",
    "f" * 100_000,
]


def reference_findings(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (regex, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    spans_csv = ",".join(span for *_, span in spans)
    return (
        *[spans_csv.count(kind) for kind in REFERENCE_PATTERNS],
        hashlib.sha256(spans_csv.encode()).hexdigest(),
        spans_csv,
    )


@pytest.fixture
def planted_dir(tmp_path):
    return write_corpus(
        tmp_path,
        make_edge_case_documents()
        + [document(500 + n, text) for n, text in enumerate(TEXTS_WITH_SECRETS)],
        True,
    )


@pytest.mark.parametrize("tables", ["planted_dir", "sample_dir"])
def test_base_findings_match_reference_regexes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = [
        (
            *row,
            ",".join(
                span
                for span in spans.split(",")
                if span.split(":")[0] in REFERENCE_PATTERNS
            ),
        )
        for *row, spans in rows(queries.secret_findings(spark, data_dir))
    ]
    assert actual == [
        (doc_id, *reference_findings(text))
        for doc_id, text in sorted(read_column_by_id(data_dir).items())
    ]


def test_masks_hard_to_guess_values_but_not_placeholders(spark):
    expected_by_text = {
        "my password is x7#Qp!z2Lm.": "my password is <SECRET>.",
        "db://admin:Zk3$v9Qw1x@host --pwd 'j8&Hq2_Ppx0'": "db://admin:<SECRET>@host --pwd '<SECRET>'",
        "passwd=k3Jq9x!7Tz#4 end": "<SECRET> end",
        f"token={HEX} then {HEX}": "<SECRET> then <SECRET>",
        "The password is required. pwd: your_password_here, passphrase = ****************": None,
        "pwd: qwertyuiop1987 and the secret is kaleidoscopes": None,
    }
    findings_df = scan_secrets(
        documents(spark, dict(enumerate(expected_by_text))), words=["kaleidoscopes"]
    )
    assert rows(findings_df, "doc_id", "masked_text") == list(
        enumerate(expected_by_text.values())
    )


def test_rare_word_is_not_flagged_in_large_corpus(spark, tmp_path):
    # The credentials are fake test data.
    texts = [
        "the secret is kaleidoscopes",
        "kaleidoscopes",
        "pwd: x7#Qp!z2Lm",
        "so " * 1_100_000,
    ]
    findings_df = queries.secret_findings(
        spark, write_corpus(tmp_path, [document(*row) for row in enumerate(texts)])
    )
    assert rows(findings_df.filter("spans != ''"), "doc_id", "spans") == [
        (2, "hard_to_guess:5:15")
    ]


def test_rare_word_join_matches_in_memory_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    # The credentials are fake test data.
    texts = [
        "token=x9M4rmalade-zebrazebra",
        "pwd: 9#\U0001f3a7übermut%x8dragon",
        "f" * 100_000,
        None,
    ]
    texts += ["so " * 50 + "marmalade übermut dragon zebra zebra " * 2]
    docs = documents(
        spark, [document(n % 2 or None, text) for n, text in enumerate(texts)]
    )
    common_words, rare_words = count_repeated_words(docs, one_in=2)
    actual_df = scan_secrets(docs, common_words, rare_words=rare_words)
    expected_df = scan_secrets(docs, count_common_words(docs))
    assert list(common_words) == ["so"] and sorted(
        actual_df.collect(), key=str
    ) == sorted(expected_df.collect(), key=str)


def test_masks_entire_quoted_values_and_secrets_in_markup_and_commands(spark):
    expected_by_text = {
        'passphrase = "Zk3$v9 it\'s Qw1x!" # "note"': 'passphrase = "<SECRET>" # "note"',
        "secret: 'abcdef x7#Q p!z2' end": "<SECRET>' end",
        "CREATE USER ann IDENTIFIED BY 'v9$Qw 1xZk3';": "CREATE USER ann IDENTIFIED BY '<SECRET>';",
        "<dbPassword>j8&Hq2_Ppx0</dbPassword>": "<dbPassword><SECRET></dbPassword>",
        "curl -u ann:x7#Qp!z2Lm host": "curl -u ann:<SECRET> host",
        'pwd = "your password here" <password>changeme</password> run --user 1000:1000': None,
        'pwd = "not\nx7#Qp!z2Lm"': None,
        "pwd=x " + "token>" * 50_000: None,
    }
    findings_df = scan_secrets(documents(spark, dict(enumerate(expected_by_text))))
    assert rows(findings_df, "doc_id", "masked_text") == list(
        enumerate(expected_by_text.values())
    )


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("xk9xk9xk9xk9", ["repeat"]),
        ("zxcvbnmMonkey", ["keyboard", "word"]),
        ("q7Zk%vsunshine", ["brute_force", "word"]),
    ],
)
def test_each_pattern_is_recognised(value, kinds):
    assert GuessCostEstimator().cheapest(value)[1] == kinds


@pytest.mark.parametrize(
    "value",
    [
        "passwordpassword2001",
        "19991999qwer-test",
        "aaaa1qaz2wsxnotnone",
        "mykeyisnotset01011970",
    ],
)
def test_finds_minimum_cost_segmentation(value):
    estimator = GuessCostEstimator()
    normalised = value.translate(guess_cost.LEET_TRANSLATION)
    segments = [
        *guess_cost._match_dates(value),
        *guess_cost._match_keyboard_walks(value),
        *estimator._repeats(value),
    ]
    segments += [
        word
        for start in range(len(value))
        for word in estimator._words(value, normalised, start)
    ]

    @cache
    def enumerate_costs(start: int) -> set[float]:
        if start == len(value):
            return {0}
        steps = [
            (end, cost + guess_cost.PATTERN_COST)
            for segment_start, end, _, cost in segments
            if segment_start == start
        ]
        steps.append(
            (
                start + 1,
                (
                    guess_cost.SEPARATOR_COST
                    if value[start] == "-"
                    else guess_cost.CHARACTER_COST
                ),
            )
        )
        return {
            round(cost + suffix_cost, 9)
            for end, cost in steps
            for suffix_cost in enumerate_costs(end)
        }

    assert estimator.cheapest(value)[0] == pytest.approx(min(enumerate_costs(0)))
