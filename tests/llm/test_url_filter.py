"""Test URL parsing and rule matching against SQL, word segmentation against brute force, and model generalisation."""

from itertools import product
from math import log

import pytest

from tests.builders import create_df, write_parquet
from tests.comparisons import assert_same_table, rows
from tests.llm.answers import run_sql
from tests.llm.corpora import PAGE_SCHEMA, documents
from tracklace.llm import queries
from tracklace.llm.queries_sql import URL_RULE_MATCHES_SQL
from tracklace.llm.segmentation import Segmenter
from tracklace.llm.texts import count_common_words
from tracklace.llm.url_filter import classify_urls
from tracklace.operators import joins

WORD_COUNTS = dict.fromkeys(
    "lucky spins garden tools river town recipes royal".split(), 1000
)


def pages(spark, urls):
    return create_df(
        spark, [{"page_id": n, "url": url} for n, url in enumerate(urls)], PAGE_SCHEMA
    )


def test_url_parts_and_rules_match_reference_sql(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir).toArrow()
    assert_same_table(
        verdicts.select(["page_id", "host", "path", "rule"]),
        run_sql(URL_RULE_MATCHES_SQL, corpus_dir),
    )
    for row in verdicts.to_pylist():
        has_blocked_word = any(
            word in row["host"] for word in ("casino", "bets", "pills", "adult")
        )
        assert row["verdict"] == queries.URL_RULES.get(
            row["rule"], "block" if has_blocked_word else "allow"
        )


def test_longest_matching_rule_takes_precedence(spark):
    expected_by_url = {
        "http://a.EXAMPLE.org/en/12?x=/y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "x://Ä.org#/es/://b": ("Ä.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
    }
    verdicts_df = classify_urls(pages(spark, expected_by_url), queries.URL_RULES, {})
    assert [
        row[1:]
        for row in rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(expected_by_url.values())


@pytest.mark.parametrize("broadcast_rows", [5, 10**6])
def test_learns_words_that_cooccur_with_seed_words(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10 * broadcast_rows)
    spam_urls = [
        f"http://{name}.net/spins"
        for name in ("luckycasino", "luckypokerspins", "royalslots")
    ]
    benign_urls = [
        f"http://{a}{b}.net/recipes"
        for a, b in product(["garden", "river", "royal"], ["tools", "town"])
    ]
    urls = [
        "http://luckyspins.net/",
        "http://essexgarden.net/",
        *spam_urls,
        *benign_urls,
    ]
    urls += ["http://gardentools.net/lucky"] * 300
    actual = rows(
        classify_urls(pages(spark, urls), {}, WORD_COUNTS),
        "page_id",
        "verdict",
        "host_words",
    )
    assert actual[:2] == [
        (0, "block", ["lucky", "spins", "net"]),
        (1, "allow", ["essex", "garden", "net"]),
    ]
    assert [verdict for _, verdict, _ in actual[2:]] == ["block"] * 3 + ["allow"] * 306


def test_blocklist_generalises_to_unlisted_hosts(spark):
    def make_hosts(words):
        return [f"{a}{b}{c}.net" for a, b, c in product(words.split(), repeat=3)]

    spam_hosts = make_hosts("lucky spins royal")
    benign_hosts = make_hosts("garden tools river town")
    blocklist_rows = [(host,) for n, host in enumerate(spam_hosts) if n % 4] * 2 + [
        (None,),
        ("absent.net",),
    ]
    urls = [f"http://{host}/" for host in spam_hosts + benign_hosts]
    blocklist_df = spark.createDataFrame(blocklist_rows, "host string")
    verdicts_df = classify_urls(
        pages(spark, urls), {}, WORD_COUNTS, unwanted_hosts=blocklist_df
    )
    assert rows(verdicts_df, "host", "verdict") == sorted(
        [*product(spam_hosts, ["block"]), *product(benign_hosts, ["allow"])]
    )


def test_detects_percent_encoded_words(spark):
    urls = [
        "http://lucky%43asin%6f.net/%",
        "http://caf%C3%A9.net/100%zz%ff%",
        "http://garden.net/a+b%2",
    ]
    assert rows(
        classify_urls(pages(spark, urls), {}, WORD_COUNTS),
        "page_id",
        "path",
        "host_words",
        "verdict",
    ) == [
        (0, "/%", ["lucky", "casino", "net"], "block"),
        (1, "/100%zz%ff%", ["café", "net"], "allow"),
        (2, "/a+b%2", ["garden", "net"], "allow"),
    ]


def test_host_segmentation_uses_rare_words_in_large_corpus(spark, tmp_path):
    html = "so " * 1_100_000 + "marmalade zèbre casino " * 2
    write_parquet(
        tmp_path / "pages.parquet",
        [{"page_id": 1, "url": "http://marmaladezèbre.net/", "html": html}],
        PAGE_SCHEMA,
    )
    assert rows(queries.url_verdicts(spark, str(tmp_path)), "host_words") == [
        ("marmalade zèbre net",)
    ]


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="example.org"):
        classify_urls(pages(spark, []), {"example.org": "block"}, {})


@pytest.mark.parametrize(
    "name", ["", "a", "nowhere", "therapist", "xxnowqqqherez", "hereherenow"]
)
def test_finds_maximum_likelihood_segmentation(name):
    counts = {
        "no": 50,
        "now": 40,
        "here": 30,
        "where": 20,
        "the": 90,
        "therapist": 2,
        "a": 70,
        "is": 60,
    }

    def compute_cost(words):
        return sum(
            log(sum(counts.values()) + 2) - log(counts.get(word, 0.1 ** len(word)))
            for word in words
        )

    all_splits = [
        "".join(map(str.__add__, name, separators)).split()
        for separators in product(["", " "], repeat=len(name))
    ]
    actual = Segmenter(counts).split(name)
    assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, all_splits))
    )


def test_common_words_are_counted_across_documents_and_filtered_by_frequency(spark):
    docs = documents(
        spark, {1: "Öl, öl (and) x1 x1 b", 2: "ÖL and AND and once b", 3: None}
    )
    assert list(count_common_words(docs).items()) == [("and", 4), ("öl", 3), ("b", 2)]
    assert count_common_words(docs, one_in=3) == {"and": 4}
