"""Test base counts against SQL, sketches against exact quantiles, and quality thresholds on labelled documents."""

import numpy as np
import pytest

from tests.comparisons import assert_same_table, rows
from tests.llm.answers import read_column_by_id, run_sql
from tests.llm.corpora import document, documents, prose
from tracklace.llm import queries, sketches
from tracklace.llm.quality_rules import drop_low_quality, evaluate_quality
from tracklace.llm.queries_sql import BASE_QUALITY_COUNTS_SQL


def make_symbol_heavy_text(seed: int) -> str:
    return prose(seed, 60).replace(" ", "$ ")


def test_base_counts_match_reference_sql(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_table(
        verdicts.drop_columns(["kept", "out_of_range"]),
        run_sql(BASE_QUALITY_COUNTS_SQL, corpus_dir),
    )
    assert all(
        row["kept"] == (not row["base_failed"] and not row["out_of_range"])
        for row in verdicts.to_pylist()
    )


def test_drops_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    kept_by_id = dict(
        rows(
            queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = read_column_by_id(sample_dir, "quality", "labels")
    low_quality_kept, high_quality_kept = (
        [kept_by_id[doc_id] for doc_id in kept_by_id if labels.get(doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.1 and np.mean(high_quality_kept) > 0.99


def test_thresholds_are_per_stratum_with_fallback_for_small_strata(spark):
    corpus = [document(n, prose(n, 60), "en", "web") for n in range(200)]
    corpus += [
        document(1000 + n, make_symbol_heavy_text(n), None, None) for n in range(30)
    ]
    probe_strata = {
        2000: ("en", "web"),
        2001: ("en", "tiny"),
        2002: (None, "tiny"),
        2003: ("rare", "tiny"),
    }
    corpus += [
        document(doc_id, make_symbol_heavy_text(doc_id), *stratum)
        for doc_id, stratum in probe_strata.items()
    ]
    rejected_df = evaluate_quality(documents(spark, corpus), min_stratum=20).filter(
        "NOT kept"
    )
    assert rows(rejected_df, "doc_id", "out_of_range") == [
        (n, ["symbols_per_word"]) for n in (2000, 2001, 2003)
    ]


def test_spread_falls_back_to_deciles_when_iqr_is_zero(spark):
    # These texts are synthetic test data with deliberately injected noise.
    def make_text(
        seed: int, n_digits: int = 0, n_duplicate_lines: int = 0, n_symbols: int = 0
    ) -> str:
        lines = [
            prose(10 * seed + n, 10).replace("\n", " ")
            for n in range(10 - n_duplicate_lines)
        ]
        lines[-1] += "#" * n_symbols + "".join(
            f" {10**6 + n}" for n in range(n_digits // 7)
        )
        return "\n".join(lines + lines[:n_duplicate_lines])

    corpus = [document(n, make_text(n), source="prose") for n in range(100)]
    corpus += [
        document(n, make_text(n) if n % 6 else make_text(n, 250, 2, 9), source="forms")
        for n in range(100, 200)
    ]
    corpus += [
        document(n, make_text(n) if n % 6 else make_symbol_heavy_text(n), source="spam")
        for n in range(200, 300)
    ]
    probe_texts = [
        make_text(1, n_digits=600),
        make_text(2, n_duplicate_lines=4),
        make_text(3, n_symbols=12),
    ]
    for start_id, source in ((1000, "prose"), (2000, "forms")):
        corpus += [
            document(start_id + n, text, source=source)
            for n, text in enumerate(probe_texts)
        ]
    outliers_df = evaluate_quality(documents(spark, corpus)).filter(
        "size(out_of_range) > 0"
    )
    assert rows(outliers_df, "doc_id", "out_of_range") == [
        *[(n, ["symbols_per_word"]) for n in range(204, 300, 6)],
        (1000, ["digit_share"]),
        (1001, ["duplicate_line_share"]),
        (1002, ["symbols_per_word"]),
    ]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    valid_text = prose(1, 30)
    docs = documents(
        spark,
        [
            document(*row)
            for row in [
                (1, valid_text),
                (1, valid_text),
                (1, "no"),
                (None, valid_text),
                (None, None),
            ]
        ],
    )
    assert rows(drop_low_quality(docs), "doc_id", "text") == [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 5000), np.zeros(500))
    records = [(0, n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = spark.createDataFrame(records, "all int, part int, x double")
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(df, ["all", "part"], "x"), ["all"]
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(merged_df, ["all"], probabilities).first()
    assert estimates.n_values == len(values)
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(
            exact, rel=sketches.RELATIVE_ERROR, abs=2 * sketches.MIN_VALUE
        )
