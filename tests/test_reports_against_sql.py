"""Tests that each report with a reference SQL query returns exactly the same rows as that query."""

import importlib
import importlib.util

import pytest

from tests.builders import write_tables
from tests.comparisons import assert_same_table, plan_of, run_sql
from tracklace.operators import partitioning
from tracklace.queries.catalogue import REPORTS

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_reference_sql(report_name: str) -> str | None:
    module_name = f"{REPORTS[report_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), f"{report_name.upper()}_SQL", None
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", [name for name in REPORTS if get_reference_sql(name)])
def test_report_matches_reference_sql(spark, request, stages, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = REPORTS[name](spark, data_dir)
    assert_same_table(result_df.toArrow(), run_sql(get_reference_sql(name), data_dir))
    plans = "".join(map(plan_of, [*stages, result_df]))
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plans]


@pytest.mark.parametrize(
    "name",
    ["hot_track_lists", "missing_playlists", "neighbourhood_artists", "vote_histogram"],
)
def test_report_matches_reference_sql_when_only_neighbours_are_encoded(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
    result_df = REPORTS[name](spark, odd_dir)
    assert_same_table(result_df.toArrow(), run_sql(get_reference_sql(name), odd_dir))
    assert "track_name" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_summary_of_empty_corpus_has_one_row_per_measure(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    name = "vector_length_summary"
    summary = REPORTS[name](spark, data_dir).toArrow()
    assert summary["n_playlists"].to_pylist() == [0, 0]
    assert_same_table(summary, run_sql(get_reference_sql(name), data_dir))
