"""Comparison helpers and independent reference implementations using DuckDB and brute-force Python."""

import io
import re
from contextlib import redirect_stdout
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklace.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        actual.drop_columns(float_cols).to_pylist(),
        expected.drop_columns(float_cols).to_pylist(),
    ):
        assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null() == expected[name].is_null()
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-12
        )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    collected = [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def plan_of(result: DataFrame) -> str:
    """Return the physical plan without the extra copy added by adaptive query execution (AQE)."""
    return result._jdf.queryExecution().sparkPlan().toString()


def get_shuffle_columns(*results: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle required by a join, aggregation or sort in these DataFrames."""
    with redirect_stdout(io.StringIO()) as plans:
        for result in results:
            result.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS",
        plans.getvalue(),
    )
    assert shuffle_inputs
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]


def brute_force_overlaps(
    queries: dict[int, set], corpus: dict[int, set]
) -> list[tuple[int, int, int, int]]:
    """Return (pid, recpid, intersection size, union size) for every pair that shares a term."""
    return sorted(
        (pid, recpid, len(query_terms & corpus_terms), len(query_terms | corpus_terms))
        for pid, query_terms in queries.items()
        for recpid, corpus_terms in corpus.items()
        if query_terms & corpus_terms
    )


def brute_force_top_k(overlaps: list[tuple[int, int, int, int]], k: int) -> list[tuple]:
    """Return each query's top ``k`` pairs from ``brute_force_overlaps``, ranked by Jaccard similarity.

    Each row is (pid, recpid, rank, intersection size, union size).
    """
    ranked: dict[int, list] = {}
    for pid, recpid, intersection_size, union_size in sorted(
        overlaps, key=lambda pair: (-Fraction(pair[2], pair[3]), pair[1])
    ):
        neighbours = ranked.setdefault(pid, [])
        neighbours.append(
            (pid, recpid, len(neighbours) + 1, intersection_size, union_size)
        )
    return sorted(pair for neighbours in ranked.values() for pair in neighbours[:k])
