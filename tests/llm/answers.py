"""Helpers for computing expected text operator results independently, with DuckDB or plain Python values."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def read_column_by_id(
    data_dir: str, column: str = "text", table: str = "documents"
) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )
