"""Built-in reports. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL; the tests compare their results.
"""
