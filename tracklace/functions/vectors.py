"""Sparse vectors: plain structs for tables and SQL, and Spark ML vectors for estimators."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector struct from ``size``, ascending ``indices`` and their ``values``."""
    return F.struct(
        F.lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )


def as_ml_vector(vector: Column) -> Column:
    """Convert a ``sparse_vector`` struct to a Spark ML ``SparseVector`` for use with estimators.

    Spark cannot cast a struct to a vector, but ``from_json`` supports the type, which avoids a Python UDF.
    """
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(
        F.to_json(
            F.struct(
                vector.withField("type", F.lit(SPARSE_VECTOR_TYPE)).alias("vector")
            )
        ),
        schema,
    )["vector"]
