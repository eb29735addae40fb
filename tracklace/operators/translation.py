"""Map list elements through lookup tables that are too large to broadcast, without exploding the lists."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructField, StructType

from tracklace.arrays import unflatten_like, slice_by_size
from tracklace.operators.reshaping import union_with_tag

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ELEMENTS = 2**20
BUNDLE_BITS = 10
KEYS_AT_ONCE = 2**15


def map_list_elements(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each list element with its lookup value, or null if unmatched. Order and duplicates are preserved.

    ``lookups`` maps each list column's name to a two-column table of unique keys and their values. All lookup tables
    must have the same column types.

    Rows are split into blocks, and each block is dictionary-encoded. Only a block's distinct keys are joined to the
    lookup tables, which avoids hot keys, and the lists are shuffled as small integer codes.
    """
    names = list(lookups)
    lookup = union_with_tag(
        "list_no",
        {i: lookups[name].toDF("key", "value") for i, name in enumerate(names)},
    )

    def build_schema(element_type: DataType) -> StructType:
        list_fields = {
            name: StructField(name, ArrayType(element_type)) for name in names
        }
        return StructType(
            [list_fields.get(field.name, field) for field in df.schema]
        ).toNullable()

    schema = StructType.fromDDL("block long, list_no int, code int")
    schema.add("key", lookup.schema["key"].dataType).add(
        "row", build_schema(IntegerType())
    )
    # Sort so that a retried task produces the same blocks regardless of input row order.
    encoded = df.sortWithinPartitions(*df.columns).mapInArrow(
        lambda batches: _dictionary_encode_blocks(batches, names), schema
    )
    # Encoded rows have a null join key. Salt their ``list_no`` so they pass through the join without causing skew.
    salted = encoded.withColumn(
        "list_no", F.coalesce("list_no", F.hash("block", "code"))
    )
    joined = salted.join(lookup.hint("merge"), ["list_no", "key"], "left").drop("key")
    # Transferring a nested row to Python is slow, so send the lookup results in batches.
    lookup_results = F.collect_list(
        F.when(F.col("row").isNull(), F.struct("code", "value"))
    ).alias("answers")
    batched = (
        joined.repartition("block")
        .groupBy("block", "list_no", F.shiftright("code", BUNDLE_BITS).alias("bundle"))
        .agg(F.collect_list("row").alias("rows"), lookup_results)
    )
    output_schema = build_schema(lookup.schema["value"].dataType)
    return batched.groupBy("block").applyInArrow(
        lambda block: _decode_block(block, names), output_schema
    )


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield every encoded ``row``, then each list column's distinct ``key`` and ``code`` pairs."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        n_elements = sum(
            pc.list_value_length(batch[name]).fill_null(0).to_numpy() for name in names
        )
        for span in slice_by_size(n_elements, BLOCK_ELEMENTS):
            block = batch[span]
            dictionaries = []
            block_id = block_id + 1
            for name in names:
                encoded = block[name].flatten().dictionary_encode()
                block = block.set_column(
                    block.schema.names.index(name),
                    name,
                    unflatten_like(block[name], encoded.indices),
                )
                dictionaries.append(encoded.dictionary)
            rows = block.to_struct_array()
            yield _build_encoded_batch(
                block_id, None, pa.nulls(len(rows), dictionaries[0].type), rows
            )
            for list_no, dictionary in enumerate(dictionaries):
                for start in range(0, len(dictionary), KEYS_AT_ONCE):
                    keys = dictionary[start : start + KEYS_AT_ONCE]
                    yield _build_encoded_batch(
                        block_id, list_no, keys, pa.nulls(len(keys), rows.type), start
                    )
            pa.default_memory_pool().release_unused()


def _build_encoded_batch(
    block_id: int,
    list_no: int | None,
    keys: pa.Array,
    rows: pa.Array,
    first_code: int = 0,
) -> pa.RecordBatch:
    id_cols = pa.repeat(block_id, len(keys)), pa.repeat(
        pa.scalar(list_no, pa.int32()), len(keys)
    )
    codes = np.arange(first_code, first_code + len(keys), dtype=np.int32)
    return pa.record_batch(
        [*id_cols, codes, keys, rows], ["block", "list_no", "code", "key", "row"]
    )


def _decode_block(block: pa.Table, names: list[str]) -> pa.Table:
    """Decode the rows of one block, replacing each code with its lookup ``value``."""
    rows = pa.RecordBatch.from_struct_array(
        pc.list_flatten(block["rows"]).combine_chunks()
    )
    for list_no, name in enumerate(names):
        lookup_results = pc.list_flatten(
            block["answers"].filter(pc.equal(block["list_no"], list_no))
        ).combine_chunks()
        values = lookup_results.field("value").take(
            pc.sort_indices(lookup_results.field("code"))
        )
        decoded = unflatten_like(rows[name], values.take(rows[name].flatten()))
        rows = rows.set_column(rows.schema.names.index(name), name, decoded)
    return pa.table(rows)
