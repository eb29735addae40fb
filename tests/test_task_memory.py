"""Test the peak memory usage of array operations within a single task, using synthetic sets."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tracklace.operators.fingerprints import find_ids
from tracklace.operators.similarity import overlaps

# tracemalloc does not track Arrow allocations. The pool is module-level because it must outlive its buffers.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def make_tile(queries: np.ndarray, candidates: np.ndarray) -> pa.Table:
    def build_table(is_query, term_sets):
        constants = {"is_query": is_query, "size": term_sets.shape[1], "bar": 1.0}
        columns = {
            name: np.full(len(term_sets), value) for name, value in constants.items()
        }
        return pa.table(
            {
                "pid": np.arange(len(term_sets)),
                "terms": to_list_array(term_sets),
                **columns,
            }
        )

    return pa.concat_tables(
        [build_table(True, queries), build_table(False, candidates)]
    )


def test_indexing_full_tile_has_low_memory_overhead():
    candidates = np.arange(30_000)[:, None] + np.arange(100)
    tile = make_tile(candidates[::100], candidates)
    result, peak_mb = measure_peak_memory_mb(
        lambda: overlaps.find_nearest_in_tile(tile, ["pid"], 1)
    )
    assert result["recpid"].to_pylist() == list(range(0, 30_000, 100))
    assert peak_mb < 2.5 * candidates.nbytes / 1e6


def test_tied_matches_do_not_accumulate_across_tile_queries():
    tile = make_tile(np.tile(np.arange(40), (2_000, 1)), np.arange(1_000)[:, None] % 40)
    result, peak_mb = measure_peak_memory_mb(
        lambda: overlaps.find_nearest_in_tile(tile, ["pid"], 25)
    )
    assert result["recpid"].to_pylist() == list(range(25)) * 2_000
    assert peak_mb < 40


def test_cooccurrences_of_frequent_item_are_counted_in_chunks():
    n_baskets = 40_000
    items = np.tile(np.arange(1, 101, dtype=np.int32), (n_baskets, 1))
    baskets = pa.table(
        {
            "items": to_list_array(items),
            "owned": to_list_array(items[:, :1]),
            "n_copies": np.full(n_baskets, 2),
        }
    )
    result, peak_mb = measure_peak_memory_mb(
        lambda: overlaps.find_top_cooccurring_items(
            baskets, np.array([1]), np.array([80_000]), 3
        )
    )
    assert (result["partner"].to_pylist(), result["n_shared"].to_pylist()) == (
        [1, 2, 3],
        [80_000] * 3,
    )
    assert peak_mb < 40


def test_tile_search_consumes_query_batches_lazily():
    candidates = np.arange(2_000)[:, None] + np.arange(20)
    batches = make_tile(candidates, candidates).sort_by("is_query").to_batches(300)
    batch_iter = iter(batches)
    result_batches = overlaps.make_tile_search(["pid"], 1)(batch_iter)
    assert next(result_batches)["recpid"].to_pylist() == list(range(100))
    assert len(list(batch_iter)) == 7

    result = pa.Table.from_batches(overlaps.make_tile_search(["pid"], 1)(iter(batches)))
    assert (
        result["pid"].to_pylist() == result["recpid"].to_pylist() == list(range(2_000))
    )


def test_id_lookup_on_large_batch_has_low_memory_overhead():
    known_keys = np.arange(1, 1_000)
    keys = np.arange(2_000_000) % 1_000
    expected = pa.array(keys, mask=keys == 0)
    result, peak_mb = measure_peak_memory_mb(
        lambda: find_ids(keys, keys, known_keys, known_keys, known_keys)
    )
    assert result.equals(expected)
    assert peak_mb < 2 * keys.nbytes / 1e6


def test_high_cardinality_bucket_search_keeps_arrow_memory_below_input_size():
    candidates = np.arange(8_000 * 50).reshape(-1, 50)
    tile = make_tile(candidates, candidates).append_column(
        "bucket", pa.repeat(7, 2 * len(candidates))
    )
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        result, peak_mb = measure_peak_memory_mb(
            lambda: overlaps.find_nearest_in_tile(tile, ["pid"], 1)
        )
    finally:
        pa.set_memory_pool(original_pool)
    assert result["recpid"].to_pylist() == list(range(8_000))
    assert TRACKING_MEMORY_POOL.max_memory() < candidates.nbytes
    assert peak_mb < 60


def test_ties_on_multiple_frequent_terms_use_bounded_memory():
    candidates = np.column_stack([np.tile([0, 1], (5_000, 1)), 2 + np.arange(5_000)])
    tile = make_tile(candidates[-600:], candidates)
    result, peak_mb = measure_peak_memory_mb(
        lambda: overlaps.find_nearest_in_tile(tile, ["pid"], 100)
    )
    assert result["recpid"].to_pylist() == [
        pid for self_pid in range(4_400, 5_000) for pid in (self_pid, *range(99))
    ]
    assert peak_mb < 40
