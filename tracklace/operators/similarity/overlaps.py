"""Compute set overlaps within a single Spark task.

Spark determines which lists are co-located in a task. Overlaps are counted with array operations, one block of
queries at a time, so only the top pairs are materialised as rows. This keeps the downstream shuffle small.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tracklace.arrays import positions_within_groups, run_lengths, slice_by_size

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task's most frequent terms are treated as common, one for each bit of a mask of this many 64-bit words.
MASK_WORDS = 8
N_COMMON = 64 * MASK_WORDS

PAIRS_AT_ONCE = 2**17
TERMS_AT_ONCE = 2**18
# Approximate total number of terms and results in the batch of queries that a task holds in memory.
TURN_ELEMENTS = 2**20
HALF_WORD = 32
LOW_HALF = 2**HALF_WORD - 1


class OverlapPairs(NamedTuple):
    """Pairs of query (``asker``) and candidate (``other``) indices, with their overlap and summed set sizes."""

    asker: np.ndarray
    other: np.ndarray
    n_shared: np.ndarray
    both_sizes: np.ndarray

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        """Concatenate ``parts``, which may be an empty list."""
        return cls(
            *[
                np.concatenate([np.empty(0, np.int64), *[part[i] for part in parts]])
                for i in range(4)
            ]
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select pairs by index or boolean mask."""
        return OverlapPairs(*[column[indices] for column in self])

    def distances(self) -> np.ndarray:
        """Return the Jaccard distance of each pair."""
        return 1 - self.n_shared / (self.both_sizes - self.n_shared)

    def shortlist(self, k: int) -> Self:
        """Keep each query's ``k`` nearest pairs and near ties, using one fast sort. Pairs must be sorted by query."""
        sort_keys = self.asker << HALF_WORD | (self.distances() * LOW_HALF).astype(
            np.int64
        )
        n_pairs = run_lengths(self.asker)
        cutoffs = np.sort(sort_keys)[
            np.cumsum(n_pairs) - n_pairs + np.minimum(n_pairs, k) - 1
        ]
        return self.take(np.flatnonzero(sort_keys <= np.repeat(cutoffs, n_pairs)))

    def ranked(self, ids: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the pairs sorted by query, distance and candidate id, and their zero-based ranks per query."""
        ordered = self.take(np.lexsort((ids[self.other], self.distances(), self.asker)))
        return ordered, positions_within_groups(run_lengths(ordered.asker))

    def nearest(self, ids: np.ndarray, k: int) -> Self:
        """Return at most ``k`` pairs per query in ``ranked`` order, even if more are tied."""
        ordered, ranks = self.ranked(ids)
        return ordered.take(ranks < k)


class InvertedIndex:
    """Index of one task's sets by term. Each posting list is sorted by ascending set size.

    Posting lists of rare terms are scanned in full, while those of common terms are mostly skipped. Each set stores
    its common terms as a bitmask, so any candidate pair can be scored exactly. A search first scans the postings of
    its rare terms and the first ``k`` postings of each common term. The ``k``-th nearest of these candidates sets the
    distance bound. A set whose rarest shared term is the query's ``r``-th most frequent shares at most ``r`` terms, so
    it can only meet the bound up to a certain size. Only that prefix of each common term's postings is scanned, with
    no loss of recall. A bound passed in from other tasks (the query's ``bar``) prunes the first pass in the same way.

    If rows have a ``bucket`` (a random 64-bit key), a query only matches sets in the same bucket. If ``queries`` is
    given, only their terms are indexed. Sets are read in blocks, so building the index takes little more memory than
    the posting lists themselves. Terms are looked up in a sorted array, because a hash table would be larger than the
    posting lists.

    Attributes:
        n_examined: Total number of pairs scored by all searches so far.
    """

    def __init__(self, members: pa.Table, queries: pa.Table | None = None):
        ids = members["pid"].to_numpy()
        sizes = members["size"].to_numpy().astype(np.int64)
        size_order = np.lexsort((ids, sizes))
        self.ids = ids[size_order]
        self._sizes = sizes[size_order]

        vocabulary = np.sort(
            _scope_terms_by_bucket(members if queries is None else queries)
        )
        vocabulary = vocabulary[np.cumsum(run_lengths(vocabulary)) - 1]
        blocks = list(
            slice_by_size(
                pc.list_value_length(members["terms"]).to_numpy(), TERMS_AT_ONCE
            )
        )
        codes = [
            _find_term_indices(vocabulary, _scope_terms_by_bucket(members[block]))
            for block in blocks
        ]
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        for encoded in codes:
            np.add.at(doc_freqs, encoded[encoded >= 0], 1)
        frequency_order = np.argsort(-doc_freqs)
        indexed_terms = frequency_order[: np.count_nonzero(doc_freqs)]
        self._starts = np.cumsum(doc_freqs[indexed_terms]) - doc_freqs[indexed_terms]

        term_ranks = np.argsort(frequency_order)
        set_ranks = np.argsort(size_order)
        end = 0
        self._terms = vocabulary[doc_freqs > 0]
        self._term_numbers = term_ranks[doc_freqs > 0]
        self._postings = np.empty(doc_freqs.sum(), np.int64)
        self._masks = np.zeros((MASK_WORDS, len(members)), np.uint64)
        for block, encoded in zip(blocks, codes):
            terms = term_ranks[encoded[encoded >= 0]]
            rows = _get_parent_indices(members["terms"][block])[encoded >= 0]
            set_idx, end = set_ranks[block], end + len(terms)
            self._postings[end - len(terms) : end] = terms << HALF_WORD | set_idx[rows]
            self._masks[:, set_idx] = _build_common_term_masks(
                terms, rows, len(set_idx)
            )
        self._postings.sort()
        self.n_examined = 0

    def nearest(self, queries: pa.Table, k: int) -> OverlapPairs:
        """Find the ``k`` nearest sets within distance ``bar`` for each row of ``terms``, ``size`` and ``bar``."""
        codes = _find_term_indices(self._terms, _scope_terms_by_bucket(queries))
        query_idx = _get_parent_indices(queries["terms"])[codes >= 0]
        terms = self._term_numbers[codes[codes >= 0]]
        packed = np.sort(query_idx << HALF_WORD | terms)
        query_idx = packed >> HALF_WORD
        terms = packed & LOW_HALF
        sizes = queries["size"].to_numpy().astype(np.int64)
        bounds = queries["bar"].to_numpy()
        n_read = self._first_reads(query_idx, terms, sizes, bounds, k)
        results = []
        for block in slice_by_size(
            np.bincount(query_idx, n_read, len(queries)), PAIRS_AT_ONCE
        ):
            span = slice(*np.searchsorted(query_idx, [block.start, block.stop]))
            reads = query_idx[span] - block.start, terms[span], n_read[span]
            top_k = OverlapPairs.joined(
                self._search_block(*reads, sizes[block], bounds[block], k)
            ).nearest(self.ids, k)
            results.append(top_k._replace(asker=top_k.asker + block.start))
        return OverlapPairs.joined(results)

    def _first_reads(
        self,
        query_idx: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        bounds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the number of postings to scan for each term in the first pass.

        Rare-term overlap is counted from posting hits, so all of a query's rare terms must use the same size cutoff.
        """
        n_terms = run_lengths(query_idx)
        is_common = terms < N_COMMON
        max_overlap = np.where(
            is_common, positions_within_groups(n_terms) + 1, np.repeat(n_terms, n_terms)
        )
        n_eligible = self._hopeful_holders(
            terms, max_overlap, sizes[query_idx], bounds[query_idx]
        )
        return np.where(is_common, np.minimum(n_eligible, k), n_eligible)

    def _hopeful_holders(
        self,
        terms: np.ndarray,
        max_overlap: np.ndarray,
        sizes: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Count each term's leading postings that could meet the distance bound by sharing ``max_overlap`` terms."""
        max_size = (
            max_overlap / np.maximum(1 - bounds - 1e-12, 1e-18) + max_overlap - sizes
        )
        n_small_enough = np.searchsorted(self._sizes, max_size, "right") * (
            max_size >= max_overlap
        )
        return (
            np.searchsorted(self._postings, terms << HALF_WORD | n_small_enough)
            - self._starts[terms]
        )

    def _search_block(
        self,
        query_idx: np.ndarray,
        terms: np.ndarray,
        n_read: np.ndarray,
        sizes: np.ndarray,
        bounds: np.ndarray,
        k: int,
    ) -> list[OverlapPairs]:
        """Return distinct pairs that include the ``k`` nearest for each query.

        Each query's ``terms`` must be sorted by descending frequency.
        """
        masks = _build_common_term_masks(terms, query_idx, len(sizes))
        is_common = terms < N_COMMON

        def scan_postings(
            entries: slice, offsets: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            indices = np.repeat(
                self._starts[terms[entries]] + offsets, counts
            ) + positions_within_groups(counts)
            return (
                np.repeat(query_idx[entries] << HALF_WORD, counts)
                | self._postings[indices] & LOW_HALF
            )

        def score_candidates(
            candidates: np.ndarray, n_rare: np.ndarray
        ) -> OverlapPairs:
            self.n_examined += len(candidates)
            query = candidates >> HALF_WORD
            member = candidates & LOW_HALF
            n_shared = sum(
                (
                    np.bitwise_count(a[query] & b[member])
                    for a, b in zip(masks, self._masks)
                ),
                n_rare,
            )
            pairs = OverlapPairs(
                query, member, n_shared, sizes[query] + self._sizes[member]
            )
            return pairs.take(
                np.flatnonzero(pairs.distances() <= bounds[query])
            ).shortlist(k)

        hits = np.sort(
            scan_postings(slice(None), 0, n_read) << 1 | np.repeat(~is_common, n_read)
        )
        run_ends = np.cumsum(run_lengths(hits >> 1)) - 1
        candidates = hits[run_ends] >> 1
        results = [
            score_candidates(
                candidates, np.diff(np.cumsum(hits & 1)[run_ends], prepend=0)
            )
        ]

        max_distances = np.zeros(len(sizes))
        np.maximum.at(max_distances, results[0].asker, results[0].distances())
        bounds = np.where(
            np.bincount(results[0].asker, minlength=len(sizes)) >= k,
            max_distances,
            bounds,
        )
        max_overlap = positions_within_groups(run_lengths(query_idx)) + 1
        n_eligible = self._hopeful_holders(
            terms, max_overlap, sizes[query_idx], bounds[query_idx]
        )
        # A set that shares only one term cannot outrank the first ``k`` sets in that term's posting list.
        n_remaining = np.maximum(n_eligible - n_read, 0) * (max_overlap > 1)
        for block in slice_by_size(np.bincount(query_idx, n_remaining), PAIRS_AT_ONCE):
            span = slice(*np.searchsorted(query_idx, [block.start, block.stop]))
            remaining = np.sort(scan_postings(span, n_read[span], n_remaining[span]))
            remaining = remaining[np.cumsum(run_lengths(remaining)) - 1]
            remaining = remaining[
                candidates.take(np.searchsorted(candidates, remaining), mode="clip")
                != remaining
            ]
            matches = score_candidates(remaining, np.zeros(len(remaining), np.int64))
            # Any number of sets may tie at a query's bound. Skip the top-k sort only if there are few matches.
            needs_pruning = len(matches.asker) > 2 * k * (block.stop - block.start)
            results.append(matches.nearest(self.ids, k) if needs_pruning else matches)
        return results


def make_tile_search(
    keys: list[str], k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a streaming ``find_nearest_in_tile`` that processes queries in batches. Members must arrive first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, has_seen_queries = [], False
        for batch in batches:
            batch_members, queries = _split_members_and_queries(batch)
            if len(batch_members):
                if has_seen_queries:
                    raise ValueError(
                        "the members of a tile must come before its queries"
                    )
                members.append(batch_members)
            for span in slice_by_size(
                pc.list_value_length(queries["terms"]).to_numpy() + np.int64(k),
                TURN_ELEMENTS,
            ):
                has_seen_queries = True
                yield from find_nearest_in_tile(
                    pa.Table.from_batches([*members, queries[span]]), keys, k
                ).to_batches()
                pa.default_memory_pool().release_unused()

    return search


def find_nearest_in_tile(tile: pa.Table, keys: list[str], k: int) -> pa.Table:
    """Find the ``k`` nearest member rows within distance ``bar`` for each query row in a tile."""
    splits = [_split_members_and_queries(batch) for batch in tile.to_batches()]
    members, queries = (
        pa.Table.from_batches([pair[side] for pair in splits], tile.schema)
        for side in range(2)
    )
    index = InvertedIndex(members, queries)

    def search_block(block: pa.Table) -> pa.Table:
        pairs = index.nearest(block, k)
        columns = [
            *block.select(keys).take(pairs.asker).columns,
            index.ids[pairs.other],
            *pairs[2:],
        ]
        return pa.table(columns, [*keys, "recpid", "n_shared", "both_sizes"])

    blocks = slice_by_size(
        pc.list_value_length(queries["terms"]).to_numpy() + np.int64(k), TERMS_AT_ONCE
    )
    return pa.concat_tables(
        [search_block(queries[block]) for block in blocks] or [search_block(queries)]
    )


def find_top_cooccurring_items(
    baskets: pa.Table, range_starts: np.ndarray, sizes: np.ndarray, k: int
) -> pa.Table:
    """Count co-occurrences of each ``owned`` item with every item, including itself.

    Baskets are weighted by ``n_copies``. ``sizes`` gives the basket count of the items in each id range, and
    ``range_starts`` the first id of each range. If all of an item's baskets are in this task, only partners that could
    be among its ``k`` most similar are kept, with ties between items of equal size broken by lowest id. For other
    items, all partial counts are returned so they can be summed across tasks.
    """
    flat_items = pc.list_flatten(baskets["items"]).to_numpy()
    weights = baskets["n_copies"].to_numpy()
    lengths = pc.list_value_length(baskets["items"]).to_numpy().astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    base = int(flat_items.max()) + 1

    def get_sizes(items: np.ndarray) -> np.ndarray:
        return sizes[np.searchsorted(range_starts, items, "right") - 1]

    items, codes = np.unique(
        pc.list_flatten(baskets["owned"]).to_numpy().astype(np.int64),
        return_inverse=True,
    )
    postings = np.sort(codes << HALF_WORD | _get_parent_indices(baskets["owned"]))
    item_idx = postings >> HALF_WORD
    rows = postings & LOW_HALF
    item_sizes = get_sizes(items)
    is_complete = np.bincount(item_idx, weights[rows]) == item_sizes

    def generate_pairs(
        query_idx: np.ndarray, basket_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_by_size(lengths[basket_idx], PAIRS_AT_ONCE):
            n = lengths[basket_idx[chunk]]
            partners = flat_items[
                np.repeat(offsets[basket_idx[chunk]], n) + positions_within_groups(n)
            ]
            yield np.repeat(query_idx[chunk] * base, n) + partners, np.repeat(
                weights[basket_idx[chunk]], n
            )

    results = []
    for block in slice_by_size(np.bincount(item_idx, lengths[rows]), PAIRS_AT_ONCE):
        span = slice(*np.searchsorted(item_idx, [block.start, block.stop]))
        pair_keys, n_shared = _sum_by_key(generate_pairs(item_idx[span], rows[span]))
        for start in range(0, len(pair_keys), PAIRS_AT_ONCE):
            chunk = slice(start, start + PAIRS_AT_ONCE)
            item, partners = np.divmod(pair_keys[chunk], base)
            pairs = OverlapPairs(
                item,
                np.arange(len(item)),
                n_shared[chunk],
                item_sizes[item] + get_sizes(partners),
            )
            top_pairs, _ = pairs.take(is_complete[item]).shortlist(k).ranked(partners)
            tie_ranks = positions_within_groups(
                run_lengths(top_pairs.asker, top_pairs.n_shared, top_pairs.both_sizes)
            )
            selected = OverlapPairs.joined(
                [top_pairs.take(tie_ranks < k), pairs.take(~is_complete[item])]
            )
            results.append(
                [items[selected.asker], partners[selected.other], *selected[2:]]
            )
    return pa.concat_tables(
        pa.table(columns, ["item", "partner", "n_shared", "both_sizes"])
        for columns in results
    )


def _sum_by_key(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed weights, holding one input chunk in memory at a time."""
    keys = np.empty(0, np.int64)
    sums = np.empty(0, np.int64)
    for chunk_keys, weights in parts:
        distinct, codes = np.unique(chunk_keys, return_inverse=True)
        chunk_sums = np.bincount(codes, weights).astype(np.int64)
        idx = np.searchsorted(keys, distinct)
        is_new = np.searchsorted(keys, distinct, "right") == idx
        sums[idx[~is_new]] += chunk_sums[~is_new]
        keys = np.insert(keys, idx[is_new], distinct[is_new])
        sums = np.insert(sums, idx[is_new], chunk_sums[is_new])
    return keys, sums


def _split_members_and_queries(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into member rows and query rows. A batch that contains only one kind is not copied."""
    masks = pc.invert(batch["is_query"]), batch["is_query"]
    return tuple(batch.filter(mask) if mask.false_count else batch for mask in masks)


def _scope_terms_by_bucket(sets: pa.Table) -> np.ndarray:
    """Flatten ``terms``, XORing each with its row's ``bucket``, if present, to give every bucket its own term ids."""
    terms = pc.list_flatten(sets["terms"]).to_numpy()
    if "bucket" not in sets.column_names:
        return terms
    return terms ^ sets["bucket"].to_numpy()[_get_parent_indices(sets["terms"])]


def _find_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's index in the sorted ``vocabulary``, or -1 if absent. Sorting the terms speeds up lookup."""
    indices = np.full(len(terms), -1, np.int32)
    if len(vocabulary):
        order = np.argsort(terms)
        sorted_terms = terms[order]
        positions = np.searchsorted(vocabulary, sorted_terms)
        indices[order] = np.where(
            vocabulary.take(positions, mode="clip") == sorted_terms, positions, -1
        )
    return indices


def _get_parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def _build_common_term_masks(
    terms: np.ndarray, set_idx: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build a bitmask of each set's common terms, as an array of shape ``(MASK_WORDS, n_sets)``."""
    terms, set_idx = terms[terms < N_COMMON], set_idx[terms < N_COMMON]
    masks = np.zeros(MASK_WORDS * n_sets, np.uint64)
    np.add.at(
        masks,
        terms // 64 * n_sets + set_idx,
        np.uint64(1) << (terms % 64).astype(np.uint64),
    )
    return masks.reshape(MASK_WORDS, n_sets)
