"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Moffat, 1990).

Each language has a byte-level context tree. A text is assigned the language whose tree encodes it in the fewest bits.
Texts are lowercased and stripped of digits, since neither case nor numbers help identify the language.

A byte string is packed into one integer: a leading 1 followed by its bytes in big-endian order. An n-gram (``gram``)
is a context followed by one byte, so ``gram >> 8`` is its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklace.llm.arrays import get_bytes_and_offsets
from tracklace.llm.texts import (
    COUNTING_BATCH_BYTES,
    map_texts,
    split_batches,
    prepare_task_input,
)
from tracklace.operators.joins import lookup_join
from tracklace.scratch import materialise, materialise_and_count
from tracklace.sources.store import Workspace

UNDETERMINED = "und"

N_SYMBOLS = 256
MAX_ORDER = 6
# Every text is left-padded with newlines so that its first bytes have a full context.
LEAD_IN = b"\n" * 7
WINDOWS_AT_ONCE = 2**21

SAVED_GRAMS = pa.schema(
    {"lang": pa.string(), **dict.fromkeys(["order", "gram", "n", "pruned"], pa.int64())}
)


class ContextTree:
    """Static n-gram statistics for one language, stored as sorted arrays.

    A context with ``d`` distinct next bytes escapes to the next shorter context with weight ``d`` (PPM method C).
    The bytes it could have predicted are then excluded, so the probabilities of all bytes sum to one.
    Pruned n-grams are reached by escaping, so their weight is added to the escape weight of their context.
    """

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, pruned: np.ndarray, order: int
    ):
        """``grams`` must be ascending and include all suffixes. ``pruned`` is the pruned weight of each one's context."""
        self.order = order
        self.grams = grams
        self.counts = counts
        self.pruned = pruned
        self.contexts, context_idx, self.n_symbols = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        self.totals = np.bincount(context_idx, counts)
        self.escapes = self.n_symbols + pruned[np.cumsum(self.n_symbols) - 1]
        n_context_bytes = np.searchsorted(
            N_SYMBOLS ** np.arange(2, MAX_ORDER + 2), grams, "right"
        )
        suffix_idx, has_suffix = _search_sorted(
            grams, _last_bytes(grams, n_context_bytes)
        )
        self.excluded_below = np.bincount(context_idx, counts[suffix_idx] * has_suffix)

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each window's last byte, given the preceding bytes."""
        probs = np.ones(len(windows))
        excluded = np.zeros(len(windows))
        n_excluded = np.zeros(len(windows))
        pending = np.ones(len(windows), dtype=bool)
        for n_bytes in range(self.order + 1, 0, -1):
            active_idx = np.flatnonzero(pending)
            grams = _last_bytes(windows[active_idx], n_bytes)
            context_idx, is_known = _search_sorted(self.contexts, grams >> 8)
            active_idx = active_idx[is_known]
            context_idx = context_idx[is_known]
            gram_idx, is_predicted = _search_sorted(self.grams, grams[is_known])
            escape = self.escapes[context_idx]
            weight = np.where(is_predicted, self.counts[gram_idx], escape)
            probs[active_idx] *= weight / (
                self.totals[context_idx] - excluded[active_idx] + escape
            )
            excluded[active_idx], n_excluded[active_idx] = (
                self.excluded_below[context_idx],
                self.n_symbols[context_idx],
            )
            pending[active_idx] = ~is_predicted
        probs[pending] /= N_SYMBOLS - n_excluded[pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, max_grams: int = 4_000_000
    ) -> Self:
        """Fit the model by counting the n-grams of ``text`` per ``lang``. Rows missing either value are skipped.

        Args:
            order: Maximum context length, in bytes.
            max_grams: Limit on the model size. All n-grams are kept if they fit. Otherwise each language fills an
                equal quota with its most frequent ones, and the pruned counts become escape weight.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
        counts, n_grams = materialise_and_count(_count_ngrams(examples, order))
        grams = counts if n_grams <= max_grams else _prune_ngrams(counts, max_grams)
        return cls._from_grams(grams.withColumn("order", F.lit(order)))

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load a model written by ``save``."""
        return cls._from_grams(workspace.read("language_grams"))

    @classmethod
    def _from_grams(cls, grams: DataFrame) -> Self:
        if "pruned" not in grams.columns:
            grams = grams.withColumn("pruned", F.lit(0).cast("long"))
        table = grams.select(SAVED_GRAMS.names).toArrow().sort_by("gram")
        trees = {}
        for language in sorted(table["lang"].unique().to_pylist()):
            language_grams = table.filter(pc.equal(table["lang"], language))
            columns = [
                language_grams[name].to_numpy() for name in ("gram", "n", "pruned")
            ]
            trees[language] = ContextTree(*columns, language_grams["order"][0].as_py())
        return cls(trees)

    def save(self, workspace: Workspace) -> None:
        """Write the counts to the ``language_grams`` table, so later corpora are scored with the same model."""
        tables = [SAVED_GRAMS.empty_table()]
        for language, tree in self.trees.items():
            constants = [
                pa.repeat(value, len(tree.grams)) for value in (language, tree.order)
            ]
            tables.append(
                pa.table(
                    [*constants, tree.grams, tree.counts, tree.pruned],
                    schema=SAVED_GRAMS,
                )
            )
        workspace.save(
            "language_grams",
            workspace.spark.createDataFrame(pa.concat_tables(tables).combine_chunks()),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row's ``text``, including rows with a null or duplicate ``doc_id``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties go to the language whose name sorts first. Empty input returns no rows.

        Returns:
            ``doc_id``, ``lang_pred``, ``score`` (its probability among the trained languages) and
            ``bits_per_byte``, which is high for a text in none of those languages.
        """
        languages = np.array([*self.trees, UNDETERMINED], dtype=object)
        trees = list(self.trees.values())

        def predict_batch(texts: pa.Array) -> dict[str, object]:
            is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            ) & bool(trees)
            bits = (
                text_code_lengths(texts, trees) if trees else np.zeros((1, len(texts)))
            )
            min_bits = bits.min(axis=0)
            return {
                "lang_pred": languages[np.where(is_scorable, bits.argmin(axis=0), -1)],
                "score": is_scorable / np.exp2(min_bits - bits).sum(axis=0),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                    mask=~is_scorable,
                ),
            }

        output_schema = "lang_pred string, score double, bits_per_byte double"
        return map_texts(
            docs, ["doc_id"], predict_batch, output_schema, COUNTING_BATCH_BYTES
        )


def text_code_lengths(texts: pa.Array, trees: list[ContextTree]) -> np.ndarray:
    """Return each text's code length in bits, one row per tree. Windows are deduplicated before scoring."""
    bits = np.zeros((len(trees), len(texts)))
    for windows, text_idx in _iter_byte_windows(texts, trees[0].order):
        encoded = pa.array(windows).dictionary_encode()
        # Tree lookups are several times faster when the windows are sorted.
        unique_windows, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse = inverse.take(encoded.indices.to_numpy())
        for tree_bits, tree in zip(bits, trees):
            tree_bits += np.bincount(
                text_idx, tree.code_lengths(unique_windows).take(inverse), len(texts)
            )
    return bits


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return the count ``n`` of each ``gram`` per ``lang``. Shorter n-grams are aggregated from the longest ones."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, COUNTING_BATCH_BYTES):
            for language in batch["lang"].unique():
                for windows, _ in _iter_byte_windows(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    unique_windows, counts = np.unique(windows, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "window": unique_windows,
                            "n": counts,
                        }
                    )

    labelled = prepare_task_input(
        examples.filter(F.col("lang").isNotNull()), F.col("lang").cast("string")
    )
    partial_counts = labelled.mapInArrow(
        count_batches, "lang string, window long, n long"
    )
    window_counts = partial_counts.groupBy("lang", "window").agg(F.sum("n").alias("n"))
    suffixes = F.array(
        *[F.col("window") % N_SYMBOLS**n + N_SYMBOLS**n for n in range(1, order + 2)]
    )
    return (
        window_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _prune_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep all unigrams and the most frequent longer n-grams per language, adding each context's ``pruned`` weight.

    That weight is what the dropped n-grams contributed to their context: their counts, plus one escape count each.
    A suffix is at least as frequent as its n-gram, so a minimum count retains every suffix of a retained n-gram.
    """
    is_unigram = F.col("gram") < 2 * N_SYMBOLS
    histogram = counts.groupBy("lang", "n").agg(
        F.count_if(is_unigram).alias("n_single"), F.count("*").alias("n_all")
    )
    histogram = materialise(histogram)
    n_languages = histogram.select("lang").distinct().count()
    lang_window = Window.partitionBy("lang")
    n_longer = F.sum(F.col("n_all") - F.col("n_single")).over(
        lang_window.orderBy(F.desc("n"))
    )
    cutoffs = histogram.withColumn(
        "fits",
        F.sum("n_single").over(lang_window) + n_longer <= max_grams // n_languages,
    )
    min_counts = cutoffs.filter("fits").groupBy("lang").agg(F.min("n").alias("least"))

    joined = lookup_join(
        counts, min_counts, "lang", spread_by="gram", how="left", n_rows=n_languages
    )
    keep = is_unigram | (F.col("n") >= F.col("least"))
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    return joined.withColumn(
        "pruned", F.sum(F.when(keep, 0).otherwise(F.col("n") + 1)).over(context_window)
    ).filter(keep)


def _iter_byte_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of sliding windows (each byte with its ``order`` preceding bytes) and their text indices."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), "[0-9]+", "").cast(
        pa.binary()
    )
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(LEAD_IN, normalised, b"")
    )
    is_text = np.ones(len(data), dtype=bool)
    is_text[offsets[:-1, None] + np.arange(len(LEAD_IN))] = False
    for start in range(len(LEAD_IN), len(data), WINDOWS_AT_ONCE):
        stop = min(start + WINDOWS_AT_ONCE, len(data))
        packed_bytes = np.ndarray(
            stop - start, ">i8", data, start - len(LEAD_IN), strides=1
        ).astype(np.int64)
        n_bytes = offsets[1:].clip(start, stop) - (offsets[:-1] + len(LEAD_IN)).clip(
            start, stop
        )
        windows = packed_bytes[is_text[start:stop]] & (N_SYMBOLS ** (order + 1) - 1)
        yield windows, np.repeat(np.arange(len(texts)), n_bytes)


def _last_bytes(packed_bytes: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    return packed_bytes & (N_SYMBOLS**n_bytes - 1) | N_SYMBOLS**n_bytes


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into ``sorted_values`` for each query, and a mask of the exact matches."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
