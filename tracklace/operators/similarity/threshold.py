"""Find all pairs of sets whose Jaccard distance is below a threshold.

Candidates are generated by joining on blocking keys. Size and sketch filters reject most false positives inside
that join, so the exact distance is computed only for the few remaining pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklace.concurrency import map_concurrently
from tracklace.functions.hashing import minhash_band_keys
from tracklace.functions.ratios import jaccard_distance
from tracklace.operators.joins import SaltedRows, tiled_join
from tracklace.operators.reshaping import explode_with_position
from tracklace.scratch import materialise, materialise_and_count

SKETCH_WORDS = 4
MEASURES = ("n_shared", "n_united", "distance")


@dataclass(frozen=True)
class LshBands:
    """MinHash LSH band settings. Default recall is 94% at distance 0.6, higher below that, and 100% for duplicates."""

    count: int = 16
    width: int = 2


@dataclass(frozen=True)
class DeduplicatedSets:
    """Distinct sets keyed by lowest pid (``originals``) and the ``pid`` to ``original`` mapping (``members``)."""

    originals: DataFrame
    members: DataFrame


class ThresholdJoin:
    """Similarity join for sets at a distance strictly below ``max_distance``. Reported distances are always exact.

    Without ``bands``, no pair is missed. A set's join keys are its rarest terms (prefix filtering), so ``terms`` must
    be vocabulary ids. Sets that share only their most frequent terms cannot match, which keeps hot keys out of the
    join. With ``bands``, the join keys are MinHash bands, which need no vocabulary but miss a few pairs.
    """

    def __init__(self, max_distance: Fraction, bands: LshBands | None = None):
        if not 0 < max_distance <= 1:
            raise ValueError(
                f"max_distance must be above 0 and at most 1, not {max_distance}"
            )
        self._similarity = 1 - max_distance
        self._bands = bands
        # The overlap of matching sets exceeds this fraction of their summed sizes.
        self._overlap = self._similarity / (1 + self._similarity)

    def between(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return each matching query ``pid`` and corpus ``recpid`` with ``n_shared``, ``n_united`` and ``distance``."""
        left, right = map_concurrently(
            corpus.sparkSession, self.group_copies, [queries, corpus]
        )
        candidates = self._candidates(
            self.keyed(left.originals), self.keyed(right.originals), F.lit(True)
        )
        pairs = _expand_duplicate_pairs(
            self.measure(candidates, left.originals, right.originals), left, right
        )
        return pairs.select("a.pid", F.col("b.pid").alias("recpid"), *MEASURES)

    def within(self, sets: DataFrame, symmetric: bool = False) -> DataFrame:
        """Return each matching pair ``pid_a < pid_b``, with ``n_shared``, ``n_united`` and ``distance``.

        ``terms`` must contain the complete set. With ``symmetric``, each pair appears in both directions and each set
        is paired with itself.
        """
        deduped = self.group_copies(sets)
        keys = self.keyed(deduped.originals)
        self_pairs = (
            deduped.originals
            if symmetric
            else deduped.originals.filter(F.col("n_copies") > 1)
        )
        edges = self.close_originals(deduped.originals, keys, keys).union(
            self_pairs.select("pid", "pid", "size", "size")
        )

        a, b = F.col("a.pid"), F.col("b.pid")
        is_canonical_pair = (F.col("pid_a") != F.col("pid_b")) | (
            (a <= b) if symmetric else (a < b)
        )
        expanded = _expand_duplicate_pairs(edges, deduped, deduped).filter(
            is_canonical_pair
        )
        pairs = expanded.select(
            F.least(a, b).alias("pid_a"), F.greatest(a, b).alias("pid_b"), *MEASURES
        )
        return (
            pairs.union(
                pairs.filter("pid_a <> pid_b").select("pid_b", "pid_a", *MEASURES)
            )
            if symmetric
            else pairs
        )

    def group_copies(self, sets: DataFrame) -> DeduplicatedSets:
        """Deduplicate sets, so that each distinct set is compared only once."""
        sets, n_sets = materialise_and_count(
            sets.withColumn("digest", F.xxhash64("terms"))
        )
        dedup_cols = ["digest", "terms", "size"]
        distinct = sets.groupBy(*dedup_cols).agg(
            F.min("pid").alias("pid"), F.count("*").alias("n_copies")
        )
        if self._bands:
            distinct = distinct.withColumn(
                "bands",
                minhash_band_keys("terms", self._bands.count, self._bands.width),
            )
        originals = materialise(
            distinct.withColumn(
                "sketch", F.array(*map(_build_sketch_word, range(SKETCH_WORDS)))
            )
        )

        content = F.struct(*dedup_cols).alias("content")
        duplicate_groups = originals.filter(F.col("n_copies") > 1).select(
            content, F.col("pid").alias("original")
        )
        duplicates = SaltedRows(
            sets.select("pid", content), "content", "pid", n_sets
        ).join(duplicate_groups)
        singletons = originals.filter(F.col("n_copies") == 1).select(
            "pid", F.col("pid").alias("original")
        )
        return DeduplicatedSets(
            originals,
            materialise(duplicates.select("pid", "original").union(singletons)),
        )

    def keyed(self, originals: DataFrame) -> DataFrame:
        """Explode sets into one row per join ``key``. ``reach`` bounds the overlap of pairs first matched on it."""
        summary_cols = ["pid", "size", "sketch", F.size("terms").alias("n_terms")]
        if self._bands:
            return explode_with_position(
                originals, "bands", "key", *summary_cols
            ).withColumn("reach", F.col("n_terms"))
        exploded = explode_with_position(
            originals, "terms", "key", *summary_cols
        ).withColumn("reach", F.col("pos") + 1)
        return exploded.filter(
            _exceeds_fraction(F.col("reach"), self._similarity, F.col("size"))
        )

    def close_originals(
        self, originals: DataFrame, left_keys: DataFrame, right_keys: DataFrame
    ) -> DataFrame:
        """Return matching pairs of distinct sets that share a key, once each, with the same schema as ``measure``.

        The smaller set is on the left. It must share a larger fraction of its terms, so it needs fewer join keys.
        """
        left_keys = left_keys.filter(
            _exceeds_fraction(F.col("reach"), 2 * self._overlap, F.col("size"))
        )
        size_diff = F.col("b.size") - F.col("a.size")
        is_smaller = (size_diff > 0) | (
            (size_diff == 0) & (F.col("a.pid") < F.col("b.pid"))
        )
        return self.measure(
            self._candidates(left_keys, right_keys, is_smaller), originals, originals
        )

    def measure(
        self, candidates: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Verify candidate ``pid_a``, ``pid_b`` pairs and return the matches with ``n_shared`` and ``n_united``."""
        if self._bands:
            candidates = self._screened(candidates, left, right)
        candidates = _join_term_sets(candidates, left, right)
        # Wrap the overlap in a generator so Spark does not recompute it for each reference in the filter.
        n_shared = F.explode(
            F.array(F.size(F.array_intersect("terms_a", "terms_b")).cast("long"))
        ).alias("n_shared")
        union_size = (F.col("size_a") + F.col("size_b") - F.col("n_shared")).alias(
            "n_united"
        )
        return (
            candidates.select("pid_a", "pid_b", "size_a", "size_b", n_shared)
            .select("pid_a", "pid_b", "n_shared", union_size)
            .filter(
                _exceeds_fraction(
                    F.col("n_shared"), self._similarity, F.col("n_united")
                )
            )
        )

    def _screened(
        self, candidates: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Prefilter candidates using two-byte term fingerprints instead of eight-byte hashes.

        A fingerprint found in only one set implies a term that is not shared, so there are no false negatives.
        """
        fingerprints = F.transform(
            "terms", lambda term: F.shiftright(F.hash(term), 16).cast("short")
        )
        pairs = _join_term_sets(
            candidates,
            *[sets.withColumn("terms", fingerprints) for sets in (left, right)],
        )
        max_overlap = F.size("terms_a") - F.size(F.array_except("terms_a", "terms_b"))
        may_match = _exceeds_fraction(
            max_overlap, self._overlap, F.col("size_a") + F.col("size_b")
        )
        return pairs.filter(may_match).select("pid_a", "pid_b")

    def _candidates(
        self, left_keys: DataFrame, right_keys: DataFrame, pair_filter: Column
    ) -> DataFrame:
        size_sum = F.col("a.size") + F.col("b.size")
        hamming = sum(
            F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
            for i in range(SKETCH_WORDS)
        )
        return (
            tiled_join(left_keys, right_keys, "key")
            .filter(
                pair_filter
                & _exceeds_fraction(
                    F.least("a.reach", "b.reach"), self._overlap, size_sum
                )
            )
            .filter(
                _exceeds_fraction(
                    F.col("a.n_terms") + F.col("b.n_terms") - hamming,
                    2 * self._overlap,
                    size_sum,
                )
            )
            .select(F.col("a.pid").alias("pid_a"), F.col("b.pid").alias("pid_b"))
            .distinct()
        )


def _join_term_sets(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the ``terms`` and ``size`` of both sets onto each ``pid_a``, ``pid_b`` pair."""
    pairs, n_pairs = materialise_and_count(pairs)
    for sets, side, other_side in ((left, "a", "b"), (right, "b", "a")):
        lookup = sets.select(
            *[F.col(name).alias(f"{name}_{side}") for name in ("pid", "terms", "size")]
        )
        pairs = SaltedRows(pairs, f"pid_{side}", f"pid_{other_side}", n_pairs).join(
            lookup.hint("merge")
        )
    return pairs


def _expand_duplicate_pairs(
    edges: DataFrame, left: DeduplicatedSets, right: DeduplicatedSets
) -> DataFrame:
    """Expand each pair of deduplicated sets into all combinations of their members, as ``a.pid`` and ``b.pid``."""
    left_members = left.members.withColumnRenamed("original", "pid_a")
    left_expanded = materialise(
        tiled_join(materialise(edges), left_members, "pid_a", left_id="pid_b").drop(
            "tile"
        )
    )
    pairs = tiled_join(
        left_expanded, right.members.withColumnRenamed("original", "pid_b"), "pid_b"
    )
    return pairs.withColumn("distance", jaccard_distance())


def _build_sketch_word(number: int) -> Column:
    """Build one word of a bitmap sketch in which each term flips one bit (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between two sketches is at most the size of their sets' symmetric difference.
    """
    word_terms = F.filter(
        "terms", lambda term: F.pmod(term, F.lit(SKETCH_WORDS)) == number
    )
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    return F.aggregate(
        word_terms,
        zero,
        lambda acc, term: acc.bitwiseXOR(
            F.call_function("shiftleft", one, F.hash(term))
        ),
    )


def _exceeds_fraction(value: Column, fraction: Fraction, total: Column) -> Column:
    return (
        value.cast("long") * fraction.denominator
        > total.cast("long") * fraction.numerator
    )
