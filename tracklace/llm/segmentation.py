"""Word segmentation for names written without spaces, using Viterbi search over a unigram model."""

from collections.abc import Mapping
from copy import copy
from math import inf, log
from typing import Self

from tracklace.llm.texts import MAX_WORD_LENGTH

# An out-of-vocabulary word gets a count of 1, and its probability is divided by 10 for each letter.
UNKNOWN_LETTER_COST = log(10)


class Segmenter:
    """A unigram segmenter built from lowercase word ``counts`` and ``n_other`` occurrences of other corpus words."""

    def __init__(self, counts: Mapping[str, float], n_other: int = 0):
        self._unknown_cost = log(sum(counts.values()) + n_other + 2)
        self._costs = {
            word: self._unknown_cost - log(count) for word, count in counts.items()
        }

    def knowing(self, counts: Mapping[str, int]) -> Self:
        """Return a copy with ``counts`` added to its vocabulary. Existing words and the corpus total are unchanged."""
        extended = copy(self)
        extended._costs = {
            word: self._unknown_cost - log(count) for word, count in counts.items()
        } | self._costs
        return extended

    def split(self, name: str) -> list[str]:
        """Return the most likely segmentation of ``name``, in time linear in its length."""
        costs, backpointers = [0.0], [0]
        best_unknown = (inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(
                best_unknown, (costs[end - 1] + self._unknown_cost, end - 1)
            )
            best = best_unknown = (cost + UNKNOWN_LETTER_COST, start)
            for start in range(max(0, end - MAX_WORD_LENGTH), end):
                best = min(
                    best, (costs[start] + self._costs.get(name[start:end], inf), start)
                )
            costs.append(best[0])
            backpointers.append(best[1])

        words, end = [], len(name)
        while end:
            words.append(name[backpointers[end] : end])
            end = backpointers[end]
        return words[::-1]
