"""Estimate the guesses needed to crack a string from its minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are log10 guess counts, so segment costs are additive. Running time is linear in the string length.
"""

import re
import string
from collections.abc import Iterable, Iterator, Mapping
from copy import copy
from itertools import chain, groupby
from math import inf, log10
from typing import NamedTuple, Self

from tracklace.llm.texts import MAX_WORD_LENGTH

# Well-known weak passwords, then credential placeholders used in examples and prose, roughly ordered by frequency.
COMMON_WORDS = """
    password admin welcome letmein login master secret dragon monkey iloveyou sunshine princess football baseball
    shadow superman hello freedom summer winter spring autumn root guest user test pass love
    changeme example sample dummy default placeholder redacted hidden removed none null true false undefined string
    your my the here goes insert enter replace change me this is not set new old key token api value name
    required optional missing invalid incorrect wrong expired empty unknown provided reset protected
""".split()

# Unshifted and shifted US keyboard rows. Each row is offset half a key to the right of the row above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEY_POSITIONS = {
    key: (row_no, 2 * column + row_no)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row_no, row in enumerate(rows)
    for column, key in enumerate(row)
}
ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Maps uppercase letters and common leetspeak substitutions to lowercase letters.
LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@31!05$7", string.ascii_lowercase + "aaeiiosst"
)

YEAR = r"(?:19|20)[0-9]{2}"
MONTH = r"(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
N_YEARS = 200
DATE_PATTERNS = {
    YEAR: N_YEARS,
    f"{YEAR}[-./]?{MONTH}[-./]?{DAY}": 366 * N_YEARS,
    f"(?:{DAY}[-./]?{MONTH}|{MONTH}[-./]?{DAY})[-./]?(?:{YEAR}|[0-9]{{2}})": 2
    * 366
    * N_YEARS,
}

MIN_WORD_LENGTH = 2
MIN_KEYBOARD_WALK_LENGTH = 4
MAX_REPEAT_UNIT_LENGTH = 12

SEPARATORS = "_-. "
CHARACTER_COST, SEPARATOR_COST = 1.0, 0.3
# An attacker must also guess which kind of pattern comes next.
PATTERN_COST = log10(4)


class Segment(NamedTuple):
    """A substring matched by a single pattern."""

    start: int
    end: int
    kind: str
    cost: float


class GuessCostEstimator:
    """Estimates guess costs using a ranked dictionary of ``COMMON_WORDS`` followed by ``words``, in the given order."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, words)), 1)
        }

    def followed_by(self, ranks: Mapping[str, int]) -> Self:
        """Return a copy with additional words, offsetting their 1-based ``ranks`` by the current dictionary size."""
        extended = copy(self)
        extended._ranks = {
            word: len(self._ranks) + rank for word, rank in ranks.items()
        } | self._ranks
        return extended

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Find the minimum-cost segmentation of ``value`` and return its cost and its segment kinds in order."""
        segments_by_start: dict[int, list[Segment]] = {}
        for segment in chain(
            _match_dates(value), _match_keyboard_walks(value), self._repeats(value)
        ):
            segments_by_start.setdefault(segment.start, []).append(segment)

        normalised = value.translate(LEET_TRANSLATION)
        costs = [0.0] + [inf] * len(value)
        backpointers = [0] * len(costs)
        last_kinds = [""] * len(costs)
        for start, character in enumerate(value):
            brute_force = (
                start + 1,
                "brute_force",
                SEPARATOR_COST if character in SEPARATORS else CHARACTER_COST,
            )
            matches = chain(
                segments_by_start.get(start, ()), self._words(value, normalised, start)
            )
            for end, kind, cost in [
                brute_force,
                *((end, kind, cost + PATTERN_COST) for _, end, kind, cost in matches),
            ]:
                if costs[start] + cost < costs[end]:
                    costs[end], backpointers[end], last_kinds[end] = (
                        costs[start] + cost,
                        start,
                        kind,
                    )

        kinds, end = [], len(value)
        while end:
            if kinds[-1:] != ["brute_force"] or last_kinds[end] != "brute_force":
                kinds.append(last_kinds[end])
            end = backpointers[end]
        return costs[-1], kinds[::-1]

    def _words(self, value: str, normalised: str, start: int) -> Iterator[Segment]:
        """Yield dictionary matches beginning at ``start``.

        The guess count is the word's rank, doubled per substituted character, or just once for an all-uppercase word.
        """
        for end in range(
            start + MIN_WORD_LENGTH, min(start + MAX_WORD_LENGTH, len(value)) + 1
        ):
            if rank := self._ranks.get(word := normalised[start:end]):
                original = value[start:end]
                n_changes = (
                    1
                    if original == word.upper() != word
                    else sum(map(str.__ne__, original, word))
                )
                yield Segment(start, end, "word", log10(rank * 2**n_changes))

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield repeat matches. The guess count is that of the repeated unit times the number of repetitions."""
        for width in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for match in re.finditer(rf"(?s)(.{{{width}}})\1++", value):
                yield Segment(
                    *match.span(),
                    "repeat",
                    self.cheapest(match[1])[0] + log10(len(match[0]) / width),
                )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, n_dates in DATE_PATTERNS.items():
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment(*match.span(1), "date", log10(n_dates))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the starting key, the length, and one direction per straight run."""
    start = 0
    for is_walk, group in groupby(
        map(_key_offset, value, value[1:]), ADJACENT_KEY_OFFSETS.__contains__
    ):
        steps = list(group)
        if is_walk and len(steps) + 1 >= MIN_KEYBOARD_WALK_LENGTH:
            direction_cost = sum(
                log10(len(ADJACENT_KEY_OFFSETS)) for _ in groupby(steps)
            )
            yield Segment(
                start,
                start + len(steps) + 1,
                "keyboard",
                log10(len(KEY_POSITIONS) * len(steps)) + direction_cost,
            )
        start += len(steps)


def _key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in KEY_POSITIONS or next_key not in KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = KEY_POSITIONS[key], KEY_POSITIONS[next_key]
    return next_row - row, next_column - column
