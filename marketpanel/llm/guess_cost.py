"""Password strength estimation by minimum-cost segmentation into guessable patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). All costs are in bits.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

MAX_WORD_LENGTH = 24
BRUTE_FORCE = "brute force"

# US keyboard rows, unshifted and shifted.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layout in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
# Offsets to a key's six neighbours. Each row sits half a key to the right of the one above.
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps leetspeak characters back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
# Maps each date format to its number of date and separator combinations.
_DATE_PATTERN_GUESSES = {
    re.compile(rf"(?=({_YEAR}))"): 200,
    re.compile(rf"(?=({_YEAR}([-/._]?){_MONTH}\2{_DAY}))"): 200 * 366 * 5,
    re.compile(rf"(?=({_DAY}([-/._]?){_MONTH}\2(?:{_YEAR}|\d\d)))"): 200 * 366 * 5,
    re.compile(rf"(?=({_MONTH}([-/._]?){_DAY}\2(?:{_YEAR}|\d\d)))"): 200 * 366 * 5,
}
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_WORD_LENGTH}}}?)\1+", re.DOTALL)
# Each character class present in a value adds its size to the brute-force alphabet.
_CHARSET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
# Per-segment penalty, since an attacker must also guess the pattern type.
_PATTERN_BITS = 2.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Return log2 of the estimated guesses for `value`, given 1-based word frequency `ranks`."""
    return sum(segment.bits for segment in find_min_cost_segmentation(value, ranks))


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Find the minimum-cost segmentation of `value` using dynamic programming."""
    segments_by_end = defaultdict(list)
    for segment in generate_candidate_segments(value, ranks):
        segments_by_end[segment.end].append(segment)
    min_cost, backpointers = [0.0], {}
    for end in range(1, len(value) + 1):
        best = backpointers[end] = min(
            segments_by_end[end], key=lambda s: min_cost[s.start] + s.bits
        )
        min_cost.append(min_cost[best.start] + best.bits)

    segments, end = [], len(value)
    while end:
        segment = backpointers[end]
        if segments and segment.pattern == segments[-1].pattern == BRUTE_FORCE:
            next_segment = segments.pop()
            segment = segment._replace(
                end=next_segment.end, bits=segment.bits + next_segment.bits
            )
        segments.append(segment)
        end = segment.start
    return segments[::-1]


def generate_candidate_segments(
    value: str, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Every single character, and every word, date, repeat and keyboard walk in `value`."""
    alphabet_size = sum(
        size for charset, size in _CHARSET_SIZES.items() if re.search(charset, value)
    )
    for start in range(len(value)):
        yield Segment(BRUTE_FORCE, start, start + 1, math.log2(alphabet_size))
    for segments in (
        _match_dictionary_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    ):
        for segment in segments:
            yield segment._replace(bits=segment.bits + _PATTERN_BITS)


def _match_dictionary_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(value)) + 1):
            token = value[start:end]
            lower = token.lower()
            for word in {lower, lower.translate(_LEET_SUBSTITUTIONS)} & ranks.keys():
                num_upper = sum(map(str.isupper, token))
                case_bits = (
                    min(num_upper, 1)
                    if token.isupper() or token.istitle()
                    else num_upper
                )
                leet_bits = sum(
                    expected != actual for expected, actual in zip(word, lower)
                )
                yield Segment(
                    "word", start, end, math.log2(ranks[word]) + case_bits + leet_bits
                )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERN_GUESSES.items():
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), math.log2(guesses))


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        num_repeats = len(match[0]) / len(match[1])
        yield Segment(
            "repeat",
            *match.span(),
            guess_bits(match[1], ranks) + math.log2(num_repeats),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, initial direction and each turn."""
    steps = [
        prev_pos and next_pos and (next_pos[0] - prev_pos[0], next_pos[1] - prev_pos[1])
        for prev_pos, next_pos in pairwise(map(_KEY_POSITIONS.get, value))
    ]
    for start in range(len(steps)):
        guesses, direction = len(_KEY_POSITIONS), None
        for length, step in enumerate(steps[start : start + MAX_WORD_LENGTH], 2):
            if step not in _ADJACENT_KEY_OFFSETS:
                break
            if step != direction:
                guesses = guesses * len(_ADJACENT_KEY_OFFSETS)
                direction = step
            yield Segment(
                "keyboard walk", start, start + length, math.log2(guesses * length)
            )
