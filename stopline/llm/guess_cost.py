"""Estimate the guesses needed to crack a password for an attacker who knows common patterns (Wheeler 2016).

Costs are log10 guesses. Dynamic programming finds the minimum-cost segmentation of a value into dictionary words,
dates, repeats, keyboard walks and brute-force spans. Runtime is linear in the length of the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import inf, log10
from typing import NamedTuple

# Common passwords and password fragments, roughly in the order attackers try them.
COMMON_PASSWORDS = """
    password admin letmein welcome login secret master root test guest changeme default iloveyou dragon monkey
    football baseball sunshine princess shadow superman hunter hello freedom whatever trustno1 summer winter love
""".split()
# Unshifted and shifted US keyboard rows. Each row is offset half a key to the right of the one above.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# Map common leetspeak characters back to letters.
LEET_SUBSTITUTIONS = str.maketrans("@4310!$57", "aaeioisst")

MAX_PATTERN_LENGTH = 24
SEGMENT_COST = log10(5)

_NUM_YEARS = 140
_MAX_REPEAT_UNIT_LENGTH = 12
_KEY_POSITIONS = {
    key: (y, x)
    for rows in (KEYBOARD, SHIFTED_KEYBOARD)
    for y, row in enumerate(rows)
    for x, key in enumerate(row)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-3]\d)"
_DATE_PATTERNS = [(re.compile(_YEAR), _NUM_YEARS)] + [
    (re.compile(rf"{first}(?P<mark>[-./_]?){second}(?P=mark){third}"), 365 * _NUM_YEARS)
    for year in (_YEAR, r"\d\d")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the segmentation with the lowest ``total_cost``. ``ranks`` maps lowercase words to their guess rank."""
    costs = [0.0] + [inf] * len(value)
    backpointers = [None] * (len(value) + 1)
    brute_force = Segment("brute_force", 0, 0, inf)
    for start, character in enumerate(value):
        # The cheapest brute-force span ending with this character either starts here or extends the previous span.
        if costs[start] < costs[brute_force.start] + brute_force.cost:
            brute_force = Segment("brute_force", start, start, 0.0)
        brute_force = Segment(
            "brute_force",
            brute_force.start,
            start + 1,
            brute_force.cost + character_cost(character),
        )
        for segment in (brute_force, *match_patterns(value, start, ranks)):
            if (cost := costs[segment.start] + segment.cost + SEGMENT_COST) < costs[
                segment.end
            ]:
                costs[segment.end], backpointers[segment.end] = cost, segment
    segments = []
    while segment := backpointers[segments[-1].start if segments else len(value)]:
        segments.append(segment)
    return segments[::-1]


def total_cost(segments: list[Segment]) -> float:
    """Sum the segment costs, plus the cost of guessing the pattern type of each segment after the first."""
    return sum(segment.cost for segment in segments) + SEGMENT_COST * max(
        len(segments) - 1, 0
    )


def character_cost(character: str) -> float:
    """Return the cost of brute-forcing a character, based on the size of its character class."""
    return log10(
        100
        if not character.isascii()
        else 10 if character.isdigit() else 26 if character.isalpha() else 33
    )


def match_patterns(
    value: str, start: int, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield the dictionary words, dates, repeats and keyboard walks that begin at ``start``."""
    yield from _match_dictionary_words(value, start, ranks)
    yield from _match_repeats(value, start, ranks)
    yield from _match_keyboard_walks(value, start)
    if value[start : start + 2].isdigit():
        matches = (
            (pattern.match(value, start), guesses)
            for pattern, guesses in _DATE_PATTERNS
        )
        yield from (
            Segment("date", start, match.end(), log10(guesses))
            for match, guesses in matches
            if match
        )


def _match_dictionary_words(
    value: str, start: int, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    substring = value[start : start + MAX_PATTERN_LENGTH]
    lowered = substring.lower()
    for variant in dict.fromkeys((lowered, lowered.translate(LEET_SUBSTITUTIONS))):
        for length in range(3, len(substring) + 1):
            if rank := ranks.get(variant[:length]):
                word = substring[:length]
                num_uppercase = sum(map(str.isupper, word))
                variation_bits = (
                    min(num_uppercase, 1) if word.isupper() else num_uppercase
                )
                variation_bits += sum(
                    decoded != original
                    for decoded, original in zip(variant, word.lower())
                )
                yield Segment(
                    "word", start, start + length, log10(rank * 2**variation_bits)
                )


def _match_repeats(
    value: str, start: int, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield repeats of a short unit. Only matches starting at the first copy may exceed ``MAX_PATTERN_LENGTH``."""
    for unit_length in range(1, _MAX_REPEAT_UNIT_LENGTH + 1):
        unit = value[start : start + unit_length]
        if value.startswith(unit, start + unit_length) and unit not in (unit * 2)[1:-1]:
            unit_cost = total_cost(min_cost_segmentation(unit, ranks))
            limit = (
                start + MAX_PATTERN_LENGTH
                if value.endswith(unit, 0, start)
                else len(value)
            )
            end = start + unit_length
            while value.startswith(unit, end, limit):
                end += unit_length
                yield Segment(
                    "repeat",
                    start,
                    end,
                    unit_cost + log10((end - start) // unit_length),
                )


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. Cost covers the start key, length, turns and Shift changes."""
    guesses = len(_KEY_POSITIONS)
    prev_direction = None
    for i in range(start + 1, min(start + MAX_PATTERN_LENGTH, len(value))):
        prev_pos = _KEY_POSITIONS.get(value[i - 1].strip())
        pos = _KEY_POSITIONS.get(value[i].strip())
        if (
            not prev_pos
            or not pos
            or (direction := (pos[0] - prev_pos[0], pos[1] - prev_pos[1]))
            not in _ADJACENT_KEY_OFFSETS
        ):
            return
        shift_changed = (value[i - 1] in KEYBOARD[prev_pos[0]]) != (
            value[i] in KEYBOARD[pos[0]]
        )
        guesses = (
            guesses
            * (len(_ADJACENT_KEY_OFFSETS) if direction != prev_direction else 1)
            * (1 + shift_changed)
        )
        prev_direction = direction
        if i - start >= 2:
            yield Segment("walk", start, i + 1, log10(guesses * (i - start)))
