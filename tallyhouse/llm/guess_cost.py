"""Estimate the guesses needed to crack a value when likely patterns are tried first (based on Wheeler, 2016).

The value is segmented into words, dates, repeats, keyboard walks and brute-force spans so as to minimise the total
cost. Costs are log10 guess counts, and the running time is linear in the value's length. Values can be several
megabytes long, so segments are scored in one pass and only those ending after the current position stay in memory.
"""

import heapq
import math
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby, islice, pairwise
from operator import attrgetter, eq
from typing import NamedTuple

# Common words in passwords and password placeholders, most likely first.
COMMON_WORDS = """
    password secret admin test example change me your my the here key token api default none null true false required
    welcome letmein login pass user root guest master hello love iloveyou monkey dragon football baseball sunshine
    princess shadow superman summer winter spring autumn qwerty abc sample dummy fake placeholder redacted hidden
    value string insert enter replace todo new old private access incorrect invalid expired missing unknown
""".split()
COMMON_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
KEY_POSITIONS = {
    key: (row, column + indent)
    for row, (unshifted, shifted, indent) in enumerate(KEYBOARD)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
# Map upper-case letters and leetspeak substitutions to lower-case letters.
LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ@4310$57", "abcdefghijklmnopqrstuvwxyzaaeiosst"
)

YEAR = r"(?:19|20)\d\d"
MONTH = r"(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
DATE_PATTERNS = (
    (re.compile(rf"(?=({YEAR}))", re.ASCII), 200),
    (re.compile(rf"(?=({YEAR}([-./_]?){MONTH}\2{DAY}))", re.ASCII), 200 * 366),
    (re.compile(rf"(?=({DAY}([-./_]?){MONTH}\2(?:{YEAR}|\d\d)))", re.ASCII), 200 * 366),
    (re.compile(rf"(?=({MONTH}([-./_]?){DAY}\2(?:{YEAR}|\d\d)))", re.ASCII), 200 * 366),
)
MAX_WORD_LENGTH = 16
MAX_REPEAT_PERIOD = 12
MIN_KEYBOARD_WALK_LENGTH = 4
NEIGHBOURING_KEYS = 6
# The attacker must also guess which of the five segment types comes next.
SEGMENT_COST = math.log10(5)


class Segment(NamedTuple):
    """A half-open span of a value and the cost of guessing it with the given ``pattern``."""

    pattern: str
    start: int
    end: int
    cost: float


def min_cost_segmentation(value: str, word_ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation of ``value``. ``word_ranks`` maps lower-case words to 1-based ranks."""
    backpointers = [
        None,
        *(segment for _, segment in _min_prefix_costs(value, word_ranks)),
    ]
    segments, end = [], len(value)
    while end:
        segment = backpointers[end]
        if segments and segment.pattern == segments[-1].pattern == "brute_force":
            next_segment = segments.pop()
            segment = segment._replace(
                end=next_segment.end, cost=segment.cost + next_segment.cost
            )
        segments.append(segment)
        end = segment.start
    return segments[::-1]


def guess_cost(value: str, word_ranks: Mapping[str, int]) -> float:
    """Return log10 of the estimated number of guesses needed to crack ``value``."""
    last_prefix = deque(_min_prefix_costs(value, word_ranks), maxlen=1)
    return sum(cost for cost, _ in last_prefix)


def candidate_segments(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Return all pattern matches plus one brute-force segment per character, ordered by start position."""
    matches = heapq.merge(
        _match_dictionary_words(value, word_ranks),
        *(_match_dates(value, regex, n_dates) for regex, n_dates in DATE_PATTERNS),
        *(
            _match_repeats(value, period, word_ranks)
            for period in range(1, min(MAX_REPEAT_PERIOD, len(value) // 2) + 1)
        ),
        _match_keyboard_walks(value),
        key=attrgetter("start"),
    )
    penalised_matches = (
        segment._replace(cost=segment.cost + SEGMENT_COST) for segment in matches
    )
    return heapq.merge(
        _match_brute_force(value), penalised_matches, key=attrgetter("start")
    )


def _min_prefix_costs(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[tuple[float, Segment]]:
    """Yield the cost and last segment of the optimal segmentation of each prefix of ``value``, shortest first."""
    cost, candidates_by_end = 0.0, defaultdict(list)
    for start, segments in groupby(
        candidate_segments(value, word_ranks), attrgetter("start")
    ):
        for segment in segments:
            candidates_by_end[segment.end].append((cost + segment.cost, segment))
        cost, last_segment = min(candidates_by_end.pop(start + 1))
        yield cost, last_segment


def _match_brute_force(value: str) -> Iterator[Segment]:
    for position, char in enumerate(value):
        alphabet_size = (
            100
            if not char.isascii()
            else 10 if char.isdigit() else 26 if char.isalpha() else 33
        )
        yield Segment("brute_force", position, position + 1, math.log10(alphabet_size))


def _match_dictionary_words(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    normalised = value.translate(LEET_TRANSLATION)
    for start in range(len(value)):
        for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(value)) + 1):
            if rank := word_ranks.get(normalised[start:end]):
                n_substitutions = sum(
                    a != b
                    for a, b in zip(
                        value[start:end], normalised[start:end], strict=True
                    )
                )
                n_variants = (
                    2 * math.comb(end - start, n_substitutions)
                    if n_substitutions
                    else 1
                )
                yield Segment("word", start, end, math.log10(rank * n_variants))


def _match_dates(value: str, regex: re.Pattern[str], n_dates: int) -> Iterator[Segment]:
    for match in regex.finditer(value):
        yield Segment("date", *match.span(1), math.log10(n_dates))


def _match_repeats(
    value: str, period: int, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    for start, length in _find_true_runs(map(eq, value, islice(value, period, None))):
        if (n_repeats := length // period + 1) > 1:
            cost = guess_cost(value[start : start + period], word_ranks) + math.log10(
                n_repeats
            )
            yield Segment("repeat", start, start + n_repeats * period, cost)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    for start, length in _find_true_runs(
        step != (0, 0) and abs(step[0]) <= 1 and abs(step[1]) <= 1
        for step in _key_offsets(value)
    ):
        if length + 1 >= MIN_KEYBOARD_WALK_LENGTH:
            run_lengths = (
                sum(1 for _ in run)
                for _, run in groupby(_key_offsets(value[start : start + length + 1]))
            )
            choices = chain(
                [len(KEY_POSITIONS)],
                (NEIGHBOURING_KEYS * run_length for run_length in run_lengths),
            )
            yield Segment(
                "keyboard_walk",
                start,
                start + length + 1,
                sum(map(math.log10, choices)),
            )


def _key_offsets(value: str) -> Iterator[tuple[float, float]]:
    """Return the (row, column) keyboard offsets between consecutive characters."""
    positions = (KEY_POSITIONS.get(char, (math.nan, math.nan)) for char in value)
    return (
        (current[0] - previous[0], current[1] - previous[1])
        for previous, current in pairwise(positions)
    )


def _find_true_runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each run of true flags."""
    start = 0
    for flag, run in groupby(flags):
        length = sum(1 for _ in run)
        if flag:
            yield start, length
        start += length
