"""All maximal scoring segments of a sequence (Ruzzo and Tompa, 1999) and their joint significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal segment, in linear time.

    ``positive_scores`` holds (position, score) pairs ordered by position; all other positions have the negative
    ``background`` score. Each candidate stores the cumulative scores ``before`` and ``after`` it. Its ``lower`` field
    points to the nearest earlier candidate with a smaller ``before``, so that no search visits a candidate twice.
    """
    stack, total, end = [], 0.0, 0
    for position, score in positive_scores:
        start = position
        before = total + background * (position - end)
        total, end = before + score, position + 1
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= total:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            start = merged.start
            before = merged.before
            lower_idx = merged.lower
        stack.append(_Candidate(start, end, before, total, lower_idx))
    return [
        (candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in stack
    ]


def gumbel_p_value(excess: float) -> float:
    """Return the Gumbel tail probability that a clean text has a segment ``excess`` above the typical maximum score."""
    return -math.expm1(-math.exp(-excess))


def joint_neg_log_p_value(excesses: Sequence[float]) -> float:
    """Return the segments' joint negative log p-value, using the sum statistic of Karlin and Altschul (1993).

    Evaluates the top k segments for every k and returns the most significant result.
    """
    best, total = 0.0, 0.0
    for count, excess in enumerate(sorted(excesses, reverse=True), 1):
        total += excess
        if total > 0:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            best = max(best, total - (count - 1) * math.log(total) + log_factorials)
    return best
