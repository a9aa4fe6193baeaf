"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from math import exp, expm1, lgamma, log
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` and the sum of its items' scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``, or -1 if there is none.
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return all maximal-scoring segments in order, in time linear in the input size (Ruzzo and Tompa, 1999).

    ``positive_scores`` holds a ``(position, score)`` pair for each position with a positive score, in ascending
    order of position. All other positions score ``background``, which must not be positive.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in positive_scores:
        start = position
        total_before = total + background * (position - end)
        end, total = position + 1, total_before + score
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.total_before < total_before:
                if prev.total_after >= total:
                    break
                start = prev.start
                total_before = prev.total_before
                del candidates[prev_index:]
            prev_index = prev.lower
        candidates.append(_Candidate(start, end, total_before, total, prev_index))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


class GumbelTail(NamedTuple):
    """Null model in which ``n`` items contain on average ``rate * n * exp(-decay * s)`` segments scoring ``s`` or more.

    The maximum score then follows an extreme-value distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    def p_value(self, score: float, length: int) -> float:
        """Return the probability that a random sequence of ``length`` items has a segment scoring ``score`` or more."""
        return -expm1(-exp(-self._excess(score, length)))

    def evidence(self, scores: list[float], length: int) -> float:
        """Return the negative log p-value of the segment scores, using the Karlin and Altschul (1993) sum statistic.

        Uses the top k segments that are jointly most significant, with a one-bit penalty per additional segment.
        The approximation is accurate for segments that are individually significant.
        """
        normalized_scores = sorted(
            (self._excess(score, length) for score in scores), reverse=True
        )
        if not normalized_scores:
            return 0.0
        total = normalized_scores[0]
        best = total if total > 30 else -log(-expm1(-exp(-total)))
        for count, normalized_score in enumerate(normalized_scores[1:], 2):
            total += normalized_score
            best = max(
                best,
                total
                - (count - 1) * log(2 * max(total, 1))
                + lgamma(count + 1)
                + lgamma(count),
            )
        return best

    def _excess(self, score: float, length: int) -> float:
        return self.decay * score - log(self.rate * length)
