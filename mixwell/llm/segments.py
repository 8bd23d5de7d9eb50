"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    The input is sparse: positive ``scores`` at ascending ``positions``, and the negative
    ``background`` score elsewhere. Segments are merged only if the result scores higher than both.
    """
    # Each entry holds first, last, the cumulative sums before and after the segment, and the index
    # of the nearest earlier entry with a lower starting sum, which avoids rescanning entries.
    stack: list[tuple[int, int, float, float, int]] = []
    running_sum, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        start_sum = running_sum + background * (position - prev_position - 1)
        first, running_sum, prev_position = position, start_sum + score, position
        while True:
            lower_idx = len(stack) - 1
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= running_sum:
                break
            first, _, start_sum, _, _ = stack[lower_idx]
            del stack[lower_idx:]
        stack.append((first, position, start_sum, running_sum, lower_idx))
    return [
        Segment(first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


class SegmentNullModel(NamedTuple):
    """Null model for segments that occur by chance.

    Segments occur at ``rate`` per position, with an exponentially distributed score excess over
    ``floor``. The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    floor: float
    mean_excess: float

    def surprise(self, scores: Sequence[float], length: int) -> float:
        """Return ``-ln p`` for the segment scores in a sequence of this length, or 0 if empty.

        Uses the sum statistic of the top r segments (Karlin and Altschul, 1993). The most
        significant r is chosen, with a penalty factor of two for each segment after the first.
        """
        max_surprisal, normalized_sum = 0.0, 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            normalized_sum += (score - self.floor) / self.mean_excess - math.log(
                self.rate * length
            )
            log_factorials = math.lgamma(r + 1) + math.lgamma(r)
            log_expected = (
                (r - 1) * math.log(2 * max(normalized_sum, r * r))
                - normalized_sum
                - log_factorials
            )
            if log_expected < -30:
                max_surprisal = max(max_surprisal, -log_expected)
            elif log_expected < 30:
                max_surprisal = max(
                    max_surprisal, -math.log(-math.expm1(-math.exp(log_expected)))
                )
        return max_surprisal
