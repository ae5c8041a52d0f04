"""Closed-form deficit round-robin (Shreedhar and Varghese, 1995) over token queues.

In each round, the queues take turns filling a fixed capacity. A queue is credited with its share
of the remaining capacity, emits the integer part of its credit as tokens, and carries the remainder
(its deficit) into the next round. It emits fewer tokens only when it is exhausted, and more only
when the subsequent queues cannot fill the capacity.

Credits are additive, so a queue's cumulative token count, and hence its deficit, can be computed
from the round number. A task can therefore start anywhere in the schedule with exactly the deficits
that a single sequential pass would have at that point.

Any number of sources can share a queue, each owning a span of its positions. The queue's tokens are
assigned alternately to its two halves, and recursively within each half. Every span is therefore
served at its own rate, with a deficit of less than one token per level, and can be scheduled
independently of the other spans.
"""

from collections.abc import Sequence
from math import inf

import numpy as np
from numpy.typing import ArrayLike

SHARE_BITS = 30


class RoundRobinSchedule:
    """Schedules the ``totals[i]`` tokens of queue ``i`` at a rate proportional to ``weights[i]``.

    A queue with weight 0 is served only after the others are exhausted.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], capacity: int):
        self.totals, self.room = list(totals), capacity

        def drain_time(queue: int) -> float:
            return totals[queue] / weights[queue] if weights[queue] else inf

        # Serve queues in drain order, so their unused capacity is shared fairly by the rest.
        self.order = sorted(
            range(len(totals)), key=lambda q: (drain_time(q), -totals[q], q)
        )
        self.shares = {}
        for turn, queue in enumerate(self.order):
            remaining_weight = sum(weights[q] for q in self.order[turn:])
            self.shares[queue] = round(
                weights[queue] / (remaining_weight or 1) * (1 << SHARE_BITS)
            )

    def turns(
        self,
        queue: int,
        start: ArrayLike,
        end: ArrayLike,
        span: tuple[ArrayLike, ArrayLike] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the queue's tokens in ``[start, end)`` to output positions.

        Pass arrays to map multiple ranges. Each range lies within its source's ``span``, which
        defaults to the whole queue. For each turn that emits tokens from a range, returns the first
        such token's position in the queue and in the combined output of all rounds.
        """
        bounds = np.atleast_1d(start, end, *(span or (0, self.totals[queue])))
        starts, ends, span_start, span_end = np.broadcast_arrays(*bounds)
        rounds = np.zeros(len(starts), np.int64)
        # Bisect over the rounds, since a small source emits no tokens in most of them.
        for level in reversed(
            range(max(sum(self.totals) // self.room, 1).bit_length())
        ):
            middle = np.clip(
                self._reached(queue, rounds + (1 << level), span_start, span_end)[0],
                starts,
                ends,
            )
            boundaries = np.column_stack([starts, middle, ends])
            range_idx, half = np.nonzero(np.diff(boundaries))
            starts = boundaries[range_idx, half]
            ends = boundaries[range_idx, half + 1]
            rounds = rounds[range_idx] + (half << level)
            span_start = span_start[range_idx]
            span_end = span_end[range_idx]
        position, tokens_before = self._reached(queue, rounds, span_start, span_end)
        offset_in_round = (
            self._reached(queue, rounds + 1, span_start, span_end)[1] - tokens_before
        )
        return starts, rounds * self.room + offset_in_round + starts - position

    def _reached(
        self,
        queue: int,
        rounds: np.ndarray,
        span_start: np.ndarray,
        span_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a span's position and the tokens emitted by earlier spans after ``rounds``."""
        unique_rounds, inverse = np.unique(rounds, return_inverse=True)
        emitted, tokens_before = (
            counts[inverse] for counts in self._taken(queue, unique_rounds)
        )
        below_start, below_end = (
            _count_assigned_below(emitted, bound, self.totals[queue])
            for bound in (span_start, span_end)
        )
        return span_start + below_end - below_start, tokens_before + below_start

    def _taken(self, queue: int, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens emitted by the queue and by all earlier queues after ``rounds``."""
        later_tokens = sum(self.totals)
        capacity = total_capacity = np.minimum(rounds * self.room, later_tokens)
        for current in self.order:
            later_tokens -= self.totals[current]
            high = capacity >> SHARE_BITS
            low = capacity & ((1 << SHARE_BITS) - 1)
            credit = high * self.shares[current] + (
                low * self.shares[current] >> SHARE_BITS
            )
            emitted = np.minimum(
                np.maximum(credit, capacity - later_tokens), self.totals[current]
            )
            if current == queue:
                return emitted, total_capacity - capacity
            capacity = capacity - emitted
        raise KeyError(queue)


def _count_assigned_below(
    n_tokens: np.ndarray, position: np.ndarray, size: ArrayLike
) -> np.ndarray:
    """Count how many of the first ``n_tokens`` map below ``position`` in a queue of ``size``."""
    n_below = 0
    while np.any((position > 0) & (position < size)):
        lower_size = (size + 1) >> 1
        lower_tokens = (n_tokens + 1) >> 1
        in_upper = (position >= lower_size).astype(np.int64)
        n_below = n_below + in_upper * lower_tokens
        position = position - in_upper * lower_size
        size = lower_size - (in_upper & size)
        n_tokens = lower_tokens - (in_upper & n_tokens)
    return n_below + (position > 0) * n_tokens
