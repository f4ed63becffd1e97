"""Deficit round-robin scheduling over token queues, with random access to any window.

Each window is one round. Each queue in turn is credited its share of the remaining capacity, is
allocated the whole number of tokens, and carries the fraction to the next round as its deficit.
All arithmetic uses integers, so one round spanning many windows leaves exactly the same deficits as
the individual rounds. A task starting in the middle of the corpus can therefore compute its initial
deficits without waiting for earlier tasks.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction


def _allocate_round(
    quotas: Sequence[int], deficits: list[int], capacity: int
) -> list[int]:
    """Allocate ``capacity`` tokens in proportion to ``quotas``, updating ``deficits`` in place."""
    allocations = [0] * len(quotas)
    remaining_quota = sum(quotas)
    for queue_id, quota in enumerate(quotas):
        if quota:
            allocations[queue_id], deficits[queue_id] = divmod(
                deficits[queue_id] + capacity * quota, remaining_quota
            )
            capacity -= allocations[queue_id]
            remaining_quota -= quota
    return allocations


class DeficitRoundRobin:
    """Schedule for draining queues of ``totals`` tokens at the relative rates in ``weights``.

    A *phase* lasts until a queue is exhausted; its share is then redistributed to the others by
    weight. Zero-weight queues are drained last, in proportion to their sizes.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float]):
        self.size = sum(totals)
        self.n_queues = len(totals)
        self._phases: list[tuple[range, list[int]]] = []
        remaining, start = list(totals), 0
        while any(remaining):
            rates = [
                Fraction(weight) if tokens else 0
                for tokens, weight in zip(remaining, weights, strict=True)
            ]
            rates = rates if any(rates) else list(map(Fraction, remaining))
            duration = min(
                tokens / rate for tokens, rate in zip(remaining, rates) if rate
            )
            quotas = [int(duration * rate) for rate in rates]
            self._phases.append((range(start, start + sum(quotas)), quotas))
            remaining, start = [
                tokens - quota for tokens, quota in zip(remaining, quotas)
            ], start + sum(quotas)

    def served(self, position: int) -> list[int]:
        """Return how many of the first ``position`` tokens come from each queue."""
        phase_allocations = [
            _allocate_round(
                quotas,
                [0] * self.n_queues,
                min(max(position - span.start, 0), len(span)),
            )
            for span, quotas in self._phases
        ]
        return [sum(allocations) for allocations in zip(*phase_allocations)]

    def rounds(
        self, start: int, stop: int, window_size: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield the window index and per-queue allocations of each round from token ``start`` to ``stop``.

        A window gets an additional round for each phase boundary inside it.
        """
        for span, quotas in self._phases:
            position = max(start, span.start)
            end = min(stop, span.stop)
            deficits = [0] * self.n_queues
            _allocate_round(quotas, deficits, position - span.start)
            while position < end:
                capacity = min(window_size - position % window_size, end - position)
                yield position // window_size, _allocate_round(
                    quotas, deficits, capacity
                )
                position += capacity
