"""Shortest-pack-first packing of a length histogram.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Packs with the
same layout are stored as one pattern with a count, so the cost scales with capacity, not corpus size.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple


class Slot(NamedTuple):
    """A position in a pattern for pieces of one ``length``; the n-th pack gets the piece ranked ``rank + n``.

    The slot holds ``take`` tokens starting at offset ``skip``, which is usually the whole piece.
    """

    length: int
    rank: int
    skip: int
    take: int

    def after(self, packs: int) -> "Slot":
        return Slot(self.length, self.rank + packs, self.skip, self.take)


class Pattern(NamedTuple):
    """A slot layout shared by ``packs`` packs, each holding ``used`` tokens."""

    used: int
    slots: tuple[Slot, ...]
    packs: int

    def extended(self, slot: Slot) -> "Pattern":
        return Pattern(self.used + slot.take, (*self.slots, slot), self.packs)


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_padding: float | None = None
) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest packs with room, creating new packs as needed.

    Some histograms cannot be packed tightly, such as one with all lengths just over half the
    capacity. If the padding ratio would exceed ``max_padding``, the emptiest packs are removed and
    their pieces split to fill the others, until the ratio is met or the pack count is minimal.
    """
    patterns: list[Pattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        slot = Slot(length, 0, 0, length)
        while (remaining := count - slot.rank) > 0:
            if patterns and patterns[0].used + length <= capacity:
                pattern = _pop_shortest(patterns, remaining).extended(slot)
                slot = slot.after(pattern.packs)
            else:
                per_pack = min(capacity // length, remaining)
                packs = remaining // per_pack
                pattern = Pattern(
                    per_pack * length,
                    tuple(slot.after(i * packs) for i in range(per_pack)),
                    packs,
                )
                slot = slot.after(per_pack * packs)
            heapq.heappush(patterns, pattern)
    if max_padding is not None:
        total_tokens = sum(length * count for length, count in histogram.items())
        max_packs = max(
            -(-total_tokens // capacity),
            int(total_tokens / (capacity * (1 - max_padding))),
        )
        _redistribute_surplus_packs(
            patterns, sum(pattern.packs for pattern in patterns) - max_packs, capacity
        )
    return sorted(patterns, reverse=True)


def _pop_shortest(patterns: list[Pattern], max_packs: int) -> Pattern:
    """Pop up to ``max_packs`` packs of the shortest pattern from the heap."""
    used, slots, packs = heapq.heappop(patterns)
    if packs > max_packs:
        heapq.heappush(
            patterns,
            Pattern(
                used, tuple(slot.after(max_packs) for slot in slots), packs - max_packs
            ),
        )
    return Pattern(used, slots, min(packs, max_packs))


def _redistribute_surplus_packs(
    patterns: list[Pattern], surplus: int, capacity: int
) -> None:
    unassigned: list[tuple[int, Slot, int]] = []

    def enqueue_slot(slot: Slot, count: int) -> None:
        if slot.take and count:
            heapq.heappush(unassigned, (-slot.take, slot, count))

    while surplus > 0:
        pattern = _pop_shortest(patterns, surplus)
        surplus -= pattern.packs
        for slot in pattern.slots:
            enqueue_slot(slot, pattern.packs)
    while unassigned:
        _, slot, count = heapq.heappop(unassigned)
        pattern = _pop_shortest(patterns, count)
        take = min(slot.take, capacity - pattern.used)
        heapq.heappush(patterns, pattern.extended(slot._replace(take=take)))
        enqueue_slot(
            slot._replace(skip=slot.skip + take, take=slot.take - take), pattern.packs
        )
        enqueue_slot(slot.after(pattern.packs), count - pattern.packs)
