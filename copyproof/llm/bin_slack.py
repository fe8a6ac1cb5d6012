"""Minimum bin slack packing over a histogram of lengths (Gupta and Ho, 1999).

Running time depends on the capacity rather than the number of items, because each packing pattern
is reused as many times as the counts allow.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Slot(NamedTuple):
    """Placement of ``count`` items of the same length, starting at rank ``first_rank``.

    Positions are global offsets across all bins. Items are placed in contiguous groups of
    ``abreast``, starting at ``position`` and repeating every ``stride`` positions.
    """

    length: int
    first_rank: int
    count: int
    position: int
    abreast: int
    stride: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Slot]:
    """Place all items, filling each bin with the longest remaining item and a best-fit subset.

    Items that cannot be packed with at most ``max_slack`` unused space are concatenated after the
    last packed bin and may cross bin boundaries. Each step at least halves the count of some length
    and leaves it below the capacity, so there are at most capacity * (2 + log2 capacity) patterns.
    """
    remaining = +Counter(histogram)
    slots, unpacked, position = [], Counter(), 0
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        if capacity - sum(pattern.elements()) > max_slack:
            length = max(remaining)
            unpacked[length] = remaining.pop(length)
            continue
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        offset = position
        for length, copies in pattern.items():
            rank = histogram[length] - remaining[length]
            slots.append(Slot(length, rank, n_bins * copies, offset, copies, capacity))
            remaining[length] -= n_bins * copies
            offset += length * copies
        remaining = +remaining
        position += n_bins * capacity
    for length, count in unpacked.items():
        slots.append(
            Slot(length, histogram[length] - count, count, position, 1, length)
        )
        position += length * count
    return slots


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed ``capacity``.

    Bit s of ``reachable`` is set if sum s is reachable. Copies of a length are added in batches of
    1, 2, 4 and so on, longest first, which saves short items for gaps that only they can fill.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable, steps = 1, []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        available = min(counts[length], capacity // length)
        batch_size = 1
        while available and not reachable >> capacity:
            copies = min(batch_size, available)
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & capacity_mask
            available -= copies
            batch_size *= 2
    subset = Counter()
    total = reachable.bit_length() - 1
    for length, copies, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            subset[length] += copies
            total -= length * copies
    return subset
