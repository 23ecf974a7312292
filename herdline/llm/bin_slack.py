"""Minimum bin slack packing over a length histogram, so that planning time is independent of the item count.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999). As in Fleszar
and Hindi (2002), each bin is seeded with the longest remaining item, so that short items are not used up too early.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Mapping


def pack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of item lengths into bins. Yields each packing pattern (counts by length) and its bin count.

    A pattern is repeated until too few items of one of its lengths remain, so the number of patterns depends only
    on the capacity, and in practice is close to the number of distinct lengths.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del lengths[bisect(lengths, length) - 1]
        yield pattern, num_bins


def solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the counts by length that maximize the total without exceeding ``capacity``. ``lengths`` must be sorted.

    Uses bitset dynamic programming: bit ``s`` is set if some subset seen so far sums to ``s``. Longer items are tried
    first, and the search stops at the first exact fit. The counts are recovered by backtracking through saved bitsets.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect(lengths, capacity))):
        length = lengths[index]
        history.append((length, reachable))
        # Binary decomposition: groups of 1, 2, 4, ... items can represent any count.
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining > 0:
            reachable |= (
                reachable << length * min(group_size, remaining)
            ) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    counts = Counter()
    while total:
        length, prev_reachable = history.pop()
        while not prev_reachable >> total & 1:
            total -= length
            counts[length] += 1
    return counts
