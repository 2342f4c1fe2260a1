"""Bin packing for one bounded batch of items: best-fit decreasing, then local search."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

Bin = list[int]

# Recipient bins per group. A whole group is skipped if none of its bins can use a donor's lengths.
_BIN_GROUP_SIZE = 64


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack lengths in descending order, placing each in the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_spaces: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[idx]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        best_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(best_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange lengths between underfull bins while the sum of squared bin loads increases.

    The sum increases whenever the recipient ends up fuller than the donor was. Free space
    therefore accumulates in the least loaded bins, which are dropped once empty. Each sweep tries
    every underfull bin as a donor to every fuller one. The search stops when a sweep changes nothing.
    """
    bins = [sorted(lengths) for lengths in bins]
    improved = True
    while improved:
        underfull = sorted(
            (lengths for lengths in bins if 0 < sum(lengths) < capacity), key=sum
        )
        improved = _sweep(underfull, capacity)
    return [lengths for lengths in bins if lengths]


def _sweep(bins: list[Bin], capacity: int) -> bool:
    """Try each bin as a donor to all later bins, using bitsets to prune infeasible pairs."""
    demands = [_demand_bitset(lengths, capacity) for lengths in bins]
    group_demands = [
        reduce(or_, demands[start : start + _BIN_GROUP_SIZE])
        for start in range(0, len(bins), _BIN_GROUP_SIZE)
    ]
    improved = False
    for donor_idx, donor in enumerate(bins):
        offers = _offer_bitset(donor, capacity)
        for group in range(donor_idx // _BIN_GROUP_SIZE, len(group_demands)):
            if not offers & group_demands[group]:
                continue
            start, end = max(group * _BIN_GROUP_SIZE, donor_idx + 1), min(
                (group + 1) * _BIN_GROUP_SIZE, len(bins)
            )
            for recipient_idx in range(start, end):
                if offers & demands[recipient_idx] and _apply_best_exchange(
                    bins[recipient_idx], donor, capacity
                ):
                    offers, demands[recipient_idx] = _offer_bitset(
                        donor, capacity
                    ), _demand_bitset(bins[recipient_idx], capacity)
                    improved = True
            group_demands[group] = reduce(or_, demands[start:end], 0)
    return improved


def _offer_bitset(donor: Bin, capacity: int) -> int:
    """Return a bitset of the bin's lengths and, offset by ``capacity``, their pairwise sums."""
    length_bits, pair_sum_bits = _length_and_sum_bitsets(donor)
    return length_bits | pair_sum_bits << capacity


def _demand_bitset(recipient: Bin, capacity: int) -> int:
    """Return a bitset of all offers that would increase the bin's load by a move or a swap."""
    length_bits, pair_sum_bits = _length_and_sum_bitsets(recipient)
    free_space = capacity - sum(recipient)
    demand = (1 | length_bits | pair_sum_bits | length_bits << capacity) << 1
    span = 1
    while span < free_space:
        demand |= demand << min(span, free_space - span)
        span *= 2
    return demand if free_space else 0


def _length_and_sum_bitsets(lengths: Bin) -> tuple[int, int]:
    """Return bitsets of the lengths and of their pairwise sums."""
    length_bits = pair_sum_bits = 0
    for length in map(int, lengths):
        pair_sum_bits |= length_bits << length
        length_bits |= 1 << length
    return length_bits, pair_sum_bits


def _apply_best_exchange(recipient: Bin, donor: Bin, capacity: int) -> bool:
    """Apply the move, 1-for-1 or 2-for-1 swap that best fills ``recipient``, if it is an improvement."""
    free_space = capacity - sum(recipient)
    if not free_space or not donor:
        return False
    candidates = [((), _find_best_single(donor, free_space))]
    for outgoing in set(recipient):
        candidates.append(
            ((outgoing,), _find_best_single(donor, outgoing + free_space))
        )
        candidates.append(((outgoing,), _find_best_pair(donor, outgoing + free_space)))
    negated = [-length for length in reversed(recipient)]
    for incoming in set(donor):
        if pair := _find_best_pair(negated, free_space - incoming):
            candidates.append(((-pair[0], -pair[1]), (incoming,)))
    outgoing, incoming = max(
        candidates, key=lambda exchange: sum(exchange[1]) - sum(exchange[0])
    )
    if sum(incoming) - sum(outgoing) <= max(0, sum(donor) - sum(recipient)):
        return False
    for lengths, source, target in (
        (outgoing, recipient, donor),
        (incoming, donor, recipient),
    ):
        for length in lengths:
            source.remove(length)
            insort(target, length)
    return True


def _find_best_single(sorted_lengths: Bin, limit: int) -> tuple[int, ...]:
    """Return the largest length not exceeding ``limit`` as a tuple, or ``()`` if none fits."""
    idx = bisect_right(sorted_lengths, limit)
    return (sorted_lengths[idx - 1],) if idx else ()


def _find_best_pair(sorted_lengths: Bin, limit: int) -> tuple[int, ...]:
    """Return the pair with the largest sum not exceeding ``limit``, or ``()`` if none fits."""
    best: tuple[int, ...] = ()
    low, high = 0, len(sorted_lengths) - 1
    while low < high:
        total = sorted_lengths[low] + sorted_lengths[high]
        if total > limit:
            high -= 1
            continue
        if not best or total > sum(best):
            best = sorted_lengths[low], sorted_lengths[high]
        low += 1
    return best
