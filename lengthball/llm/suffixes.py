"""Suffix arrays by linear grouping.

Suffixes are first grouped by their Lyndon prefixes.  Starting from groups of
equal first symbols, the groups are taken in descending order.  Every member
points to the nearest suffix before it in a lower group, and the suffixes
pointed to move, by how often they are, into new groups right above their old
one.  A second pass emits the order: in ascending order each placed suffix
puts the one before it, and those that its pointers lead to, at the front of
their groups.  No suffix is ever renamed or compared again, so both passes are
linear but for following pointers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` (whole numbers from 0) in lexicographic order."""
    symbols = [s + 1 for s in text] + [0]  # an end mark below every symbol
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, start, size = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for k, suffix in enumerate(order):
        if k and symbols[suffix] != symbols[order[k - 1]]:
            first = k
        place[suffix], start[suffix] = k, first
        size[first] += 1
    before = _group(order, place, start, size)
    return _emit(n, start, before)[1:]


def _group(order: list[int], place: list[int], start: list[int], size: list[int]) -> list[int]:
    """Refines the groups in place; returns each suffix's pointer to the nearest one before it in a lower group.

    A group is a range of ``order``; ``start`` gives each suffix its group's first
    place, and ``size`` the length of the group that begins at a place.
    """
    before = [-1] * len(order)
    end = len(order)
    while end:
        low = start[order[end - 1]]
        pointed: dict[int, int] = defaultdict(int)
        for suffix in sorted(order[low:end]):
            at = suffix - 1
            while at >= 0 and start[at] >= low:
                at = before[at]
            before[suffix] = at
            if at >= 0:
                pointed[at] += 1
        end = low
        by_count: dict[int, list[int]] = defaultdict(list)
        for suffix, count in pointed.items():
            by_count[count].append(suffix)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for suffix in moved:  # to the upper end of its group
                group = start[suffix]
                size[group] -= 1
                last, here = group + size[group], place[suffix]
                other = order[last]
                order[here], place[other] = other, here
                order[last], place[suffix] = suffix, last
            for suffix in moved:
                group = start[suffix]
                start[suffix] = group + size[group]
            for suffix in moved:
                size[start[suffix]] += 1
    return before


def _emit(n: int, start: list[int], before: list[int]) -> list[int]:
    """The order of the suffixes, filling each group from its front."""
    order, free, placed = [-1] * n, list(range(n)), bytearray(n)
    order[0] = n - 1
    placed[n - 1] = 1
    for k in range(n):
        suffix = order[k] - 1
        while suffix >= 0 and not placed[suffix]:
            group = start[suffix]
            order[free[group]] = suffix
            free[group] += 1
            placed[suffix] = 1
            suffix = before[suffix]
    return order
