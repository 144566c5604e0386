"""Suffix sorting by linear grouping.

First every suffix is put into the group of its Lyndon prefix, the longest
Lyndon word it begins with.  Groups are processed from the largest down: each
member points to the nearest earlier suffix of a smaller group (its previous
smaller one), whose prefix the member's word extends, so pointed-to suffixes
leave their group for a larger one.  Afterwards one pass from the smallest
suffix up puts every group in order: behind each sorted suffix stand those
whose Lyndon prefix ends where it begins.  No ranks are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For every suffix, the first rank of its group and its previous smaller suffix (-1: none)."""
    size = len(text)
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(i)
    first, members, first_of_end, at = [0] * size, {}, {}, 0
    for symbol in sorted(by_symbol):
        own = by_symbol[symbol]
        members[at] = dict.fromkeys(own)
        for i in own:
            first[i] = at
        first_of_end[at + len(own)] = at
        at += len(own)

    smaller, end = [-1] * size, size
    while end:
        begin = first_of_end[end]
        pointed: dict[int, int] = {}
        for i in members[begin]:
            p = i - 1
            while p >= 0 and first[p] >= begin:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        for times in sorted(set(pointed.values()), reverse=True):  # the more copies of the word follow, the larger
            leaving: dict[int, list[int]] = {}
            for p, count in pointed.items():
                if count == times:
                    leaving.setdefault(first[p], []).append(p)
            for old, those in leaving.items():
                rest = members[old]
                if len(those) == len(rest):
                    continue
                top = old + len(rest)
                new = top - len(those)
                for p in those:
                    del rest[p]
                    first[p] = new
                members[new] = dict.fromkeys(those)
                first_of_end[top], first_of_end[new] = new, old
        end = begin
    return first, smaller


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in sorted order; a suffix comes before those it begins."""
    size = len(text)
    free, smaller = lyndon_groups(text)
    slot = list(range(size))
    order, placed = [0] * size, bytearray(size)
    for rank in range(-1, size):
        i = (order[rank] if rank >= 0 else size) - 1
        while i >= 0 and not placed[i]:
            group = free[i]
            order[slot[group]] = i
            slot[group] += 1
            placed[i] = 1
            i = smaller[i]
    return order
