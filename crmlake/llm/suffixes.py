"""Suffix arrays by linear grouping: suffixes are grouped by their Lyndon prefixes, then put in order."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in lexicographic order, for non-negative integers.

    Groups begin as suffixes with the same first letter and are visited from the
    largest down. Each member points to the nearest position before it whose
    group is smaller; that suffix's Lyndon prefix goes on through the member's,
    so it moves to a new group right above its old one, the higher the more
    members point to it. Afterwards every suffix, once placed, places those
    before it for which it is the next smaller one. No group is renamed or sorted.
    """
    n = len(text) + 1  # with an end mark below every letter
    if n == 1:
        return np.zeros(0, np.int64)
    letters = np.append(text.astype(np.int64) + 1, 0)
    order = np.argsort(letters, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(letters[order]) != 0)).tolist() + [n]
    members = {a: order[a:b].tolist() for a, b in zip(edges, edges[1:])}
    # A group is known by its first place in the final order, which also ranks it.
    start_of = dict(zip(edges[1:], edges))
    end_of = dict(zip(edges, edges[1:]))
    first = np.zeros(n, np.int64)
    first[order] = np.repeat(edges[:-1], np.diff(edges))
    group = first.tolist()
    previous = [-1] * n

    end = n
    while end:
        start = start_of[end]
        own = members.pop(start)
        if end - start != len(own):
            own = [i for i in own if group[i] == start]
        if len(own) > 1:
            own.sort()
        pointed: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if len(pointed) == 1:
            moves = [list(pointed)]
        else:
            by_count: dict[tuple[int, int], list[int]] = {}
            for j, times in pointed.items():
                by_count.setdefault((-times, group[j]), []).append(j)
            moves = [by_count[k] for k in sorted(by_count)] if len(by_count) > 1 else list(by_count.values())
        for moved in moves:
            old = group[moved[0]]
            top = end_of[old]
            new = top - len(moved)
            if new == old:
                continue
            end_of[old] = start_of_new = new
            end_of[new] = top
            start_of[top] = new
            start_of[start_of_new] = old
            members[new] = moved
            for j in moved:
                group[j] = new
        end = start

    place = list(range(n))  # the next free place of the group that begins there
    result = [-1] * n
    result[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    for i in range(n):
        j = result[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[place[g]] = j
            place[g] += 1
            placed[j] = 1
            j = previous[j]
    return np.array(result[1:], np.int64)
