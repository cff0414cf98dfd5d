"""Suffix arrays of many short strings at once, by linear grouping.

The suffixes of a string are grouped by their Lyndon prefix, the part before the next smaller suffix. At first a
group holds the suffixes that begin with the same symbol. Groups are processed from the highest down.
All higher suffixes have left the list of places by then, so the place before a run of members of the group is
their previous smaller suffix: its prefix grows by one member's prefix for each member of the run, and it moves to
the upper end of its own group. When all groups are processed, they go from the lowest up: members of one
group are in the order of how often the prefix repeats, then of the smaller suffix that follows, whose rank
is known already. Nothing is renamed or sorted again.

Each step processes one group of every string, as array operations over all strings.
"""

from __future__ import annotations

import numpy as np


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before, the first row included."""
    if not len(columns[0]):
        return np.empty(0, dtype=np.int64)
    new = np.zeros(len(columns[0]), dtype=bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def suffix_arrays(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of all suffixes in ``symbols``, string by string, each string's in ascending order.

    ``symbols`` holds strings of the given lengths one after the other. The end of a string is
    smaller than any symbol.
    """
    n, ends = len(symbols), np.cumsum(lengths)
    starts = ends - lengths
    string = np.repeat(np.arange(len(lengths)), lengths)
    first_keys = string * (int(symbols.max(initial=0)) + 1) + symbols
    order = np.argsort(first_keys, kind="stable")
    slot = np.empty(n, dtype=np.int64)
    slot[order] = np.arange(n)
    begin = _changes(first_keys[order])
    sizes = np.diff(np.append(begin, n))
    #: Of each suffix, where its group begins in ``order``; of each such beginning, where the group ends.
    group, stop = np.empty(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    group[order] = np.repeat(begin, sizes)
    stop[begin] = begin + sizes
    # Place n stands for both ends of every string.
    left, right = np.arange(-1, n), np.arange(1, n + 2)
    left[starts[lengths > 0]] = n
    right[ends[lengths > 0] - 1] = n
    follower, repeats = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    moved = np.zeros(n + 1, dtype=bool)

    top, bottom = ends[lengths > 0], starts[lengths > 0]
    while len(top):
        lowest = group[order[top - 1]]
        members = np.sort(order[_ranges(lowest, top - lowest)])
        going_on = lowest > bottom
        top, bottom = lowest[going_on], bottom[going_on]

        before = left[members]
        new_run = np.ones(len(members), dtype=bool)
        new_run[1:] = before[1:] != members[:-1]
        run = np.flatnonzero(new_run)
        run_end = np.append(run[1:], len(members))
        parent, after = before[run], right[members[run_end - 1]]
        right[parent], left[after] = after, parent
        follower[members] = np.repeat(after, run_end - run)
        repeats[members] = np.repeat(run_end, run_end - run) - np.arange(len(members))

        real = parent < n
        parent, times = parent[real], (run_end - run)[real]
        if not len(parent):
            continue
        own = group[parent]
        by = np.lexsort((times, own))
        parent, times, own = parent[by], times[by], own[by]
        # The parents take the last slots of their group; who was there takes theirs.
        at = _changes(own)
        count = np.diff(np.append(at, len(own)))
        end = stop[own[at]]
        target = _ranges(end - count, count)
        displaced, old = order[target], slot[parent]
        moved[parent] = True
        out, vacated = displaced[~moved[displaced]], old[old < np.repeat(end - count, count)]
        moved[parent] = False
        order[vacated], slot[out] = out, vacated
        order[target], slot[parent] = parent, target
        stop[own[at]] = end - count
        at = _changes(own, times)
        count = np.diff(np.append(at, len(own)))
        group[parent] = np.repeat(target[at], count)
        stop[target[at]] = target[at] + count

    return _in_order(order, group, follower, repeats, starts, string)


def _in_order(order: np.ndarray, group: np.ndarray, follower: np.ndarray, repeats: np.ndarray, starts: np.ndarray, string: np.ndarray) -> np.ndarray:
    """Puts the members of each group in order, one group of every string at a time."""
    n = len(order)
    rank = group.copy()
    rank[n] = -1
    begin = _changes(group[order])
    sizes = np.diff(np.append(begin, n))
    begin, sizes = begin[sizes > 1], sizes[sizes > 1]
    owner = string[order[begin]] if n else begin
    first = _changes(owner)
    step = np.arange(len(begin)) - np.repeat(first, np.diff(np.append(first, len(begin))))
    by = np.argsort(step, kind="stable")
    begin, sizes, step = begin[by], sizes[by], step[by]
    cuts = np.append(_changes(step), len(step))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        slots = _ranges(begin[a:b], sizes[a:b])
        members = order[slots]
        members = members[np.lexsort((rank[follower[members]], repeats[members], group[members]))]
        order[slots], rank[members] = members, slots
    return order
