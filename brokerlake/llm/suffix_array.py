"""Suffix arrays in linear time by grouping suffixes, without recursion or renaming.

First all suffixes are grouped by their longest Lyndon prefix, the groups in order; then one pass
over the groups emits the order of the suffixes within each.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Starts of the suffixes of `text` in ascending order; a suffix that begins another comes first."""
    n = len(text) + 1  # an end smaller than any byte follows the text
    values = np.append(np.frombuffer(text, np.uint8).astype(np.int16) + 1, 0)
    order = np.argsort(values, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(values))])
    member = order.tolist()  # suffixes, group after group
    places = np.empty(n, np.int64)
    places[order] = np.arange(n)
    place = places.tolist()  # where a suffix stands in `member`
    group = starts[values].tolist()  # where a suffix's group starts
    size = np.bincount(starts[values], minlength=n).tolist()  # of the group that starts there
    smaller = list(range(-1, n - 1))  # the nearest earlier suffix in a lower group, once known

    end = n
    while end > 1:
        start = group[member[end - 1]]
        if end - start == 1:
            before = end_of = member[start] - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[end_of + 1] = before
            end = start
            if before >= 0:
                low = group[before]
                left = size[low] - 1
                if left:  # leave the group upwards
                    size[low] = left
                    top = low + left
                    at, other = place[before], member[top]
                    member[at], member[top] = other, before
                    place[other], place[before] = at, top
                    group[before] = top
                    size[top] = 1
            continue
        times: dict[int, int] = {}
        for suffix in sorted(member[start:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
        end = start
        # what is followed by more members of this group is larger, so it leaves first
        by_times: dict[int, list[int]] = {}
        for before, n_times in times.items():
            by_times.setdefault(n_times, []).append(before)
        for n_times in sorted(by_times, reverse=True):
            leaving = by_times[n_times]
            for before in leaving:
                low = group[before]
                size[low] = left = size[low] - 1
                top = low + left
                at, other = place[before], member[top]
                member[at], member[top] = other, before
                place[other], place[before] = at, top
            new = [group[before] + size[group[before]] for before in leaving]
            for before, top in zip(leaving, new, strict=True):
                group[before] = top
                size[top] = 0
            for top in new:
                size[top] += 1

    result = [-1] * n
    result[0] = n - 1
    free = list(range(n))  # the next free place of the group that starts there
    done = bytearray(n)
    done[n - 1] = 1
    for i in range(n):
        suffix = result[i] - 1
        while suffix >= 0 and not done[suffix]:
            done[suffix] = 1
            own = group[suffix]
            result[free[own]] = suffix
            free[own] += 1
            suffix = smaller[suffix]
    return np.array(result[1:])
