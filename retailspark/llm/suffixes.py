"""Suffix arrays by two-stage sorting (Itoh and Tanaka, 1999), with numpy.

Only suffixes that are smaller than their successors are sorted directly.  The
others follow: going through the order from its start, each suffix puts the one
that begins a character earlier, if that is larger, at the next free place of
its first character's bucket.
"""

from __future__ import annotations

import numpy as np


def _keys(data: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` bytes of every suffix, as overlapping strings."""
    padded = np.append(data, np.zeros(depth, np.uint8))
    return np.lib.stride_tricks.as_strided(padded.view("S1"), (len(data), depth), (1, 1))


def _strings(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys[at]).view(f"S{keys.shape[1]}")[:, 0]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in the order of their
    first ``depth`` bytes."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    step = np.append(np.sign(data[1:].astype(np.int16) - data[:-1]), -1)
    # Within a run of one character, the suffixes compare like the run's last.
    change = np.where(step != 0, np.arange(n), n)
    small = step[np.minimum.accumulate(change[::-1])[::-1]] > 0
    direct = np.flatnonzero(small)
    direct = direct[np.argsort(_strings(_keys(data, depth), direct), kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    order = []

    def induce(scanned: np.ndarray, bucket: int) -> np.ndarray:
        order.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[~small[before]]
        first = data[before]
        by_first = np.argsort(first, kind="stable")
        before, first = before[by_first], first[by_first]
        for part in np.split(before, np.flatnonzero(np.diff(first)) + 1):
            if len(part) and data[part[0]] != bucket:
                induced[data[part[0]]].append(part)
        return before[first == bucket]

    for bucket in range(256):
        scanned = np.concatenate(induced[bucket]) if induced[bucket] else np.empty(0, np.int64)
        while len(scanned):
            scanned = induce(scanned, bucket)
        if bounds[bucket + 1] > bounds[bucket]:
            induce(direct[bounds[bucket] : bounds[bucket + 1]], bucket)
    return np.concatenate(order)


def shares_prefix(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix of ``order`` has a neighbour there with which it
    shares a prefix of ``depth`` bytes."""
    keys = _keys(data, depth)
    same = np.zeros(len(order) + 1, bool)
    for at in range(1, len(order), 1 << 15):
        stop = min(len(order), at + (1 << 15))
        strings = keys[order[at - 1 : stop]]
        same[at:stop] = (strings[1:] == strings[:-1]).all(axis=1)
    return same[:-1] | same[1:]
