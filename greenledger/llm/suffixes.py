"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """At every position, the next eight bytes as one big-endian number."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k : k + len(text)]
    return out


def _sorted_to(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the suffixes' first ``depth`` bytes (8 at least), and every position's rank; equal beginnings share theirs.

    Larsson and Sadakane's refinement: suffixes start grouped by eight bytes, and
    each pass doubles the sorted length by sorting the members of groups that are
    still tied by the group of the suffix that follows.
    """
    n, length = len(text), 8
    words = _eight_bytes(text)
    order = np.argsort(words)
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    slots = np.arange(n)
    rank = np.zeros(n + 9, np.int64)
    rank[n:] = -np.arange(9)  # past the end: the shorter suffix comes first
    while True:
        head = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[order[slots]] = head + 1
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots) or length >= depth:
            return order, rank[:n]
        members = order[slots]
        step = min(length, depth - length)
        keys = (rank[members] << 32) + rank[np.minimum(members + step, n + 8)]
        by_key = np.argsort(keys)
        order[slots] = members[by_key]
        keys = keys[by_key]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        length += step


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes that start there."""
    return _sorted_to(text, len(text) + 8)[0]


def prefix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The rank of every suffix by its first ``depth`` bytes, 8 at least; suffixes that agree in them share a rank.

    The suffix array is sorted no further than that, so long repeats cost no more than short ones.
    """
    return _sorted_to(text, depth)[1]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, lane: int = 256) -> np.ndarray:
    """For each place in ``order``, the common prefix with the suffix before it, up to ``limit`` and a word.

    Kasai's rule: the suffix one byte on shares at most one byte less with its own
    neighbour.  Many stretches of ``lane`` positions advance side by side.
    """
    n = len(text)
    words = np.concatenate([_eight_bytes(text), np.zeros(limit + 16, np.uint64)])
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    found = np.zeros(n, np.int64)
    shared = np.zeros(-(-n // lane), np.int64)
    for step in range(min(lane, n)):
        at = np.arange(step, n, lane)
        other = before[at]
        shared = np.maximum(shared[: len(at)] - 1, 0)
        shared[other < 0] = 0
        open_lanes = np.flatnonzero((other >= 0) & (shared < limit))
        while len(open_lanes):
            reach = shared[open_lanes]
            left, right = at[open_lanes] + reach, other[open_lanes] + reach
            differ = words[left] ^ words[right]
            more = np.full(len(differ), 8)
            for k in range(8):
                more -= differ >> np.uint64(8 * k) > 0
            more = np.minimum(more, n - np.maximum(left, right))
            shared[open_lanes] = reach + more
            open_lanes = open_lanes[(more == 8) & (reach + 8 < limit)]
        found[at] = shared
    return found[order]
