"""Repeated strings of a fixed length, found on a Burrows-Wheeler transform.

Common prefixes are derived breadth first: starting from the interval of all
suffixes, every interval is extended to the left by each character that precedes
it.  An interval found in step ``n`` ends where neighbouring suffixes share exactly
``n`` characters, so shared lengths appear in increasing order, and the search
stops at the wanted length: neighbours without a border by then share at least that.
"""

from __future__ import annotations

import numpy as np


def bounded_suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Rotations of ``text`` in the order of their first ``length`` bytes."""
    known = min(length, 7)
    keys = np.zeros(len(text), dtype=np.int64)
    for i in range(known):
        keys = keys << 8 | np.roll(text, -i)
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        fresh = np.concatenate(([0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])))
        if known == length or fresh[-1] == len(text) - 1:
            return order
        rank = np.empty_like(keys)
        rank[order] = fresh
        step = min(known, length - known)
        keys = rank * len(text) + np.roll(rank, -step)
        known += step


def prefix_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True where a suffix shares fewer than ``length`` bytes with the one before it."""
    size = len(text)
    before = text[order - 1]
    successor = np.empty(size, dtype=np.int64)
    successor[np.argsort(before, kind="stable")] = np.arange(size)
    first_byte = text[order]

    border = np.zeros(size + 1, dtype=bool)
    border[[0, size]] = True
    lows, highs = np.array([0]), np.array([size])
    for _ in range(length):
        # All members of all open intervals, with the interval they belong to.
        sizes = highs - lows
        owner = np.repeat(np.arange(len(lows)), sizes)
        members = np.arange(len(owner)) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        # Members preceded by the same byte stay neighbours one step to the left.
        reached = np.sort(successor[members] << 32 | owner)
        place, owner = reached >> 32, reached & 0xFFFFFFFF
        ends = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1) | (np.diff(first_byte[place]) != 0))
        starts = np.concatenate(([0], ends + 1))
        ends = np.concatenate((ends, [len(place) - 1]))
        lows, highs = place[starts], place[ends] + 1
        new = ~border[highs]
        border[highs] = True
        lows, highs = lows[new], highs[new]
        if not len(lows):
            break
    return border[:size]


def repeat_classes(text: np.ndarray, length: int) -> np.ndarray:
    """A number per position; equal numbers mean equal strings of ``length`` bytes from there.

    The text is read as a circle, and its last byte must occur nowhere else.
    """
    order = bounded_suffix_order(text, length)
    classes = np.empty(len(text), dtype=np.int64)
    classes[order] = np.cumsum(prefix_borders(text, order, length))
    return classes
