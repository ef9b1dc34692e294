"""Suffix sorting by prefix doubling.

Suffixes are ranked by a few first symbols, then by twice as many, as the rank of
the suffix that starts where the known prefix ends orders the next part. Only
suffixes that still share their rank with others are sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of a list of non-negative numbers, in ascending order."""
    size = len(text)
    if not size:
        return []
    bits = (max(text) + 1).bit_length()
    width = max(1, 63 // bits)  # symbols that fit in one number
    symbols = np.zeros(size + width, np.int64)  # the end is below every symbol
    symbols[:size] = text
    symbols[:size] += 1
    first = np.zeros(size, np.int64)
    for k in range(width):
        first = first << bits | symbols[k:size + k]
    order = np.argsort(first, kind="stable")
    rank = np.zeros(size, np.int64)  # 1 + number of suffixes before the group of equal ones
    slots = np.arange(size)  # places of ``order`` that are not settled yet
    keys = first[order]
    while len(slots):
        opens = np.ones(len(slots), bool)
        opens[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(opens)
        lengths = np.diff(starts, append=len(slots))
        rank[order[slots]] = np.repeat(slots[starts] + 1, lengths)
        slots = slots[np.repeat(lengths > 1, lengths)]
        members = order[slots]
        beyond = members + width
        following = np.where(beyond < size, rank[np.minimum(beyond, size - 1)], 0)
        keys = rank[members] * (size + 1) + following
        again = np.argsort(keys, kind="stable")
        order[slots], keys = members[again], keys[again]
        width *= 2
    return order.tolist()
