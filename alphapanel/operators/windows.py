"""Rolling and positional window expressions over each symbol's ordered rows, as SQL text."""

from __future__ import annotations

from alphapanel.functions.expressions import trailing


def full_frame_mean(c: str, key: str, order: str, n: int) -> str:
    """Mean over the trailing n rows, NULL until the frame holds n values."""
    w = trailing(key, order, n)
    return f"CASE WHEN count({c}) {w} = {n} THEN avg({c}) {w} END"


def full_frame_stddev(c: str, key: str, order: str, n: int) -> str:
    """Sample standard deviation over the trailing n rows, NULL until the frame is full."""
    w = trailing(key, order, n)
    return f"CASE WHEN count({c}) {w} = {n} THEN stddev_samp({c}) {w} END"
