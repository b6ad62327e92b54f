"""Lookup among the (start, end) spans of one text."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate


class Spans:
    """Answers by binary search, so that a text full of spans takes no longer per span than another."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        self.furthest = list(accumulate((end for _, end in ordered), max))

    def touch(self, start: int, end: int) -> bool:
        """Whether a span shares a character with the given one."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start

    def hold(self, start: int, end: int) -> bool:
        """Whether a span holds all of the given one."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.furthest[before - 1] >= end
