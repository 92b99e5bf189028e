"""A set of disjoint spans that tells quickly whether another one touches it."""

from bisect import bisect_left, bisect_right


class SpanSet:
    def __init__(self, spans: list[tuple[int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            self.add(start, end)

    def touches(self, start: int, end: int) -> bool:
        return bisect_right(self.ends, start) < bisect_left(self.starts, end)

    def add(self, start: int, end: int) -> None:
        """Take in a span, joined with those it touches."""
        low, high = bisect_right(self.ends, start), bisect_left(self.starts, end)
        if low < high:
            start, end = min(start, self.starts[low]), max(end, self.ends[high - 1])
        self.starts[low:high], self.ends[low:high] = [start], [end]
