"""Lasting shifts of a link's median delay, at any date.

A link's medians are cut into pieces that each lie close to their own median.  The
cuts are those of the smallest total: each piece costs its values' distance from its
median, and each cut a penalty that grows with the link's noise.  The search is exact:
it goes through the series once and keeps, for every end, the best place for the
last cut.  A place that is worse than cutting right here can never become the best
again and is dropped, so quiet and clearly stepped series take few comparisons.

A link's series is as long as the period has bins, whatever the number of samples.
"""

from __future__ import annotations

import math
from bisect import insort
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK = ["ip1", "ip2"]
SHIFTS = "array<struct<bin:bigint,median_before:double,median_after:double>>"
#: Totals that differ by less count as equal.
SAME = 5e-7


class Piece:
    """A growing piece of a series, with the sum of its values' distances from their median."""

    __slots__ = ("start", "values", "cost", "until")

    def __init__(self, start: int):
        self.start, self.values, self.cost, self.until = start, [], 0.0, math.inf

    def add(self, value: float) -> None:
        n = len(self.values)
        if n:
            # Any point between the two middle values has the smallest sum; the nearest to the new value keeps it.
            low, high = self.values[(n - 1) // 2], self.values[n // 2]
            self.cost += max(low - value, value - high, 0.0)
        insort(self.values, value)


def best_cuts(values: list[float], shortest: int, penalty: float) -> tuple[int, ...]:
    """The first positions of all pieces but the first, for the smallest total.

    Of equal totals the one with fewer cuts wins, then the one with the earlier cut where
    they first differ.
    """
    totals: dict[int, tuple[float, tuple[int, ...]]] = {0: (-penalty, ())}
    pieces: list[Piece] = []
    for end in range(1, len(values) + 1):
        if end - 1 in totals:
            pieces.append(Piece(end - 1))
        pieces = [piece for piece in pieces if end < piece.until]
        reached = []
        for piece in pieces:
            piece.add(values[end - 1])
            if end - piece.start >= shortest:
                before, cuts = totals[piece.start]
                reached.append((before + piece.cost, (*cuts, piece.start) if piece.start else cuts, piece))
        if reached:
            least = min(total for total, _, _ in reached)
            cuts = min(((len(c), c) for total, c, _ in reached if total < least + SAME))[1]
            totals[end] = next(total for total, c, _ in reached if c == cuts) + penalty, cuts
            for total, _, piece in reached:
                if total > totals[end][0] + SAME:
                    # Cutting here is better from the next possible cut on.
                    piece.until = min(piece.until, end + shortest)
    return totals[len(values)][1] if len(values) in totals else ()


def shifts_of(bins: list[int], values: list[float], shortest: int, penalty: float) -> list[tuple[int, float, float]]:
    """(first bin after it, median before, median after) of every cut of a series."""
    if len(values) < 2 * shortest:
        return []
    noise = median(abs(b - a) for a, b in zip(values, values[1:], strict=False))
    cuts = [0, *best_cuts(values, shortest, max(penalty, noise * math.log(len(values)))), len(values)]
    levels = [median(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [(bins[cut], *pair) for cut, *pair in zip(cuts[1:-1], levels, levels[1:], strict=False)]


def shift_batches(shortest: int, penalty: float):
    """Arrow function that adds the shifts of each link's series."""

    def run(batches):
        import pyarrow as pa

        struct = pa.struct([("bin", pa.int64()), ("median_before", pa.float64()), ("median_after", pa.float64())])
        for batch in batches:
            series = zip(batch["bins"].to_pylist(), batch["medians"].to_pylist(), strict=True)
            found = pa.array([shifts_of(*s, shortest, penalty) for s in series], pa.list_(struct))
            yield pa.RecordBatch.from_arrays([batch["ip1"], batch["ip2"], found], ["ip1", "ip2", "shifts"])

    return run


def delay_change_points(
    current: DataFrame, shortest: int = 12, penalty: float = 12.0, min_shift_ms: float = 1.0
) -> DataFrame:
    """Every cut of a link's medians between pieces whose medians lie more than ``min_shift_ms`` apart.

    ``current`` has ``ip1, ip2, bin, median``, one row per link and bin; missing bins are
    not filled in.  Pieces have at least ``shortest`` bins, so shorter series have no cut.
    """
    rows = F.sort_array(F.collect_list(F.struct("bin", "median")))
    series = current.groupBy(*LINK).agg(rows.alias("rows")).where(F.size("rows") >= 2 * shortest)
    arrays = series.select(*LINK, F.col("rows.bin").alias("bins"), F.col("rows.median").alias("medians"))
    shifts = arrays.mapInArrow(shift_batches(shortest, penalty), f"ip1 string, ip2 string, shifts {SHIFTS}")
    direction = F.when(F.col("median_after") > F.col("median_before"), "up").otherwise("down")
    return (
        shifts.select(*LINK, F.inline("shifts"))
        .where(F.abs(F.col("median_after") - F.col("median_before")) > min_shift_ms)
        .withColumn("direction", direction)
    )
