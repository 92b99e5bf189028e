"""Per-link baseline, delay alarms and the per-link report.

Each link's bin statistics are folded in time order.  The fold runs over one
row per qualifying bin, so its size is bounded by the analysis period, never by
the number of samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopdelta.operators.binning import link_horizon
from hopdelta.params import DetectionParams

LINK = ["ip1", "ip2"]


def _empty_doubles() -> Column:
    return F.array().cast("array<double>")


def link_states(stats: DataFrame, p: DetectionParams) -> DataFrame:
    """One row per observed link with its scored bins in time order.

    ``stats`` has one row per observed link-bin (thin ones included) with
    ``n, median, ci_low, ci_high, low_offset, high_offset``.  The result has
    ``ip1, ip2, scored`` where ``scored`` lists the evaluated bins with ``k``,
    the baseline ``ref_median, ref_low, ref_high`` and ``is_alarm``; it is
    empty when no bin qualifies.
    """
    per_link = stats.groupBy(*LINK).agg(
        F.min("bin").alias("first"),
        F.max("bin").alias("last"),
        F.sort_array(
            F.collect_list(
                F.struct("bin", "n", "median", "ci_low", "ci_high", "low_offset", "high_offset")
            )
        ).alias("rows"),
    )
    horizon = link_horizon(F.col("first"), F.col("last"))
    qualifying = F.filter(
        F.col("rows"),
        lambda r: (r["n"] >= F.lit(p.min_samples)) & (r["bin"] + F.lit(p.window) <= horizon),
    )
    staged = per_link.select(*LINK, qualifying.alias("q"))
    return score_links(staged, p)


def smoothing_batches(warm: int, alpha: float):
    """Arrow batch function computing the baselines of many links at once.

    Each row is one link with ``xm, xl, xh``: the median and bounds of its
    qualifying bins in time order.  The recurrence is sequential along a link,
    so the loop runs over bin positions while numpy works across all links of
    the batch.  Every step is the same double multiply, multiply and add as a
    scalar loop, so results are bit-identical to it.
    """
    keep = 1.0 - alpha

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for rb in batches:
            outs = {}
            for name in ("xm", "xl", "xh"):
                col = rb.column(name)
                off = col.offsets.to_numpy().astype(np.int64)
                off = off - off[0]
                vals = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                lens = np.diff(off)
                ref = vals.copy()
                big = np.nonzero(lens > warm)[0]
                if big.size:
                    heads = off[big][:, None] + np.arange(warm)[None, :]
                    first = np.sort(vals[heads], axis=1)
                    if warm % 2 == 1:
                        seed = first[:, warm // 2]
                    else:
                        seed = (first[:, warm // 2 - 1] + first[:, warm // 2]) / 2.0
                    for j in range(warm + 1):
                        ref[off[big] + j] = seed
                    longest = int(lens[big].max())
                    for j in range(warm + 1, longest):
                        live = big[lens[big] > j]
                        at = off[live] + j
                        ref[at] = keep * ref[at - 1] + alpha * vals[at]
                outs["r" + name[1]] = pa.ListArray.from_arrays(
                    pa.array(off.astype(np.int32)), pa.array(ref, type=pa.float64())
                )
            cols = [rb.column(c) for c in rb.schema.names if c not in ("xm", "xl", "xh")]
            names = [c for c in rb.schema.names if c not in ("xm", "xl", "xh")]
            yield pa.RecordBatch.from_arrays(
                cols + [outs["rm"], outs["rl"], outs["rh"]], names + ["rm", "rl", "rh"]
            )

    return run


def score_links(staged: DataFrame, p: DetectionParams) -> DataFrame:
    """Baseline and alarm flag for each qualifying bin of each link.

    ``staged`` has ``ip1, ip2, q`` with ``q`` the link's qualifying bins in time
    order; other columns are kept.  With at most ``warmup`` bins the baseline is the values themselves.
    With more, bins ``k <= warmup + 1`` take the median of the first ``warmup``
    values, and later bins are smoothed: ``ref(k) = (1 - a) ref(k-1) + a x(k)``
    in double, computed in order.  Alarms are tested from ``k = warmup + 2``
    against the baseline already updated with that bin.

    Spark has no scan primitive, and a fold that appends to an array is
    quadratic in the number of bins, so the recurrence runs in a vectorised
    Arrow function.  It needs no shuffle: each input row is a whole link.
    """
    warm = p.warmup
    q = F.col("q")
    kept = [c for c in staged.columns if c != "q"]
    staged = staged.select(
        *kept,
        q,
        F.transform(q, lambda r: r["median"]).alias("xm"),
        F.transform(q, lambda r: r["ci_low"]).alias("xl"),
        F.transform(q, lambda r: r["ci_high"]).alias("xh"),
    )
    out_schema = T.StructType(
        [f for f in staged.schema.fields if f.name not in ("xm", "xl", "xh")]
        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("rm", "rl", "rh")]
    )
    folded = staged.mapInArrow(smoothing_batches(warm, float(p.alpha)), out_schema)

    def scored(r: Column, i: Column) -> Column:
        tested = i >= F.lit(warm + 1)
        return F.struct(
            r["bin"].alias("bin"),
            (i + F.lit(1)).alias("k"),
            r["n"].alias("n"),
            r["median"].alias("median"),
            r["ci_low"].alias("ci_low"),
            r["ci_high"].alias("ci_high"),
            r["low_offset"].alias("low_offset"),
            r["high_offset"].alias("high_offset"),
            F.get(F.col("rm"), i).alias("ref_median"),
            F.get(F.col("rl"), i).alias("ref_low"),
            F.get(F.col("rh"), i).alias("ref_high"),
            tested.alias("is_tested"),
        )

    with_ref = folded.select(*kept, F.transform(q, scored).alias("s0"))
    shift = F.lit(float(p.min_shift_ms))

    def flag(e: Column) -> Column:
        disjoint = (e["ci_low"] > e["ref_high"]) | (e["ci_high"] < e["ref_low"])
        shifted = F.abs(e["median"] - e["ref_median"]) > shift
        return e.withField("is_alarm", e["is_tested"] & disjoint & shifted)

    return with_ref.select(*kept, F.transform(F.col("s0"), flag).alias("scored"))


BASELINE_COLUMNS = [
    "ip1", "ip2", "bin", "k", "median", "ci_low", "ci_high", "ref_median", "ref_low", "ref_high",
]


def scored_rows(states: DataFrame) -> DataFrame:
    """Flatten :func:`link_states` to one row per evaluated link-bin."""
    return states.select(*LINK, F.inline("scored"))


def link_baseline(states: DataFrame) -> DataFrame:
    return scored_rows(states).select(*BASELINE_COLUMNS)


def delay_alarms(states: DataFrame) -> DataFrame:
    """Evaluated link-bins that alarm, with the direction of the departure."""
    rows = scored_rows(states).where(F.col("is_alarm"))
    direction = F.when(F.col("ci_low") > F.col("ref_high"), F.lit("up")).otherwise(F.lit("down"))
    return rows.select(
        *LINK, "bin", "k", "median", "ref_median", "ref_low", "ref_high", direction.alias("direction")
    )


def link_evolution(states: DataFrame) -> DataFrame:
    """The per-link report: both series, dates and alarms, arrays aligned with ``dates``.

    ``reference`` holds absolute bounds, ``current`` distances from the median;
    ``valueMean`` is always empty.  Links with nothing evaluated keep empty arrays.
    """
    s = F.col("scored")

    def series(field: str) -> Column:
        return F.transform(s, lambda e: e[field])

    alarms = F.filter(s, lambda e: e["is_alarm"])
    return states.select(
        F.struct(F.col("ip1"), F.col("ip2")).alias("link"),
        F.struct(
            series("ref_median").alias("valueMedian"),
            series("ref_high").alias("valueHi"),
            series("ref_low").alias("valueLow"),
            _empty_doubles().alias("valueMean"),
        ).alias("reference"),
        F.struct(
            series("median").alias("valueMedian"),
            series("high_offset").alias("valueHi"),
            series("low_offset").alias("valueLow"),
            _empty_doubles().alias("valueMean"),
        ).alias("current"),
        F.transform(alarms, lambda e: e["bin"]).alias("alarmsDates"),
        F.transform(alarms, lambda e: e["median"]).alias("alarmsValues"),
        series("bin").alias("dates"),
    )


PHASE_COLUMNS = ["ip1", "ip2", "bin", "k", "ref_median", "ref_low", "ref_high"]


def baseline_warmup(states: DataFrame, p: DetectionParams) -> DataFrame:
    """The first ``warmup`` evaluated bins of each link with the values they contribute."""
    rows = scored_rows(states).where(F.col("k") <= F.lit(p.warmup))
    return rows.select(
        "ip1", "ip2", "bin", "k",
        F.col("median").alias("ref_median"), F.col("ci_low").alias("ref_low"), F.col("ci_high").alias("ref_high"),
    )


def baseline_seed(states: DataFrame, p: DetectionParams) -> DataFrame:
    """Bins ``k <= warmup + 1`` of links with more than ``warmup`` bins, carrying the seed baseline."""
    deep = states.where(F.size("scored") > F.lit(p.warmup))
    return scored_rows(deep).where(F.col("k") <= F.lit(p.warmup + 1)).select(*PHASE_COLUMNS)


def baseline_ewma(states: DataFrame, p: DetectionParams) -> DataFrame:
    """Bins ``k >= warmup + 2`` with their exponentially smoothed baseline."""
    return scored_rows(states).where(F.col("k") >= F.lit(p.warmup + 2)).select(*PHASE_COLUMNS)
