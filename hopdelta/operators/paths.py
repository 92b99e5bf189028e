"""Router paths of repeated traceroutes and where they change.

A delay shift on a link can come from congestion or from traffic moving to
another path.  Following each probe's path towards each measurement target
over time separates the two: a bin where the path changed explains a shift
that congestion does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.operators.links import prepared
from hopdelta.params import DetectionParams
from hopdelta.session import checkpoint_root

PAIR = ["prb_id", "msm_id"]
DAY = 86400


def router_path(hops: Column) -> Column:
    """The routers of each hop, sorted and distinct, in hop order.

    Hops are cleaned hops (usable replies only); a hop left without a usable
    reply is skipped, so a lost reply alone does not make a new path.
    """
    routers = F.transform(hops, lambda h: F.array_sort(F.array_distinct(F.transform(h["replies"], lambda r: r["ip"]))))
    return F.filter(routers, lambda rs: F.size(rs) > 0)


def traceroute_paths(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """``prb_id, msm_id, bin, timestamp, path`` for every in-period, non-failed record."""
    prep = prepared(traces, p)
    return prep.select(*PAIR, "bin", "timestamp", router_path(F.col("hops")).alias("path"))


def path_changes(paths: DataFrame) -> DataFrame:
    """Per probe, measurement and bin: records, distinct paths and path changes.

    A probe's records towards one measurement are ordered by timestamp, then
    path; a change is a record whose path differs from the one before it,
    across bin boundaries too.  No task orders a whole probe-measurement pair:

    * records are first counted per second and path, so repeats of one path
      in one second become a single row that cannot change;
    * a window over each pair's rows of one UTC day compares each row's path
      with the row before;
    * a window over each pair's first and last rows of every day compares a
      day's first path with the last path of the day before, and charges a
      change to the bin holding the day's first row.

    The per-second counts are checkpointed, so the nested records are read
    and cleaned once for the three counts; records, changes and distinct
    paths come out as separate rows that one aggregate sums, with no join.
    """
    checkpoint_root(paths.sparkSession)
    per_path = (
        paths.groupBy(*PAIR, "bin", "timestamp", "path")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("day", F.floor(F.col("timestamp") / F.lit(DAY)))
        .checkpoint()
    )
    in_day = Window.partitionBy(*PAIR, "day").orderBy("timestamp", "path")
    ordered = per_path.select(
        *PAIR, "bin", "timestamp", "path", "cnt",
        F.lag("path").over(in_day).alias("before"),
        F.lead("path").over(in_day).alias("after"),
    )
    changed = F.col("before").isNotNull() & (F.col("before") != F.col("path"))
    row_counts = ordered.select(
        *PAIR,
        "bin",
        F.col("cnt").cast("bigint").alias("records"),
        F.when(changed, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("path_changes"),
        F.lit(0).cast("bigint").alias("paths"),
    )

    day_ends = ordered.where(F.col("before").isNull() | F.col("after").isNull())
    across = Window.partitionBy(*PAIR).orderBy("timestamp", "path")
    with_yesterday = day_ends.select(
        *PAIR, "bin", "path", "before", F.lag("path").over(across).alias("yesterday")
    )
    day_changes = with_yesterday.where(
        F.col("before").isNull() & F.col("yesterday").isNotNull() & (F.col("yesterday") != F.col("path"))
    ).select(
        *PAIR,
        "bin",
        F.lit(0).cast("bigint").alias("records"),
        F.lit(1).cast("bigint").alias("path_changes"),
        F.lit(0).cast("bigint").alias("paths"),
    )

    path_counts = per_path.select(*PAIR, "bin", "path").distinct().select(
        *PAIR,
        "bin",
        F.lit(0).cast("bigint").alias("records"),
        F.lit(0).cast("bigint").alias("path_changes"),
        F.lit(1).cast("bigint").alias("paths"),
    )

    rows = row_counts.unionByName(day_changes).unionByName(path_counts)
    return rows.groupBy(*PAIR, "bin").agg(
        F.sum("records").alias("records"),
        F.sum("paths").alias("paths"),
        F.sum("path_changes").alias("path_changes"),
    )


def probe_path_changes(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Bins in which a probe's path towards a measurement target changed.

    Columns ``prb_id, msm_id, bin, records, paths, path_changes``; only bins
    with at least one change are kept.
    """
    return path_changes(traceroute_paths(traces, p)).where(F.col("path_changes") > 0)
