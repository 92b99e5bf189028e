"""Time bins: listing them, tagging records with them, and per-link calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.functions.columns import bin_of, in_period
from hopdelta.params import SECONDS_PER_DAY, DetectionParams

LINK = ["ip1", "ip2"]


def time_bins(spark: SparkSession, p: DetectionParams) -> DataFrame:
    """The period's bins as ``(bin, bin_end)`` rows, generated on the executors."""
    if not p.has_bins:
        return spark.range(0).select(F.col("id").alias("bin"), F.col("id").alias("bin_end"))
    return spark.range(p.start, p.end, p.window).select(
        F.col("id").alias("bin"), (F.col("id") + F.lit(p.window)).alias("bin_end")
    )


def assign_bins(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Tag each record with the start of the bin holding its timestamp, or null.

    Pure arithmetic, so no join against the bin list is needed.
    """
    return traces.withColumn("bin", bin_of(F.col("timestamp"), p))


def filter_period(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Keep the records that fall in some bin.

    The test is a range on the raw ``timestamp`` column, which Catalyst pushes
    into the scan as a filter.
    """
    return traces.where(in_period(F.col("timestamp"), p))


def link_horizon(first: F.Column, last: F.Column) -> F.Column:
    """End of the whole 24-hour spans counted from a link's first bin that cover its last."""
    day = F.lit(SECONDS_PER_DAY)
    return first + (F.floor((last - first) / day) + F.lit(1)) * day


def link_calendar(bins_per_link: DataFrame, p: DetectionParams) -> DataFrame:
    """The bins to evaluate for each link.

    ``bins_per_link`` holds ``ip1, ip2, bin`` rows (one per observed link-bin,
    thin ones included).  For each link the calendar runs from its first bin in
    steps of the bin width while ``bin + w <= horizon``.  It grows with the
    period, not with the data.
    """
    span = bins_per_link.groupBy(*LINK).agg(F.min("bin").alias("first"), F.max("bin").alias("last"))
    horizon = link_horizon(F.col("first"), F.col("last"))
    stop = horizon - F.lit(p.window)
    steps = F.when(
        stop >= F.col("first"), F.sequence(F.col("first"), stop, F.lit(p.window).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
    return span.select(*LINK, F.explode(steps).alias("bin"))


def samples_on_calendar(samples: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep samples whose (link, bin) is on the link's calendar (equi semi-join)."""
    return samples.join(calendar, on=LINK + ["bin"], how="left_semi")
