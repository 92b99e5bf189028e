"""Resumable and incremental forms of the analysis, with durable state.

* :func:`resume_link_delays` takes the records in daily slices, commits each
  slice's link-bin statistics, and can be stopped and restarted at any point.
* :func:`upsert_link_bin_stats` keeps a link-bin statistics table current as
  late records arrive, by replacing recomputed rows by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopdelta.operators.detection import link_evolution, link_states
from hopdelta.operators.links import link_samples
from hopdelta.operators.quantiles import value_counts
from hopdelta.operators.stats import link_bin_stats
from hopdelta.params import SECONDS_PER_DAY, DetectionParams
from hopdelta.sources.traceroutes import read_link_reports, write_link_reports
from hopdelta.streaming.batch_log import is_done, mark_done, read_log, write_batch
from hopdelta.streaming.continuous import SAMPLES_SCHEMA, STATS_SCHEMA

LINK_BIN = ["ip1", "ip2", "bin"]
COUNTS_SCHEMA = T.StructType([*SAMPLES_SCHEMA.fields, T.StructField("cnt", T.LongType())])


def slice_length(p: DetectionParams) -> int:
    """About a day, and a whole number of bins so no bin straddles two slices."""
    return p.window * max(1, SECONDS_PER_DAY // p.window)


def resume_link_delays(
    traces: DataFrame, p: DetectionParams, root: str, max_slices: int | None = None
) -> DataFrame | None:
    """Run the link-delay analysis slice by slice with committed state under ``root``.

    Each slice's link-bin statistics are written and then marked committed;
    committed slices are skipped on restart, and a slice interrupted before
    its mark is redone from scratch (its folder is replaced).  ``max_slices``
    stops the run after that many new slices and returns None.  After the last
    slice, the per-link fold runs over all committed statistics and the
    reports are written as JSON lines to ``root/report`` and returned.
    """
    spark = traces.sparkSession
    step = slice_length(p)
    n_slices = -(-(p.period_end - p.start) // step) if p.has_bins else 0
    done_now = 0
    for i in range(n_slices):
        name = f"slice-{i}"
        if is_done(spark, root, name):
            continue
        if max_slices is not None and done_now >= max_slices:
            return None
        lo, hi = p.start + i * step, min(p.start + (i + 1) * step, p.period_end)
        part = traces.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
        write_batch(link_bin_stats(link_samples(part, p), p), f"{root}/stats", i)
        mark_done(spark, root, name)
        done_now += 1
    stats = read_log(spark, f"{root}/stats", STATS_SCHEMA).drop("batch")
    out = f"{root}/report"
    write_link_reports(link_evolution(link_states(stats, p)), out, mode="overwrite")
    return read_link_reports(spark, out)


HOURS_SCHEMA = T.StructType([T.StructField("hour", T.LongType()), T.StructField("n_rows", T.LongType())])
HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.LongType()), *COUNTS_SCHEMA.fields])
TABLE_SCHEMA = T.StructType([STATS_SCHEMA[c] for c in ("ip1", "ip2", "bin", "n", "median", "ci_low", "ci_high")])
DAYS_SCHEMA = T.StructType([T.StructField("day", T.LongType())])


def _newest(log: DataFrame, key: str) -> DataFrame:
    """For each key, the last run that wrote it."""
    return log.groupBy(key).agg(F.max("batch").alias("batch"))


def _committed(spark, root: str) -> int:
    """The last committed run; -1 before the first."""
    run = read_log(spark, f"{root}/hours", HOURS_SCHEMA).agg(F.max("batch")).first()[0]
    while run is not None and run >= 0 and not is_done(spark, root, f"run-{run}"):
        run -= 1
    return -1 if run is None else run


def _table_upto(spark, root: str, run: int) -> DataFrame:
    """The table's rows with their ``day``, as of a run: each day as last written."""
    day_of_row = T.StructType([*TABLE_SCHEMA.fields, *DAYS_SCHEMA.fields])
    rows = read_log(spark, f"{root}/table", day_of_row)
    days = read_log(spark, f"{root}/days", DAYS_SCHEMA).where(F.col("batch") <= run)
    return rows.join(_newest(days, "day"), ["day", "batch"], "left_semi").drop("batch")


def link_bin_table(spark, root: str) -> DataFrame:
    """The current version of the upserted link-bin statistics table."""
    return _table_upto(spark, root, _committed(spark, root)).select(*TABLE_SCHEMA.fieldNames())


def upsert_link_bin_stats(
    traces: DataFrame, p: DetectionParams, root: str, until: int | None = None, batch_s: int = 3600
) -> DataFrame:
    """Apply every hourly batch of ``stored_timestamp`` (below ``until``) that is new or has grown.

    The record of applied batches holds each hour's number of rows, so an hour
    that was read in part, or whose rows went on arriving, is taken again: its
    value counts replace the earlier ones.  Every link-bin of such an hour is
    recomputed over all samples received so far and replaces its old row;
    link-bins with fewer than ``min_samples`` samples are left out.  Only the
    days of these link-bins are written.  A run becomes current once it is marked
    committed, and a re-run without new rows writes nothing.  Records without a
    ``stored_timestamp`` are a batch of their own.  The calendar rule is not
    applied.  Returns the current table.
    """
    spark = traces.sparkSession
    last = _committed(spark, root)
    run = last + 1
    hour = F.coalesce(F.floor(F.col("stored_timestamp") / F.lit(batch_s)).cast("bigint"), F.lit(-1).cast("bigint"))
    incoming = traces
    if until is not None:
        incoming = incoming.where(F.coalesce(F.col("stored_timestamp") < F.lit(until), F.lit(True)))
    arrived = incoming.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_rows"))
    earlier = read_log(spark, f"{root}/hours", HOURS_SCHEMA).where(F.col("batch") <= last)
    applied = earlier.join(_newest(earlier, "hour"), ["hour", "batch"], "left_semi").select("hour", "n_rows")
    write_batch(arrived.join(applied, ["hour", "n_rows"], "left_anti"), f"{root}/hours", run)
    pending = spark.read.schema(HOURS_SCHEMA).parquet(f"{root}/hours/batch={run}").select("hour")
    if pending.isEmpty():
        return link_bin_table(spark, root)

    taken = incoming.withColumn("hour", hour).join(pending, "hour", "left_semi")
    fresh = link_samples(taken, p, ["hour"])
    write_batch(value_counts(fresh, ["hour", *LINK_BIN], "rtt_diff"), f"{root}/counts", run)
    log = read_log(spark, f"{root}/counts", HOURLY_SCHEMA).where(F.col("batch") <= run)
    touched = log.join(pending, "hour", "left_semi").select(*LINK_BIN).distinct().checkpoint()
    hours = read_log(spark, f"{root}/hours", HOURS_SCHEMA).where(F.col("batch") <= run)
    counted = log.join(_newest(hours, "hour"), ["hour", "batch"], "left_semi")
    redo = link_bin_stats(counted.join(touched, LINK_BIN, "left_semi"), p, weight="cnt")

    day = F.floor(F.col("bin") / F.lit(SECONDS_PER_DAY)).cast("bigint").alias("day")
    days = touched.select(day).distinct()
    kept = _table_upto(spark, root, last).join(days, "day", "left_semi").join(touched, LINK_BIN, "left_anti")
    columns = TABLE_SCHEMA.fieldNames()
    rows = redo.where(F.col("n") >= F.lit(p.min_samples)).select(*columns, day).unionByName(kept.select(*columns, "day"))
    write_batch(rows, f"{root}/table", run, partition_by=["day"])
    write_batch(days, f"{root}/days", run)
    mark_done(spark, root, f"run-{run}")
    return link_bin_table(spark, root)
