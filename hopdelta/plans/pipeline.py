"""The link-delay analysis as one lazy plan.

Plan shape: scan with the period filter pushed down -> per-row cleaning, hop
medians and link inference (no shuffle) -> exact per-link-bin statistics
(counts per value, ranks found per order-preserving value bucket) ->
one row per link folded in time order -> report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.functions.columns import in_period
from hopdelta.operators.cleaning import not_failed
from hopdelta.operators.detection import link_evolution, link_states
from hopdelta.operators.links import link_samples
from hopdelta.operators.stats import link_bin_stats
from hopdelta.params import DetectionParams
from hopdelta.session import checkpoint_root
from hopdelta.sources.landed import classify_lines, parsed_records
from hopdelta.sources.traceroutes import read_link_reports, read_traceroutes, write_link_reports

log = logging.getLogger(__name__)


def link_delay_states(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Per link, its evaluated bins with statistics, baseline and alarm flags."""
    samples = link_samples(traces, p)
    return link_states(link_bin_stats(samples, p), p)


def analyze_link_delays(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """From traceroute records to one delay-evolution report per observed link."""
    return link_evolution(link_delay_states(traces, p))


def analyze_and_count(traces: DataFrame, output_path: str, p: DetectionParams) -> tuple[DataFrame, dict[str, int]]:
    """Analyse records, write one JSON line per link, and account for the run.

    Returns the reports as read back and the counts: records read (``n_read``),
    in the period, and failed there; reports written, their evaluated link-bins
    and alarms.  Records are counted in a scan of their own, which reads little more
    than their timestamps.
    """
    inside = F.coalesce(in_period(F.col("timestamp"), p), F.lit(False))
    read = traces.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(inside).alias("n_in_period"),
        F.count_if(inside & ~not_failed(F.col("result"))).alias("n_failed"),
    )
    write_link_reports(analyze_link_delays(traces, p), output_path)
    reports = read_link_reports(traces.sparkSession, output_path)
    found = reports.agg(
        F.count(F.lit(1)).alias("n_links"),
        F.coalesce(F.sum(F.size("dates")), F.lit(0)).alias("n_link_bins"),
        F.coalesce(F.sum(F.size("alarmsDates")), F.lit(0)).alias("n_alarms"),
    )
    return reports, read.first().asDict() | found.first().asDict()


def run_link_delay_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start: int,
    end: int,
    window: int,
    fmt: str = "parquet",
) -> DataFrame:
    """Read records, analyse them and write one JSON line per link to ``output_path``.

    Raises on a missing input path or a non-positive bin width.  Logs the
    counts of :func:`analyze_and_count`.  Returns the report as read back from
    the written files.
    """
    p = DetectionParams(start=start, end=end, window=window)
    traces = read_traceroutes(spark, input_path, fmt=fmt)
    report, counts = analyze_and_count(traces, output_path, p)
    log.info("link-delay analysis: %s", counts)
    return report


def run_link_delay_analysis_from_lines(
    lines: DataFrame, output_path: str, p: DetectionParams
) -> tuple[DataFrame, dict]:
    """The whole job from landed JSON lines to one JSON report line per link.

    Lines are parsed with the fixed schema (unknown fields ignored); lines that
    are not one complete record are skipped, not fatal.  Returns the reports as
    read back and the line counts: ``lines``, ``parsed`` and ``skipped``.  The parsed
    lines are checkpointed, so each is parsed once.
    """
    checkpoint_root(lines.sparkSession)
    classified = classify_lines(lines).select("line_id", "reason", "rec").checkpoint()
    counts = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason").isNotNull()).alias("skipped"),
    )
    write_link_reports(analyze_link_delays(parsed_records(classified), p), output_path)
    return read_link_reports(lines.sparkSession, output_path), counts.first().asDict()
