"""Ready-to-run jobs over a folder of traceroute tables.

Each job takes a ``SparkSession`` and the folder holding ``traceroutes``,
``traceroute_lines``, ``probes`` and ``measurements`` (one Parquet file or
folder each), and returns a lazy DataFrame.  Jobs that write tables or keep
state put them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.operators import alarm_analysis as AA
from hopdelta.operators import approx as AP
from hopdelta.operators import profiling as PR
from hopdelta.operators.binning import (
    assign_bins,
    filter_period,
    link_calendar,
    samples_on_calendar,
    time_bins,
)
from hopdelta.operators.cleaning import drop_failed_traceroutes
from hopdelta.operators.change_points import delay_change_points
from hopdelta.operators.comparison import compare_periods
from hopdelta.operators.controls import anchor_control_delay
from hopdelta.operators.dependencies import target_dependencies
from hopdelta.operators.detection import (
    delay_alarms,
    link_baseline,
    link_evolution,
    link_states,
    scored_rows,
)
from hopdelta.operators.cycles import link_daily_cycle
from hopdelta.operators.faults import fault_localisation
from hopdelta.operators.forwarding import forwarding_anomalies
from hopdelta.operators.graph import connected_components, core_levels
from hopdelta.operators.incidents import network_incidents
from hopdelta.operators.joint_alarms import co_alarming_links
from hopdelta.operators.last_mile import last_mile_delay
from hopdelta.operators.links import (
    adjacent_hops,
    canonical_links,
    clean_replies,
    hop_median_rtt,
    infer_links,
    link_samples,
)
from hopdelta.operators.networks import router_networks
from hopdelta.operators.outages import target_outages
from hopdelta.operators.paths import probe_path_changes
from hopdelta.operators.quantiles import exact_order_stats
from hopdelta.operators.reroutes import alarm_reroutes, rerouted_probes
from hopdelta.operators.service_levels import reachability_subtotals, target_service_levels
from hopdelta.operators.stats import (
    link_bin_samples,
    link_bin_stats,
    link_bin_wilson_ranks,
    link_current_state,
    qualifying_bins,
    sorted_distribution,
)
from hopdelta.params import DetectionParams
from hopdelta.plans.pipeline import analyze_and_count, analyze_link_delays, link_delay_states
from hopdelta.session import checkpoint_root, saved, scratch_path
from hopdelta.sources.landed import ingest_lines
from hopdelta.sources.schemas import TARGET_RUN
from hopdelta.sources.traceroutes import read_link_reports, read_traceroutes, write_link_reports

log = logging.getLogger(__name__)

#: The September 2026 campaign: two weeks of hourly bins.
STUDY = DetectionParams(start=1788220800, end=1789430400, window=3600)

#: A narrower period that starts off the hour, for checking bin alignment.
UNALIGNED = DetectionParams(start=1788222000, end=1788823800, window=3600)

TRACEROUTE_COLUMNS = [
    "msm_id", "prb_id", "timestamp", "stored_timestamp", "endtime", "from", "src_addr", "dst_name",
    "dst_addr", "af", "proto", "type", "msm_name", "paris_id", "fw", "lts", "size", "result",
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traceroute records with the fixed analysis schema.

    The session's ``spark.hopdelta.read.partitions``, if set, deals them out.
    """
    partitions = spark.conf.get("spark.hopdelta.read.partitions", None)
    path = f"{data_dir.rstrip('/')}/traceroutes.parquet"
    return read_traceroutes(spark, path, partitions=int(partitions) if partitions else None)


def target_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traceroute records with the address they measured; the scan skips reply fields that no job reads."""
    return spark.read.schema(TARGET_RUN).parquet(f"{data_dir.rstrip('/')}/traceroutes.parquet")


def raw_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traceroute records with all their columns."""
    return table(spark, data_dir, "traceroutes").select(*[F.col(f"`{c}`") for c in TRACEROUTE_COLUMNS])


def samples(spark: SparkSession, data_dir: str, p: DetectionParams = STUDY, extra=None) -> DataFrame:
    return link_samples(traces(spark, data_dir), p, extra)


def states(spark: SparkSession, data_dir: str, p: DetectionParams = STUDY) -> DataFrame:
    return link_delay_states(traces(spark, data_dir), p)


def counted_samples_and_alarms(spark, data_dir, p: DetectionParams, columns: list[str]):
    """Samples counted by value and the given columns, and the alarms found from them.

    Both are saved, so records are read and cleaned once for all that follows.
    """
    extra = [c for c in columns if c not in ("prb_id", "msm_id")]
    keys = ["ip1", "ip2", "bin", "rtt_diff", *columns]
    counted = saved(samples(spark, data_dir, p, extra).groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")), "samples")
    return counted, saved(delay_alarms(link_states(link_bin_stats(counted, p, weight="cnt"), p)), "alarms")


# Records, bins and cleaning


def count_traceroutes_job(spark, data_dir):
    return PR.count_traceroutes(table(spark, data_dir, "traceroutes").select("msm_id"))


def time_bins_job(spark, data_dir, p: DetectionParams = STUDY):
    """Every bin of the period with its end and its record count, 0 when empty.

    Counts are combined map-side; the bin list is generated on the executors
    and joined to them.
    """
    counts = PR.traceroutes_per_bin(table(spark, data_dir, "traceroutes").select("timestamp"), p)
    return time_bins(spark, p).join(counts, on="bin", how="left").select(
        "bin", "bin_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def assign_bins_job(spark, data_dir, p: DetectionParams = STUDY):
    t = table(spark, data_dir, "traceroutes").select("msm_id", "prb_id", "timestamp", "stored_timestamp")
    return assign_bins(t, p)


def filter_period_job(spark, data_dir, p: DetectionParams = UNALIGNED):
    return filter_period(raw_traces(spark, data_dir), p)


def traceroutes_per_bin_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.traceroutes_per_bin(table(spark, data_dir, "traceroutes").select("timestamp"), p)


def drop_failed_traceroutes_job(spark, data_dir):
    return drop_failed_traceroutes(raw_traces(spark, data_dir))


def clean_replies_job(spark, data_dir, p: DetectionParams = STUDY):
    return clean_replies(traces(spark, data_dir), p)


def reply_outcomes_per_bin_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.reply_outcomes_per_bin(traces(spark, data_dir), p)


def late_traceroutes_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.late_traceroutes(traces(spark, data_dir), p)


def dedupe_traceroutes_job(spark, data_dir):
    return PR.dedupe_traceroutes(raw_traces(spark, data_dir))


def traceroute_quality_by_measurement_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.traceroute_quality_by_measurement(traces(spark, data_dir), p)


# Hops and links


def hop_median_rtt_job(spark, data_dir, p: DetectionParams = STUDY):
    return hop_median_rtt(traces(spark, data_dir), p)


def adjacent_hops_job(spark, data_dir, p: DetectionParams = STUDY):
    return adjacent_hops(traces(spark, data_dir), p)


def infer_links_job(spark, data_dir, p: DetectionParams = STUDY):
    return infer_links(traces(spark, data_dir), p)


def canonical_links_job(spark, data_dir, p: DetectionParams = STUDY):
    """Inferred links with both directions under one ordered address pair."""
    return canonical_links(infer_links(traces(spark, data_dir), p))


def link_samples_job(spark, data_dir, p: DetectionParams = STUDY):
    return samples(spark, data_dir, p)


def router_rtt_per_bin_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.router_rtt_per_bin(hop_median_rtt(traces(spark, data_dir), p))


# Link-bin statistics


def link_bin_samples_job(spark, data_dir, p: DetectionParams = STUDY):
    return link_bin_samples(samples(spark, data_dir, p))


def link_series_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.link_series(samples(spark, data_dir, p))


def link_calendar_job(spark, data_dir, p: DetectionParams = STUDY):
    return link_calendar(samples(spark, data_dir, p).select("ip1", "ip2", "bin"), p)


def qualifying_bins_job(spark, data_dir, p: DetectionParams = STUDY):
    return qualifying_bins(samples(spark, data_dir, p), p)


def link_bin_median_job(spark, data_dir, p: DetectionParams = STUDY):
    s = samples(spark, data_dir, p).select("ip1", "ip2", "bin", "rtt_diff")
    return exact_order_stats(s, ["ip1", "ip2", "bin"], "rtt_diff", {}).select(
        "ip1", "ip2", "bin", "n", "median"
    )


def link_bin_wilson_ranks_job(spark, data_dir, p: DetectionParams = STUDY):
    return link_bin_wilson_ranks(samples(spark, data_dir, p), p)


def link_current_state_job(spark, data_dir, p: DetectionParams = STUDY):
    return link_current_state(samples(spark, data_dir, p), p)


def link_bin_probe_diversity_job(spark, data_dir, p: DetectionParams = STUDY):
    """Probes and measurements behind each qualifying link-bin; samples are counted once for both steps."""
    checkpoint_root(spark)
    count = F.count(F.lit(1)).alias("cnt")
    counted = samples(spark, data_dir, p).groupBy("ip1", "ip2", "bin", "prb_id", "msm_id").agg(count).checkpoint()
    return PR.link_bin_probe_diversity(counted, qualifying_bins(counted, p, weight="cnt"), weight="cnt")


# Detection


def link_baseline_job(spark, data_dir, p: DetectionParams = STUDY):
    return link_baseline(states(spark, data_dir, p))


def delay_alarms_job(spark, data_dir, p: DetectionParams = STUDY):
    return delay_alarms(states(spark, data_dir, p))


def analyze_link_delays_job(spark, data_dir, p: DetectionParams = STUDY):
    """The whole job: reports written as JSON lines, returned as read back."""
    out = scratch_path(spark, "link-reports")
    write_link_reports(analyze_link_delays(traces(spark, data_dir), p), out)
    return read_link_reports(spark, out)


def write_link_evolution_job(spark, data_dir, p: DetectionParams = STUDY):
    """The per-link report written as JSON lines, one per link, and read back."""
    out = scratch_path(spark, "link-evolution")
    write_link_reports(link_evolution(states(spark, data_dir, p)), out)
    return read_link_reports(spark, out)


def link_evolution_flat_job(spark, data_dir, p: DetectionParams = STUDY):
    return link_evolution_flat(states(spark, data_dir, p))


def link_evolution_flat(states: DataFrame) -> DataFrame:
    """The report with one row per link and evaluated bin; a null-bin row for links without any."""
    return states.select("ip1", "ip2", F.inline_outer("scored")).select(
        "ip1", "ip2", "bin", "median", "low_offset", "high_offset", "ref_median", "ref_low", "ref_high", "is_alarm"
    )


def link_alarm_rate_job(spark, data_dir, p: DetectionParams = STUDY):
    return AA.link_alarm_rate(scored_rows(states(spark, data_dir, p)))


def alarms_per_bin_job(spark, data_dir, p: DetectionParams = STUDY):
    return AA.alarms_per_bin(delay_alarms_job(spark, data_dir, p))


def alarm_episodes_job(spark, data_dir, p: DetectionParams = STUDY):
    return AA.alarm_episodes(delay_alarms_job(spark, data_dir, p))


def top_shifted_links_job(spark, data_dir, p: DetectionParams = STUDY):
    return AA.top_shifted_links(delay_alarms_job(spark, data_dir, p), top=20)


def router_alarm_degree_job(spark, data_dir, p: DetectionParams = STUDY):
    return AA.router_alarm_degree(scored_rows(states(spark, data_dir, p)))


def alarm_impacted_targets_job(spark, data_dir, p: DetectionParams = STUDY):
    counted, alarms = counted_samples_and_alarms(spark, data_dir, p, ["dst_name", "prb_id"])
    return AA.alarm_impacted_targets(counted, alarms, weight="cnt")


def link_alarm_timeline_job(spark, data_dir, p: DetectionParams = STUDY):
    """Each link's alarm episodes with the probes, targets and networks they affected."""
    counted, alarms = counted_samples_and_alarms(spark, data_dir, p, ["dst_name", "prb_id"])
    return AA.link_alarm_timeline(counted, alarms, table(spark, data_dir, "probes"), weight="cnt")


def alarm_reroutes_job(spark, data_dir, p: DetectionParams = STUDY):
    """Each alarm with its probes and those whose route changed, to tell reroutes from congestion."""
    counted, alarms = counted_samples_and_alarms(spark, data_dir, p, ["prb_id", "msm_id"])
    return alarm_reroutes(alarms, counted, rerouted_probes(traces(spark, data_dir), p))


def forwarding_anomalies_job(spark, data_dir, p: DetectionParams = STUDY):
    """Routers that suddenly send a target's packets to other next hops, or lose them."""
    return forwarding_anomalies(traces(spark, data_dir), p)


def network_incidents_job(spark, data_dir, p: DetectionParams = STUDY):
    """Incidents that spread over neighbouring links and time, with extent and most involved router."""
    counted, alarms = counted_samples_and_alarms(spark, data_dir, p, ["prb_id"])
    return network_incidents(alarms, counted, p.window)


def target_service_levels_job(spark, data_dir, p: DetectionParams = STUDY):
    """Daily reachability and round-trip time of every target, by country of the probes."""
    return target_service_levels(target_runs(spark, data_dir), table(spark, data_dir, "probes"), p)


def co_alarming_links_job(spark, data_dir, p: DetectionParams = STUDY):
    """Groups of links that alarm together in many bins, which hints at a shared cause."""
    return co_alarming_links(delay_alarms_job(spark, data_dir, p), len(range(p.start, p.end, p.window)))


def fault_localisation_job(spark, data_dir, p: DetectionParams = STUDY):
    """Per bin, the few routers that together explain all slowed and failed runs."""
    return fault_localisation(target_runs(spark, data_dir), p)


def delay_change_points_job(spark, data_dir, p: DetectionParams = STUDY):
    """Every lasting shift of a link's median delay, with its date, size and direction."""
    return delay_change_points(link_current_state(samples(spark, data_dir, p), p))


def anchor_control_delay_job(spark, data_dir, p: DetectionParams = STUDY):
    """Runs beside the anchors' nearest runs to the same target, to tell access from target trouble."""
    return anchor_control_delay(target_runs(spark, data_dir), table(spark, data_dir, "probes"), p)


def target_outages_job(spark, data_dir, p: DetectionParams = STUDY):
    """Periods in which several probes at once failed to reach a target."""
    return target_outages(target_runs(spark, data_dir), p)


def target_dependencies_job(spark, data_dir, p: DetectionParams = STUDY):
    """The routers that each target's working runs cross, to show single points of failure."""
    return target_dependencies(target_runs(spark, data_dir), p)


def reachability_subtotals_job(spark, data_dir, p: DetectionParams = STUDY):
    """Reachability and distinct probes by network, country and protocol, with all subtotals."""
    return reachability_subtotals(target_runs(spark, data_dir), table(spark, data_dir, "probes"), p)


def link_daily_cycle_job(spark, data_dir, p: DetectionParams = STUDY):
    """Strength, peak hour and significance of each link's daily cycle."""
    return link_daily_cycle(link_current_state(samples(spark, data_dir, p), p))


def last_mile_delay_job(spark, data_dir, p: DetectionParams = STUDY):
    """Queueing delay between homes and their access networks, per network and bin."""
    return last_mile_delay(traces(spark, data_dir), table(spark, data_dir, "probes"), p)


def link_week_comparison_job(spark, data_dir, p: DetectionParams = STUDY, split: int = STUDY.start + 7 * 86400):
    """Links that became lastingly slower or faster from the first week to the second."""
    return compare_periods(samples(spark, data_dir, p), split, p)


def link_delay_run_counts_job(spark, data_dir, p: DetectionParams = STUDY):
    """The whole job with its own accounts: records read, used and dropped, and what was found."""
    _, counts = analyze_and_count(traces(spark, data_dir), scratch_path(spark, "link-reports-counted"), p)
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts))


def alarm_probe_asns_job(spark, data_dir, p: DetectionParams = STUDY):
    counted, alarms = counted_samples_and_alarms(spark, data_dir, p, ["prb_id"])
    return AA.alarm_probe_asns(counted, alarms, table(spark, data_dir, "probes"), weight="cnt")


def alarm_sensitivity_sweep_job(
    spark, data_dir, p: DetectionParams = STUDY, alphas=(0.01, 0.05, 0.1), shifts=(0.5, 1.0, 2.0, 5.0)
):
    """Alarm counts for each smoothing factor and shift threshold.

    The link-bin statistics do not depend on either, so they are computed once
    and checkpointed; each factor reruns only the per-link fold, and every
    threshold is a filter on its output.
    """
    checkpoint_root(spark)
    stats = link_bin_stats(samples(spark, data_dir, p), p).checkpoint()
    parts = []
    for alpha in alphas:
        apart = (F.col("ci_low") > F.col("ref_high")) | (F.col("ci_high") < F.col("ref_low"))
        tested = scored_rows(link_states(stats, p.with_(alpha=alpha))).where(F.col("is_tested") & apart)
        moved = F.abs(F.col("median") - F.col("ref_median"))
        per_link = tested.groupBy("ip1", "ip2").agg(*[F.count_if(moved > float(x)).alias(f"over {x}") for x in shifts])
        total = per_link.agg(
            *[F.coalesce(F.sum(f"`over {x}`"), F.lit(0)).alias(f"alarms over {x}") for x in shifts],
            *[F.count_if(F.col(f"`over {x}`") > 0).alias(f"links over {x}") for x in shifts],
        )
        found = [
            F.struct(
                F.lit(float(alpha)).alias("alpha"),
                F.lit(float(x)).alias("min_shift"),
                F.col(f"`alarms over {x}`").alias("n_alarms"),
                F.col(f"`links over {x}`").alias("n_links"),
            )
            for x in shifts
        ]
        parts.append(total.select(F.inline(F.array(*found))))
    return reduce(DataFrame.unionByName, parts)


def window_sensitivity_job(spark, data_dir, start=STUDY.start, end=STUDY.end, widths=(900, 3600, 21600, 86400)):
    """Qualifying link-bins and alarms for several bin widths over one period.

    The per-record work (cleaning, hop medians, links) does not depend on the
    width, so it runs once over the widest period; what the statistics need of
    it is saved, and each width then re-bins the samples.
    """
    ps = [DetectionParams(start=start, end=end, window=w) for w in widths]
    widest = max(ps, key=lambda q: q.period_end)
    base = saved(samples(spark, data_dir, widest).select("ip1", "ip2", "timestamp", "rtt_diff"), "samples")
    parts = []
    for q in ps:
        s = filter_period(base, q).withColumn(
            "bin", F.col("timestamp") - F.pmod(F.col("timestamp") - F.lit(q.start), F.lit(q.window))
        )
        st = link_states(link_bin_stats(s, q), q)
        rows = scored_rows(st)
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("n_qualifying"),
                F.count(F.when(F.col("is_alarm"), F.lit(1))).alias("n_alarms"),
                F.countDistinct(F.when(F.col("is_alarm"), F.struct("ip1", "ip2"))).alias("n_links"),
            ).select(F.lit(q.window).cast("bigint").alias("w"), "n_qualifying", "n_alarms", "n_links")
        )
    return reduce(DataFrame.unionByName, parts)


# Link views


def busy_links_job(spark, data_dir, p: DetectionParams = STUDY, min_count: int = 100):
    return PR.busy_links(samples(spark, data_dir, p), min_count)


def sample_chunks_job(spark, data_dir, p: DetectionParams = STUDY, size: int = 100):
    return PR.sample_chunks(samples(spark, data_dir, p), size)


def rtt_histogram_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.rtt_histogram(samples(spark, data_dir, p))


def link_inventory_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.link_inventory(samples(spark, data_dir, p))


def new_links_per_bin_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.new_links_per_bin(samples(spark, data_dir, p))


def link_daily_summary_job(spark, data_dir, p: DetectionParams = STUDY):
    return PR.link_daily_summary(samples(spark, data_dir, p))


# Approximations


def approx_distinct_links_per_bin_job(spark, data_dir, p: DetectionParams = STUDY):
    return AP.approx_distinct_links_per_bin(samples(spark, data_dir, p))


def approx_distinct_probes_per_link_job(spark, data_dir, p: DetectionParams = STUDY):
    return AP.approx_distinct_probes_per_link(samples(spark, data_dir, p))


def approx_heavy_links_job(spark, data_dir, p: DetectionParams = STUDY):
    return AP.heavy_links(samples(spark, data_dir, p), share=0.01)


def approx_link_bin_median_job(spark, data_dir, p: DetectionParams = STUDY):
    return AP.approx_link_bin_median(samples(spark, data_dir, p))


def approx_link_quantiles_job(spark, data_dir, p: DetectionParams = STUDY):
    return AP.approx_link_quantiles(samples(spark, data_dir, p))


# Dimensions


def in_period_records(spark, data_dir, p: DetectionParams) -> DataFrame:
    """Record keys and times of the records that fall in some bin."""
    return filter_period(table(spark, data_dir, "traceroutes").select("msm_id", "prb_id", "timestamp"), p)


def measurement_activity_job(spark, data_dir, p: DetectionParams = STUDY):
    """Measurement definitions with their in-period volume (aggregated before the join)."""
    t = in_period_records(spark, data_dir, p)
    act = t.groupBy("msm_id").agg(
        F.count(F.lit(1)).alias("n_traceroutes"), F.countDistinct("prb_id").alias("n_probes")
    )
    m = table(spark, data_dir, "measurements").select("msm_id", "target", "af", "is_builtin")
    return m.join(act, on="msm_id", how="left").select(
        "msm_id",
        "target",
        "af",
        "is_builtin",
        F.coalesce("n_traceroutes", F.lit(0)).cast("bigint").alias("n_traceroutes"),
        F.coalesce("n_probes", F.lit(0)).cast("bigint").alias("n_probes"),
    )


def probe_activity_job(spark, data_dir, p: DetectionParams = STUDY):
    """Probe metadata with each probe's in-period activity (aggregated before the join)."""
    t = in_period_records(spark, data_dir, p)
    act = t.groupBy("prb_id").agg(
        F.count(F.lit(1)).alias("n_traceroutes"),
        F.countDistinct(PR.utc_day(F.col("timestamp"))).alias("n_days"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    pr = table(spark, data_dir, "probes").select("prb_id", "country_code", "asn_v4")
    return pr.join(act, on="prb_id", how="left").select(
        "prb_id",
        "country_code",
        "asn_v4",
        F.coalesce("n_traceroutes", F.lit(0)).cast("bigint").alias("n_traceroutes"),
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        "first_ts",
        "last_ts",
    )


def orphans(spark, data_dir, key: str, dim: str) -> DataFrame:
    counts = table(spark, data_dir, "traceroutes").groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    known = table(spark, data_dir, dim).select(key)
    return counts.join(known, on=key, how="left_anti").where(F.col(key).isNotNull())


def orphan_probe_references_job(spark, data_dir):
    return orphans(spark, data_dir, "prb_id", "probes")


def orphan_measurement_references_job(spark, data_dir):
    return orphans(spark, data_dir, "msm_id", "measurements")


# Topology


def router_graph(spark, data_dir, p: DetectionParams) -> tuple[DataFrame, DataFrame]:
    """The observed links as ``src, dst`` and their addresses as ``ip``."""
    links = samples(spark, data_dir, p).select("ip1", "ip2").distinct()
    return links.select(F.col("ip1").alias("src"), F.col("ip2").alias("dst")), links.select(F.explode(F.array("ip1", "ip2")).alias("ip"))


def router_components_job(spark, data_dir, p: DetectionParams = STUDY):
    return connected_components(*router_graph(spark, data_dir, p))


def router_core_levels_job(spark, data_dir, p: DetectionParams = STUDY):
    """How deep each router sits in the meshed core of the observed topology."""
    checkpoint_root(spark)
    edges = router_graph(spark, data_dir, p)[0].checkpoint()
    return core_levels(edges, edges.select(F.explode(F.array("src", "dst")).alias("ip")))


def router_networks_job(spark, data_dir, p: DetectionParams = STUDY):
    """The network of each router address, by the longest prefix shared with a probe."""
    return router_networks(router_graph(spark, data_dir, p)[1], table(spark, data_dir, "probes"))


def alarm_components_job(spark, data_dir, p: DetectionParams = STUDY):
    """Groups of links that alarm together in a bin and hang together; alarms are found once for nodes and edges."""
    alarms = saved(delay_alarms_job(spark, data_dir, p).select("bin", "ip1", "ip2"), "alarms")
    nodes = alarms.select("bin", F.explode(F.array("ip1", "ip2")).alias("ip"))
    edges = alarms.select("bin", F.col("ip1").alias("src"), F.col("ip2").alias("dst"))
    return connected_components(edges, nodes, group=["bin"])


# Landed JSON lines


def ingest_traceroute_lines_job(spark, data_dir):
    """Parse landed lines into a record table and a quarantine table; returns the records."""
    root = scratch_path(spark, "ingest")
    records, _ = ingest_lines(
        table(spark, data_dir, "traceroute_lines"), f"{root}/records", f"{root}/quarantine"
    )
    return records


def quarantine_bad_lines_job(spark, data_dir):
    root = scratch_path(spark, "ingest")
    _, quarantine = ingest_lines(
        table(spark, data_dir, "traceroute_lines"), f"{root}/records", f"{root}/quarantine"
    )
    return quarantine


def analyze_link_delays_json_job(spark, data_dir, p: DetectionParams = STUDY):
    """The whole job from landed JSON lines; malformed lines are skipped, not fatal."""
    from hopdelta.plans.pipeline import run_link_delay_analysis_from_lines

    lines = table(spark, data_dir, "traceroute_lines")
    report, counts = run_link_delay_analysis_from_lines(lines, scratch_path(spark, "link-reports-json"), p)
    log.info("landed lines: %s", counts)
    return report


# Resumable and incremental


def resume_link_delays_job(spark, data_dir, p: DetectionParams = STUDY):
    """The whole analysis in daily slices with committed state; returns the final reports."""
    from hopdelta.plans.incremental import resume_link_delays

    t = traces(spark, data_dir).where(F.col("timestamp").isNotNull())
    return resume_link_delays(t, p, scratch_path(spark, "resume"))


def upsert_link_bin_stats_job(spark, data_dir, p: DetectionParams = STUDY):
    """Link-bin statistics kept current by upserts: one run for what was stored by the
    end of the period, a second for the late arrivals, a third that finds nothing new."""
    from hopdelta.plans.incremental import upsert_link_bin_stats

    root = scratch_path(spark, "upsert")
    t = traces(spark, data_dir)
    upsert_link_bin_stats(t, p, root, until=p.end)
    upsert_link_bin_stats(t, p, root)
    return upsert_link_bin_stats(t, p, root)


def link_profile_clusters_job(spark, data_dir, p: DetectionParams = STUDY):
    """Links grouped by the shape of their daily delay profile."""
    from hopdelta.operators.profiles import link_profile_clusters

    return link_profile_clusters(samples(spark, data_dir, p))


def samples_on_calendar_job(spark, data_dir, p: DetectionParams = STUDY):
    """Link samples whose bin is on the link's calendar; they are checkpointed, so records are read once."""
    checkpoint_root(spark)
    s = samples(spark, data_dir, p).checkpoint()
    return samples_on_calendar(s, link_calendar(s.select("ip1", "ip2", "bin"), p))


def sorted_distribution_job(spark, data_dir, p: DetectionParams = STUDY):
    return sorted_distribution(samples(spark, data_dir, p))


def drop_invalid_replies_job(spark, data_dir, p: DetectionParams = STUDY):
    from hopdelta.operators.links import drop_invalid_replies

    return drop_invalid_replies(traces(spark, data_dir), p)


def drop_private_replies_job(spark, data_dir, p: DetectionParams = STUDY):
    from hopdelta.operators.links import drop_private_replies

    return drop_private_replies(traces(spark, data_dir), p)


def baseline_warmup_job(spark, data_dir, p: DetectionParams = STUDY):
    from hopdelta.operators.detection import baseline_warmup

    return baseline_warmup(states(spark, data_dir, p), p)


def baseline_seed_job(spark, data_dir, p: DetectionParams = STUDY):
    from hopdelta.operators.detection import baseline_seed

    return baseline_seed(states(spark, data_dir, p), p)


def baseline_ewma_job(spark, data_dir, p: DetectionParams = STUDY):
    from hopdelta.operators.detection import baseline_ewma

    return baseline_ewma(states(spark, data_dir, p), p)


def link_evolution_job(spark, data_dir, p: DetectionParams = STUDY):
    """The per-link report as a DataFrame, without writing it."""
    return link_evolution(states(spark, data_dir, p))


def probe_path_changes_job(spark, data_dir, p: DetectionParams = STUDY):
    """Bins where a probe's router path towards a measurement target changed."""
    return probe_path_changes(traces(spark, data_dir), p)
