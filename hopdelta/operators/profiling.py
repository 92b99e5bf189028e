"""Descriptive views of records, links and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.functions.columns import bin_of
from hopdelta.operators.cleaning import not_failed, reply_outcome
from hopdelta.operators.quantiles import exact_order_stats
from hopdelta.params import SECONDS_PER_DAY, DetectionParams
from hopdelta.session import checkpoint_root, saved

LINK = ["ip1", "ip2"]


def utc_day(ts: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int"))


def count_traceroutes(traces: DataFrame) -> DataFrame:
    """Number of input records before any filter."""
    return traces.agg(F.count(F.lit(1)).alias("n"))


def traceroutes_per_bin(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Records per bin of the period, failed runs included (map-side combined)."""
    binned = traces.select(bin_of(F.col("timestamp"), p).alias("bin")).where(F.col("bin").isNotNull())
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))


def late_traceroutes(traces: DataFrame, p: DetectionParams, grace_s: int = 3600) -> DataFrame:
    """Per bin: records, those stored more than ``grace_s`` after the bin ended, largest delay."""
    binned = traces.select(
        bin_of(F.col("timestamp"), p).alias("bin"), "timestamp", "stored_timestamp"
    ).where(F.col("bin").isNotNull())
    late = F.col("stored_timestamp") > F.col("bin") + F.lit(p.window + grace_s)
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(F.col("stored_timestamp") - F.col("timestamp")).alias("max_delay"),
    )


def dedupe_traceroutes(traces: DataFrame, few: int = 1_000_000) -> DataFrame:
    """One row per distinct record with its number of copies.

    All columns, the nested hops included, form the key.  Records are wide and most
    come once, so their hashes are counted first: a record whose hash no other has is
    passed on where it is, and only the others are shuffled and compared in full.  With
    more than ``few`` repeated hashes, which no task should hold, all records are.
    """
    cols = [F.col(f"`{c}`") for c in traces.columns]
    copies = F.count(F.lit(1)).alias("copies")
    hashed = traces.withColumn("_hash", F.xxhash64(*cols))
    repeated = saved(hashed.groupBy("_hash").agg(copies).where("copies > 1").select("_hash"), "repeated")
    if repeated.count() > few:
        return traces.groupBy(*cols).agg(copies)
    once = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*cols, F.lit(1).cast("bigint").alias("copies"))
    return once.union(hashed.join(F.broadcast(repeated), "_hash", "left_semi").groupBy(*cols).agg(copies))


def reply_outcomes_per_bin(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Every reply of in-period records classified by why it is kept or dropped, per bin."""
    binned = traces.select(bin_of(F.col("timestamp"), p).alias("bin"), "result").where(
        F.col("bin").isNotNull()
    )
    outcomes = F.flatten(
        F.transform(
            F.coalesce(F.col("result"), F.array().cast(traces.schema["result"].dataType)),
            lambda h: F.coalesce(
                F.transform(h["result"], lambda r: reply_outcome(r["rtt"], r["from"])),
                F.array().cast("array<string>"),
            ),
        )
    )
    flat = binned.select("bin", F.explode(outcomes).alias("outcome"))
    return flat.groupBy("bin", "outcome").agg(F.count(F.lit(1)).alias("n"))


def traceroute_quality_by_measurement(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Per measurement: records, failed runs, records outside the period, probes, replies, timeouts."""
    replies = F.flatten(
        F.transform(
            F.coalesce(F.col("result"), F.array().cast(traces.schema["result"].dataType)),
            lambda h: F.coalesce(
                F.transform(h["result"], lambda r: r["rtt"].isNull()),
                F.array().cast("array<boolean>"),
            ),
        )
    )
    per_row = traces.select(
        "msm_id",
        "prb_id",
        (~F.coalesce(not_failed(F.col("result")), F.lit(False))).alias("failed"),
        bin_of(F.col("timestamp"), p).isNull().alias("outside"),
        replies.alias("timeouts"),
    )
    per_row = per_row.select(
        "msm_id",
        "prb_id",
        "failed",
        "outside",
        F.size("timeouts").alias("n_replies"),
        F.size(F.filter("timeouts", lambda t: t)).alias("n_timeouts"),
    )
    return per_row.groupBy("msm_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("n_failed"),
        F.count(F.when(F.col("outside"), F.lit(1))).alias("n_outside"),
        F.countDistinct("prb_id").alias("n_probes"),
        F.sum("n_replies").cast("bigint").alias("n_replies"),
        F.sum("n_timeouts").cast("bigint").alias("n_timeouts"),
    )


def busy_links(samples: DataFrame, min_count: int) -> DataFrame:
    """Links with strictly more than ``min_count`` samples over the whole period."""
    counts = samples.groupBy(*LINK).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > F.lit(min_count))


def link_series(samples: DataFrame) -> DataFrame:
    """Each link's samples as three aligned arrays ordered by bin, rtt_diff, prb_id.

    An inspection view whose arrays are as large as the link's history.
    Identical samples are counted map-side first and expanded at the end.
    """
    counted = samples.groupBy(*LINK, "bin", "rtt_diff", "prb_id").agg(F.count(F.lit(1)).alias("cnt"))
    rows = F.sort_array(F.collect_list(F.struct("bin", "rtt_diff", "prb_id", "cnt")))
    expanded = F.flatten(
        F.transform(rows, lambda e: F.array_repeat(F.struct(e["bin"], e["rtt_diff"], e["prb_id"]), e["cnt"].cast("int")))
    )
    per_link = counted.groupBy(*LINK).agg(expanded.alias("s"))
    return per_link.select(
        *LINK,
        F.size("s").cast("bigint").alias("n"),
        F.transform("s", lambda e: e["bin"]).alias("bins"),
        F.transform("s", lambda e: e["rtt_diff"]).alias("rtt_diffs"),
        F.transform("s", lambda e: e["prb_id"]).alias("prb_ids"),
    )


def sample_chunks(samples: DataFrame, size: int) -> DataFrame:
    """Cut each link's ordered samples into consecutive chunks of ``size``.

    Order: bin, timestamp, prb_id, rtt_diff.  A sample's position is the sum
    of two prefix counts, so no task has to sort a hot link:

    * over a link's distinct ``(bin, timestamp)`` seconds (bounded by the
      period's length, not by the data);
    * over the distinct values that its probes report in one second.

    Samples are dealt out once, by link and second, and stay there for counting,
    ordering and the join with their second's offset.  That key is a struct, in which
    nulls meet.  Repeated samples are counted first and expanded back only at the end.
    """
    second = F.struct(*LINK, "bin", "timestamp").alias("second")

    def before(parent: list[str], order: list[str]) -> Column:
        w = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("cnt").over(w), F.lit(0))

    dealt = samples.select(second, "prb_id", "rtt_diff").repartition("second")
    per_value = dealt.groupBy("second", "prb_id", "rtt_diff").agg(F.count(F.lit(1)).alias("cnt"))
    per_second = per_value.groupBy("second").agg(F.sum("cnt").alias("cnt"))
    link, time = [f"second.{c}" for c in LINK], ["second.bin", "second.timestamp"]
    seconds = per_second.select("second", before(link, time).alias("s_off"))
    values = per_value.select("second", "rtt_diff", "cnt", before(["second"], ["prb_id", "rtt_diff"]).alias("v_off"))
    first = F.col("s_off") + F.col("v_off")
    i = F.explode(F.sequence(first, first + F.col("cnt") - F.lit(1))).alias("i")
    expanded = values.join(seconds, "second").select(*link, "rtt_diff", i)
    return expanded.select(
        *LINK,
        F.floor(F.col("i") / F.lit(size)).cast("bigint").alias("chunk"),
        F.pmod(F.col("i"), F.lit(size)).cast("int").alias("pos"),
        "rtt_diff",
    )


def rtt_histogram(samples: DataFrame, classes: int = 20) -> DataFrame:
    """Per link: counts in ``classes`` equal-width classes between its min and max.

    Samples are first counted per distinct value and checkpointed, so records are
    read once; each link's range is a map-side combined aggregate joined back on the link, so a hot link's
    values are streamed through the join (which adaptive execution splits
    when skewed) instead of being held by one window.
    """
    checkpoint_root(samples.sparkSession)
    per_value = samples.groupBy(*LINK, "rtt_diff").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    ranges = per_value.groupBy(*LINK).agg(F.min("rtt_diff").alias("lo"), F.max("rtt_diff").alias("hi"))
    ranged = per_value.join(ranges, on=LINK)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(classes))
    raw = F.floor((F.col("rtt_diff") - F.col("lo")) / width) + F.lit(1)
    bucket = F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(classes))).cast("int")
    classed = ranged.select(*LINK, bucket.alias("bucket"), width.alias("width"), "cnt")
    return classed.groupBy(*LINK, "bucket").agg(
        F.first("width").alias("width"), F.sum("cnt").cast("bigint").alias("n")
    )


def link_inventory(samples: DataFrame) -> DataFrame:
    """Every observed link with when and by how many probes and measurements it was seen."""
    return samples.groupBy(*LINK).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_samples"),
        F.countDistinct("bin").alias("n_bins"),
        F.countDistinct("prb_id").alias("n_probes"),
        F.countDistinct("msm_id").alias("n_measurements"),
    ).withColumn("is_self", F.col("ip1") == F.col("ip2"))


def new_links_per_bin(samples: DataFrame) -> DataFrame:
    """Per bin: links seen for the first time in the period, and all links seen."""
    link_bins = samples.select(*LINK, "bin").distinct()
    firsts = link_bins.groupBy(*LINK).agg(F.min("bin").alias("bin"))
    new = firsts.groupBy("bin").agg(F.count(F.lit(1)).alias("new_links"))
    total = link_bins.groupBy("bin").agg(F.count(F.lit(1)).alias("total_links"))
    return new.join(total, on="bin").select("bin", "new_links", "total_links")


def link_daily_summary(samples: DataFrame) -> DataFrame:
    """Per link and UTC day: count, minimum, exact median and maximum of the samples."""
    daily = samples.select(*LINK, utc_day(F.col("timestamp")).alias("day"), "rtt_diff")
    stats = exact_order_stats(
        daily,
        LINK + ["day"],
        "rtt_diff",
        {},
        median="median_rtt_diff",
        minimum="min_rtt_diff",
        maximum="max_rtt_diff",
    )
    return stats.select(*LINK, "day", "n", "min_rtt_diff", "median_rtt_diff", "max_rtt_diff")


def router_rtt_per_bin(hop_medians: DataFrame) -> DataFrame:
    """Per router and bin: how often it answered, the median and the minimum of its hop medians."""
    stats = exact_order_stats(
        hop_medians.select("ip", "bin", "median_rtt"),
        ["ip", "bin"],
        "median_rtt",
        {},
        median="median_rtt",
        minimum="min_rtt",
    )
    return stats.select("ip", "bin", "n", "median_rtt", "min_rtt")


def link_bin_probe_diversity(samples: DataFrame, qualifying: DataFrame, weight: str | None = None) -> DataFrame:
    """Probes and measurements behind each qualifying link-bin, and the top probe's share.

    With ``weight``, a row of ``samples`` stands for that many.
    """
    link_bin = LINK + ["bin"]
    kept = samples.join(qualifying.select(*link_bin), on=link_bin, how="left_semi")
    per_probe = kept.groupBy(*link_bin, "prb_id").agg(F.sum(weight or F.lit(1)).alias("cnt"))
    probes = per_probe.groupBy(*link_bin).agg(
        F.sum("cnt").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_probes"),
        F.max("cnt").alias("top"),
    )
    msms = kept.groupBy(*link_bin).agg(F.countDistinct("msm_id").alias("n_measurements"))
    return probes.join(msms, on=link_bin).select(
        *link_bin,
        "n",
        "n_probes",
        "n_measurements",
        (F.col("top") / F.col("n")).alias("top_probe_share"),
    )
