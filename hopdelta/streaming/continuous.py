"""Structured Streaming jobs over landed traceroute lines and records.

Lateness rule shared by the record streams: a record counts only if it was
stored at most ``lateness_s`` after its bin ended, that is
``stored_timestamp <= bin + w + lateness_s``.  The rule depends on the record
alone, so results do not depend on how the stream is cut into batches.  A bin
closes once a record stored after ``bin + w + lateness_s`` has been seen;
after that its counted rows are complete and it can be reported for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hopdelta.functions.columns import bin_of
from hopdelta.operators.detection import delay_alarms, score_links
from hopdelta.operators.links import link_samples
from hopdelta.operators.quantiles import small_group_order_stats
from hopdelta.operators.stats import saved_link_bin_stats
from hopdelta.params import SECONDS_PER_DAY, DetectionParams
from hopdelta.sources.landed import (
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    classify_lines,
    parsed_records,
    quarantined_lines,
)
from hopdelta.session import checkpoint_root
from hopdelta.streaming.batch_log import exists, read_log, write_batch

LATENESS_S = 2 * SECONDS_PER_DAY
LINK_BIN = ["ip1", "ip2", "bin"]

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("ip1", T.StringType()),
        T.StructField("ip2", T.StringType()),
        T.StructField("bin", T.LongType()),
        T.StructField("rtt_diff", T.DoubleType()),
    ]
)
#: The record columns that links are inferred from; a stream reads no others.
LINK_RECORD = ["msm_id", "prb_id", "timestamp", "stored_timestamp", "result"]
PROGRESS_SCHEMA = T.StructType([T.StructField("max_stored", T.LongType())])


def _start(stream: DataFrame, each, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def counted(binned: DataFrame, p: DetectionParams, lateness_s: int) -> F.Column:
    return F.col("stored_timestamp") <= F.col("bin") + F.lit(p.window + lateness_s)


# Ingest


def start_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse a stream of landed lines into ``root/records`` and ``root/quarantine``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        write_batch(parsed_records(classified), f"{root}/records", batch_id)
        write_batch(quarantined_lines(classified), f"{root}/quarantine", batch_id)
        classified.unpersist()

    return _start(lines, each, checkpoint, available_now)


def ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The record and quarantine tables built by :func:`start_ingest`."""
    records = read_log(spark, f"{root}/records", RECORD_SCHEMA).drop("batch")
    quarantine = read_log(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch")
    return records, quarantine


# Records per bin


BIN_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
    ]
)


TOTALS_SCHEMA = T.StructType([T.StructField("bin", T.LongType()), T.StructField("n", T.LongType())])


def _before(spark: SparkSession, root: str, batch_id: int):
    """What the batch before this one wrote about its progress, None for the first."""
    last = f"{root}/progress/batch={batch_id - 1}"
    return spark.read.parquet(last).first() if batch_id and exists(spark, last) else None


def _latest(batch: DataFrame, before) -> int | None:
    """The latest arrival seen so far."""
    seen = [batch.agg(F.max("stored_timestamp")).first()[0], before and before["max_stored"]]
    return max((s for s in seen if s is not None), default=None)


def start_bin_counts(
    records: DataFrame, root: str, checkpoint: str, p: DetectionParams,
    lateness_s: int = LATENESS_S, available_now: bool = True,
) -> StreamingQuery:
    """Count records per bin under the lateness rule; closed bins go to ``root/closed``.

    The totals of bins that are still open go from batch to batch, so a batch reads
    no more of the past than these.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        binned = batch.select(bin_of(F.col("timestamp"), p).alias("bin"), "stored_timestamp").where(
            F.col("bin").isNotNull()
        )
        ok = counted(binned, p, lateness_s)
        contrib = binned.groupBy("bin").agg(
            F.count(F.when(ok, F.lit(1))).alias("n"), F.count(F.when(~ok, F.lit(1))).alias("n_dropped")
        )
        write_batch(contrib, f"{root}/counts", batch_id)
        before = _before(spark, root, batch_id)
        latest, earlier = _latest(batch, before), before and before["max_stored"]
        new = spark.read.schema(BIN_COUNT_SCHEMA).parquet(f"{root}/counts/batch={batch_id}").select("bin", "n")
        if before:
            new = new.where(_between(p, lateness_s, earlier, None)).union(
                spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/open/batch={batch_id - 1}")
            )
        totals = new.groupBy("bin").agg(F.sum("n").alias("n"))
        closing = _between(p, lateness_s, None, latest) if latest is not None else F.lit(False)
        write_batch(totals.where(closing), f"{root}/closed", batch_id)
        write_batch(totals.where(~closing), f"{root}/open", batch_id)
        write_batch(spark.createDataFrame([(latest,)], PROGRESS_SCHEMA), f"{root}/progress", batch_id)

    return _start(records, each, checkpoint, available_now)


def bin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final per-bin counts: rows counted under the rule and rows it rejected."""
    log = read_log(spark, f"{root}/counts", BIN_COUNT_SCHEMA)
    return log.groupBy("bin").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("n_dropped").cast("bigint").alias("n_dropped")
    )


# Link-bin statistics and alarms


def _counted_samples(records: DataFrame, p: DetectionParams, lateness_s: int) -> DataFrame:
    """The samples that count under the lateness rule; no shuffle."""
    s = link_samples(records, p, ["stored_timestamp"])
    return s.where(counted(s, p, lateness_s)).select(*SAMPLES_SCHEMA.fieldNames())


def start_link_bin_stats(
    records: DataFrame, root: str, checkpoint: str, p: DetectionParams,
    lateness_s: int = LATENESS_S, available_now: bool = True,
) -> StreamingQuery:
    """Keep the counted samples, one folder per batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/samples", batch_id)

    return _start(_counted_samples(records, p, lateness_s), each, checkpoint, available_now)


def streamed_link_bin_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact ``n`` and median of every link-bin from the counted samples."""
    log = read_log(spark, f"{root}/samples", SAMPLES_SCHEMA).drop("batch")
    return small_group_order_stats(log, LINK_BIN, "rtt_diff", {}).select(*LINK_BIN, "n", "median")


STATS_SCHEMA = T.StructType(
    [
        T.StructField("ip1", T.StringType()),
        T.StructField("ip2", T.StringType()),
        T.StructField("bin", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("low_offset", T.DoubleType()),
        T.StructField("high_offset", T.DoubleType()),
    ]
)
ALARM_SCHEMA = T.StructType(
    [
        T.StructField("ip1", T.StringType()),
        T.StructField("ip2", T.StringType()),
        T.StructField("bin", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("ref_median", T.DoubleType()),
        T.StructField("ref_low", T.DoubleType()),
        T.StructField("ref_high", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ]
)


def _between(p: DetectionParams, lateness_s: int, after: int | None, latest: int | None) -> Column:
    """Bins that close from ``after`` on and before ``latest``; None sets no bound."""
    close = F.col("bin") + F.lit(p.window + lateness_s)
    closing = F.lit(True) if latest is None else close < F.lit(latest)
    return closing if after is None else closing & (close >= F.lit(after))


def _qualifying(samples: DataFrame, p: DetectionParams) -> DataFrame:
    stats = saved_link_bin_stats(samples, p)
    return stats.where(F.col("n") >= F.lit(p.min_samples)).select(*STATS_SCHEMA.fieldNames())


#: One row per link: its evaluated bins so far, and the bins from which its baseline goes on.
LINKS_SCHEMA = T.StructType(
    [
        T.StructField("ip1", T.StringType()),
        T.StructField("ip2", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("head", T.ArrayType(T.StructType(STATS_SCHEMA.fields[2:]))),
    ]
)
#: The latest arrival, the folders that hold samples of open bins, and the batch that last wrote the links.
ALARM_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("max_stored", T.LongType()),
        T.StructField(
            "open", T.ArrayType(T.StructType([T.StructField("bin", T.LongType()), T.StructField("batch", T.LongType())]))
        ),
        T.StructField("links", T.LongType()),
    ]
)


def _scored(fresh: DataFrame, links: DataFrame, p: DetectionParams) -> DataFrame:
    """Score newly closed bins, going on from each link's saved baseline.

    The saved head is scored again in front of the new bins.  A link past its warm-up
    has a head of constant bins at its last baseline, whose own baseline is the same, so
    the recurrence goes on from exactly there.
    """
    bins = F.sort_array(F.collect_list(F.struct(*STATS_SCHEMA.fieldNames()[2:]))).alias("new")
    joined = fresh.groupBy("ip1", "ip2").agg(bins).join(links, ["ip1", "ip2"], "left")
    head = F.coalesce("head", F.array().cast(LINKS_SCHEMA["head"].dataType))
    before = (F.coalesce("k", F.lit(0)) - F.size(head)).alias("before")
    return score_links(joined.select("ip1", "ip2", before, F.size(head).alias("known"), F.concat(head, "new").alias("q")), p)


def _new_alarms(scored: DataFrame) -> DataFrame:
    fresh = F.slice("scored", F.col("known") + 1, F.size("scored"))
    numbered = F.transform(fresh, lambda e: e.withField("k", e["k"] + F.col("before")))
    return delay_alarms(scored.select("ip1", "ip2", numbered.alias("scored")))


def _saved_links(scored: DataFrame, links: DataFrame, p: DetectionParams) -> DataFrame:
    """The links' state after the scored bins; links without new bins keep theirs."""

    def bin_with(e: Column, *values: str) -> Column:
        names = STATS_SCHEMA.fieldNames()[4:7]
        level = [e[value].alias(name) for name, value in zip(names, values, strict=True)]
        return F.struct(e["bin"], e["n"], *level, e["low_offset"], e["high_offset"])

    steady = F.array_repeat(bin_with(F.element_at("scored", -1), "ref_median", "ref_low", "ref_high"), p.warmup + 1)
    young = F.transform("scored", lambda e: bin_with(e, "median", "ci_low", "ci_high"))
    k = (F.col("before") + F.size("scored")).alias("k")
    now = scored.select("ip1", "ip2", k, F.when(k > p.warmup, steady).otherwise(young).alias("head"))
    return now.union(links.join(scored, ["ip1", "ip2"], "left_anti").select(*now.columns))


def _links(spark: SparkSession, root: str, before) -> DataFrame:
    if before is None or before["links"] is None:
        return spark.createDataFrame([], LINKS_SCHEMA)
    return spark.read.schema(LINKS_SCHEMA).parquet(f"{root}/links/batch={before['links']}")


def _samples_of(spark: SparkSession, root: str, folders: list[tuple[int, int]]) -> DataFrame:
    """Counted samples of the given (bin, batch) folders, and of no others."""
    if not folders:
        return spark.createDataFrame([], SAMPLES_SCHEMA)
    paths = [f"{root}/samples/batch={batch}/bin={bin_}" for bin_, batch in folders]
    return spark.read.schema(SAMPLES_SCHEMA).option("basePath", f"{root}/samples").parquet(*paths).select(*SAMPLES_SCHEMA.fieldNames())


def start_delay_alarms(
    records: DataFrame, root: str, checkpoint: str, p: DetectionParams,
    lateness_s: int = LATENESS_S, available_now: bool = True,
) -> StreamingQuery:
    """Emit delay alarms as bins close.

    A batch reads its own records, the samples of the bins that close with it and one
    row per link, however many batches came before.  Requires a bin width that divides a
    day, so the per-link calendar never drops a bin and a closed bin's alarm is final.
    """
    if SECONDS_PER_DAY % p.window:
        raise ValueError("streaming detection needs a bin width that divides a day")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _before(spark, root, batch_id)
        arrivals = Observation()
        observed = batch.observe(arrivals, F.max("stored_timestamp").alias("latest"))
        write_batch(_counted_samples(observed, p, lateness_s), f"{root}/samples", batch_id, partition_by=["bin"])
        earlier = before and before["max_stored"]
        latest = max((s for s in (arrivals.get["latest"], earlier) if s is not None), default=None)
        closes = p.window + lateness_s
        written = spark.read.schema(SAMPLES_SCHEMA).parquet(f"{root}/samples/batch={batch_id}").select("bin").distinct()
        arrived = [(r["bin"], batch_id) for r in written.collect() if earlier is None or r["bin"] + closes >= earlier]
        holding = [(f["bin"], f["batch"]) for f in (before["open"] if before else [])] + arrived
        closing = [f for f in holding if latest is not None and f[0] + closes < latest]
        links = before and before["links"]
        if closing:
            write_batch(_qualifying(_samples_of(spark, root, closing), p), f"{root}/closed", batch_id)
            fresh = spark.read.schema(STATS_SCHEMA).parquet(f"{root}/closed/batch={batch_id}")
            known = _links(spark, root, before)
            checkpoint_root(spark)
            scored = _scored(fresh, known, p).checkpoint()
            write_batch(_new_alarms(scored), f"{root}/alarms", batch_id)
            write_batch(_saved_links(scored, known, p), f"{root}/links", batch_id)
            links = batch_id
        still = [f for f in holding if f not in closing]
        write_batch(spark.createDataFrame([(latest, still, links)], ALARM_PROGRESS_SCHEMA), f"{root}/progress", batch_id)

    return _start(records.select(*LINK_RECORD), each, checkpoint, available_now)


def emitted_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarms of closed bins.  They are final."""
    return read_log(spark, f"{root}/alarms", ALARM_SCHEMA).drop("batch")


def open_alarms(spark: SparkSession, root: str, p: DetectionParams) -> DataFrame:
    """The alarms that bins still open would raise if nothing more arrived.

    They are computed when read and never written, so later records may change
    them and the stream can go on.
    """
    last = read_log(spark, f"{root}/progress", ALARM_PROGRESS_SCHEMA).orderBy(F.desc("batch")).first()
    folders = [(f["bin"], f["batch"]) for f in last["open"]] if last else []
    fresh = _qualifying(_samples_of(spark, root, folders), p)
    return _new_alarms(_scored(fresh, _links(spark, root, last), p))
