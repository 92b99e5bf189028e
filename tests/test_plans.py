"""The whole job's physical plan has the intended shape."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hopdelta.operators.quantiles import _ranked_in_buckets, bucket_offsets, bucketed_counts
from hopdelta.plans import jobs
from hopdelta.plans.pipeline import analyze_link_delays


def plan_text(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def shuffle_key(arguments: str) -> str:
    """An exchange's partitioning without expression ids or partition counts."""
    return re.sub(r"#\d+L?", "", arguments.split("), ")[0].rsplit(", ", 1)[0]) + ")"


def test_whole_job_plan(spark, data_root):
    t = jobs.traces(spark, f"{data_root}/sf0.01")
    plan = plan_text(analyze_link_delays(t, jobs.STUDY))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.M)) == 1
    assert "GreaterThanOrEqual(timestamp,1788220800)" in plan
    assert "LessThan(timestamp,1789430400)" in plan
    # Shuffle keys: value counts on (link, bin, bucket, value); bucket totals and
    # in-bucket ranks on (link, bin, bucket), where the join's null-safe keys count
    # as such; bucket offsets and picked ranks on (link, bin); the baseline on the
    # link.  Repeated subtrees share their exchanges.
    args = re.findall(r"^\(\d+\) Exchange\n.*?^Arguments: (.*?), \[plan_id", plan, re.M | re.S)
    keys = {shuffle_key(a) for a in args}
    assert {k for k in keys if "coalesce" not in k} == {
        "hashpartitioning(ip1, ip2, bin, _groupingexpression, rtt_diff)",
        "hashpartitioning(ip1, ip2, bin, _bucket)",
        "hashpartitioning(ip1, ip2, bin)",
        "hashpartitioning(ip1, ip2)",
    }
    assert all("_bucket" in k for k in keys if "coalesce" in k)


def test_only_wanted_buckets_are_ranked(spark):
    # Made-up values: 4,000 in one group, of which the median needs one or two buckets.
    values = spark.range(4000).select(F.lit("a").alias("g"), (F.col("id") / 7 + 1).alias("v")).repartition(4)
    counted = bucketed_counts(values, ["g"], "v")
    middle = bucket_offsets(counted, ["g"], "v").where("before <= 2000 AND before + bcnt > 2000")
    ranked = _ranked_in_buckets(counted, middle.select("g", "_bucket", "before", "n"), ["g"], "v")
    assert ranked.count() == middle.first().bcnt < 100
    assert ranked.where("first_rank = 2000").first().v == pytest.approx(2000 / 7 + 1)


def test_scan_reads_only_needed_fields(spark, data_root):
    t = jobs.traces(spark, f"{data_root}/sf0.01")
    plan = plan_text(analyze_link_delays(t, jobs.STUDY))
    read = [line for line in plan.split("\n") if line.startswith("ReadSchema:")]
    assert read and all("ttl" not in line and "size" not in line for line in read)


@pytest.mark.parametrize("job", [jobs.router_alarm_degree_job, jobs.baseline_seed_job, jobs.link_evolution_job])
def test_baselines_are_folded_once(spark, data_root, job):
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan_text(job(spark, f"{data_root}/sf0.01")), re.M)) == 1


@pytest.mark.parametrize(
    "job,scans",
    [
        (jobs.rtt_histogram_job, 1), (jobs.samples_on_calendar_job, 1), (jobs.last_mile_delay_job, 1),
        (jobs.forwarding_anomalies_job, 1), (jobs.fault_localisation_job, 1), (jobs.alarm_reroutes_job, 2),
        (jobs.alarm_components_job, 1),
    ],
)
def test_records_are_read_no_more_often_than_needed(spark, data_root, monkeypatch, job, scans):
    """Of all plans that run, those of checkpoints and saved tables included, so many start from the records."""
    kind = type(spark.range(1))
    reads, checkpoint = [], kind.checkpoint

    def note(df):
        reads.append("/traceroutes.parquet" in plan_text(df))

    def noting(df, *args):
        note(df)
        return checkpoint(df, *args)

    def writing(writer, *args, **options):
        note(writer._df)
        return write(writer, *args, **options)

    monkeypatch.setattr(kind, "checkpoint", noting)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", writing)
    note(job(spark, f"{data_root}/sf0.01"))
    assert sum(reads) <= scans


def test_jobs_on_targets_read_only_the_reply_fields_they_need(spark, data_root):
    plan = plan_text(jobs.reachability_subtotals_job(spark, f"{data_root}/sf0.01"))
    read = next(line for line in plan.splitlines() if line.startswith("ReadSchema") and "rtt:double" in line)
    assert "dst_addr" in read and "ttl" not in read and "size" not in read
    assert "GreaterThanOrEqual(timestamp,1788220800)" in plan
