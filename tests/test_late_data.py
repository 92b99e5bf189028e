"""Saved state under late data, stops and restarts, against computing everything at once."""

from pyspark.sql import functions as F

from hopdelta.operators.detection import delay_alarms, link_states
from hopdelta.operators.links import link_samples
from hopdelta.operators.stats import link_bin_stats
from hopdelta.params import DetectionParams
from hopdelta.plans import incremental
from hopdelta.plans.incremental import link_bin_table, upsert_link_bin_stats
from hopdelta.session import scratch_path
from hopdelta.sources.schemas import TRACEROUTE
from hopdelta.streaming import continuous as C
from tests.builders import frame, path, record

FAR, NEAR = "192.0.2.10", "198.51.100.7"
DAY = 1_790_035_200
P = DetectionParams(start=DAY, end=DAY + 2 * 86400, window=3600)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def hours(spark, bases, delay=60):
    """Made-up records: six probes an hour, ``base`` to ``base + 5`` ms apart, stored ``delay`` s later."""
    recs = []
    for hour, base in bases:
        for probe in range(6):
            ts = DAY + 3600 * hour + 600 * probe
            recs.append(record(ts, path((NEAR, 5.0), (FAR, 5.0 + base + probe)), prb_id=probe, stored=ts + delay))
    return frame(spark, recs)


def recomputed(traces):
    stats = link_bin_stats(link_samples(traces, P), P).where("n >= 4")
    return rows(stats.select("ip1", "ip2", "bin", "n", "median", "ci_low", "ci_high"))


def test_hours_read_in_part_are_taken_again(spark, tmp_path):
    traces, root = hours(spark, [(h, 10 + h) for h in (1, 2, 3, 25)]), str(tmp_path)
    part = upsert_link_bin_stats(traces, P, root, until=DAY + 3 * 3600 + 1900)
    assert {r.bin: r.n for r in part.collect()} == {DAY + 3600: 6, DAY + 7200: 6, DAY + 10800: 4}
    assert rows(upsert_link_bin_stats(traces, P, root)) == recomputed(traces) != []
    assert {r.day for r in spark.read.parquet(f"{root}/days/batch=1").collect()} == {DAY // 86400, DAY // 86400 + 1}


def test_late_records_replace_their_bins_and_only_their_day(spark, tmp_path):
    traces, root = hours(spark, [(1, 10), (25, 12)]), str(tmp_path)
    upsert_link_bin_stats(traces, P, root)
    late = traces.unionByName(hours(spark, [(1, 40)], delay=7200)).unionByName(hours(spark, [(1, 70)]))
    assert rows(upsert_link_bin_stats(late, P, root)) == recomputed(late)
    assert [r.day for r in spark.read.parquet(f"{root}/days/batch=1").collect()] == [DAY // 86400]
    assert rows(upsert_link_bin_stats(late, P, root)) == rows(link_bin_table(spark, root)) == recomputed(late)


def test_emitted_alarms_are_never_withdrawn(spark, tmp_path):
    quiet, lateness = [(h, 10) for h in range(1, 6)], 3600
    parts = [quiet + [(6, 60)], [(7, 10), (8, 10), (9, 80)], [(10, 10), (11, 80), (12, 10), (13, 10)]]
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    seen, everything = [], None
    for number, part in enumerate(parts):
        arrived = hours(spark, part)
        everything = arrived if everything is None else everything.unionByName(arrived)
        arrived.coalesce(1).write.parquet(f"{landing}/{number}")
        stream = spark.readStream.schema(TRACEROUTE).option("recursiveFileLookup", "true").parquet(landing)
        C.start_delay_alarms(stream, out, ckpt, P, lateness).awaitTermination()
        emitted = rows(C.emitted_alarms(spark, out))
        assert set(seen) <= set(emitted) and len(set(emitted)) == len(emitted)
        seen = emitted
        want = delay_alarms(link_states(link_bin_stats(link_samples(everything, P), P), P))
        got = C.emitted_alarms(spark, out).unionByName(C.open_alarms(spark, out, P))
        assert rows(got) == rows(want) != []
    assert len(seen) >= 2


def test_a_batch_saves_its_samples_without_a_shuffle(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    traces = hours(spark, [(h, 10 + h) for h in range(1, 6)])
    traces.coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(TRACEROUTE).parquet(landing)
    # With a shuffle, the samples of one input file would come out as several files.
    C.start_link_bin_stats(stream, out, ckpt, P).awaitTermination()
    written = list(tmp_path.glob("out/*/batch=0/*.parquet"))
    assert len(written) == 1 and spark.read.parquet(str(written[0])).count() == 30
    want = link_bin_stats(link_samples(traces, P), P).select("ip1", "ip2", "bin", "n", "median")
    assert rows(C.streamed_link_bin_median(spark, out)) == rows(want) != []


def test_reading_deals_records_out_only_when_asked(spark, tmp_path):
    from hopdelta.sources.traceroutes import read_traceroutes

    hours(spark, [(1, 10)]).coalesce(1).write.parquet(str(tmp_path / "t"))
    assert read_traceroutes(spark, str(tmp_path / "t")).select(F.spark_partition_id()).distinct().count() == 1
    assert read_traceroutes(spark, str(tmp_path / "t"), partitions=3).rdd.getNumPartitions() == 3


def test_a_later_run_takes_links_only_from_records_of_new_hours(spark, monkeypatch):
    p = DetectionParams(start=0, end=7200, window=3600)
    hops = path(("198.18.0.1", 5.0), ("198.18.0.2", 9.0))
    early = [record(10 + i, hops, stored=100 + i) for i in range(6)]
    taken, links = [], incremental.link_samples

    def noting(records, *args):
        taken.append(records.count())
        return links(records, *args)

    monkeypatch.setattr(incremental, "link_samples", noting)
    root = scratch_path(spark, "new-hours")
    incremental.upsert_link_bin_stats(frame(spark, early), p, root)
    table = incremental.upsert_link_bin_stats(frame(spark, [*early, record(20, hops, stored=9000)]), p, root)
    assert taken == [6, 1]
    assert [row["n"] for row in table.collect()] == [7]
