"""The watch over silent probes across restarts, against all times at once.  The records are made up."""

from pyspark.sql import types as T

from hopdelta.params import DetectionParams
from hopdelta.streaming.silence import silence_events, start_silent_probes

HOUR, DAY = 3600, 86400
START = 1_790_035_200
P = DetectionParams(start=START, end=START + 12 * DAY, window=HOUR)
RECORDS = T.StructType([T.StructField(c, T.LongType()) for c in ("prb_id", "timestamp", "stored_timestamp")])


def expected(records, lateness):
    seen = {}
    for probe, at, stored in records:
        if probe is not None and at is not None and P.start <= at < P.period_end:
            if stored <= at - (at - P.start) % HOUR + HOUR + lateness:
                seen.setdefault(probe, set()).add(at)
    out = []
    for probe, times in seen.items():
        times = sorted(times)
        for a, b in zip(times, [*times[1:], None], strict=True):
            if (b or P.end) - a > DAY:
                out += [(probe, "silent", a)] + ([(probe, "resumed", b)] if b else [])
    return sorted(out)


def test_each_event_is_reported_once_however_often_the_watch_stops(spark, tmp_path):
    day = lambda probe, *days: [(probe, START + int(d * DAY), START + int(d * DAY) + 60) for d in days]
    parts = [
        day(1, 0, 0.5, 1) + day(2, 0.2, 1.0) + day(3, 0, 0.9, 1.1),
        day(1, 4, 4, 4.5) + day(3, 2, 2.9, 3.5, 4.1) + [(2, START + int(1.9 * DAY), START + 4 * DAY)],
        # Probe 2 had more results, which arrive too late to count; probe 4 has none in the period.
        day(3, 5, 6, 7, 8) + [(2, START + 2 * DAY, START + 8 * DAY), (4, START - 5, START), (4, None, START + 8 * DAY)],
        day(3, 9, 10, 11, 11.5) + day(1, 11.9),
        [(None, None, START + 30 * DAY)],
    ]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    arrived, before = [], []
    for number, part in enumerate(parts):
        arrived += part
        spark.createDataFrame(part, RECORDS).write.parquet(f"{landing}/{number}")
        stream = spark.readStream.schema(RECORDS).option("recursiveFileLookup", "true").parquet(landing)
        start_silent_probes(stream, out, checkpoint, P, lateness_s=3 * DAY, disorder_s=0).awaitTermination()
        events = sorted(map(tuple, silence_events(spark, out).collect()))
        assert len(set(events)) == len(events) and set(before) <= set(events)
        before = events
    assert before == expected(arrived, 3 * DAY) and len(before) >= 5
