"""A streaming watch over probes: which ones fell silent, and which came back.

Each probe has a small state: its last known time, whether its silence was reported, and
the times that may still get company from late records.  What Spark keeps for a probe
thus doesn't grow with its records.  Timers wake up probes of which nothing arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hopdelta.functions.columns import bin_of
from hopdelta.params import SECONDS_PER_DAY, DetectionParams
from hopdelta.streaming.batch_log import read_log, write_batch
from hopdelta.streaming.continuous import LATENESS_S, counted

EVENT_SCHEMA = T.StructType(
    [T.StructField("prb_id", T.LongType()), T.StructField("event", T.StringType()), T.StructField("at", T.LongType())]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("last", T.LongType()),
        T.StructField("told", T.BooleanType()),
        T.StructField("waiting", T.ArrayType(T.LongType())),
    ]
)


def judge_times(
    last: int | None, told: bool, times: list[int], known_until: int, end: int, silence_s: int
) -> tuple[int | None, bool, list[tuple[str, int]]]:
    """Go on from ``last`` over sorted times, all of them before ``known_until``.

    Returns the new last time, whether a silence since then is reported, and the events.
    """
    events = []
    for at in times:
        if last is not None and at - last > silence_s:
            events += [] if told else [("silent", last)]
            events.append(("resumed", at))
        last, told = at, False
    if last is not None and not told and min(known_until, end) - last > silence_s:
        events.append(("silent", last))
        told = True
    return last, told, events


def watcher(p: DetectionParams, silence_s: int, lateness_s: int):
    """Function that updates one probe's state and gives its new events."""
    closes = p.window + lateness_s

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, told, waiting = state.get if state.exists else (None, False, [])
        times = set(map(int, waiting))
        for batch in batches:
            times.update(batch["at"].dropna().astype("int64").tolist())
        if key[0] is None or (last is None and not times):
            return
        # Counted records of earlier times can't arrive any more.
        known_until = state.getCurrentWatermarkMs() // 1000 - closes
        done = sorted(t for t in times if t < known_until and (last is None or t > last))
        waiting = sorted(t for t in times if t >= known_until)
        last, told, events = judge_times(last, told, done, known_until, p.end, silence_s)
        state.update((last, told, waiting))
        # The next time that can bring an event: the end of a silence, or the end of the allowed gap.
        nxt = waiting[0] if waiting and (told or last is None) else last + silence_s
        if waiting or (not told and nxt < p.end):
            state.setTimeoutTimestamp((max(nxt, known_until) + closes + 1) * 1000 + 1)
        if events:
            yield pd.DataFrame([(key[0], *event) for event in events], columns=["prb_id", "event", "at"])

    return watch


def start_silent_probes(
    records: DataFrame, root: str, checkpoint: str, p: DetectionParams, silence_s: int = SECONDS_PER_DAY,
    lateness_s: int = LATENESS_S, disorder_s: int = SECONDS_PER_DAY, available_now: bool = True,
) -> StreamingQuery:
    """Append an event when a probe's results stop for ``silence_s``, and one when they resume.

    ``records`` need ``prb_id``, ``timestamp`` and ``stored_timestamp``.  Time goes by arrival:
    records may arrive up to ``disorder_s`` out of order, and an event is written once
    nothing that still counts can change it.  Records without ``prb_id`` only move the
    clock, which lets the last silences be reported when no probe sends any more.
    """
    bins = records.select("prb_id", "timestamp", "stored_timestamp", bin_of(F.col("timestamp"), p).alias("bin"))
    # All records go on, counted or not, as filters would keep the others from moving the clock.
    at = F.when(F.col("bin").isNotNull() & counted(bins, p, lateness_s), F.col("timestamp").cast("bigint"))
    timed = bins.select("prb_id", at.alias("at"), F.timestamp_seconds("stored_timestamp").alias("arrived"))
    events = (
        timed.withWatermark("arrived", f"{disorder_s} seconds")
        .groupBy("prb_id")
        .applyInPandasWithState(
            watcher(p, silence_s, lateness_s), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/events", batch_id)

    writer = events.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silence_events(spark: SparkSession, root: str) -> DataFrame:
    """All events written so far: ``prb_id, event, at``."""
    return read_log(spark, f"{root}/events", EVENT_SCHEMA).drop("batch")
