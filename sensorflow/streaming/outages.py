"""The outage alarm: sensors that fall silent, reported while the feed runs.

Each sensor's state is its list of active spans: stretches in which no two
readings lie further apart than the limit. The gaps between spans are its
silences. A late reading extends, joins or splits spans, and only the silences
that this changes are reported again. A timer, driven by the newest reading time
of all sensors, reports a silence that has no end yet.

Every micro-batch adds the changed silences to the store's ``outages`` table;
:func:`outages` gives their current state.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import ingest
from ..operators.retention import DEFAULT_TTL
from ..sources.store import Store, new_store_root
from ..sources.tables import stream_messages
from .queries import run_stream

SECOND = 1_000_000
STATE = "starts array<long>, ends array<long>, open boolean"
CHANGE = "sensor_id string, quiet_from long, quiet_until long, withdrawn boolean"
OUTAGES = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("quiet_from", T.TimestampType()),
    T.StructField("quiet_until", T.TimestampType()), T.StructField("withdrawn", T.BooleanType()),
    T.StructField("version", T.LongType())])


def spans(starts: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of microseconds joined where at most ``limit`` seconds lie between
    them, each end and start taken as its whole second."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] // SECOND - ends[:-1] // SECOND > limit) + 1
    return starts[np.append(0, apart)], ends[np.append(apart - 1, len(ends) - 1)]


def silences(starts, ends, is_open: bool) -> dict:
    """When each silence began, and when it ended (None while it lasts)."""
    found = {int(end): int(start) for end, start in zip(ends[:-1], starts[1:], strict=True)}
    return found | ({int(ends[-1]): None} if is_open else {})


def follow_sensor(limit: int):
    """State function: takes a sensor's readings, gives the silences that changed."""
    def follow(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends, was_open = state.get if state.exists else ([], [], False)
        before = silences(starts, ends, was_open) if len(starts) else {}
        starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
        if not state.hasTimedOut:
            for chunk in chunks:
                times = chunk["at"].dropna().to_numpy(np.int64)
                if len(times):
                    starts, ends = spans(np.append(starts, times), np.append(ends, times), limit)
        if not len(starts):
            return
        # The first millisecond that is more than the limit after the last reading.
        due = (int(ends[-1]) // SECOND + limit + 1) * 1000
        is_open = state.getCurrentWatermarkMs() >= due
        state.update((starts.tolist(), ends.tolist(), is_open))
        if not is_open:
            state.setTimeoutTimestamp(due - 1)  # timers go off after their time
        now = silences(starts, ends, is_open)
        rows = [(key[0], start, now.get(start), start not in now) for start in before.keys() | now.keys()
                if start not in before or start not in now or before[start] != now[start]]
        if rows:
            changed = pd.DataFrame(rows, columns=["sensor_id", "quiet_from", "quiet_until", "withdrawn"])
            yield changed.astype({"quiet_until": "Int64"})
    return follow


def run_outage_stream(store: Store, landing: str, limit: timedelta = DEFAULT_TTL, max_files_per_trigger: int = 1,
                      processing_time: str | None = None):
    """Report silences longer than ``limit`` over the message files in ``landing``.

    Each reading enters the state as two rows. One only moves the clock that
    timers wait for; the other has no clock time, so it never counts as late
    and is never dropped.
    """
    readings = ingest.decode_readings(stream_messages(store.spark, landing, max_files_per_trigger))
    clocked = readings.select("sensor_id", "ts").withColumn("clock", F.col("ts")).withWatermark("clock", "0 seconds")
    reading = clocked.select("sensor_id", F.unix_micros("ts").alias("at"))
    tick = clocked.select("sensor_id", F.lit(None).cast("long").alias("at"), "clock")
    changes = (tick.unionByName(reading, allowMissingColumns=True).groupBy("sensor_id").applyInPandasWithState(
        follow_sensor(int(limit.total_seconds())), CHANGE, STATE, "append", GroupStateTimeout.EventTimeTimeout))

    def each(batch: DataFrame, batch_id: int):
        rows = batch.select("sensor_id", *[F.timestamp_micros(c).alias(c) for c in ("quiet_from", "quiet_until")],
                            "withdrawn", F.lit(batch_id).cast("long").alias("version"))
        # Written again when replayed: the state advances with the batch.
        store.write_table("outages", rows, f"batch-{batch_id:012d}", replace=True)

    return run_stream(changes, store, "outages", each, processing_time=processing_time)


def outages(store: Store) -> DataFrame:
    """``sensor_id, quiet_from, quiet_until``: every silence as it is known now;
    one that still lasts has no end."""
    newest = Window.partitionBy("sensor_id", "quiet_from")
    return (store.read_versions("outages", OUTAGES).withColumn("_newest", F.max("version").over(newest))
            .where("version = _newest and not withdrawn").select("sensor_id", "quiet_from", "quiet_until"))


def stream_outages(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """All silences in the feed, after the files in ``landing`` are consumed."""
    store = Store(spark, new_store_root(spark, "outages"))
    run_outage_stream(store, landing, max_files_per_trigger=max_files_per_trigger)
    return outages(store)
