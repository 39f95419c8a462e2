"""The outage alarm against a plain loop over all readings."""

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from conftest import assert_same_rows, data_dir, spark_rows
from feed_model import accepted_readings, load
from sensorflow import schemas
from sensorflow.sources.store import Store, new_store_root
from sensorflow.streaming import outages

BASE = datetime(2025, 11, 1, tzinfo=timezone.utc)


def plain_outages(readings):
    """``readings``: pairs of sensor and time."""
    whole, times = lambda t: t.replace(microsecond=0), defaultdict(set)
    for sensor, ts in readings:
        times[sensor].add(ts)
    clock, out = max((ts for _, ts in readings), default=None), []
    for sensor, seen in times.items():
        seen = sorted(seen)
        for a, b in zip(seen, [*seen[1:], None]):
            if whole(b or clock) - whole(a) > timedelta(minutes=30):
                out.append((sensor, a, b))
    return out


def land(spark, folder, readings):
    """Made-up messages of ``readings`` (sensor, minutes), as one more file."""
    rows = [(i, BASE + timedelta(minutes=m), "wokwi/sensor/humidity",
             b'{"sensor_id":"%s","type":"humidity","value":1,"latitude":1,"longitude":1}' % sensor.encode())
            for i, (sensor, m) in enumerate(readings)]
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    return [(sensor, BASE + timedelta(minutes=m)) for sensor, m in readings]


def test_silences_are_reported_while_they_last_and_corrected_after_a_restart(spark):
    folder, root = tempfile.mkdtemp(prefix="landing-"), new_store_root(spark, "t-outages")
    seen = []
    for part, quiet in [
        # a is silent from minute 0 on; b keeps the clock going, 30 minutes are no silence
        ([("a", 0), ("b", 0), ("b", 30), ("b", 60), ("b", 90), ("b", 120)], {("a", 0, None)}),
        ([("a", 100), ("b", 125), ("a", 100)], {("a", 0, 100)}),  # it comes back
        ([("a", 45), ("b", 126)], {("a", 0, 45), ("a", 45, 100)}),  # a late reading splits the silence
        ([("a", 20), ("a", 70), ("b", 127)], set()),  # later ones end it
        ([("c", -500), ("b", 129.99)], {("c", -500, None)}),  # a first reading long ago
    ]:
        seen += land(spark, folder, part)
        store = Store(spark, root)
        outages.run_outage_stream(store, folder)
        minute = lambda ts: None if ts is None else round((ts.astimezone(timezone.utc) - BASE).total_seconds() / 60)
        got = spark_rows(outages.outages(store))
        assert {(s, minute(a), minute(b)) for s, a, b in got} == quiet
        assert_same_rows([(s, minute(a), minute(b)) for s, a, b in got],
                         [(s, minute(a), minute(b)) for s, a, b in plain_outages(seen)])


def test_outages_of_the_feed_equal_a_plain_loop(spark):
    tables = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    messages = spark.read.parquet(f"{tables}/messages.parquet")
    messages.repartition(3, "payload").write.mode("append").parquet(folder)  # out of order
    readings = [(r["sensor_id"], r["ts"]) for r in accepted_readings(load(tables, "messages"))]
    assert_same_rows(spark_rows(outages.stream_outages(spark, folder)), plain_outages(readings))
