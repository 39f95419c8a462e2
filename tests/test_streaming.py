"""Every streaming job ends where its batch form ends, across a restart and
a replayed micro-batch."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from sensorflow.operators import ingest as ops
from sensorflow.operators import irrigation, reports
from sensorflow.sources.store import Store, new_store_root
from sensorflow.sources.tables import Tables
from sensorflow.streaming import queries


def land(spark, messages, parts, folder=None):
    """Write the feed as ``parts`` files cut by arrival time, shuffled order."""
    folder = folder or tempfile.mkdtemp(prefix="landing-")
    messages.repartitionByRange(parts, "received_at").write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def feed(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    messages = tables.messages().cache()
    return tables, messages, ops.decode_readings(messages).cache()


def test_ingest_stream_equals_batch_across_restart_and_replay(spark, feed):
    tables, messages, readings = feed
    noon = F.lit("2025-11-01 12:00:00").cast("timestamp")
    early = messages.where(F.col("received_at") < noon)
    late = messages.where(F.col("received_at") >= noon)
    landing = land(spark, early, 2)
    store = Store(spark, new_store_root(spark, "t-ingest-stream"))
    store.write_registry(tables.sensors(), "import")
    queries.run_ingest_stream(store, landing)
    land(spark, late, 2, landing)
    queries.run_ingest_stream(store, landing)

    assert_same_rows(spark_rows(store.measurements()),
                     spark_rows(readings.select("id", "sensor_id", "ts", "value")))
    assert_same_rows(spark_rows(store.sensors()), spark_rows(ops.upsert_sensors(tables.sensors(), readings)))
    assert_same_rows(spark_rows(store.rejects()), spark_rows(ops.rejected_messages(messages)))

    # Forget that the last micro-batch finished: the restart replays it.
    commits = sorted(glob.glob(os.path.join(store.checkpoint("ingest"), "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    before = len(store.log())
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    replay = Store(spark, store.root)
    queries.run_ingest_stream(replay, landing)
    replay.refresh()
    assert len(replay.log()) == before
    assert_same_rows(spark_rows(replay.measurements()),
                     spark_rows(readings.select("id", "sensor_id", "ts", "value")))


def test_collector_goes_on_when_a_cleanup_comes_between(spark, feed):
    tables, messages, readings = feed
    landing = land(spark, messages, 1)
    store = Store(spark, new_store_root(spark, "t-two-writers"))
    store.write_registry(tables.sensors(), "import")
    quiet = tables.sensors().join(readings, "sensor_id", "left_anti").first().sensor_id
    calls = []

    def cleanup_once(_store, _batch, _batch_id):
        calls.append(1)
        if len(calls) == 1:
            other = Store(spark, store.root)
            other.write_registry(other.registry().where(F.col("sensor_id") != quiet), "cleanup:other")

    queries.run_ingest_stream(store, landing, after_batch=cleanup_once)
    assert len(calls) == 2
    want = ops.upsert_sensors(tables.sensors(), readings).where(F.col("sensor_id") != quiet)
    assert_same_rows(spark_rows(store.sensors()), spark_rows(want))
    assert store.measurements().count() == readings.count()


def test_command_and_type_streams_go_on_after_a_restart(spark, feed):
    tables, messages, readings = feed
    noon = F.lit("2025-11-01 12:00:00").cast("timestamp")
    landing = land(spark, messages.where(F.col("received_at") < noon), 2)
    store = Store(spark, new_store_root(spark, "t-restart"))
    store.write_registry(tables.sensors(), "import")
    queries.run_command_stream(store, landing, processing_time=None)
    queries.run_type_stats_stream(store, landing, tables.measurements())

    land(spark, messages.where(F.col("received_at") >= noon), 1, landing)
    store = Store(spark, store.root)
    queries.run_command_stream(store, landing, processing_time=None)
    queries.run_type_stats_stream(store, landing, tables.measurements())

    registry = ops.upsert_sensors(tables.sensors(), readings)
    fresh = readings.select("id", "sensor_id", "ts", "value")
    assert_same_rows(spark_rows(store.commands(store.last_cycle(), queries.STREAM_COMMANDS)),
                     spark_rows(irrigation.auto_commands(registry, fresh)))
    assert_same_rows(spark_rows(store.read_table("type_stats", queries.TYPE_STATS)),
                     spark_rows(reports.type_stats(registry, tables.measurements().unionByName(fresh))))


def test_command_stream_equals_batch(spark, feed):
    tables, messages, readings = feed
    landing = land(spark, messages, 3)
    got = spark_rows(queries.stream_commands(spark, data_dir("sf0.001"), landing))
    registry = ops.upsert_sensors(tables.sensors(), readings)
    want = irrigation.auto_commands(registry, readings.select("id", "sensor_id", "ts", "value"))
    assert_same_rows(got, spark_rows(want))


def test_type_stats_stream_equals_batch(spark, feed):
    tables, messages, readings = feed
    landing = land(spark, messages, 3)
    got = spark_rows(queries.stream_type_stats(spark, data_dir("sf0.001"), landing))
    registry = ops.upsert_sensors(tables.sensors(), readings)
    history = tables.measurements().unionByName(readings.select("id", "sensor_id", "ts", "value"))
    assert_same_rows(got, spark_rows(reports.type_stats(registry, history)))


def test_rolling_stream_equals_batch_with_late_rows(spark, feed):
    _, messages, readings = feed
    landing = land(spark, messages, 3)
    got = spark_rows(queries.stream_rolling_mean(spark, data_dir("sf0.001"), landing))
    want = reports.rolling_mean(readings.select("id", "sensor_id", "ts", "value"))
    assert_same_rows(got, spark_rows(want))


def _payload(sensor, kind, value):
    return ('{"sensor_id":"%s","type":"%s","value":%s,"latitude":48,"longitude":2}'
            % (sensor, kind, value)).encode()


def test_rolling_stream_recomputes_after_a_late_reading(spark):
    from datetime import datetime, timedelta, timezone

    from sensorflow import schemas

    # Made-up feed: sensor "a" gets readings 1-3 and 5-7 first, then the late
    # reading 4 together with 8; "b" only ever gets new readings; 6 is
    # delivered twice.
    base = datetime(2025, 11, 1, tzinfo=timezone.utc)

    def rows(ids):
        return [(i, base + timedelta(minutes=i), "wokwi/sensor/humidity",
                 _payload("a" if i < 100 else "b", "humidity", float(i % 100) * 3.5)) for i in ids]

    first = rows([1, 2, 3, 5, 6, 6, 7, 101, 102, 103])
    second = rows([4, 8, 104, 105, 106, 107])
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(first, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(landing)
    store = Store(spark, new_store_root(spark, "t-rolling-late"))
    queries.run_rolling_stream(store, landing)
    spark.createDataFrame(second, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(landing)
    queries.run_rolling_stream(store, landing)

    everything = spark.createDataFrame(first + second, schemas.MESSAGES)
    want = reports.rolling_mean(ops.decode_readings(everything).select("id", "sensor_id", "ts", "value"))
    assert_same_rows(spark_rows(queries.rolling_result(store)), spark_rows(want))
    means = {r.id: r.rolling_mean for r in queries.rolling_result(store).where("sensor_id = 'a'").collect()}
    assert means[4] is None and means[5] is not None
