"""Hand-worked expectations on the small data set of ``golden``."""

import pytest

from golden import  at, frames
from sensorflow import schemas
from sensorflow.operators import irrigation, reports


@pytest.fixture(scope="module")
def data(spark):
    return frames(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_registry_after_feed(data):
    _, _, sensors, _ = data
    got = {r.sensor_id: (r.type, r.latitude, r.longitude) for r in sensors.collect()}
    assert len(got) == 5
    assert got["h1"] == ("humidity", 48.25, 2.25)
    assert got["h3"] == ("humidity", 47.0, 1.0)


def test_rolling_mean_in_id_order(data):
    _, _, sensors, measurements = data
    series = reports.sensor_series(measurements, sensors, ids=["h1"])
    for block in (2_000_000, 2, 1):
        got = [r.rolling_mean for r in sorted(reports.rolling_mean(series, 5, block).collect(),
                                              key=lambda r: r.id)]
        assert got == [None, None, None, None, 30.0, 24.0, 31.0]


def test_latest_readings_by_time_then_id(data):
    _, _, _, measurements = data
    got = {r.sensor_id: r.id for r in reports.latest_readings(measurements).collect()}
    assert got == {"h1": 9, "h2": 8, "t1": 6, "gone": 0}


def test_auto_and_effective_commands(spark, data):
    _, _, sensors, measurements = data
    auto = irrigation.auto_commands(sensors, measurements)
    assert rows(auto, "sensor_id", "command") == [("h1", "ON"), ("h2", "OFF")]
    requests = spark.createDataFrame(
        [(1, "h1", at(10, 50), "OFF"), (2, "h3", at(10, 50), "ON"), (3, "t1", at(10, 50), "ON"),
         (4, "h2", at(10, 51), "on"), (5, "H1", at(10, 52), "ON")], schemas.REQUESTS)
    final = irrigation.irrigation_commands(sensors, measurements, requests)
    assert rows(final, "sensor_id", "command", "origin") == [
        ("h1", "OFF", "manual"), ("h2", "OFF", "auto"), ("h3", "ON", "manual")]


def test_newest_request_wins_and_ties_go_to_highest_id(spark, data):
    _, _, sensors, measurements = data
    requests = spark.createDataFrame(
        [(1, "h2", at(10, 50), "ON"), (3, "h2", at(10, 55), "OFF"), (2, "h2", at(10, 55), "ON"),
         (9, "h1", at(10, 40), "OFF"), (8, "h1", at(10, 45), "ON")], schemas.REQUESTS)
    final = irrigation.irrigation_commands(sensors, measurements, requests)
    assert rows(final, "sensor_id", "command") == [("h1", "ON"), ("h2", "OFF")]


def test_mean_humidity_command(spark, data):
    _, _, sensors, measurements = data
    assert rows(irrigation.mean_humidity_command(sensors, measurements), "mean_value", "command") == [(20.0, "ON")]
    empty = spark.createDataFrame([], schemas.MEASUREMENTS)
    assert irrigation.mean_humidity_command(sensors, empty).count() == 0


def test_type_stats_per_current_type(data):
    _, _, sensors, measurements = data
    got = rows(reports.type_stats(sensors, measurements), "type", "n", "mean_value", "min_value", "max_value")
    assert got == [("humidity", 9, 30.0, 10.0, 70.0), ("pressure", 0, None, None, None),
                   ("temperature", 1, 21.5, 21.5, 21.5)]


def test_counts_and_map(spark, data):
    _, _, sensors, measurements = data
    assert reports.measurement_count(measurements, sensors).first().n == 10
    assert reports.measurement_count(measurements, sensors, ids=[]).first().n == 0
    assert rows(reports.map_center(sensors, None, ["t1", "h1"]), "latitude", "longitude") == [(50.0, 4.0)]
    assert rows(reports.map_center(sensors, None, []), "latitude", "longitude") == [(48.05, 2.05)]
    assert rows(reports.map_centroid(sensors), "latitude", "longitude") == [(48.05, 2.05)]
    assert rows(reports.map_center(sensors, None, None), "latitude", "longitude") == [(48.25, 2.25)]
    assert reports.map_center(sensors, ["rain"], ["h1"]).count() == 0
    assert reports.sensor_coordinates(sensors, None, []).count() == 0


def test_clock_text_is_read_as_utc_whatever_the_session_zone(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from sensorflow.functions.clock import parse_clock_text

    texts = ["2025-10-26T02:30:00", "2025-10-26T02:30:00.5", "2025-10-02T10:00:00.123456",
             "2025-10-02", "2025-10-02 10:00:00", "2025-10-02T10:00:00Z", "2025-10-02T10:00:00.1234567",
             "garbage", None]
    want = [datetime(2025, 10, 26, 2, 30, tzinfo=timezone.utc),
            datetime(2025, 10, 26, 2, 30, 0, 500000, tzinfo=timezone.utc),
            datetime(2025, 10, 2, 10, 0, 0, 123456, tzinfo=timezone.utc)]
    want_micros = [round(w.timestamp() * 1e6) for w in want] + [None] * 6
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Paris", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(F.unix_micros(parse_clock_text(F.col("timestamp")))).collect()]
            assert got == want_micros, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_clock_steps_back_across_blocks(data):
    _, _, _, measurements = data
    # Reading 10 of h1 is timed 10:35 after reading 9 at 10:40; h2's equal
    # times at 10:30 are a tie, not a step.
    for block in (2_000_000, 3, 1):
        got = rows(reports.clock_steps_back(measurements, block),
                   "sensor_id", "id", "previous_id", "seconds_back")
        assert got == [("h1", 10, 9, 300.0)], block
