"""Forecast, request context, nearest sensors and value ranges against plain loops."""

import math
import random
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from conftest import assert_same_rows, data_dir, spark_rows, sql_rows
from feed_model import accepted_readings, load
from sensorflow.operators import forecast, neighbours, watering
from sensorflow.plans import control, dashboard, history
from sensorflow.sources.tables import Tables

DAY = datetime(2025, 10, 31, tzinfo=timezone.utc)


def humidity_readings(tables):
    return sql_rows(tables, f"""WITH {dashboard.TYPED_HISTORY_CTE} SELECT t.sensor_id, t.ts, t.value
        FROM typed t JOIN sensors s USING (sensor_id) WHERE s.type = 'humidity' AND t.ts IS NOT NULL""")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_halves_the_error_of_plain_means(spark, scale):
    tables = data_dir(scale)
    predicted = {(r.sensor_id, r.hour.astimezone(timezone.utc)): r.predicted
                 for r in control.humidity_forecast(spark, tables).collect()}
    before, errors = defaultdict(list), []
    for sensor, ts, value in humidity_readings(tables):
        if ts < DAY:
            before[sensor].append(value)
    assert predicted.keys() == {(s, DAY + timedelta(hours=h)) for s in before for h in range(24)}
    for sensor, ts, value in humidity_readings(tables):
        if DAY <= ts < DAY + timedelta(days=1) and sensor in before:
            hour = ts.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
            mean = sum(before[sensor]) / len(before[sensor])
            errors.append(((value - predicted[sensor, hour]) ** 2, (value - mean) ** 2))
    ours, plain = (math.sqrt(sum(e) / len(e)) for e in zip(*errors, strict=True))
    assert ours <= plain / 2


def test_forecast_of_few_readings(spark):
    sensors = spark.createDataFrame([(s, "humidity", 1.0, 1.0) for s in "abc"] + [("t", "temperature", 1.0, 1.0)],
                                    "sensor_id string, type string, latitude double, longitude double")
    rows = [(1, "a", DAY - timedelta(hours=5), 40.0), (2, "b", DAY, 10.0), (3, "t", DAY - timedelta(days=1), 9.0),
            (4, "a", None, 99.0)]
    measurements = spark.createDataFrame(rows, "id long, sensor_id string, ts timestamp, value double")
    got = forecast.humidity_forecast(sensors, measurements, DAY).collect()
    assert [(r.sensor_id, r.predicted) for r in got] == [("a", 40.0)] * 24
    assert forecast.humidity_forecast(sensors, measurements.limit(0), DAY).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_requests_meet_the_reading_in_force(spark, scale):
    tables = data_dir(scale)
    readings = defaultdict(set)
    for i, sensor, ts, value in sql_rows(tables, f"WITH {dashboard.TYPED_HISTORY_CTE} SELECT * FROM typed WHERE ts IS NOT NULL"):
        readings[sensor].add((ts, i, value))
    for r in accepted_readings(load(tables, "messages")):
        readings[r["sensor_id"]].add((r["ts"], r["id"], r["value"]))
    ordered, want = {s: sorted(rows) for s, rows in readings.items()}, []
    for request_id, sensor, asked, command, *_ in sql_rows(tables, control.MANUAL_COMMANDS_SQL):
        rows = ordered.get(sensor, [])
        at = bisect_right(rows, (asked, float("inf")))
        ts, i, value = rows[at - 1] if at else (None, None, None)
        want.append((request_id, sensor, asked, command, i, ts, value, None if not at else "ON" if value < 30 else "OFF"))
    assert_same_rows(spark_rows(control.request_context(spark, tables)), want)


def test_blocks_of_large_sensors_change_nothing(spark):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    got = watering.hysteresis_commands(t.sensors(), t.measurements(), 30, 35, rows_per_block=70)
    assert_same_rows(spark_rows(got), sql_rows(tables, control.HYSTERESIS_COMMANDS_SQL))
    requests = control.irrigation.manual_commands(t.sensors(), t.requests())
    whole, cut = (watering.request_context(requests, t.measurements(), rows_per_block=n) for n in (10 ** 9, 70))
    assert_same_rows(spark_rows(cut), spark_rows(whole))


def test_nearest_sensor_may_be_anywhere(spark):
    """Made-up positions: crowds, single far sensors, both sides of the date line."""
    rng = random.Random(6)
    near = lambda lat, lon, spread, n: [(lat + rng.gauss(0, spread), lon + rng.gauss(0, spread)) for _ in range(n)]
    targets = near(46, 6, 0.001, 60) + near(46, 6, 1, 30) + [(0.0, 179.99), (-89.9, 10.0), (46.0, 6.0), (46.0, 6.0)]
    seekers = near(46, 6, 0.01, 40) + near(-30, 100, 20, 30) + [(0.0, -179.99), (90.0, 0.0), (46.0, 6.0), (-90.0, 180.0)]
    frame = lambda rows, name: spark.createDataFrame(
        [(f"{name}{i:03}", *at) for i, at in enumerate(rows)], "sensor_id string, latitude double, longitude double")

    def metres(a, b):
        (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * neighbours.EARTH_RADIUS * math.asin(math.sqrt(min(1, h)))

    got = {r.sensor_id: r for r in neighbours.nearest(frame(seekers, "s"), frame(targets, "t")).collect()}
    for i, at in enumerate(seekers):
        distance, name = min((metres(at, place), f"t{k:03}") for k, place in enumerate(targets))
        assert got[f"s{i:03}"].distance_m == pytest.approx(distance, abs=1e-3)
        assert got[f"s{i:03}"].nearest_id == name
    assert neighbours.nearest(frame(seekers, "s"), frame(targets, "t").limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_ranges_lie_within_a_point_of_rank(spark, scale):
    tables = data_dir(scale)
    values = defaultdict(lambda: defaultdict(list))
    for kind, day, value in sql_rows(tables, f"""WITH {dashboard.TYPED_HISTORY_CTE}
            SELECT type, ts::DATE, value FROM typed JOIN sensors USING (sensor_id) WHERE ts IS NOT NULL"""):
        values[kind][day].append(value)
    got = history.value_quantiles(spark, tables).collect()
    assert {(r.type, r.day) for r in got} == {(kind, day) for kind, days in values.items() for day in days}
    for r in got:
        covered = [v for back in range(7) for v in values[r.type].get(r.day - timedelta(days=back), [])]
        assert r.n == len(covered)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(v < value for v in covered) <= (share + 0.01) * r.n
            assert sum(v <= value for v in covered) >= (share - 0.01) * r.n
