"""The operators that cut a sensor's history into blocks give the same rows
as a plain per-sensor computation, whatever the block size.

Inputs are small random tables built here: a hot sensor holding most rows,
repeated times, copies of a reading, missing times and missing sensor ids.
"""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows, spark_rows
from sensorflow import schemas
from sensorflow.operators import ingest, reports

START = datetime(2025, 11, 1, tzinfo=timezone.utc)

row = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
    st.one_of(st.none(), st.integers(0, 40)),
    st.integers(0, 9),
)
tables = st.lists(row, min_size=0, max_size=60)
blocks = st.sampled_from([1, 2, 3, 7, 1000])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _history(rows):
    """(id, sensor_id, ts, value) with increasing, gapped ids."""
    return [(10 + 3 * i, sensor, None if minute is None else START + timedelta(minutes=minute), float(v))
            for i, (sensor, minute, v) in enumerate(rows)]


def _by_sensor(history):
    out = {}
    for r in sorted(history, key=lambda r: r[0]):
        if r[1] is not None:
            out.setdefault(r[1], []).append(r)
    return out


@SETTINGS
@given(tables, blocks)
def test_rolling_mean_in_blocks(spark, rows, block):
    history = _history(rows)
    want = []
    for series in _by_sensor(history).values():
        for i, r in enumerate(series):
            window = [s[3] for s in series[max(0, i - 2):i + 1]]
            want.append(r + (sum(window) / 3 if len(window) == 3 else None,))
    df = spark.createDataFrame(history, schemas.MEASUREMENTS).where("sensor_id IS NOT NULL")
    assert_same_rows(spark_rows(reports.rolling_mean(df, 3, block)), want)


@SETTINGS
@given(tables, blocks)
def test_clock_steps_back_in_blocks(spark, rows, block):
    history = _history(rows)
    want = []
    for series in _by_sensor(history).values():
        for before, r in zip(series, series[1:]):
            if r[2] is not None and before[2] is not None and r[2] < before[2]:
                want.append((r[1], r[0], r[2], before[0], before[2], (before[2] - r[2]).total_seconds()))
    df = spark.createDataFrame(history, schemas.MEASUREMENTS)
    assert_same_rows(spark_rows(reports.clock_steps_back(df, block)), want)


@SETTINGS
@given(tables, blocks, st.lists(st.integers(0, 59), max_size=10))
def test_late_readings_in_blocks(spark, rows, block, copies):
    history = _history(rows)
    # Copies of some readings, delivered as identical rows.
    history += [history[i] for i in copies if i < len(history)]
    readings = [(i, s, "humidity", ts, v, 48.0, 2.0) for i, s, ts, v in history]
    want = []
    for r in readings:
        if r[1] is None or r[3] is None:
            continue
        ahead = [s for s in readings if s[1] == r[1] and s[3] is not None and s[0] > r[0] and s[3] < r[3]]
        if ahead:
            top = max(ahead, key=lambda s: s[0])
            want.append((r[1], r[0], r[3], top[0], top[3], (r[3] - top[3]).total_seconds()))
    df = spark.createDataFrame(readings, schemas.READINGS)
    assert_same_rows(spark_rows(ingest.late_readings(df, block)), want)


def test_only_large_sensors_are_cut(spark):
    """A far outlying id moves no border, and small sensors stay whole."""
    rows = [(i, "busy", 1.0) for i in range(1000)] + [(10 ** 15, "busy", 1.0)] + [(i, "calm", 1.0) for i in range(90)]
    blocked = reports.sensor_blocks(spark.createDataFrame(rows, "id long, sensor_id string, value double"), 100)
    sizes = {(r.sensor_id, r._block): r["count"] for r in blocked.groupBy("sensor_id", "_block").count().collect()}
    assert sizes.pop(("calm", 0)) == 90
    assert len(sizes) >= 10 and max(sizes.values()) <= 110
