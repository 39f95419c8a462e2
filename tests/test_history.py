"""Positions, watering periods, published panels and store set-up, on small
tables built here and on the test tables."""

import pytest

from conftest import assert_same_rows, data_dir, spark_rows
from sensorflow.operators import positions, reports, watering
from sensorflow.plans import collector, dashboard
from sensorflow.sources.tables import Tables


def _positions(sensors, readings):
    """The same by a plain loop over each sensor's readings."""
    held = {s.sensor_id: [(s.latitude, s.longitude, None)] for s in sensors}
    for r in sorted(readings, key=lambda r: r.id):
        own = held.setdefault(r.sensor_id, [])
        if not own or own[-1][:2] != (r.latitude, r.longitude):
            own.append((r.latitude, r.longitude, r.id))
    return [(sensor, i + 1, lat, lon, start, own[i + 1][2] if i + 1 < len(own) else None)
            for sensor, own in held.items() for i, (lat, lon, start) in enumerate(own)]


@pytest.mark.parametrize("rows_per_block", [7, 2_000_000])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_position_history(spark, scale, rows_per_block):
    tables = data_dir(scale)
    sensors, readings = Tables(spark, tables).sensors(), collector.decode_readings(spark, tables).cache()
    got = positions.position_history(sensors, readings, rows_per_block).cache()
    assert_same_rows(spark_rows(got), _positions(sensors.collect(), readings.collect()))
    current = got.where("until_id is null").select("sensor_id", "latitude", "longitude")
    registry = collector.upsert_sensors(spark, tables).select("sensor_id", "latitude", "longitude")
    assert_same_rows(spark_rows(current), spark_rows(registry))


def test_watering_in_small_blocks(spark):
    t = Tables(spark, data_dir("sf0.001"))
    for job in (watering.watering_periods, watering.threshold_backtest):
        whole = job(t.sensors(), t.measurements())
        assert_same_rows(spark_rows(job(t.sensors(), t.measurements(), rows_per_block=50)), spark_rows(whole))


def test_panels_can_be_read_where_the_job_says(spark, tmp_path):
    tables = data_dir("sf0.001")
    panels = {r.panel: r for r in dashboard.dashboard_panels(spark, tables, str(tmp_path / "panels")).collect()}
    t = Tables(spark, tables)
    want = {
        "map": t.sensors(), "coordinates": t.sensors(),
        "statistics": reports.type_stats(t.sensors(), t.measurements()),
        "series": dashboard.rolling_mean(spark, tables), "raw": dashboard.filter_measurements(spark, tables),
    }
    assert set(panels) == {*want, "commands"}
    assert len({p.location for p in panels.values()}) == 6
    for name, rows in want.items():
        assert panels[name].location.startswith(str(tmp_path))
        stored = spark.read.parquet(panels[name].location)
        assert stored.count() == panels[name].n
        assert_same_rows(spark_rows(stored.select(*rows.columns)), spark_rows(rows))


def test_init_creates_only_what_is_missing(spark):
    tables = data_dir("sf0.001")
    got = {r.table_name: r.n for r in collector.init_tables(spark, tables).collect()}
    assert got == {"sensors": Tables(spark, tables).sensors().count(), "measurements": 0}
