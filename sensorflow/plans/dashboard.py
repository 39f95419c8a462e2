"""Dashboard reports over the stored registry and history.

The selections below are the dashboard's example selections: they include an
id that is not registered and one of the wrong type, to show that such picks
are ignored.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import irrigation, reports, selection, watering
from ..sources.store import Store, new_store_root
from ..sources.tables import Tables

# Example selections of the registered reports.
MAP_TYPES = ("humidity", "temperature", "pressure")
CENTROID_TYPES = ("humidity", "temperature")
PICKED_HUMIDITY_IDS = ("hub-000000-t1", "hub-000000-h0", "hub-000000-h2", "no-such-sensor")
MAP_CENTER_IDS = ("no-such-sensor", "hub-000000-t1", "hub-000000-h0")
EXTRA_STAT_TYPES = ("rain",)


def load_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as every report reads it, with its fixed schema."""
    return Tables(spark, tables_dir).sensors()


def filter_sensors(spark: SparkSession, tables_dir: str, types=("humidity",)) -> DataFrame:
    """Sensors of the chosen types: the ids the sensor picker offers."""
    return selection.filter_sensors(Tables(spark, tables_dir).sensors(), types)


def sensor_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sensor_types(Tables(spark, tables_dir).sensors())


def map_points(spark: SparkSession, tables_dir: str, types=MAP_TYPES) -> DataFrame:
    return reports.map_points(Tables(spark, tables_dir).sensors(), types)


def sensor_coordinates(spark: SparkSession, tables_dir: str, types=("humidity",),
                       ids=PICKED_HUMIDITY_IDS) -> DataFrame:
    return reports.sensor_coordinates(Tables(spark, tables_dir).sensors(), types, ids)


def map_center(spark: SparkSession, tables_dir: str, types=None, ids=MAP_CENTER_IDS) -> DataFrame:
    return reports.map_center(Tables(spark, tables_dir).sensors(), types, ids)


def map_centroid(spark: SparkSession, tables_dir: str, types=CENTROID_TYPES) -> DataFrame:
    return reports.map_centroid(Tables(spark, tables_dir).sensors(), types)


def type_stats(spark: SparkSession, tables_dir: str, types=None,
               extra_types=EXTRA_STAT_TYPES) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.type_stats(t.sensors(), t.measurements(), types, extra_types)


def filter_measurements(spark: SparkSession, tables_dir: str, types=None, ids=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.filter_measurements(t.measurements(), t.sensors(), types, ids)


def measurement_count(spark: SparkSession, tables_dir: str, types=("humidity",), ids=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.measurement_count(t.measurements(), t.sensors(), types, ids)


def sensor_series(spark: SparkSession, tables_dir: str, types=("temperature",), ids=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.sensor_series(t.measurements(), t.sensors(), types, ids)


def rolling_mean(spark: SparkSession, tables_dir: str, types=None, ids=None, n: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.rolling_mean(reports.sensor_series(t.measurements(), t.sensors(), types, ids), n)


def hourly_type_stats(spark: SparkSession, tables_dir: str, types=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.hourly_type_stats(t.sensors(), t.measurements(), types)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_readings(Tables(spark, tables_dir).measurements())


def clock_steps_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings timed earlier than their sensor's previous stored reading."""
    return reports.clock_steps_back(Tables(spark, tables_dir).measurements())


def orphan_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.orphan_measurements(t.measurements(), t.sensors())


def load_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the stored history's clock text and write it laid out by UTC
    date; returns the typed table read back with its fixed schema."""
    t = Tables(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "history"))
    store.append_measurements(t.measurements(), "history")
    return store.measurement_batch("history")


def watering_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sprinkler would have been on, by the automatic rule."""
    t = Tables(spark, tables_dir)
    return watering.watering_periods(t.sensors(), t.measurements())


def threshold_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long and how often the sprinklers would have watered at each threshold."""
    t = Tables(spark, tables_dir)
    return watering.threshold_backtest(t.sensors(), t.measurements())


def publish(store: Store, panels: dict[str, DataFrame], key: str) -> DataFrame:
    """Write every panel to ``store`` under ``key``; one row per panel with its
    number of rows and the Parquet folder that holds it."""
    stored = []
    for name, panel in panels.items():
        store.write_table(f"panel_{name}", panel, key)
        stored.append(store.read_table(f"panel_{name}", panel.schema, key).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("panel"), "n",
                              F.lit(store.location(f"panel_{name}", key)).alias("location")))
    return reduce(DataFrame.unionByName, stored)


def dashboard_panels(spark: SparkSession, tables_dir: str, root: str | None = None, types=None, ids=None,
                     threshold: float = irrigation.DEFAULT_THRESHOLD, key: str = "panels") -> DataFrame:
    """Publish the dashboard's panels in the store at ``root``, by default a new
    one in the shared folder: ``panel, n, location``."""
    t = Tables(spark, tables_dir)
    sensors, measurements = t.sensors(), t.measurements()
    return publish(Store(spark, root or new_store_root(spark, "panels")), {
        "map": reports.map_points(sensors, types),
        "coordinates": reports.sensor_coordinates(sensors, types, ids),
        "commands": irrigation.irrigation_commands(sensors, measurements, t.requests(), types, threshold),
        "statistics": reports.type_stats(sensors, measurements, types),
        "series": reports.rolling_mean(reports.sensor_series(measurements, sensors, types, ids)),
        "raw": reports.filter_measurements(measurements, sensors, types, ids),
    }, key)


def dashboard_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, types=None,
                      ids=None) -> DataFrame:
    """One periodic refresh: all panels and the map's centre, published under a
    key of their own, so readers of the previous refresh are not disturbed."""
    root, key = root or new_store_root(spark, "refresh"), uuid.uuid4().hex
    panels = dashboard_panels(spark, tables_dir, root, types, ids, key=key)
    center = reports.map_center(Tables(spark, tables_dir).sensors(), types, ids)
    return panels.unionByName(publish(Store(spark, root), {"map_center": center}, key))


# Reference SQL (DuckDB, over views named after the tables) stating what each
# report returns; the tests compare the reports with it.
TYPED_HISTORY_CTE = """typed AS (
    SELECT id, sensor_id,
           timezone('UTC', coalesce(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
                                    try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S'))) AS ts,
           value
    FROM measurements)"""

LOAD_SENSORS_SQL = "SELECT sensor_id, type, latitude, longitude FROM sensors"

FILTER_SENSORS_SQL = """
SELECT sensor_id, type, latitude, longitude FROM sensors WHERE type IN ('humidity')"""

SENSOR_TYPES_SQL = "SELECT DISTINCT type FROM sensors"

MAP_POINTS_SQL = """
SELECT sensor_id, type, latitude, longitude FROM sensors
WHERE type IN ('humidity', 'temperature', 'pressure')"""

SENSOR_COORDINATES_SQL = """
SELECT sensor_id, type, latitude, longitude FROM sensors
WHERE type IN ('humidity')
  AND sensor_id IN ('hub-000000-t1', 'hub-000000-h0', 'hub-000000-h2', 'no-such-sensor')"""

MAP_CENTER_SQL = """
WITH picks AS (
    SELECT latitude, longitude,
           list_position(['no-such-sensor', 'hub-000000-t1', 'hub-000000-h0'], sensor_id) AS pos
    FROM sensors)
SELECT latitude, longitude FROM (
    SELECT latitude, longitude FROM picks WHERE pos IS NOT NULL ORDER BY pos LIMIT 1)
UNION ALL
SELECT avg(latitude), avg(longitude) FROM sensors
WHERE NOT EXISTS (SELECT 1 FROM picks WHERE pos IS NOT NULL)
HAVING count(*) > 0"""

MAP_CENTROID_SQL = """
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM sensors
WHERE type IN ('humidity', 'temperature') HAVING count(*) > 0"""

TYPE_STATS_SQL = f"""
WITH {TYPED_HISTORY_CTE},
listed AS (SELECT DISTINCT type FROM sensors UNION SELECT 'rain'),
labelled AS (SELECT s.type, t.value FROM typed t JOIN sensors s ON s.sensor_id = t.sensor_id)
SELECT l.type, count(x.value)::BIGINT AS n, avg(x.value) AS mean_value,
       min(x.value) AS min_value, max(x.value) AS max_value
FROM listed l LEFT JOIN labelled x ON x.type = l.type
GROUP BY l.type"""

FILTER_MEASUREMENTS_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT id, sensor_id, ts, value FROM typed
WHERE sensor_id IN (SELECT sensor_id FROM sensors)"""

MEASUREMENT_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM measurements
WHERE sensor_id IN (SELECT sensor_id FROM sensors WHERE type = 'humidity')"""

SENSOR_SERIES_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT t.id, t.sensor_id, t.ts, t.value, s.type, s.latitude, s.longitude
FROM typed t JOIN sensors s ON s.sensor_id = t.sensor_id
WHERE s.type = 'temperature'"""

ROLLING_MEAN_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT t.id, t.sensor_id, t.ts, t.value, s.type, s.latitude, s.longitude,
       CASE WHEN count(*) OVER w = 5 THEN avg(t.value) OVER w END AS rolling_mean
FROM typed t JOIN sensors s ON s.sensor_id = t.sensor_id
WINDOW w AS (PARTITION BY t.sensor_id ORDER BY t.id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

LATEST_READINGS_SQL = f"""
WITH {TYPED_HISTORY_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
    FROM typed WHERE sensor_id IS NOT NULL)
SELECT sensor_id, id, ts, value FROM ranked WHERE rn = 1"""

ORPHAN_MEASUREMENTS_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT id, sensor_id, ts, value FROM typed
WHERE sensor_id IS NULL OR sensor_id NOT IN (SELECT sensor_id FROM sensors)"""

LOAD_MEASUREMENTS_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT id, sensor_id, ts, value FROM typed"""

HOURLY_TYPE_STATS_SQL = f"""
WITH {TYPED_HISTORY_CTE}
SELECT s.type, time_bucket(INTERVAL 1 HOUR, t.ts) AS hour, count(*)::BIGINT AS n,
       avg(t.value) AS mean_value, min(t.value) AS min_value, max(t.value) AS max_value
FROM typed t JOIN sensors s ON s.sensor_id = t.sensor_id
WHERE t.ts IS NOT NULL
GROUP BY 1, 2"""

CLOCK_STEPS_BACK_SQL = f"""
WITH {TYPED_HISTORY_CTE},
ordered AS (
    SELECT sensor_id, id, ts, lag(id) OVER w AS previous_id, lag(ts) OVER w AS previous_ts
    FROM typed WHERE sensor_id IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY id))
SELECT sensor_id, id, ts, previous_id, previous_ts,
       (epoch_us(previous_ts) - epoch_us(ts)) / 1e6 AS seconds_back
FROM ordered WHERE ts < previous_ts"""

COUNTED_READINGS_CTE = f"""{TYPED_HISTORY_CTE},
counted AS (
    SELECT sensor_id, ts, arg_max(value, id) AS value FROM typed
    WHERE ts IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sensors WHERE type = 'humidity')
    GROUP BY sensor_id, ts)"""

WATERING_PERIODS_SQL = f"""
WITH {COUNTED_READINGS_CTE},
marked AS (
    SELECT *, value < 30 AS is_on, lead(ts) OVER w AS next_ts,
           row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, value < 30 ORDER BY ts) AS run
    FROM counted WINDOW w AS (PARTITION BY sensor_id ORDER BY ts))
SELECT sensor_id, min(ts) AS started_at,
       nullif(max(coalesce(next_ts, 'infinity'::TIMESTAMPTZ)), 'infinity'::TIMESTAMPTZ) AS ended_at,
       count(*)::BIGINT AS n, min(value) AS min_value
FROM marked WHERE is_on GROUP BY sensor_id, run"""

THRESHOLD_BACKTEST_SQL = f"""
WITH {COUNTED_READINGS_CTE},
held AS (
    SELECT value, lag(value) OVER w AS previous, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS micros
    FROM counted WINDOW w AS (PARTITION BY sensor_id ORDER BY ts))
SELECT t.threshold::INTEGER AS threshold,
       coalesce(sum(h.micros), 0)::DOUBLE / 3600000000 AS on_hours,
       count(*) FILTER (h.value IS NOT NULL AND (h.previous IS NULL OR h.previous >= t.threshold))::BIGINT AS periods
FROM range(101) t(threshold) LEFT JOIN held h ON h.value < t.threshold
GROUP BY t.threshold"""
