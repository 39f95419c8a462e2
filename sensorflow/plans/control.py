"""Irrigation control: automatic and manual valve commands, one cycle at a time."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.topics import valve_topic
from ..operators import ingest as ingest_ops
from ..operators import forecast, irrigation, neighbours, reports, watering
from ..operators import retention as retention_ops
from ..sources.store import Store, new_store_root
from ..sources.tables import Tables
from .retention import REPORT_AS_OF, TTL

FORECAST_DAY = datetime(2025, 10, 31, tzinfo=timezone.utc)


def sprinklers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return irrigation.sprinklers(Tables(spark, tables_dir).sensors())


def auto_commands(spark: SparkSession, tables_dir: str,
                  threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    t = Tables(spark, tables_dir)
    return irrigation.auto_commands(t.sensors(), t.measurements(), None, threshold)


def manual_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return irrigation.manual_commands(t.sensors(), t.requests())


def mean_humidity_command(spark: SparkSession, tables_dir: str,
                          threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    t = Tables(spark, tables_dir)
    return irrigation.mean_humidity_command(t.sensors(), t.measurements(), threshold)


def auto_commands_after_ingest(spark: SparkSession, tables_dir: str,
                               threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    """Automatic commands once the feed is applied: the registry after the
    feed, over the stored history together with the newly accepted readings.

    The feed is decoded and summed per sensor once: the same row carries the
    registry update and the sensor's latest feed reading, which is then
    compared with its latest stored reading.
    """
    t = Tables(spark, tables_dir)
    feed = ingest_ops.decode_readings(t.messages(decode=True))
    summary = feed.groupBy("sensor_id").agg(
        F.max_by(F.struct("ts", "id", "value"), F.struct("ts", "id")).alias("latest"),
        F.min_by("type", "id").alias("first_type"), F.min("id").alias("first_id"),
        F.max_by(F.struct("latitude", "longitude"), "id").alias("position"),
        F.max("id").alias("last_id"))
    registry = ingest_ops.merge_summary(t.sensors(), summary, keep=("latest",))
    valves = registry.where(F.col("type") == irrigation.HUMIDITY).select(
        "sensor_id", valve_topic(F.col("sensor_id")).alias("topic"), "latest")
    stored = reports.latest_readings(t.measurements()).select(
        "sensor_id", F.struct("ts", "id", "value").alias("stored"))
    both = valves.join(stored, "sensor_id", "left").where(
        F.col("latest").isNotNull() | F.col("stored").isNotNull())
    feed_wins = F.col("stored").isNull() | (
        F.col("latest").isNotNull()
        & (F.struct("latest.ts", "latest.id") > F.struct("stored.ts", "stored.id")))
    value = F.when(feed_wins, F.col("latest.value")).otherwise(F.col("stored.value"))
    return both.select("sensor_id", "topic", irrigation.decide(value, threshold).alias("command"),
                       F.lit(irrigation.AUTO).alias("origin"), value.alias("value"))


def control_cycle(store: Store, measurements: DataFrame, requests: DataFrame, cycle: str,
                  threshold: float = irrigation.DEFAULT_THRESHOLD,
                  sensors: DataFrame | None = None) -> DataFrame:
    """Decide every valve and write the cycle's commands to ``store``.

    The registry is the store's newest snapshot unless ``sensors`` is given.
    Re-running a cycle writes a new version of that cycle only.
    """
    registry = store.sensors() if sensors is None else sensors
    commands = irrigation.irrigation_commands(registry, measurements, requests, None, threshold)
    store.write_commands(commands, cycle)
    return store.commands(cycle, schemas.COMMANDS)


def effective_commands(spark: SparkSession, tables_dir: str,
                       threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    """The command every valve ends one cycle with, automatic or manual,
    computed without writing it (the cycle's dry run)."""
    t = Tables(spark, tables_dir)
    return irrigation.irrigation_commands(t.sensors(), t.measurements(), t.requests(), None, threshold)


def irrigation_cycle(spark: SparkSession, tables_dir: str,
                     threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    """One control cycle over the folder's tables, written to a fresh store."""
    t = Tables(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "control"))
    return control_cycle(store, t.measurements(), t.requests(), "cycle-0", threshold, t.sensors())


def humidity_forecast(spark: SparkSession, tables_dir: str, day: datetime = FORECAST_DAY) -> DataFrame:
    """Each sprinkler's humidity for every hour of ``day``, to plan its watering."""
    t = Tables(spark, tables_dir)
    return forecast.humidity_forecast(t.sensors(), t.measurements(), day)


def hysteresis_commands(spark: SparkSession, tables_dir: str, on_below: float = 30.0,
                        off_from: float = 35.0) -> DataFrame:
    """Commands with separate thresholds for on and off, and how often each valve
    would have switched over the stored history."""
    t = Tables(spark, tables_dir)
    return watering.hysteresis_commands(t.sensors(), t.measurements(), on_below, off_from)


def request_context(spark: SparkSession, tables_dir: str,
                    threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    """Each valid request with the humidity reading in force at that moment, from
    the stored history and the feed.

    The feed's readings are written first, so that payloads are decoded once.
    """
    t = Tables(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "requests"))
    requests = irrigation.manual_commands(t.sensors(), t.requests())
    store.append_measurements(ingest_ops.decode_readings(t.messages(decode=True)), "feed")
    return watering.request_context(requests, t.measurements().unionByName(store.measurements()), threshold)


def nearest_reporting_sensor(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, ttl=TTL,
                             threshold: float = irrigation.DEFAULT_THRESHOLD) -> DataFrame:
    """Commands for sprinklers whose sensor is silent or stale, from the nearest
    sensor that still reports."""
    t = Tables(spark, tables_dir)
    sensors, measurements = t.sensors(), t.measurements()
    return neighbours.nearest_reporting_sensor(
        sensors, retention_ops.sensor_status(irrigation.sprinklers(sensors), measurements, as_of, ttl),
        reports.latest_readings(measurements), threshold)


# Reference SQL (DuckDB, over views named after the tables) stating what the
# controller returns; the tests compare the jobs with it.
_LATEST_CTE = """typed AS (
    SELECT id, sensor_id,
           timezone('UTC', coalesce(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
                                    try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S'))) AS ts,
           value
    FROM measurements),
latest AS (
    SELECT sensor_id, value FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
        FROM typed WHERE sensor_id IS NOT NULL) WHERE rn = 1),
auto AS (
    SELECT s.sensor_id, 'arrosage/commande/' || s.sensor_id AS topic,
           CASE WHEN l.value < 30 THEN 'ON' ELSE 'OFF' END AS command, 'auto' AS origin, l.value
    FROM sensors s JOIN latest l ON l.sensor_id = s.sensor_id
    WHERE s.type = 'humidity')"""

SPRINKLERS_SQL = """
SELECT sensor_id, latitude, longitude, 'arrosage/commande/' || sensor_id AS topic
FROM sensors WHERE type = 'humidity'"""

AUTO_COMMANDS_SQL = f"WITH {_LATEST_CTE} SELECT * FROM auto"

MANUAL_COMMANDS_SQL = """
SELECT request_id, sensor_id, requested_at, command,
       'arrosage/commande/' || sensor_id AS topic, 'manual' AS origin
FROM requests
WHERE command IN ('ON', 'OFF')
  AND sensor_id IN (SELECT sensor_id FROM sensors WHERE type = 'humidity')"""

MEAN_HUMIDITY_COMMAND_SQL = f"""
WITH {_LATEST_CTE}
SELECT avg(value) AS mean_value, CASE WHEN avg(value) < 30 THEN 'ON' ELSE 'OFF' END AS command
FROM auto HAVING count(*) > 0"""

EFFECTIVE_COMMANDS_SQL = f"""
WITH {_LATEST_CTE},
manual AS (
    SELECT sensor_id, command FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM requests
        WHERE command IN ('ON', 'OFF')
          AND sensor_id IN (SELECT sensor_id FROM sensors WHERE type = 'humidity')) WHERE rn = 1)
SELECT s.sensor_id, 'arrosage/commande/' || s.sensor_id AS topic,
       coalesce(m.command, a.command) AS command,
       CASE WHEN m.command IS NOT NULL THEN 'manual' ELSE 'auto' END AS origin
FROM sensors s
LEFT JOIN manual m ON m.sensor_id = s.sensor_id
LEFT JOIN auto a ON a.sensor_id = s.sensor_id
WHERE s.type = 'humidity' AND (m.command IS NOT NULL OR a.command IS NOT NULL)"""

# A cycle writes exactly its effective commands.
IRRIGATION_CYCLE_SQL = EFFECTIVE_COMMANDS_SQL

HYSTERESIS_COMMANDS_SQL = f"""
WITH {_LATEST_CTE},
counted AS (
    SELECT sensor_id, ts, arg_max(value, id) AS value FROM typed
    WHERE ts IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sensors WHERE type = 'humidity') GROUP BY ALL),
wishes AS (
    SELECT *, CASE WHEN value < 30 THEN 1 WHEN value >= 35 THEN 0 END AS wish FROM counted),
states AS (
    SELECT *, coalesce(last_value(wish IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS was,
           coalesce(last_value(wish IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS now
    FROM wishes WINDOW w AS (PARTITION BY sensor_id ORDER BY ts))
SELECT sensor_id, 'arrosage/commande/' || sensor_id AS topic,
       CASE WHEN arg_max(now, ts) = 1 THEN 'ON' ELSE 'OFF' END AS command,
       max(ts) FILTER (was <> now) AS switched_at, count(*) FILTER (was <> now)::BIGINT AS switches
FROM states GROUP BY sensor_id"""

NEAREST_REPORTING_SENSOR_SQL = f"""
WITH {_LATEST_CTE},
valves AS (
    SELECT s.sensor_id, radians(latitude) AS lat, radians(longitude) AS lon,
           coalesce(max(epoch_us(t.ts)) // 1000000 >= epoch_us(TIMESTAMPTZ '2025-11-01 00:30:00+00') // 1000000
                    OR (count(t.id) > 0 AND max(t.ts) IS NULL), false) AS reports
    FROM sensors s LEFT JOIN typed t USING (sensor_id)
    WHERE type = 'humidity' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
pairs AS (
    SELECT q.sensor_id, r.sensor_id AS nearest_id, 2 * 6371000 * asin(sqrt(least(1,
           sin((r.lat - q.lat) / 2) ** 2 + cos(q.lat) * cos(r.lat) * sin((r.lon - q.lon) / 2) ** 2))) AS distance_m
    FROM valves q, valves r WHERE NOT q.reports AND r.reports)
SELECT p.sensor_id, nearest_id, distance_m, value, CASE WHEN value < 30 THEN 'ON' ELSE 'OFF' END AS command
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY distance_m, nearest_id) AS place FROM pairs) p
JOIN latest l ON l.sensor_id = nearest_id WHERE place = 1"""
