"""A small hand-worked data set for the boundaries: timestamp ties, a clock
that steps back, a value exactly on the threshold, a reading just before the
cut-off, an orphan, silent sensors and a type without readings.

All ids and values are made up for the tests. Times are on 2024-01-01, UTC.
"""

from datetime import datetime, timedelta, timezone

from sensorflow import schemas


def at(hh, mm, ss=0.0):
    whole = int(ss)
    return datetime(2024, 1, 1, hh, mm, whole, int(round((ss - whole) * 1e6)), tzinfo=timezone.utc)


REGISTRY = [("h3", "humidity", 47.0, 1.0), ("p1", "pressure", 46.0, 0.0)]
# (id, sensor_id, type, ts, value, latitude, longitude)
READINGS = [
    (1, "h1", "humidity", at(10, 0), 40.0, 48.0, 2.0),
    (2, "h1", "humidity", at(10, 1), 35.0, 48.0, 2.0),
    (3, "h1", "humidity", at(10, 2), 30.0, 48.0, 2.0),
    (4, "h1", "humidity", at(10, 3), 25.0, 48.0, 2.0),
    (5, "h1", "humidity", at(10, 4), 20.0, 48.0, 2.0),
    (6, "t1", "temperature", at(10, 29, 59.9), 21.5, 50.0, 4.0),
    (7, "h2", "humidity", at(10, 30), 10.0, 49.0, 3.0),
    (8, "h2", "humidity", at(10, 30), 30.0, 49.0, 3.0),
    (9, "h1", "temperature", at(10, 40), 10.0, 48.5, 2.5),
    (10, "h1", "humidity", at(10, 35), 70.0, 48.25, 2.25),
]
ORPHAN = (0, "gone", at(9, 0), 99.0)
AS_OF = at(11, 0)
TTL = timedelta(minutes=30)


def frames(spark):
    """(stored registry, readings, registry after readings, measurements)."""
    from sensorflow.operators import ingest

    registry = spark.createDataFrame(REGISTRY, schemas.SENSORS)
    readings = spark.createDataFrame(READINGS, schemas.READINGS)
    sensors = ingest.upsert_sensors(registry, readings)
    measurements = spark.createDataFrame(
        [ORPHAN] + [(r[0], r[1], r[3], r[4]) for r in READINGS], schemas.MEASUREMENTS)
    return registry, readings, sensors, measurements
