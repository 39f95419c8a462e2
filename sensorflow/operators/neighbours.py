"""Sprinklers whose sensor has gone quiet, decided by the nearest one that reports.

The nearest sensor may be next door or a continent away, so no fixed grid serves
all. Positions are put into cells of several sizes, each with the box that its
sensors really fill. Every quiet sprinkler starts with the few largest cells and
goes down to smaller ones. At each size only those cells stay that can still hold
the nearest sensor: their box begins no farther away than another box ends. So
each sprinkler meets a handful of cells, never all sensors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .irrigation import DEFAULT_THRESHOLD, decide, sprinklers

EARTH_RADIUS = 6_371_000.0
#: Binary digits of the cell numbers per axis, from the largest cells (16 by 16
#: on the globe) to the smallest (about two metres).
LEVELS = (4, 8, 12, 16, 20, 24)
AXES = ("x", "y", "z")
ROUNDING = 1e-12


def on_map(sensors: DataFrame) -> DataFrame:
    """Sensors at a position that exists."""
    return sensors.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def distance(a: str, b: str) -> Column:
    """Great-circle distance in metres between two structs of positions."""
    lat1, lat2 = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    north, east = F.sin((lat2 - lat1) / 2), F.sin((F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")) / 2)
    chord = north * north + F.cos(lat1) * F.cos(lat2) * east * east
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS)


def in_space(sensors: DataFrame) -> DataFrame:
    """Adds the position on a ball of radius 1, where nearness is a straight line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return sensors.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def cell(digits: int) -> Column:
    """Number of the cell that a position lies in."""
    def index(value, low, width):
        return F.least(F.floor((F.col(value) - low) / width * (1 << digits)), F.lit((1 << digits) - 1))
    return F.call_function("shiftleft", index("latitude", -90, 180.0), F.lit(digits)).bitwiseOR(index("longitude", -180, 360.0))


def nearest(seekers: DataFrame, targets: DataFrame) -> DataFrame:
    """``sensor_id, nearest_id, distance_m`` for each of ``seekers``, among
    ``targets`` (both ``sensor_id, latitude, longitude``). Of equally near
    targets the one with the smallest id is taken."""
    # Sensors at one place count as one, that with the smallest id.
    places = in_space(targets.groupBy("latitude", "longitude").agg(F.min("sensor_id").alias("nearest_id")))
    places = places.select("*", *[cell(digits).alias(f"cell{digits}") for digits in LEVELS])
    found = in_space(seekers.select("sensor_id", "latitude", "longitude")).withColumn("cell", F.lit(0).cast("long"))
    gap = lambda axis: F.greatest(F.col(f"{axis}_low") - F.col(axis), F.col(axis) - F.col(f"{axis}_high"), F.lit(0.0))
    reach = lambda axis: F.greatest(F.col(axis) - F.col(f"{axis}_low"), F.col(f"{axis}_high") - F.col(axis))
    above = F.lit(0).cast("long")
    for digits in LEVELS:
        boxes = places.groupBy(above.alias("cell"), F.col(f"cell{digits}").alias("inner")).agg(
            *[bound(axis).alias(f"{axis}_{name}") for axis in AXES for name, bound in (("low", F.min), ("high", F.max))])
        if digits == LEVELS[0]:
            boxes = F.broadcast(boxes)  # 256 rows at most
        near, far = (F.sqrt(reduce(Column.__add__, [side(axis) ** 2 for axis in AXES])) for side in (gap, reach))
        found = (found.join(boxes, "cell").select("sensor_id", "latitude", "longitude", *AXES, "inner",
                                                  near.alias("near"), far.alias("far"))
                 .withColumn("closest", F.min("far").over(Window.partitionBy("sensor_id")))
                 .where(F.col("near") <= F.col("closest") + ROUNDING)
                 .select("sensor_id", "latitude", "longitude", *AXES, F.col("inner").alias("cell")))
        above = F.col(f"cell{digits}")
    position = F.struct("latitude", "longitude")
    last = places.select(F.col(f"cell{LEVELS[-1]}").alias("cell"), "nearest_id", position.alias("target"))
    return (found.select("sensor_id", "cell", position.alias("own")).join(last, "cell")
            .groupBy("sensor_id").agg(F.min(F.struct(distance("own", "target").alias("distance_m"), "nearest_id")).alias("n"))
            .select("sensor_id", "n.nearest_id", "n.distance_m"))


def nearest_reporting_sensor(sensors: DataFrame, status: DataFrame, latest: DataFrame,
                             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Command of every sprinkler that doesn't report, from the nearest one that
    does: ``sensor_id, nearest_id, distance_m, value, command``.

    ``status`` and ``latest`` are the tables of :func:`retention.sensor_status`
    and :func:`reports.latest_readings`.
    """
    valves = on_map(sprinklers(sensors)).join(status.select("sensor_id", "status"), "sensor_id")
    found = nearest(valves.where("status != 'active'"), valves.where("status = 'active'"))
    readings = latest.select(F.col("sensor_id").alias("nearest_id"), "value")
    return found.join(readings, "nearest_id").select(
        "sensor_id", "nearest_id", "distance_m", "value", decide(F.col("value"), threshold).alias("command"))
