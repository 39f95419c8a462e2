"""Irrigation control: sprinklers, automatic and manual valve commands.

A sprinkler is a registered sensor whose type is exactly ``humidity``; its
valve listens on ``arrosage/commande/<sensor_id>``. The automatic rule opens a
valve when its sensor's latest reading is strictly below the threshold. A
manual request is obeyed when it is exactly ``ON`` or ``OFF`` and names a
sprinkler, and the newest one beats the automatic command.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.topics import valve_topic
from .reports import latest_readings
from .selection import filter_sensors

HUMIDITY = "humidity"
ON, OFF = "ON", "OFF"
AUTO, MANUAL = "auto", "manual"
DEFAULT_THRESHOLD = 30.0


def sprinklers(sensors: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """One valve per humidity sensor: ``sensor_id, latitude, longitude, topic``."""
    return (filter_sensors(sensors, types).where(F.col("type") == HUMIDITY)
            .select("sensor_id", "latitude", "longitude", valve_topic(F.col("sensor_id")).alias("topic")))


def decide(value, threshold: float) -> F.Column:
    """``ON`` strictly below the threshold, else ``OFF``."""
    return F.when(value < F.lit(float(threshold)), F.lit(ON)).otherwise(F.lit(OFF))


def commands_from_latest(valves: DataFrame, latest: DataFrame, threshold: float) -> DataFrame:
    """Automatic commands from a per-sensor latest reading table."""
    return valves.select("sensor_id", "topic").join(latest.select("sensor_id", "value"), "sensor_id") \
        .select("sensor_id", "topic", decide(F.col("value"), threshold).alias("command"),
                F.lit(AUTO).alias("origin"), "value")


def auto_commands(sensors: DataFrame, measurements: DataFrame,
                  types: Sequence[str] | None = None,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each sprinkler's command from its latest reading; none without readings.

    The latest reading is found per sensor before the join, so only one row
    per sensor meets the registry.
    """
    return commands_from_latest(sprinklers(sensors, types), latest_readings(measurements), threshold)


def manual_commands(sensors: DataFrame, requests: DataFrame,
                    types: Sequence[str] | None = None) -> DataFrame:
    """Valid operator requests for existing sprinklers, with or without readings."""
    valves = sprinklers(sensors, types).select("sensor_id", "topic")
    return (requests.where(F.col("command").isin(ON, OFF))
            .join(valves, "sensor_id")
            .select("request_id", "sensor_id", "requested_at", "command", "topic",
                    F.lit(MANUAL).alias("origin")))


def effective_commands(auto: DataFrame, manual: DataFrame) -> DataFrame:
    """The command each valve ends a cycle with.

    A manual request beats the automatic command; among requests the newest by
    ``requested_at`` wins, ties to the highest ``request_id``. One shuffle.
    """
    a = auto.select("sensor_id", "topic", "command", "origin",
                    F.lit(0).alias("_manual"), F.lit(None).cast("timestamp").alias("requested_at"),
                    F.lit(None).cast("long").alias("request_id"))
    m = manual.select("sensor_id", "topic", "command", "origin",
                      F.lit(1).alias("_manual"), "requested_at", "request_id")
    best = a.unionByName(m).groupBy("sensor_id").agg(F.max_by(
        F.struct("topic", "command", "origin"),
        F.struct("_manual", "requested_at", "request_id")).alias("c"))
    return best.select("sensor_id", "c.topic", "c.command", "c.origin")


def irrigation_commands(sensors: DataFrame, measurements: DataFrame, requests: DataFrame,
                        types: Sequence[str] | None = None,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Final commands of one control cycle: ``sensor_id, topic, command, origin``."""
    return effective_commands(auto_commands(sensors, measurements, types, threshold),
                              manual_commands(sensors, requests, types))


def mean_humidity_command(sensors: DataFrame, measurements: DataFrame,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One decision from the mean of the sprinklers' latest readings.

    No row when no sprinkler has a reading.
    """
    latest = auto_commands(sensors, measurements, None, threshold)
    return (latest.agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 0)
            .select("mean_value", decide(F.col("mean_value"), threshold).alias("command")))
