"""Humidity of the next day, from each sprinkler's stored history.

Humidity swings once a day around a sprinkler's own level, at its own hours. The
swing is fitted by least squares from a few sums per sprinkler, so the history is
read once and a large sensor costs no more than others. All sprinklers share one
estimate of how far humidity swings and how much single readings scatter. It
holds back the fit of a sprinkler with few readings, which would otherwise follow
their scatter.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import as_utc
from .irrigation import sprinklers

DAY = 86_400


def daily_sums(readings: DataFrame) -> DataFrame:
    """Per sensor: mean value, and the joint variations of the value with a daily
    cosine and sine, each summed over the sensor's readings."""
    angle = F.pmod(F.unix_micros("ts") / 1e6, F.lit(float(DAY))) * (2 * math.pi / DAY)
    waves = readings.select("sensor_id", F.col("value").alias("v"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    joint = {a + b: F.covar_pop(a, b) * F.count(F.lit(1)) for a, b in ("cc", "ss", "cs", "vc", "vs", "vv")}
    return waves.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("v"), F.avg("c").alias("c"), F.avg("s").alias("s"),
        *[total.alias(name) for name, total in joint.items()])


def fit_swing(sums: DataFrame, hold: float) -> DataFrame:
    """Adds ``level``, ``cosine`` and ``sine``, fitted as if ``hold`` readings at
    each of the two had shown no swing."""
    cc, ss = F.col("cc") + hold, F.col("ss") + hold
    det = cc * ss - F.col("cs") * F.col("cs")
    cosine = (ss * F.col("vc") - F.col("cs") * F.col("vs")) / det
    sine = (cc * F.col("vs") - F.col("cs") * F.col("vc")) / det
    return sums.withColumns({"cosine": cosine, "sine": sine}).withColumn(
        "level", F.col("v") - F.col("cosine") * F.col("c") - F.col("sine") * F.col("s"))


def shared_hold(sums: DataFrame) -> float:
    """The scatter of single readings relative to the swing, over all sensors."""
    scatter = F.col("vv") - F.col("cosine") * F.col("vc") - F.col("sine") * F.col("vs")
    swing = (F.col("cosine") ** 2 + F.col("sine") ** 2) / 2
    total = (fit_swing(sums.where("n > 10"), 0.01)
             .agg((F.sum(scatter) / F.sum(F.col("n") - 3)).alias("scatter"),
                  (F.sum(swing * F.col("n")) / F.sum("n")).alias("swing")).first())
    return min(100.0, max(0.01, total.scatter / total.swing)) if total.swing else 1.0


def humidity_forecast(sensors: DataFrame, measurements: DataFrame, day: datetime) -> DataFrame:
    """``sensor_id, hour, predicted`` for the 24 hours from ``day``, for every
    sprinkler with an earlier reading. Later readings are never used."""
    start = as_utc(day)
    known = (measurements.where((F.col("ts") < F.lit(start)) & F.col("value").isNotNull())
             .join(sprinklers(sensors).select("sensor_id"), "sensor_id", "left_semi"))
    sums = daily_sums(known)
    fitted = fit_swing(sums, shared_hold(sums))
    hours = F.array(*[F.struct(F.lit(start + timedelta(hours=h)).alias("hour"),
                               F.lit(math.cos(2 * math.pi * (h + 0.5) / 24)).alias("c_"),
                               F.lit(math.sin(2 * math.pi * (h + 0.5) / 24)).alias("s_")) for h in range(24)])
    return fitted.select("sensor_id", "level", "cosine", "sine", F.inline(hours)).select(
        "sensor_id", "hour", (F.col("level") + F.col("cosine") * F.col("c_") + F.col("sine") * F.col("s_")).alias("predicted"))
