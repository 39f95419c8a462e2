"""Summaries of the stored history that a dashboard draws: typical ranges, fair
hourly means and thinned charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import utc_date
from .reports import ROWS_PER_BLOCK, join_sensors, with_previous
from .watering import one_per_moment

#: Size of a day's sketch; ranks are then right within about half a percentage point.
SKETCH_SIZE = 800
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
HOUR = 3_600_000_000
CHART_SLOTS = 1000


def daily_sketches(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """``type, day, n, sketch``: the readings of each registry type and UTC day as
    a quantile sketch of bounded size. Readings without a time are left out."""
    return (measurements.where(F.col("ts").isNotNull()).join(sensors.select("sensor_id", "type"), "sensor_id")
            .groupBy("type", utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def value_quantiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """``type, day, n, p10, p50, p90`` over each day and the ``days - 1`` before it,
    for days with readings, from :func:`daily_sketches` alone."""
    served = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    merged = (sketches.select("*", served).groupBy("type", F.date_add("day", F.col("later")).alias("day"))
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
                   F.min("later").alias("age")))
    return merged.where("age = 0").select(
        "type", "day", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
                              for name, q in QUANTILES.items()])


def time_weighted_hours(sensors: DataFrame, measurements: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``type, hour, held_hours, mean_value``: means in which each reading weighs as
    long as it held, which is until its sensor's next one.

    A reading that holds over the end of an hour counts in each hour for its time
    there. Times are summed up per sensor and hour before the registry is joined.
    """
    known = join_sensors(measurements, sensors.select("sensor_id"), "left_semi")
    held = (with_previous(one_per_moment(known), "ts", rows_per_block, "unix_micros(ts)").where("previous is not null")
            .select("sensor_id", F.unix_micros("previous.ts").alias("since"), F.unix_micros("ts").alias("until"),
                    "previous.value"))
    first, last = F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR)
    parts = held.select("*", F.explode(F.sequence(first, last)).alias("hour")).withColumn(
        "held", F.least("until", (F.col("hour") + 1) * HOUR) - F.greatest("since", F.col("hour") * HOUR))
    hourly = parts.groupBy("sensor_id", "hour").agg(
        F.sum("held").alias("held"), F.sum(F.col("value") * F.col("held")).alias("weighted"))
    return (hourly.join(sensors.select("sensor_id", "type"), "sensor_id").groupBy("type", "hour")
            .agg((F.sum("held") / HOUR).alias("held_hours"), (F.sum("weighted") / F.sum("held")).alias("mean_value"))
            .select("type", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "held_hours", "mean_value"))


def chart_series(series: DataFrame, slots: int = CHART_SLOTS) -> DataFrame:
    """``series`` (``id, sensor_id, ts, value, rolling_mean``) thinned for a chart of
    ``slots`` pixels: of each pixel's readings the first, last, lowest and highest
    stay, so no peak is lost and a sensor has four rows a pixel at most.
    """
    timed = series.where(F.col("ts").isNotNull() & F.col("sensor_id").isNotNull()).select(
        "id", "sensor_id", "ts", "value", "rolling_mean")
    spans = timed.groupBy("sensor_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    slot = F.when(F.col("first") == F.col("last"), 0).when(F.col("ts") == F.col("last"), slots - 1).otherwise(
        F.expr(f"({slots} * (unix_micros(ts) - unix_micros(first))) div (unix_micros(last) - unix_micros(first))"))
    place, row = [F.col("ts"), F.col("id")], F.struct("id", "ts", "value", "rolling_mean")
    has_value = lambda key: F.when(F.col("value").isNotNull(), key)
    kept = join_sensors(timed, spans).withColumn("slot", slot.cast("int")).groupBy("sensor_id", "slot").agg(
        F.min_by(row, F.struct(*place)).alias("a"), F.max_by(row, F.struct(*place)).alias("b"),
        F.min_by(row, has_value(F.struct("value", *place))).alias("c"),
        F.min_by(row, has_value(F.struct(-F.col("value"), *place))).alias("d"))
    return (kept.select("sensor_id", "slot", F.explode(F.array_distinct(F.array_compact(F.array("a", "b", "c", "d")))).alias("r"))
            .select("r.id", "sensor_id", "slot", "r.ts", "r.value", "r.rolling_mean"))
