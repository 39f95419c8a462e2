"""Dashboard reports over the registry and the measurement history.

Every report reads the registry's current type and position for the whole
history of a sensor, and leaves out readings whose sensor is not registered.
Aggregations run per sensor first, so that the join with the registry and the
shuffle both scale with the number of sensors, not of readings.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .selection import filter_sensors, selected_sensors

#: Rows of one sensor that a task takes at most, where a step goes through a sensor's rows in order.
ROWS_PER_BLOCK = 250_000
SENSOR_COLUMNS = ("sensor_id", "type", "latitude", "longitude")
MEASUREMENT_COLUMNS = ("id", "sensor_id", "ts", "value")


def sensor_types(sensors: DataFrame) -> DataFrame:
    """Distinct registry types, exactly as stored."""
    return sensors.select("type").distinct()


def map_points(sensors: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Position of every sensor of the chosen types; the id selection plays no part."""
    return filter_sensors(sensors, types).select(
        F.col("sensor_id").cast("string"), F.col("type").cast("string"),
        F.col("latitude").cast("double"), F.col("longitude").cast("double"))


def sensor_coordinates(sensors: DataFrame, types: Sequence[str] | None = None,
                       ids: Sequence[str] | None = None) -> DataFrame:
    """Coordinate table of the selected sensors."""
    return selected_sensors(sensors, types, ids).select(*SENSOR_COLUMNS)


def map_centroid(sensors: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Mean position of the map points; no row when there are none."""
    return (filter_sensors(sensors, types)
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 0).select("latitude", "longitude"))


def map_center(sensors: DataFrame, types: Sequence[str] | None = None,
               ids: Sequence[str] | None = None) -> DataFrame:
    """Where the map opens.

    The position of the first listed id that is a sensor of the chosen types;
    the mean position of those sensors when no listed id is one (or the list
    is empty); the sensor with the smallest id when ``ids`` is None. No row
    when no sensor has a chosen type. One aggregation, no join.
    """
    candidates = filter_sensors(sensors, types)
    position = F.struct("latitude", "longitude")
    if ids is None:
        rank = F.col("sensor_id")
    else:
        listed = list(ids)
        rank = (F.array_position(F.array(*[F.lit(i) for i in listed]), F.col("sensor_id"))
                if listed else F.lit(None))
        rank = F.when(rank > 0, rank)
    picked = candidates.agg(
        F.min_by(position, rank).alias("_pick"),
        F.avg("latitude").alias("_lat"), F.avg("longitude").alias("_lon"),
        F.count(F.lit(1)).alias("_n"))
    has_pick = F.col("_pick").isNotNull()
    return picked.where(F.col("_n") > 0).select(
        F.when(has_pick, F.col("_pick.latitude")).otherwise(F.col("_lat")).alias("latitude"),
        F.when(has_pick, F.col("_pick.longitude")).otherwise(F.col("_lon")).alias("longitude"))


def filter_measurements(measurements: DataFrame, sensors: DataFrame,
                        types: Sequence[str] | None = None,
                        ids: Sequence[str] | None = None) -> DataFrame:
    """Stored readings of the selected registered sensors (the raw view)."""
    chosen = selected_sensors(sensors, types, ids).select("sensor_id")
    return join_sensors(measurements, chosen, "left_semi").select(*MEASUREMENT_COLUMNS)


def orphan_measurements(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings whose sensor is null or not registered, which reports leave out.

    Rows without a sensor id are orphans by definition and bypass the join, so
    they never pile up in the one partition that null keys hash to.
    """
    unnamed = measurements.where(F.col("sensor_id").isNull())
    unknown = (measurements.where(F.col("sensor_id").isNotNull())
               .join(sensors.select("sensor_id"), "sensor_id", "left_anti"))
    return unnamed.select(*MEASUREMENT_COLUMNS).unionByName(unknown.select(*MEASUREMENT_COLUMNS))


def join_sensors(readings: DataFrame, sensors: DataFrame, how: str = "inner",
                 rows_per_part: int = ROWS_PER_BLOCK) -> DataFrame:
    """``readings`` joined by ``sensor_id`` with a table of few rows a sensor.

    The readings of a sensor with more than ``rows_per_part`` of them are dealt
    over several parts by ``id``, and its rows of ``sensors`` are repeated for each
    part, so that no task gets all readings of a busy sensor.
    """
    parts = F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int")
    busy = F.broadcast(readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(parts.alias("_parts"))
                       .where(F.col("_parts") > 1))
    count = F.coalesce("_parts", F.lit(1))
    dealt = readings.join(busy, "sensor_id", "left").select(
        *readings.columns, F.pmod(F.xxhash64("id"), count).cast("int").alias("_part"))
    copies = sensors.join(busy, "sensor_id", "left").select(
        *sensors.columns, F.explode(F.sequence(F.lit(0), count - 1)).alias("_part"))
    return dealt.join(copies, ["sensor_id", "_part"], how).drop("_part")


def sensor_series(measurements: DataFrame, sensors: DataFrame,
                  types: Sequence[str] | None = None,
                  ids: Sequence[str] | None = None) -> DataFrame:
    """Each selected sensor's readings with its current type and position."""
    chosen = selected_sensors(sensors, types, ids).select(*SENSOR_COLUMNS)
    return join_sensors(measurements, chosen).select(
        *MEASUREMENT_COLUMNS, "type", "latitude", "longitude")


def per_sensor_counts(measurements: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum of the values of each reporting sensor."""
    return (measurements.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id")
            .agg(F.count("value").alias("n"), F.sum("value").alias("total"),
                 F.min("value").alias("low"), F.max("value").alias("high")))


def measurement_count(measurements: DataFrame, sensors: DataFrame,
                      types: Sequence[str] | None = None,
                      ids: Sequence[str] | None = None) -> DataFrame:
    """Number of selected readings; always one row."""
    counts = measurements.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"))
    chosen = selected_sensors(sensors, types, ids).select("sensor_id")
    return counts.join(chosen, "sensor_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))


def type_stats_from_counts(counts: DataFrame, sensors: DataFrame,
                           types: Sequence[str] | None = None,
                           extra_types: Sequence[str] = ()) -> DataFrame:
    """Per-type statistics from per-sensor partial sums (see :func:`type_stats`)."""
    chosen = filter_sensors(sensors, types).select("sensor_id", "type")
    rolled = counts.join(chosen, "sensor_id").groupBy("type").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"))
    spark = sensors.sparkSession
    if types is None:
        listed = sensor_types(sensors)
    else:
        listed = spark.createDataFrame([(t,) for t in types], "type string")
    if extra_types:
        listed = listed.unionByName(spark.createDataFrame([(t,) for t in extra_types], "type string"))
    listed = listed.distinct()
    out = listed.join(rolled, "type", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "type", n.alias("n"),
        F.when(n > 0, F.col("total") / n).cast("double").alias("mean_value"),
        F.col("min_value").cast("double"), F.col("max_value").cast("double"))


def type_stats(sensors: DataFrame, measurements: DataFrame,
               types: Sequence[str] | None = None, extra_types: Sequence[str] = ()) -> DataFrame:
    """Number, mean, minimum and maximum of all readings of each chosen type.

    A reading counts for its sensor's current registry type; the mean is over
    readings, not over sensors. Every listed type has a row, with ``n = 0``
    and nulls when it has no readings. ``types=None`` lists every registry
    type; ``extra_types`` are listed as well.
    """
    return type_stats_from_counts(per_sensor_counts(measurements), sensors, types, extra_types)


def hourly_type_stats(sensors: DataFrame, measurements: DataFrame,
                      types: Sequence[str] | None = None) -> DataFrame:
    """Number, mean, minimum and maximum of the readings of each type per UTC
    hour, by the registry's current type: the data of a per-type trend chart.

    Readings are summed per (sensor, hour) before the join with the registry.
    Readings without a time are left out.
    """
    hourly = (measurements.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
              .withColumn("hour", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600))
              .groupBy("sensor_id", "hour")
              .agg(F.count("value").alias("n"), F.sum("value").alias("total"),
                   F.min("value").alias("low"), F.max("value").alias("high")))
    chosen = filter_sensors(sensors, types).select("sensor_id", "type")
    return (hourly.join(chosen, "sensor_id").groupBy("type", "hour")
            .agg(F.sum("n").cast("long").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_value"),
                 F.min("low").alias("min_value"), F.max("high").alias("max_value")))


def latest_readings(measurements: DataFrame) -> DataFrame:
    """Each sensor's reading with the greatest ts, ties to the highest id.

    One partial and one final aggregation per sensor: a sensor holding a large
    share of the history never lands in a single task.
    """
    latest = (measurements.where(F.col("sensor_id").isNotNull())
              .groupBy("sensor_id")
              .agg(F.max_by(F.struct("id", "ts", "value"), F.struct("ts", "id")).alias("r")))
    return latest.select("sensor_id", "r.id", "r.ts", "r.value")


def rolling_mean(series: DataFrame, n: int = 5, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each row with the mean of its sensor's last ``n`` values in id order.

    The mean covers the row and the ``n - 1`` rows of the same sensor just
    before it by ``id``; it is null while fewer than ``n`` rows exist.

    A sensor with more than ``rows_per_block`` rows is cut into id blocks, so
    its history never lands in a single task. Each block is windowed on its own,
    after receiving the ``n - 1`` rows that precede it (its halo), found among
    the last rows of the sensor's earlier blocks. Other sensors are left whole.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    frame = Window.partitionBy("sensor_id", "_block").orderBy("id").rowsBetween(1 - n, 0)
    columns = series.columns
    blocked = sensor_blocks(series, rows_per_block).withColumn("_halo", F.lit(False))
    if n > 1:
        blocked = blocked.unionByName(_halo_rows(blocked.where("_cut"), n - 1), allowMissingColumns=True)
    windowed = blocked.repartition("sensor_id", "_block").select(
        "*", F.count(F.lit(1)).over(frame).alias("_k"), F.avg("value").over(frame).alias("_m"))
    return windowed.where(~F.col("_halo")).select(
        *columns, F.when(F.col("_k") == n, F.col("_m")).alias("rolling_mean"))


def sensor_blocks(rows: DataFrame, rows_per_block: int, key: str = "id") -> DataFrame:
    """``rows`` with ``_block``, which numbers ranges of the integer SQL
    expression ``key`` within each sensor, and ``_cut``, true for sensors that
    have several.

    Only sensors with more than ``rows_per_block`` rows are cut, at quantiles of
    their own keys, so an outlying key moves no border. The borders are found
    once, by aggregation, so every use of the result has the same blocks. They
    are about one number per ``rows_per_block`` rows and reach the rows by
    broadcast, which leaves a sensor's rows in the tasks they are in.
    """
    spark, rows_per_block = rows.sparkSession, max(1, rows_per_block)
    large = (rows.where("sensor_id is not null").groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > rows_per_block).collect())
    if not large:
        return rows.select("*", F.lit(0).alias("_block"), F.lit(False).alias("_cut"))
    blocks = max(2, math.ceil(max(r["_rows"] for r in large) / rows_per_block))
    wanted = spark.createDataFrame([(r["sensor_id"], max(2, math.ceil(r["_rows"] / rows_per_block))) for r in large],
                                   "sensor_id string, _wanted int")
    quantiles = F.percentile_approx(F.expr(key), [i / blocks for i in range(1, blocks)], 100 * blocks)
    # A sensor with fewer rows than the largest keeps as many borders as it needs.
    needed = F.expr(f"filter(_borders, (b, i) -> (i + 1) * _wanted div {blocks} > i * _wanted div {blocks})")
    found = (rows.join(F.broadcast(wanted), "sensor_id").groupBy("sensor_id", "_wanted")
             .agg(quantiles.alias("_borders")).select("sensor_id", needed.alias("_borders")))
    borders = spark.createDataFrame(found.collect(), "sensor_id string, _borders array<bigint>")
    passed = F.size(F.filter("_borders", lambda border: border < F.expr(key)))
    cut = F.col("_borders").isNotNull()
    return rows.join(F.broadcast(borders), "sensor_id", "left").select(
        *rows.columns, F.when(cut, passed).otherwise(0).alias("_block"), cut.alias("_cut"))


def with_previous(rows: DataFrame, order: str, rows_per_block: int = ROWS_PER_BLOCK, key: str | None = None) -> DataFrame:
    """``rows`` with ``previous``, the sensor's row just before by ``order`` as a
    struct (null for its first row), and ``_block`` and ``_cut`` of :func:`sensor_blocks`.

    ``key`` is ``order`` as an integer SQL expression where it is none itself. A
    block's first row takes its predecessor from the last row of the sensor's
    previous block, found by aggregation.
    """
    row = F.struct(*[c for c in rows.columns if c != "sensor_id"])
    blocked = sensor_blocks(rows, rows_per_block, key or order)
    per_sensor = Window.partitionBy("sensor_id").orderBy("_block")
    carry = (blocked.where("_cut").groupBy("sensor_id", "_block").agg(F.max_by(row, order).alias("_last"))
             .select("sensor_id", "_block", F.lag("_last").over(per_sensor).alias("_carry")))
    in_block = Window.partitionBy("sensor_id", "_block").orderBy(order)
    return (blocked.repartition("sensor_id", "_block").withColumn("_before", F.lag(row).over(in_block))
            .join(F.broadcast(carry), ["sensor_id", "_block"], "left")
            .select(*rows.columns, "_block", "_cut", F.coalesce("_before", "_carry").alias("previous")))


def clock_steps_back(measurements: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Stored readings whose time is earlier than that of the reading stored
    just before them for the same sensor (by id), with how far back in seconds.

    These are the places where the latest reading by time and the newest by
    storage order disagree: clocks set back, zone changes, late writes. Rows
    without a sensor id are left out; a row or predecessor without a time is
    never reported.
    """
    rows = measurements.where(F.col("sensor_id").isNotNull()).select("id", "sensor_id", "ts")
    seconds = (F.unix_micros("previous.ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return with_previous(rows, "id", rows_per_block).where(F.col("ts") < F.col("previous.ts")).select(
        "sensor_id", "id", "ts", F.col("previous.id").alias("previous_id"),
        F.col("previous.ts").alias("previous_ts"), seconds.alias("seconds_back"))


def _halo_rows(blocked: DataFrame, k: int) -> DataFrame:
    """For every (sensor, block), the ``k`` rows of that sensor just before the block."""
    last_first = Window.partitionBy("sensor_id", "_block").orderBy(F.col("id").desc())
    tails = (blocked.select("sensor_id", "_block", "id", "value").repartition("sensor_id", "_block")
             .withColumn("_r", F.row_number().over(last_first))
             .where(F.col("_r") <= k).drop("_r"))
    # Tail rows in id order per sensor; a block's halo is the k tail rows that
    # come right before the block's own first tail row.
    ordered = tails.withColumn(
        "_t", F.row_number().over(Window.partitionBy("sensor_id").orderBy("_block", "id")))
    starts = ordered.groupBy("sensor_id", "_block").agg(F.min("_t").alias("_first"))
    wanted = starts.select(
        "sensor_id", "_block",
        F.explode(F.sequence(F.col("_first") - k, F.col("_first") - 1)).alias("_t")
    ).where(F.col("_t") >= 1)
    return (wanted.join(ordered.select("sensor_id", "_t", "id", "value"), ["sensor_id", "_t"])
            .select("sensor_id", "_block", "id", "value", F.lit(True).alias("_halo")))
