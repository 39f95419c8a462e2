"""When the automatic rule would have watered, over the stored history.

A sprinkler's readings count in time order, each until the next one: the valve
is open while the value is below the threshold. Readings without a readable time
are left out, and of readings at the same time only the one with the highest id
counts. A missing value opens no valve.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.topics import valve_topic
from .irrigation import DEFAULT_THRESHOLD, OFF, ON, decide, sprinklers
from .reports import ROWS_PER_BLOCK, join_sensors, sensor_blocks, with_previous

HIGHEST_SETTING = 100


def one_per_moment(measurements: DataFrame) -> DataFrame:
    """Readings with a time; of a sensor's readings at the same time, that with
    the highest id: ``sensor_id, ts, value``."""
    return (measurements.where(F.col("ts").isNotNull())
            .groupBy("sensor_id", "ts").agg(F.max_by("value", "id").alias("value")))


def counted_readings(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """The readings that decide over a valve: ``sensor_id, ts, value``."""
    return one_per_moment(join_sensors(measurements, sprinklers(sensors).select("sensor_id"), "left_semi"))


def watering_periods(sensors: DataFrame, measurements: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each unbroken run of readings below the threshold: ``sensor_id,
    started_at, ended_at, n, min_value``; a run that is still open has no end.

    Every reading of a run, and the one that ends it, carries the run's start, so
    runs are summed up by aggregation. Large sensors are cut into blocks of time;
    the start of a run that began in an earlier block is carried over.
    """
    def dry(value: str):
        return F.coalesce(F.col(value) < F.lit(float(threshold)), F.lit(False))

    rows = with_previous(counted_readings(sensors, measurements), "ts", rows_per_block, "unix_micros(ts)").select(
        "sensor_id", "_block", "_cut", "ts", "value", dry("value").alias("on"), dry("previous.value").alias("was_on"))
    rows = rows.where("on or was_on").withColumn("start", F.when(F.col("on") & ~F.col("was_on"), F.col("ts")))
    earlier = Window.partitionBy("sensor_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where("_cut").groupBy("sensor_id", "_block").agg(F.max("start").alias("start"))
               .select("sensor_id", "_block", F.max("start").over(earlier).alias("carried")))
    so_far = (Window.partitionBy("sensor_id", "_block").orderBy("ts")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("begun", F.max("start").over(so_far)).join(F.broadcast(carried), ["sensor_id", "_block"], "left")
            .withColumn("started_at", F.coalesce("begun", "carried"))
            .groupBy("sensor_id", "started_at").agg(
                F.max(F.when(~F.col("on"), F.col("ts"))).alias("ended_at"),
                F.count_if("on").alias("n"),
                F.min(F.when(F.col("on"), F.col("value"))).alias("min_value")))


def threshold_backtest(sensors: DataFrame, measurements: DataFrame,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Hours and periods of watering at every threshold from 0 to 100:
    ``threshold, on_hours, periods``.

    A reading waters at every setting above its value, so readings are summed up
    by the lowest such setting first; only those few sums are spread over the
    settings. A period starts at a reading that waters where the one before
    doesn't.
    """
    def lowest(value: str):
        above = F.floor(F.greatest(F.col(value), F.lit(-1.0))).cast("int") + 1
        return F.when(F.col(value) < HIGHEST_SETTING, above).otherwise(HIGHEST_SETTING + 1)

    def share(setting, micros, periods):
        return F.struct(setting.alias("setting"), micros.cast("long").alias("micros"),
                        periods.cast("long").alias("periods"))

    rows = with_previous(counted_readings(sensors, measurements), "ts", rows_per_block, "unix_micros(ts)")
    now, before, zero = lowest("value"), lowest("previous.value"), F.lit(0)
    held = F.unix_micros("ts") - F.unix_micros("previous.ts")
    first = F.array(share(now, zero, F.lit(1)))
    later = F.array(share(now, zero, F.lit(1)), share(F.greatest(now, before), zero, F.lit(-1)),
                    share(before, held, zero))
    sums = (rows.select(F.inline(F.when(F.col("previous").isNull(), first).otherwise(later)))
            .where(F.col("setting") <= HIGHEST_SETTING)
            .groupBy("setting").agg(F.sum("micros").alias("micros"), F.sum("periods").alias("periods")))
    settings = sensors.sparkSession.range(HIGHEST_SETTING + 1).select(
        F.col("id").cast("int").alias("setting"), zero.cast("long").alias("micros"), zero.cast("long").alias("periods"))
    return (sums.unionByName(settings)
            .select(F.explode(F.sequence("setting", F.lit(HIGHEST_SETTING))).alias("threshold"), "micros", "periods")
            .groupBy("threshold").agg((F.sum("micros") / 3_600_000_000.0).alias("on_hours"),
                                      F.sum("periods").alias("periods")))


def hysteresis_commands(sensors: DataFrame, measurements: DataFrame, on_below: float = DEFAULT_THRESHOLD,
                        off_from: float = DEFAULT_THRESHOLD + 5, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Commands that don't flutter around one threshold: ``sensor_id, topic,
    command, switched_at, switches``.

    A sprinkler goes on below ``on_below`` and off from ``off_from``; readings
    between leave it as it is. It starts off. Each reading that asks for a state
    is compared with the last one that did, in its own block of time or, for a
    block's first, in the sensor's earlier blocks.
    """
    if off_from < on_below:
        raise ValueError("off_from must not lie below on_below")
    wanted = F.when(F.col("value") < on_below, True).when(F.col("value") >= off_from, False)
    rows = sensor_blocks(counted_readings(sensors, measurements), rows_per_block, "unix_micros(ts)").select(
        "sensor_id", "_block", "_cut", "ts", wanted.alias("wanted"))
    last_wanted = F.max_by("wanted", F.when(F.col("wanted").isNotNull(), F.col("ts")))
    earlier = Window.partitionBy("sensor_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.where("_cut").groupBy("sensor_id", "_block").agg(last_wanted.alias("wanted")).select(
        "sensor_id", "_block", F.last("wanted", ignorenulls=True).over(earlier).alias("carried"))
    before = (Window.partitionBy("sensor_id", "_block").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1))
    last = F.last("wanted", ignorenulls=True).over(before)
    state = F.coalesce("last", "carried", F.lit(False))
    switched = F.coalesce(F.col("wanted") != F.col("state"), F.lit(False))
    return (rows.repartition("sensor_id", "_block").withColumn("last", last)
            .join(F.broadcast(carried), ["sensor_id", "_block"], "left").withColumn("state", state).withColumn("switched", switched)
            .groupBy("sensor_id").agg(
                F.when(last_wanted, ON).otherwise(OFF).alias("command"),
                F.max(F.when(F.col("switched"), F.col("ts"))).alias("switched_at"),
                F.count_if("switched").alias("switches"))
            .select("sensor_id", valve_topic(F.col("sensor_id")).alias("topic"), "command", "switched_at", "switches"))


def request_context(requests: DataFrame, readings: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each request with the reading in force when it was made, and what the
    automatic rule would have done: ``reading_id, reading_ts, value, auto_command``
    are null where the sensor had no reading yet.

    Requests take their place among the sensor's readings in time order. Large
    sensors are cut into blocks of time; the newest reading of the earlier blocks
    is carried over.
    """
    asked = requests.select("sensor_id", F.col("requested_at").alias("ts"), F.struct(
        "request_id", "sensor_id", "requested_at", "command").alias("request"))
    known = (join_sensors(readings.where("ts is not null"), requests.select("sensor_id").distinct(), "left_semi")
             .select("sensor_id", "ts", F.struct("ts", "id", "value").alias("reading")))
    rows = sensor_blocks(known.unionByName(asked, allowMissingColumns=True), rows_per_block, "unix_micros(ts)")
    earlier = Window.partitionBy("sensor_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.where("_cut").groupBy("sensor_id", "_block").agg(F.max("reading").alias("newest")).select(
        "sensor_id", "_block", F.max("newest").over(earlier).alias("carried"))
    # Readings at the very moment of the request count.
    so_far = (Window.partitionBy("sensor_id", "_block").orderBy("ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.repartition("sensor_id", "_block").withColumn("newest", F.max("reading").over(so_far))
            .where("request is not null").join(F.broadcast(carried), ["sensor_id", "_block"], "left")
            .withColumn("in_force", F.greatest("newest", "carried")).select(
                "request.*", F.col("in_force.id").alias("reading_id"), F.col("in_force.ts").alias("reading_ts"),
                "in_force.value", F.when(F.col("in_force").isNotNull(), decide(F.col("in_force.value"), threshold))
                .alias("auto_command")))
