"""Collector operators: topic filter, payload decoding, quarantine and the
registry upsert.

A sensor's type is fixed by its first accepted reading (lowest seq) and its
position follows its newest one (highest seq). Repeated deliveries share their
seq and are identical, so they never change the registry, but each delivered
row is stored as a reading.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import decode_parsed, parse_payload
from ..functions.topics import SENSOR_TOPIC, in_topic_tree
from .reports import ROWS_PER_BLOCK, sensor_blocks

MESSAGE_COLUMNS = ("seq", "received_at", "topic", "payload")
READING_COLUMNS = ("id", "sensor_id", "type", "ts", "value", "latitude", "longitude")


def filter_topic(messages: DataFrame, root: str = SENSOR_TOPIC) -> DataFrame:
    """Messages in the subscribed topic tree ``root/#``; the payload is not read."""
    return messages.where(in_topic_tree(F.col("topic"), root))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message columns plus the decoded fields and ``reason`` (null = accepted)."""
    parsed = messages.select(*MESSAGE_COLUMNS, parse_payload(F.col("payload")).alias("_parsed"))
    decoded = parsed.select(*MESSAGE_COLUMNS, decode_parsed(F.col("_parsed")).alias("_decoded"))
    # Emitting the decoded fields through a generator keeps later filters on
    # them above this point, so each payload is parsed once, not once per
    # field the filter reads.
    return decoded.select(*MESSAGE_COLUMNS, F.inline(F.array(F.col("_decoded"))))


def as_readings(decoded: DataFrame) -> DataFrame:
    """Accepted rows of :func:`decode_messages` as readings: id = seq and
    ts = arrival time, since the payload carries no time."""
    return decoded.where(F.col("reason").isNull()).select(
        F.col("seq").alias("id"), "sensor_id", "type", F.col("received_at").alias("ts"),
        "value", "latitude", "longitude")


def as_rejects(decoded: DataFrame) -> DataFrame:
    """Rejected rows of :func:`decode_messages`, with their reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")


def decode_readings(messages: DataFrame, root: str = SENSOR_TOPIC) -> DataFrame:
    """Typed readings of the subscribed messages whose payload is accepted.

    One row per accepted message row; repeated deliveries stay repeated.
    """
    return as_readings(decode_messages(filter_topic(messages, root)))


def rejected_messages(messages: DataFrame, root: str = SENSOR_TOPIC) -> DataFrame:
    """Subscribed messages whose payload is refused, with the first reason."""
    return as_rejects(decode_messages(filter_topic(messages, root)))


def reject_counts(messages: DataFrame, root: str = SENSOR_TOPIC) -> DataFrame:
    """Number of rejected message rows per reason (reasons that occur)."""
    return rejected_messages(messages, root).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages that landed more than once: ``seq, topic, received_at, copies``.

    Copies share their seq and are identical, so one partial aggregation per
    seq finds them.
    """
    return (messages.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("topic").alias("topic"),
                 F.first("received_at").alias("received_at"))
            .where(F.col("copies") > 1)
            .select("seq", "topic", "received_at", F.col("copies").cast("long")))


def moved_sensors(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Registered sensors whose newest accepted reading puts them somewhere
    other than the registry's position, with both positions."""
    summary = reading_summary(reading_pairs(readings))
    return (sensors.join(summary, "sensor_id")
            .where((F.col("latitude") != F.col("position.latitude"))
                   | (F.col("longitude") != F.col("position.longitude")))
            .select("sensor_id", "type", "latitude", "longitude",
                    F.col("position.latitude").alias("new_latitude"),
                    F.col("position.longitude").alias("new_longitude")))


def reading_pairs(readings: DataFrame) -> DataFrame:
    """Readings summed up per (sensor_id, reported type).

    Partial aggregation runs before the shuffle, so a sensor that sends a large
    share of the feed costs one row per task, not one per reading.
    """
    return readings.groupBy("sensor_id", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.max_by(F.struct("latitude", "longitude"), "id").alias("position"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def reading_summary(pairs: DataFrame) -> DataFrame:
    """Per sensor: first type (lowest id), newest position (highest id),
    first and last id and time, and the number of readings."""
    return pairs.groupBy("sensor_id").agg(
        F.min_by("type", "first_id").alias("first_type"),
        F.min("first_id").alias("first_id"),
        F.max_by("position", "last_id").alias("position"),
        F.max("last_id").alias("last_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("n"),
    )


def _registry_columns(registry: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in ("sensor_id", "type", "latitude", "longitude")]
    for extra in ("type_seq", "position_seq"):
        cols.append(F.col(extra) if extra in registry.columns else F.lit(None).cast("long").alias(extra))
    return registry.select(*cols)


def merge_summary(registry: DataFrame, summary: DataFrame, keep: tuple = ()) -> DataFrame:
    """Registry after a feed summarised by :func:`reading_summary`.

    New sensors are added with their first type and newest position; known
    sensors keep their type and move to the newest reported position. The
    bookkeeping columns ``type_seq`` and ``position_seq`` make the result the
    same whether the feed is applied at once or in pieces in any order.
    Columns of the summary named in ``keep`` are carried along.
    """
    reg = _registry_columns(registry).alias("r")
    feed = summary.select("sensor_id", "first_type", "first_id", "position", "last_id", *keep).alias("f")
    joined = reg.join(feed, F.col("r.sensor_id") == F.col("f.sensor_id"), "full_outer")
    known = F.col("r.sensor_id").isNotNull()
    fed = F.col("f.sensor_id").isNotNull()
    # A sensor first registered by the feed takes the type of its lowest-seq
    # reading, even when that reading arrives in a later batch.
    earlier = fed & F.col("r.type_seq").isNotNull() & (F.col("f.first_id") < F.col("r.type_seq"))
    retype = ~known | earlier
    moved = fed & (F.col("r.position_seq").isNull() | (F.col("f.last_id") > F.col("r.position_seq")))
    return joined.select(
        F.coalesce(F.col("r.sensor_id"), F.col("f.sensor_id")).alias("sensor_id"),
        F.when(retype, F.col("f.first_type")).otherwise(F.col("r.type")).alias("type"),
        F.when(moved, F.col("f.position.latitude")).otherwise(F.col("r.latitude")).alias("latitude"),
        F.when(moved, F.col("f.position.longitude")).otherwise(F.col("r.longitude")).alias("longitude"),
        F.when(retype, F.col("f.first_id")).otherwise(F.col("r.type_seq")).alias("type_seq"),
        F.when(moved, F.col("f.last_id")).otherwise(F.col("r.position_seq")).alias("position_seq"),
        *[F.col(f"f.{c}").alias(c) for c in keep],
    )


def upsert_registry(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry after ``readings``, keeping the bookkeeping columns."""
    return merge_summary(registry, reading_summary(reading_pairs(readings)))


def upsert_sensors(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry after the feed: ``sensor_id, type, latitude, longitude``."""
    return upsert_registry(sensors, readings).select("sensor_id", "type", "latitude", "longitude")


def new_registrations(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Sensors that the feed registers for the first time, with their first
    type, newest position, first and last arrival and number of readings."""
    summary = reading_summary(reading_pairs(readings))
    return summary.join(sensors.select("sensor_id"), "sensor_id", "left_anti").select(
        "sensor_id", F.col("first_type").alias("type"),
        F.col("position.latitude").alias("latitude"), F.col("position.longitude").alias("longitude"),
        "first_seen", "last_seen", F.col("n").cast("long").alias("n"))


def type_conflicts(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Accepted readings whose reported type differs from the type their
    sensor keeps in the registry after the feed, counted per pair.

    The feed is summed once per (sensor, type); a known sensor keeps its stored
    type, a new one takes the type of its lowest-id pair, found with a window
    over the few pairs of each sensor.
    """
    pairs = readings.groupBy("sensor_id", "type").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    per_sensor = Window.partitionBy("sensor_id")
    first = pairs.withColumn("first_type", F.min_by("type", "first_id").over(per_sensor))
    known = sensors.select("sensor_id", F.col("type").alias("stored_type"))
    labelled = first.join(known, "sensor_id", "left").withColumn(
        "registered_type", F.coalesce(F.col("stored_type"), F.col("first_type")))
    return (labelled.where(F.col("type") != F.col("registered_type"))
            .select("sensor_id", "registered_type", F.col("type").alias("reported_type"),
                    F.col("n").cast("long").alias("n")))


def late_readings(readings: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Readings that arrive after a higher-seq reading of the same sensor has
    already arrived: ``sensor_id, id, ts, overtaken_by, overtaken_at,
    delay_seconds``.

    ``overtaken_by`` is the highest id of the sensor that arrived strictly
    earlier, ``overtaken_at`` its arrival and ``delay_seconds`` how long after
    it this reading arrived; this is the lateness a stream keyed by seq must
    absorb. Every delivered row is checked, so a late copy appears twice.

    The arrivals of a sensor with more than ``rows_per_block`` rows are cut into
    time ranges; inside a range a running maximum over the earlier rows is
    taken, and the newest reading of the sensor's earlier ranges is carried in
    by aggregation, so such a sensor is spread over many tasks.
    """
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()).select(
        "sensor_id", "id", "ts")
    newest = F.struct(F.col("id").alias("id"), F.col("ts").alias("ts"))
    blocked = sensor_blocks(rows, rows_per_block, key="unix_micros(ts)")
    before = Window.partitionBy("sensor_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (blocked.where("_cut").groupBy("sensor_id", "_block")
             .agg(F.max("id").alias("_top_id"), F.max_by("ts", "id").alias("_top_ts"))
             .select("sensor_id", "_block",
                     F.max(F.struct(F.col("_top_id").alias("id"), F.col("_top_ts").alias("ts")))
                     .over(before).alias("_carry")))
    blocked = blocked.join(carry, ["sensor_id", "_block"], "left")
    earlier = (Window.partitionBy("sensor_id", "_block").orderBy("ts", "id")
               .rowsBetween(Window.unboundedPreceding, -1))
    seen = F.greatest(F.col("_carry"), F.max(newest).over(earlier))
    late = blocked.select("sensor_id", "id", "ts", seen.alias("_seen")).where(F.col("_seen.id") > F.col("id"))
    return late.select(
        "sensor_id", "id", "ts", F.col("_seen.id").alias("overtaken_by"),
        F.col("_seen.ts").alias("overtaken_at"),
        ((F.unix_micros("ts") - F.unix_micros("_seen.ts")) / F.lit(1_000_000.0)).alias("delay_seconds"))
