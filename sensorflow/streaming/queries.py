"""Streaming jobs over a folder of landed message files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest as ingest_ops
from ..operators import irrigation, reports
from ..plans.collector import ingest
from ..sources.store import StaleRegistry, Store, new_store_root
from ..sources.tables import Tables, stream_messages

STREAM_COMMANDS = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("command", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
TYPE_STATS = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mean_value", T.DoubleType()), T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])
ROLLING = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("rolling_mean", T.DoubleType()), T.StructField("version", T.LongType()),
])
ATTEMPTS = 5  # of a micro-batch that meets other writers
ACTIVITY = T.StructType([
    T.StructField("sensor_id", T.StringType()),
])


def run_stream(stream: DataFrame, store: Store, name: str, each: Callable, mode: str = "append",
               processing_time: str | None = None):
    """Start ``stream`` with its progress kept in ``store``. Without a processing
    time it takes what has landed so far, and ends."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(each)
              .option("checkpointLocation", store.checkpoint(name)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def _computed_once(each: Callable) -> Callable:
    """``each`` over a stored micro-batch: using it several times then doesn't
    repeat the streaming aggregation behind it."""
    def run(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            each(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _summary_stream(readings: DataFrame, with_values: bool = False) -> DataFrame:
    """Running per-sensor state of the feed, order-free and mergeable: the
    latest reading by (ts, id), the first type and newest position by id and,
    optionally, count, sum, minimum and maximum of the values."""
    aggs = [
        F.max_by(F.struct("ts", "id", "value"), F.struct("ts", "id")).alias("latest"),
        F.min_by("type", "id").alias("first_type"), F.min("id").alias("first_id"),
        F.max_by(F.struct("latitude", "longitude"), "id").alias("position"),
        F.max("id").alias("last_id"),
    ]
    if with_values:
        aggs += [F.count("value").alias("n"), F.sum("value").alias("total"),
                 F.min("value").alias("low"), F.max("value").alias("high")]
    return readings.groupBy("sensor_id").agg(*aggs)


# -- collector ------------------------------------------------------------------

def run_ingest_stream(store: Store, landing: str, max_files_per_trigger: int = 1,
                      processing_time: str | None = None, after_batch: Callable | None = None):
    """The collector as a stream: every micro-batch is one :func:`ingest` call.

    A micro-batch whose registry was replaced meanwhile, by a cleanup for
    instance, is taken again on top of the new one.
    """
    feed = stream_messages(store.spark, landing, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int):
        for attempt in range(1, ATTEMPTS + 1):
            try:
                with store.transaction():
                    ingest(store, batch, f"stream-{batch_id}")
                    if after_batch:
                        after_batch(store, batch, batch_id)
                return
            except StaleRegistry:
                if attempt == ATTEMPTS:
                    raise

    return run_stream(feed, store, "ingest", each, processing_time=processing_time)


def ingest_stream(spark: SparkSession, tables_dir: str, landing: str,
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Run the collector stream over ``landing`` from the folder's registry;
    returns every measurement it appended."""
    store = Store(spark, new_store_root(spark, "ingest-stream"))
    store.write_registry(Tables(spark, tables_dir).sensors(), "import")
    run_ingest_stream(store, landing, max_files_per_trigger)
    return store.measurements()


# -- controller -----------------------------------------------------------------

def run_command_stream(store: Store, landing: str, threshold: float = irrigation.DEFAULT_THRESHOLD,
                       max_files_per_trigger: int = 1, processing_time: str | None = "10 seconds"):
    """Re-decide every sprinkler after each micro-batch and write the full
    command set as one cycle. The per-sensor state lives in the streaming
    aggregation, so late readings still count by time."""
    readings = ingest_ops.decode_readings(stream_messages(store.spark, landing, max_files_per_trigger))
    initial = store.registry()

    def each(summary: DataFrame, batch_id: int):
        registry = ingest_ops.merge_summary(initial, summary)
        latest = summary.select("sensor_id", F.col("latest.value").alias("value"))
        commands = irrigation.commands_from_latest(irrigation.sprinklers(registry), latest, threshold)
        store.write_commands(commands, f"cycle-{batch_id:012d}")

    return run_stream(_summary_stream(readings), store, "commands", _computed_once(each), "complete", processing_time)


def stream_commands(spark: SparkSession, tables_dir: str, landing: str,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Final command set of the control stream over ``landing``."""
    store = Store(spark, new_store_root(spark, "command-stream"))
    store.write_registry(Tables(spark, tables_dir).sensors(), "import")
    run_command_stream(store, landing, max_files_per_trigger=max_files_per_trigger, processing_time=None)
    cycle = store.last_cycle()
    if cycle is None:
        return spark.createDataFrame([], STREAM_COMMANDS)
    return store.commands(cycle, STREAM_COMMANDS)


# -- per-type statistics --------------------------------------------------------

def run_type_stats_stream(store: Store, landing: str, history: DataFrame,
                          max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Keep per-type statistics over stored history plus the feed.

    The history is summed per sensor once; each micro-batch merges those sums
    with the feed's running per-sensor sums and rolls them up by the current
    registry type, so a type change moves a sensor's whole history.
    """
    store.write_table("history_counts", reports.per_sensor_counts(history), "history")
    counts_schema = T.StructType([
        T.StructField("sensor_id", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType())])
    base = store.read_table("history_counts", counts_schema, "history")
    initial = store.registry()
    readings = ingest_ops.decode_readings(stream_messages(store.spark, landing, max_files_per_trigger))

    def each(summary: DataFrame, batch_id: int):
        registry = ingest_ops.merge_summary(initial, summary)
        counts = (base.unionByName(summary.select("sensor_id", "n", "total", "low", "high"))
                  .groupBy("sensor_id")
                  .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                       F.min("low").alias("low"), F.max("high").alias("high")))
        stats = reports.type_stats_from_counts(counts, registry)
        store.write_table("type_stats", stats, f"batch-{batch_id:012d}", replace=True)

    return run_stream(_summary_stream(readings, with_values=True), store, "type-stats", _computed_once(each),
                "complete", processing_time)


def stream_type_stats(spark: SparkSession, tables_dir: str, landing: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Per-type statistics after the whole feed in ``landing`` is consumed."""
    t = Tables(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "type-stats-stream"))
    store.write_registry(t.sensors(), "import")
    run_type_stats_stream(store, landing, t.measurements(), max_files_per_trigger)
    return store.read_table("type_stats", TYPE_STATS)


# -- rolling mean ---------------------------------------------------------------

TAILS = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("value", T.DoubleType()),
])


def _last_rows(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest ids of each sensor."""
    newest = Window.partitionBy("sensor_id").orderBy(F.col("id").desc())
    return (rows.withColumn("_r", F.row_number().over(newest))
            .where(F.col("_r") <= k).select("sensor_id", "id", "value"))


def run_rolling_stream(store: Store, landing: str, n: int = 5, max_files_per_trigger: int = 1,
                       processing_time: str | None = None):
    """Keep every sensor's ``n``-reading rolling mean current, in id order.

    State per sensor is its tail: the ``n - 1`` readings with the highest ids.
    When a micro-batch brings a sensor only readings newer than its tail, the
    means come from the tail and the new readings alone. When it brings an
    older reading, the rows from that reading onward are recomputed from the
    stored readings of that sensor, with the ``n - 1`` rows before it as
    context. Changed rows are written as a new version; the tails as well.
    """
    def each(batch: DataFrame, batch_id: int):
        key = f"batch-{batch_id:012d}"
        if store.committed("rolling", key):
            return
        with store.transaction():
            _rolling_batch(batch, batch_id, key)

    def _rolling_batch(batch: DataFrame, batch_id: int, key: str):
        new = ingest_ops.decode_readings(batch).select("id", "sensor_id", "ts", "value")
        store.append_measurements(new, key)
        fresh = store.measurement_batch(key)
        tails = store.read_table("rolling_tails", TAILS)
        newest = tails.groupBy("sensor_id").agg(F.max("id").alias("_top"))
        dirty = (fresh.groupBy("sensor_id").agg(F.min("id").alias("_from"))
                 .join(newest, "sensor_id", "left")
                 .withColumn("_late", F.coalesce(F.col("_from") <= F.col("_top"), F.lit(False))))
        in_order = dirty.where(~F.col("_late")).select("sensor_id", "_from")
        late = dirty.where(F.col("_late")).select("sensor_id", "_from")

        context = (reports.join_sensors(fresh, in_order)
                   .unionByName(tails.join(in_order, "sensor_id"), allowMissingColumns=True))
        if late.take(1):
            stored = reports.join_sensors(store.measurements(), late)
            before = Window.partitionBy("sensor_id").orderBy(F.col("id").desc())
            floor = (stored.where(F.col("id") < F.col("_from"))
                     .withColumn("_r", F.row_number().over(before)).where(F.col("_r") <= n - 1)
                     .groupBy("sensor_id").agg(F.min("id").alias("_floor")))
            suffix = (reports.join_sensors(stored, floor, "left")
                      .where(F.col("id") >= F.coalesce(F.col("_floor"), F.col("_from")))
                      .drop("_floor"))
            context = context.unionByName(suffix, allowMissingColumns=True)
        context = context.select("id", "sensor_id", "ts", "value", "_from")
        means = reports.rolling_mean(context, n)
        changed = means.where(F.col("id") >= F.col("_from")).select(
            "id", "sensor_id", "ts", "value", "rolling_mean", F.lit(batch_id).cast("long").alias("version"))
        store.write_table("rolling", changed, key)
        kept = tails.join(dirty.select("sensor_id"), "sensor_id", "left_anti")
        store.write_table("rolling_tails", kept.unionByName(_last_rows(context, n - 1)), key)

    return run_stream(stream_messages(store.spark, landing, max_files_per_trigger), store, "rolling",
                each, processing_time=processing_time)


def rolling_result(store: Store) -> DataFrame:
    """Current rolling means: each row from the newest version that holds it."""
    versions = store.read_versions("rolling", ROLLING)
    newest = Window.partitionBy("sensor_id", "id")
    return (versions.withColumn("_v", F.max("version").over(newest))
            .where(F.col("version") == F.col("_v")).drop("_v", "version"))


def stream_rolling_mean(spark: SparkSession, tables_dir: str, landing: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Rolling means of every accepted feed reading after ``landing`` is consumed."""
    store = Store(spark, new_store_root(spark, "rolling-stream"))
    run_rolling_stream(store, landing, max_files_per_trigger=max_files_per_trigger)
    return rolling_result(store)


# -- retention inside the collector ----------------------------------------------
