"""The collector: decode the landed feed, quarantine bad messages, keep the
registry current and append the accepted readings as measurements."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ops
from ..operators import positions
from ..sources.store import REGISTRY, Store, new_store_root
from ..sources.tables import Tables


def ingest(store: Store, messages: DataFrame, batch_key: str) -> DataFrame:
    """Apply one batch of landed messages to ``store``; return what it appended.

    Writes, in this order: the quarantined messages, a new registry snapshot,
    then the accepted readings, and commits the three together, so that new
    readings never look like orphans and a failed batch leaves no trace. Each
    write is keyed by ``batch_key`` and skipped when already committed, so
    replaying a batch changes no table.
    """
    decoded = ops.decode_messages(ops.filter_topic(messages))
    # Only rejects are stored with their payload.
    decoded = decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with store.transaction():
            store.write_rejects(ops.as_rejects(decoded), batch_key)
            readings = ops.as_readings(decoded)
            registry_key = f"ingest:{batch_key}"
            if not store.committed(REGISTRY, registry_key):
                store.write_registry(ops.upsert_registry(store.registry(), readings), registry_key)
            store.append_measurements(readings.select("id", "sensor_id", "ts", "value"), batch_key)
    finally:
        decoded.unpersist()
    return store.measurement_batch(batch_key)


def open_store(spark: SparkSession, tables: Tables, name: str) -> Store:
    """A fresh store whose registry starts as the folder's sensors table."""
    store = Store(spark, new_store_root(spark, name))
    store.write_registry(tables.sensors(), "import")
    return store


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector job over the whole landed feed; returns the appended measurements."""
    tables = Tables(spark, tables_dir)
    store = open_store(spark, tables, "ingest")
    return ingest(store, tables.messages(decode=True), "feed")


def init_store(spark: SparkSession, root: str) -> Store:
    """Open the store at ``root``, creating an empty registry if it has none."""
    return Store(spark, root).init()


def init_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up a store that has a registry but no measurements table, twice: the
    rows of each table afterwards."""
    store = open_store(spark, Tables(spark, tables_dir), "init").init().init()
    tables = {"sensors": store.sensors(), "measurements": store.measurements()}
    counts = [table.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
              for name, table in tables.items()]
    return counts[0].union(counts[1])


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position that each sensor held, stored or reported by the feed.

    The accepted positions are written first, so that payloads are decoded once.
    """
    tables = Tables(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "positions"))
    reported = ops.decode_readings(tables.messages(decode=True)).select("sensor_id", "id", "latitude", "longitude")
    store.write_table("reported", reported, "feed")
    return positions.position_history(tables.sensors(), store.read_table("reported", reported.schema))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the landed feed that were delivered more than once."""
    return ops.duplicate_deliveries(Tables(spark, tables_dir).messages())


def moved_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sensors that the feed reports at another position."""
    tables = Tables(spark, tables_dir)
    return ops.moved_sensors(tables.sensors(), ops.decode_readings(tables.messages(decode=True)))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed message feed, every delivered row, with its fixed schema."""
    return Tables(spark, tables_dir).messages()


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed readings that arrive after a higher-seq reading of their sensor."""
    return ops.late_readings(ops.decode_readings(Tables(spark, tables_dir).messages(decode=True)))


def filter_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages inside the subscribed topic tree."""
    return ops.filter_topic(Tables(spark, tables_dir).messages())


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the accepted subscribed messages."""
    return ops.decode_readings(Tables(spark, tables_dir).messages(decode=True))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined subscribed messages with their reason."""
    return ops.rejected_messages(Tables(spark, tables_dir).messages(decode=True))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of quarantined message rows per reason."""
    return ops.reject_counts(Tables(spark, tables_dir).messages(decode=True))


def upsert_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry after the whole feed."""
    tables = Tables(spark, tables_dir)
    return ops.upsert_sensors(tables.sensors(), ops.decode_readings(tables.messages(decode=True)))


def new_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that the feed registers for the first time."""
    tables = Tables(spark, tables_dir)
    return ops.new_registrations(tables.sensors(), ops.decode_readings(tables.messages(decode=True)))


def type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings that disagree with their sensor's registry type."""
    tables = Tables(spark, tables_dir)
    return ops.type_conflicts(tables.sensors(), ops.decode_readings(tables.messages(decode=True)))


# Reference SQL (DuckDB, over views named after the tables).
READ_MESSAGES_SQL = "SELECT seq, received_at, topic, payload FROM messages"

FILTER_TOPIC_SQL = """
SELECT seq, received_at, topic, payload FROM messages
WHERE topic = 'wokwi/sensor' OR starts_with(topic, 'wokwi/sensor/')"""

DUPLICATE_DELIVERIES_SQL = """
SELECT seq, any_value(topic) AS topic, any_value(received_at) AS received_at, count(*)::BIGINT AS copies
FROM messages GROUP BY seq HAVING count(*) > 1"""
