"""Readers of the source tables, always with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..functions.clock import parse_clock_text


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A feed landed as a few large files with one row group each is read by a
    few tasks only, and decoding its JSON payloads after the scan would then
    run on those few cores. A round-robin exchange fans it out first. Scans
    that already have enough partitions are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed message feed: ``seq, received_at, topic, payload``."""
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """The message feed as a stream of landed Parquet files.

    ``max_files_per_trigger`` bounds a micro-batch; ``glob`` restricts the
    files picked up in ``path`` (for example one table among several).
    """
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_sensors(spark: SparkSession, path: str) -> DataFrame:
    """A sensor registry table: ``sensor_id, type, latitude, longitude``."""
    return spark.read.schema(schemas.SENSORS).parquet(path)


def read_stored_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Stored history as the collector wrote it, with its clock as text."""
    return spark.read.schema(schemas.STORED_MEASUREMENTS).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Operators' valve requests."""
    return spark.read.schema(schemas.REQUESTS).parquet(path)


def typed_measurements(stored: DataFrame) -> DataFrame:
    """Stored history with its clock text parsed into a UTC ``ts``.

    Every row is kept: text that is not an ISO 8601 date-time gives a null ts.
    """
    return stored.select("id", "sensor_id", parse_clock_text(stored["timestamp"]).alias("ts"), "value")


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Stored history typed on the fly: ``id, sensor_id, ts, value``."""
    return typed_measurements(read_stored_measurements(spark, path))


class Tables:
    """The four tables of a folder holding one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def messages(self, decode: bool = False) -> DataFrame:
        """The landed feed. With ``decode``, a feed of few files is spread over
        all cores, for jobs that parse its payloads."""
        messages = read_messages(self.spark, self.path("messages"))
        return spread(messages) if decode else messages

    def sensors(self) -> DataFrame:
        return read_sensors(self.spark, self.path("sensors"))

    def measurements(self) -> DataFrame:
        return read_measurements(self.spark, self.path("measurements"))

    def stored_measurements(self) -> DataFrame:
        return read_stored_measurements(self.spark, self.path("measurements"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("requests"))
