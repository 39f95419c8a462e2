"""Several writers of one store, and the files that a batch leaves."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.plans.collector import ingest
from sensorflow.sources.store import StaleRegistry, Store, new_store_root

NOON = datetime(2025, 11, 1, 12, tzinfo=timezone.utc)


def _messages(spark, *readings):
    """A made-up feed: sequence number and sensor, one minute apart."""
    return spark.createDataFrame(
        [(seq, NOON + timedelta(minutes=seq), "wokwi/sensor/humidity", bytearray(
            f'{{"sensor_id":"{sensor}","type":"humidity","value":1,"latitude":48,"longitude":2}}'.encode()))
         for seq, sensor in readings], schemas.MESSAGES)


def _sensors(store):
    return {r.sensor_id for r in store.sensors().collect()}


def test_a_registry_built_on_an_old_one_is_refused(spark):
    one, other = (Store(spark, root) for root in [new_store_root(spark, "t-stale")] * 2)
    one.init()
    with pytest.raises(StaleRegistry), one.transaction():
        ingest(one, _messages(spark, (1, "a")), "batch")
        ingest(other, _messages(spark, (2, "b")), "other")
    assert _sensors(one) == {"b"}
    ingest(one, _messages(spark, (1, "a")), "batch")
    assert _sensors(one) == {"a", "b"}
    assert one.measurements().count() == 2


def test_a_date_gets_few_files(spark):
    store = Store(spark, new_store_root(spark, "t-files"))
    rows = spark.range(0, 4000, numPartitions=40).select(
        "id", F.lit("s").alias("sensor_id"), F.lit(0.5).alias("value"),
        F.timestamp_seconds(F.lit(1_761_955_200) + F.col("id") % 4 * 86_400).alias("ts"))
    store.append_measurements(rows, "batch")
    files = store.measurements().select(F.input_file_name().alias("file")).distinct().count()
    assert store.measurements().count() == 4000 and files <= 8
