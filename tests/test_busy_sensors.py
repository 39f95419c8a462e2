"""A sensor that sends a large share of all readings is spread over many tasks,
and results stay whole where no table is small enough to be broadcast.

All readings are made up here: one busy sensor among calm ones.
"""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import positions, reports, summaries, watering

BUSY_ROWS = 20_000
#: No table is small enough for a broadcast that the code doesn't ask for.
SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark, changed):
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    """20,000 readings of ``busy`` and ten of each of 200 calm sensors."""
    calm = F.concat(F.lit("calm-"), (F.col("id") % 200).cast("string"))
    path = str(tmp_path_factory.mktemp("tables") / "readings")
    spark.range(0, BUSY_ROWS + 2000, 1, 8).select(
        "id", F.when(F.col("id") % 11 == 0, calm).otherwise("busy").alias("sensor_id"),
        F.timestamp_seconds(F.lit(1_760_000_000) + F.col("id") * 60).alias("ts"),
        (F.col("id") % 50).cast("double").alias("value")).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables") / "sensors")
    spark.createDataFrame([(name, "humidity", -1.0, 3.0) for name in ["busy", *[f"calm-{i}" for i in range(200)]]],
                          "sensor_id string, type string, latitude double, longitude double").write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("rows_per_block", [5000, 1_000_000])
def test_positions_of_a_busy_sensor(spark, registry, readings, rows_per_block):
    """The busy sensor moves with each reading; the registry holds another place."""
    moving = readings.select("sensor_id", "id", F.col("id").cast("double").alias("latitude"), F.lit(3.0).alias("longitude"))
    with settings(spark, SETTINGS):
        got = positions.position_history(registry, moving, rows_per_block).where("sensor_id = 'busy'").agg(
            F.count(F.lit(1)), F.max("version"), F.count_if(F.col("until_id").isNull())).first()
    assert tuple(got) == (BUSY_ROWS + 1, BUSY_ROWS + 1, 1)


def requests(sensors):
    return sensors.select(F.lit(1).cast("long").alias("request_id"), "sensor_id",
                          F.timestamp_seconds(F.lit(1_760_000_000)).alias("requested_at"), F.lit("ON").alias("command"))


#: Each takes the readings, the registry and the rows of a block.
CASES = {
    "rolling_mean": lambda m, s, n: reports.rolling_mean(reports.sensor_series(m, s), 5, n),
    "chart_series": lambda m, s, n: summaries.chart_series(m.withColumn("rolling_mean", F.col("value"))),
    "filter_measurements": lambda m, s, n: reports.filter_measurements(m, s),
    "clock_steps_back": lambda m, s, n: reports.clock_steps_back(m, n),
    "request_context": lambda m, s, n: watering.request_context(requests(s), m, rows_per_block=n),
    "threshold_backtest": lambda m, s, n: watering.threshold_backtest(s, m, n),
    "watering_periods": lambda m, s, n: watering.watering_periods(s, m, rows_per_block=n),
    "hysteresis_commands": lambda m, s, n: watering.hysteresis_commands(s, m, rows_per_block=n),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_join_gathers_the_readings_of_a_sensor(spark, registry, readings, name, capsys):
    """A shuffled join by sensor_id alone sends all readings of a sensor to one task."""
    with settings(spark, SETTINGS):
        CASES[name](readings, registry, 5000).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan
    assert not re.findall(r"SortMergeJoin \[sensor_id#\d+\]", plan)


def test_rolling_mean_of_a_busy_sensor_is_shared_by_tasks(spark, registry, readings):
    with settings(spark, SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        means = reports.rolling_mean(reports.sensor_series(readings, registry), 5, 2000).where("sensor_id = 'busy'")
        tasks = [r["count"] for r in means.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == BUSY_ROWS and max(tasks) < BUSY_ROWS
