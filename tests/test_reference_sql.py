"""Every report and job that has reference SQL returns exactly its rows."""

import pytest

from conftest import assert_same_rows, data_dir, spark_rows, sql_rows
from sensorflow.plans import  dashboard


def test_rolling_mean_in_small_blocks_matches_reference_sql(spark):
    from sensorflow.operators import reports
    from sensorflow.sources.tables import Tables

    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    series = reports.sensor_series(t.measurements(), t.sensors())
    blocked = reports.rolling_mean(series, 5, rows_per_block=700)
    assert_same_rows(spark_rows(blocked), sql_rows(tables, dashboard.ROLLING_MEAN_SQL))


def test_clock_steps_back_in_small_blocks_matches_reference_sql(spark):
    from sensorflow.operators import reports
    from sensorflow.sources.tables import Tables

    tables = data_dir("sf0.01")
    blocked = reports.clock_steps_back(Tables(spark, tables).measurements(), rows_per_block=700)
    assert_same_rows(spark_rows(blocked), sql_rows(tables, dashboard.CLOCK_STEPS_BACK_SQL))
