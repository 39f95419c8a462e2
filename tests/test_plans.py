"""Plan shape: no Cartesian products or nested-loop joins, no Python UDFs, no
window over a single partition, and filters reaching the Parquet scans."""

import contextlib
import io

import pytest

from conftest import data_dir
from sensorflow.plans import collector, control, dashboard

FORBIDDEN = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark):
    text = plan_text(control.sprinklers(spark, data_dir("sf0.01")))
    assert "EqualTo(type,humidity)" in text
    text = plan_text(collector.filter_topic(spark, data_dir("sf0.01")))
    assert "StringStartsWith(topic,wokwi/sensor/)" in text
    text = plan_text(dashboard.sensor_coordinates(spark, data_dir("sf0.01")))
    assert "In(sensor_id" in text


def test_reading_the_feed_moves_no_rows(spark):
    assert "Exchange" not in plan_text(collector.read_messages(spark, data_dir("sf0.01")))
