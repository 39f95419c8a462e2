"""Summaries of the stored history for charts and panels."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, summaries
from ..sources.store import Store, new_store_root
from ..sources.tables import Tables
from .dashboard import ROLLING_MEAN_SQL, TYPED_HISTORY_CTE


def value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical range of each type over the last seven days, for every day.

    The daily summaries are stored first; the ranges come from them alone.
    """
    t = Tables(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "quantiles"))
    daily = summaries.daily_sketches(t.sensors(), t.measurements())
    store.write_table("daily_values", daily, "history")
    return summaries.value_quantiles(store.read_table("daily_values", daily.schema))


def time_weighted_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean of each type, each reading weighted by the time it held."""
    t = Tables(spark, tables_dir)
    return summaries.time_weighted_hours(t.sensors(), t.measurements())


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor's readings and rolling mean, thinned to the width of a chart."""
    t = Tables(spark, tables_dir)
    return summaries.chart_series(reports.rolling_mean(reports.sensor_series(t.measurements(), t.sensors())))


# Reference SQL (DuckDB, over views named after the tables).
TIME_WEIGHTED_HOURS_SQL = f"""
WITH {TYPED_HISTORY_CTE},
counted AS (
    SELECT sensor_id, ts, arg_max(value, id) AS value FROM typed
    WHERE ts IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sensors) GROUP BY ALL),
held AS (
    SELECT sensor_id, value, epoch_us(ts) AS since, epoch_us(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts)) AS until
    FROM counted),
parts AS (
    SELECT *, unnest(range(since // 3600000000, (until - 1) // 3600000000 + 1)) AS hour FROM held WHERE until IS NOT NULL),
weighed AS (
    SELECT *, least(until, (hour + 1) * 3600000000) - greatest(since, hour * 3600000000) AS micros FROM parts)
SELECT s.type, make_timestamptz(hour * 3600000000) AS hour, sum(micros)::DOUBLE / 3600000000 AS held_hours,
       sum(value * micros) / sum(micros) AS mean_value
FROM weighed JOIN sensors s USING (sensor_id) GROUP BY 1, 2"""

CHART_SERIES_SQL = f"""
WITH trend AS ({ROLLING_MEAN_SQL}),
spans AS (
    SELECT *, epoch_us(ts) AS micro, min(epoch_us(ts)) OVER s AS lo, max(epoch_us(ts)) OVER s AS hi
    FROM trend WHERE ts IS NOT NULL WINDOW s AS (PARTITION BY sensor_id)),
slotted AS (
    SELECT *, CASE WHEN lo = hi THEN 0 WHEN micro = hi THEN 999 ELSE 1000 * (micro - lo) // (hi - lo) END::INTEGER AS slot
    FROM spans),
ranked AS (
    SELECT *, row_number() OVER (p ORDER BY ts, id) AS a, row_number() OVER (p ORDER BY ts DESC, id DESC) AS b,
           row_number() OVER (p ORDER BY value, ts, id) AS c, row_number() OVER (p ORDER BY value DESC, ts, id) AS d
    FROM slotted WINDOW p AS (PARTITION BY sensor_id, slot))
SELECT id, sensor_id, slot, ts, value, rolling_mean FROM ranked WHERE 1 IN (a, b, c, d)"""
