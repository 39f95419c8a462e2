"""Spark session settings the jobs are written for."""

from pyspark.sql import SparkSession

# Settings that matter for these jobs: adaptive execution (runtime broadcast
# of small sides, skewed-partition splitting, partition coalescing), UTC as
# the session zone, and no web UI.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "sensorflow", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED` settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
