"""Where each sensor stood and when, from the registry and the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import ROWS_PER_BLOCK, with_previous


def position_history(sensors: DataFrame, readings: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Successive positions of every sensor: ``sensor_id, version, latitude,
    longitude, from_id, until_id``.

    A registered sensor starts at its stored position (``from_id`` is null), any
    other one at that of its first reading; a reading elsewhere begins a new
    position. Repeated deliveries change nothing. Large sensors are cut into id
    blocks, whose positions are numbered on from those of earlier blocks.
    """
    stored = sensors.select("sensor_id", F.lit(None).cast("long").alias("id"), "latitude", "longitude")
    rows = with_previous(stored.unionByName(readings.select(*stored.columns)), "id", rows_per_block)
    moves = rows.where(F.col("previous").isNull() | (F.col("latitude") != F.col("previous.latitude"))
                       | (F.col("longitude") != F.col("previous.longitude")))
    blocks = Window.partitionBy("sensor_id").orderBy("_block")
    around = (moves.groupBy("sensor_id", "_block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
              .select("sensor_id", "_block", F.lead("first_id").over(blocks).alias("next_id"),
                      (F.sum("n").over(blocks) - F.col("n")).alias("earlier")))
    in_block = Window.partitionBy("sensor_id", "_block").orderBy("id")
    return moves.join(around, ["sensor_id", "_block"]).select(
        "sensor_id", (F.col("earlier") + F.row_number().over(in_block)).alias("version"), "latitude", "longitude",
        F.col("id").alias("from_id"), F.coalesce(F.lead("id").over(in_block), F.col("next_id")).alias("until_id"))
