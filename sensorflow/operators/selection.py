"""The dashboard's selection: chosen types and chosen sensor ids.

``None`` means everything; an empty list means nothing. Matching is exact, so
case and white space count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_sensors(sensors: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Registry rows of the chosen types: the sensors the id picker offers."""
    if types is None:
        return sensors
    return sensors.where(F.col("type").isin(list(types)))


def selected_sensors(sensors: DataFrame, types: Sequence[str] | None = None,
                     ids: Sequence[str] | None = None) -> DataFrame:
    """Registry rows of the chosen types whose ids were picked."""
    chosen = filter_sensors(sensors, types)
    if ids is None:
        return chosen
    return chosen.where(F.col("sensor_id").isin(list(ids)))
