"""Broker topic conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subscribed topic tree of the collector (MQTT filter "wokwi/sensor/#").
SENSOR_TOPIC = "wokwi/sensor"
# Command topic of a valve: this prefix followed by its humidity sensor's id.
VALVE_TOPIC_PREFIX = "arrosage/commande/"


def in_topic_tree(topic: Column, root: str = SENSOR_TOPIC) -> Column:
    """MQTT ``root/#`` match: the root level itself and every level below it.

    Matching is exact and case-sensitive.
    """
    return (topic == F.lit(root)) | topic.startswith(root + "/")


def valve_topic(sensor_id: Column) -> Column:
    """Command topic of the valve driven by ``sensor_id``."""
    return F.concat(F.lit(VALVE_TOPIC_PREFIX), sensor_id)
