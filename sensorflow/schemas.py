"""Fixed schemas of every table the package reads or writes.

Nothing is ever inferred: the feed and the stored tables are read with these
schemas so that a malformed file fails loudly instead of changing the types.
"""

from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw feed as landed: one row per delivered message.
MESSAGES = _struct(("seq", L), ("received_at", TS), ("topic", S), ("payload", T.BinaryType()))

# Sensor registry: one row per sensor.
SENSORS = _struct(("sensor_id", S), ("type", S), ("latitude", D), ("longitude", D))

# Registry as kept in the store: the seq of the feed reading that fixed the
# type (null for sensors that did not come from the feed) and the seq of the
# reading that set the position (null when no feed reading has moved it).
REGISTRY = _struct(
    ("sensor_id", S), ("type", S), ("latitude", D), ("longitude", D),
    ("type_seq", L), ("position_seq", L),
)

# Stored history as written by the collector: the clock is ISO 8601 text.
STORED_MEASUREMENTS = _struct(("id", L), ("sensor_id", S), ("timestamp", S), ("value", D))

# Typed measurements: ts is a UTC instant.
MEASUREMENTS = _struct(("id", L), ("sensor_id", S), ("ts", TS), ("value", D))

# Decoded feed readings.
READINGS = _struct(
    ("id", L), ("sensor_id", S), ("type", S), ("ts", TS),
    ("value", D), ("latitude", D), ("longitude", D),
)

# Quarantined messages.
REJECTS = _struct(
    ("seq", L), ("received_at", TS), ("topic", S), ("payload", T.BinaryType()), ("reason", S),
)

# Operators' valve requests.
REQUESTS = _struct(("request_id", L), ("sensor_id", S), ("requested_at", TS), ("command", S))

# Valve commands of one control cycle.
COMMANDS = _struct(("sensor_id", S), ("topic", S), ("command", S), ("origin", S))
