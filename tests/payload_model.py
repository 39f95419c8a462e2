"""A plain-Python statement of the payload rules, used as the tests' oracle.

It is deliberately written a different way from the library: the standard
``json`` module, one message at a time.
"""

import json
import math
import re

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = ("sensor_id", "type", "value", "latitude", "longitude")


def _number(raw):
    if isinstance(raw, bool) or raw is None:
        return None
    if isinstance(raw, (int, float)):
        value = float(raw)
    elif isinstance(raw, str):
        text = raw.strip(" ")
        if not _DECIMAL.fullmatch(text):
            return None
        value = float(text)
    else:
        return None
    return value if math.isfinite(value) else None


def _text(raw):
    if isinstance(raw, str):
        return raw
    if isinstance(raw, bool):
        return None
    if isinstance(raw, int):
        return str(raw)
    if isinstance(raw, float):
        return repr(raw)
    return None


def decode(payload: bytes):
    """(fields, reason): fields is a dict when accepted, reason a string otherwise."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad_utf8"
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    if any(obj.get(k) is None for k in FIELDS):
        return None, "missing_field"
    sid, typ = _text(obj["sensor_id"]), _text(obj["type"])
    if sid is None or typ is None:
        return None, "bad_field"
    numbers = [_number(obj[k]) for k in FIELDS[2:]]
    if any(n is None for n in numbers):
        return None, "bad_number"
    return {"sensor_id": sid, "type": typ, "value": numbers[0],
            "latitude": numbers[1], "longitude": numbers[2]}, None


def subscribed(topic: str, root: str = "wokwi/sensor") -> bool:
    return topic == root or topic.startswith(root + "/")
