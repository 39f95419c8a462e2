"""Decoding of sensor message payloads, entirely with built-in JSON functions.

A payload is accepted when it is valid UTF-8, holds one JSON object (text
after the closing brace is ignored), and has the five keys ``sensor_id``,
``type``, ``value``, ``latitude`` and ``longitude`` in exact case, none null.
``sensor_id`` and ``type`` must be strings or numbers (a number keeps its JSON
text); the three numbers may be bare or quoted, but must be finite decimals.

Anything else is rejected with the first reason that applies, in this order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rejection reasons, in the order in which they are checked.
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_FIELD = "bad_field"
BAD_NUMBER = "bad_number"
REASONS = (BAD_UTF8, BAD_JSON, MISSING_FIELD, BAD_FIELD, BAD_NUMBER)

TEXT_FIELDS = ("sensor_id", "type")
NUMBER_FIELDS = ("value", "latitude", "longitude")
FIELDS = TEXT_FIELDS + NUMBER_FIELDS

_CORRUPT = "_corrupt_record"

# Every field is read as text so that "12.5" and 12.5 both arrive as a string;
# a non-string token comes back as its JSON text. Single quotes are not JSON.
_AS_TEXT = T.StructType(
    [T.StructField(name, T.StringType()) for name in FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}

# Finite decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. Hex floats, "nan", "inf", "1_000" and "12,5" do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _kind_probe(text: Column, kind: str) -> Column:
    """Parse only the two text fields as ``kind``; a field is non-null only
    when its JSON token really is of that kind."""
    return F.from_json(text, f"sensor_id {kind}, type {kind}", _OPTIONS)


def _structured_token(text: Column) -> Column:
    """True when sensor_id or type is a JSON object, array or boolean."""
    probes = [_kind_probe(text, k) for k in ("map<string,string>", "array<string>", "boolean")]
    hits = [p[f].isNotNull() for p in probes for f in TEXT_FIELDS]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def _may_be_structured(c: Column) -> Column:
    return c.startswith("{") | c.startswith("[") | c.isin("true", "false")


def finite_decimal(text: Column) -> Column:
    """The double value of a decimal number written as text, or null.

    Spaces around the number are trimmed. Text that is not a plain decimal
    number, or whose value overflows to infinity, gives null.
    """
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    ok = trimmed.rlike(DECIMAL_PATTERN) & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(ok, number)


def parse_payload(payload: Column) -> Column:
    """Parse a binary payload into a struct of raw text fields.

    Returns a struct with the five fields as JSON text, the corrupt-record
    marker and the UTF-8 check; feed it to :func:`decode_parsed`.
    """
    text = payload.cast("string")
    return F.struct(
        F.is_valid_utf8(text).alias("utf8"),
        F.from_json(text, _AS_TEXT, _OPTIONS).alias("json"),
        text.alias("text"),
    )


def json_text(token: Column) -> Column:
    """Text of a field; the parser puts quotes around numbers such as ``NaN``."""
    return F.regexp_replace(token, r'^"(NaN|[+-]?INF|[+-]?Infinity)"\z', "$1")


def decode_parsed(parsed: Column) -> Column:
    """Typed fields and the rejection reason of a parsed payload.

    The result has ``sensor_id``, ``type`` (strings), ``value``, ``latitude``,
    ``longitude`` (doubles) and ``reason``, which is null when the payload is
    accepted.
    """
    j = parsed["json"]
    numbers = {f: finite_decimal(j[f]) for f in NUMBER_FIELDS}
    missing = j[FIELDS[0]].isNull()
    for f in FIELDS[1:]:
        missing = missing | j[f].isNull()
    structured = F.when(
        _may_be_structured(j["sensor_id"]) | _may_be_structured(j["type"]),
        _structured_token(parsed["text"]),
    ).otherwise(F.lit(False))
    bad_number = numbers["value"].isNull()
    for f in NUMBER_FIELDS[1:]:
        bad_number = bad_number | numbers[f].isNull()
    reason = (
        F.when(~parsed["utf8"], F.lit(BAD_UTF8))
        .when(j.isNull() | j[_CORRUPT].isNotNull(), F.lit(BAD_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(structured, F.lit(BAD_FIELD))
        .when(bad_number, F.lit(BAD_NUMBER))
    )
    return F.struct(
        json_text(j["sensor_id"]).alias("sensor_id"),
        json_text(j["type"]).alias("type"),
        numbers["value"].alias("value"),
        numbers["latitude"].alias("latitude"),
        numbers["longitude"].alias("longitude"),
        reason.alias("reason"),
    )
