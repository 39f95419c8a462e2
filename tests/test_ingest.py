"""Collector operators against the plain-Python model of the payload rules."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from feed_model import accepted_readings, load, upsert
from payload_model import decode, subscribed
from sensorflow import schemas
from sensorflow.functions.clock import parse_clock_text
from sensorflow.functions.payload import finite_decimal
from sensorflow.operators import ingest as ops
from sensorflow.plans import collector, control
from sensorflow.sources.store import REGISTRY, Store, new_store_root
from sensorflow.sources.tables import Tables

SCALES = ["sf0.01", "odd"]


def _messages_df(spark, rows):
    stamp = datetime(2025, 11, 1, tzinfo=timezone.utc)
    data = [(i + 1, stamp, topic, payload) for i, (topic, payload) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.MESSAGES)


# Made-up payloads for the test, each changing one thing in a good message.
GOOD = b'{"sensor_id":"h1","type":"humidity","value":12.5,"latitude":48,"longitude":2}'
PAYLOAD_CASES = [
    (GOOD, None),
    (b'{"sensor_id":"h1","type":"humidity","value":12.5,"latitude":48,"longitude":2,"rssi":-50}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":"12.5","latitude":48,"longitude":2}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":" 12.5 ","latitude":48,"longitude":2}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":"1e2","latitude":48,"longitude":2}', None),
    (b'{"sensor_id":7,"type":"humidity","value":12.5,"latitude":48,"longitude":2}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":1,"value":2,"latitude":48,"longitude":2}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":12.5,"latitude":999,"longitude":2}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":12.5,"latitude":48,"longitude":2} tail', None),
    (b'{"sensor_id":"s\\u00e9","type":"humidity","value":12.5,"latitude":48,"longitude":2}', None),
    (b'\xff{"sensor_id":"h1"}', "bad_utf8"),
    (b"", "bad_json"),
    (b'{"sensor_id":"h1","type":"humidity","value":12.5', "bad_json"),
    (b"{'sensor_id':'h1','type':'humidity','value':12.5,'latitude':48,'longitude':2}", "bad_json"),
    (b"[" + GOOD + b"]", "bad_json"),
    (b"42", "bad_json"),
    (b'{"Sensor_id":"h1","type":"humidity","value":12.5,"latitude":48,"longitude":2}', "missing_field"),
    (b'{"sensor_id":"h1","type":null,"value":12.5,"latitude":48,"longitude":2}', "missing_field"),
    (b'{"sensor_id":null,"type":"humidity","value":12.5,"latitude":48,"longitude":2}', "missing_field"),
    (b'{"sensor_id":"h1","type":"humidity","latitude":48,"longitude":2}', "missing_field"),
    (b'{"sensor_id":{"a":1},"type":"humidity","value":12.5,"latitude":48,"longitude":2}', "bad_field"),
    (b'{"sensor_id":["h1"],"type":"humidity","value":12.5,"latitude":48,"longitude":2}', "bad_field"),
    (b'{"sensor_id":"h1","type":true,"value":12.5,"latitude":48,"longitude":2}', "bad_field"),
    (b'{"sensor_id":"true","type":"humidity","value":12.5,"latitude":48,"longitude":2}', None),
    (b'{"sensor_id":"{x","type":"humidity","value":12.5,"latitude":48,"longitude":2}', None),
    (b'{"sensor_id":"h1","type":"humidity","value":"n/a","latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":"12,5","latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":"12d","latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":"0x1p3","latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":"1_000","latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":"nan","latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":NaN,"latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":Infinity,"latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":true,"latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":1e400,"latitude":48,"longitude":2}', "bad_number"),
    (b'{"sensor_id":"h1","type":"humidity","value":12.5,"latitude":"x","longitude":2}', "bad_number"),
]


def test_payload_cases(spark):
    df = _messages_df(spark, [("wokwi/sensor/humidity", p) for p, _ in PAYLOAD_CASES])
    got = {r.seq: r.reason for r in ops.decode_messages(df).collect()}
    for i, (payload, reason) in enumerate(PAYLOAD_CASES):
        assert got[i + 1] == reason, payload
        assert decode(payload)[1] == reason, payload


def test_ids_that_are_numbers_keep_their_text(spark):
    body = '{"sensor_id":%s,"type":%s,"value":1,"latitude":48,"longitude":2}'
    tokens = ["NaN", "-Infinity", "7", '"NaN"', '"a"']
    df = spark.createDataFrame([(i, None, "wokwi/sensor/x", (body % (t, t)).encode()) for i, t in enumerate(tokens)],
                               "seq long, received_at timestamp, topic string, payload binary")
    got = [(r.sensor_id, r.type) for r in ops.decode_readings(df).orderBy("id").collect()]
    assert got == [(t.strip('"'),) * 2 for t in tokens]


def test_accepted_values_keep_text_exactly(spark):
    df = _messages_df(spark, [("wokwi/sensor", PAYLOAD_CASES[5][0]), ("wokwi/sensor/x/debug", PAYLOAD_CASES[9][0])])
    rows = sorted(ops.decode_readings(df).collect(), key=lambda r: r.id)
    assert [r.sensor_id for r in rows] == ["7", "sé"]
    assert rows[0].value == 12.5 and rows[0].latitude == 48.0


def test_topic_tree_is_exact(spark):
    topics = ["wokwi/sensor", "wokwi/sensor/", "wokwi/sensor/humidity/debug", "wokwi/sensors/humidity",
              "Wokwi/sensor/humidity", "arrosage/commande/h1", "wokwi/sensorx"]
    df = _messages_df(spark, [(t, GOOD) for t in topics])
    kept = sorted(r.topic for r in ops.filter_topic(df).collect())
    assert kept == sorted(t for t in topics if subscribed(t))
    assert len(kept) == 3


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_quarantine_match_model(spark, scale):
    tables = data_dir(scale)
    messages = load(tables, "messages")
    expected_ok, expected_bad = [], []
    for m in messages:
        if not subscribed(m["topic"]):
            continue
        fields, reason = decode(bytes(m["payload"]))
        if fields:
            expected_ok.append((m["seq"], fields["sensor_id"], fields["type"], m["received_at"],
                                fields["value"], fields["latitude"], fields["longitude"]))
        else:
            expected_bad.append((m["seq"], m["received_at"], m["topic"], bytes(m["payload"]), reason))
    got_ok = spark_rows(collector.decode_readings(spark, tables))
    got_bad = spark_rows(collector.rejected_messages(spark, tables))
    assert_same_rows(got_ok, expected_ok)
    assert_same_rows(got_bad, expected_bad)
    subscribed_rows = collector.filter_topic(spark, tables).count()
    assert len(got_ok) + len(got_bad) == subscribed_rows
    counts = {r.reason: r.n for r in collector.reject_counts(spark, tables).collect()}
    assert counts == dict(Counter(r[-1] for r in expected_bad))


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_and_registrations_match_model(spark, scale):
    tables = data_dir(scale)
    sensors = load(tables, "sensors")
    readings = accepted_readings(load(tables, "messages"))
    registry = upsert(sensors, readings)
    got = spark_rows(collector.upsert_sensors(spark, tables))
    assert_same_rows(got, [(k, *v) for k, v in registry.items()])

    known = {s["sensor_id"] for s in sensors}
    new = {}
    for r in readings:
        if r["sensor_id"] not in known:
            new.setdefault(r["sensor_id"], []).append(r)
    want = []
    for sid, rs in new.items():
        first = min(rs, key=lambda r: r["id"])
        last = max(rs, key=lambda r: r["id"])
        want.append((sid, first["type"], last["latitude"], last["longitude"],
                     min(r["ts"] for r in rs), max(r["ts"] for r in rs), len(rs)))
    assert_same_rows(spark_rows(collector.new_registrations(spark, tables)), want)

    pairs = Counter((r["sensor_id"], r["type"]) for r in readings)
    conflicts = [(sid, registry[sid][0], kind, n) for (sid, kind), n in pairs.items()
                 if registry[sid][0] != kind]
    assert_same_rows(spark_rows(collector.type_conflicts(spark, tables)), conflicts)


def test_upsert_in_pieces_in_any_order_equals_at_once(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    readings = ops.decode_readings(tables.messages()).cache()
    at_once = spark_rows(ops.upsert_sensors(tables.sensors(), readings))
    for order in (F.col("id"), F.col("id").desc(), F.col("sensor_id")):
        registry = tables.sensors()
        bucket = F.ntile(4).over(Window.orderBy(order))
        pieces = readings.withColumn("_piece", bucket).cache()
        for piece in range(1, 5):
            registry = ops.upsert_registry(registry, pieces.where(F.col("_piece") == piece).drop("_piece"))
            registry = spark.createDataFrame(registry.collect(), schemas.REGISTRY)
        assert_same_rows(spark_rows(registry.select("sensor_id", "type", "latitude", "longitude")), at_once)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_auto_commands_after_ingest_match_model(spark, scale):
    tables = data_dir(scale)
    readings = accepted_readings(load(tables, "messages"))
    registry = upsert(load(tables, "sensors"), readings)
    history = [(r["id"], r["sensor_id"], r["ts"], r["value"])
               for r in spark_rows_dicts(spark, tables)] + \
              [(r["id"], r["sensor_id"], r["ts"], r["value"]) for r in readings]
    latest = {}
    for rid, sid, ts, value in history:
        if sid is None:
            continue
        key = (ts.timestamp(), rid)
        if sid not in latest or key > latest[sid][0]:
            latest[sid] = (key, value)
    want = [(sid, "arrosage/commande/" + sid, "ON" if latest[sid][1] < 30 else "OFF", "auto", latest[sid][1])
            for sid, (kind, _, _) in registry.items() if kind == "humidity" and sid in latest]
    assert_same_rows(spark_rows(control.auto_commands_after_ingest(spark, tables)), want)


def spark_rows_dicts(spark, tables):
    return [r.asDict() for r in Tables(spark, tables).measurements().collect()]


def test_ingest_batch_writes_every_table_and_reruns_change_nothing(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    store = collector.open_store(spark, tables, "test-ingest")
    appended = spark_rows(collector.ingest(store, tables.messages(), "feed"))
    assert_same_rows(appended, spark_rows(ops.decode_readings(tables.messages())
                                          .select("id", "sensor_id", "ts", "value")))
    assert_same_rows(spark_rows(store.rejects()), spark_rows(ops.rejected_messages(tables.messages())))
    assert_same_rows(spark_rows(store.sensors()),
                     spark_rows(ops.upsert_sensors(tables.sensors(), ops.decode_readings(tables.messages()))))
    entries = len(store.log())
    again = Store(spark, store.root)
    collector.ingest(again, tables.messages(), "feed")
    again.refresh()
    assert len(again.log()) == entries
    assert again.registry_versions() == 2
    assert_same_rows(spark_rows(again.measurements()), appended)


def test_registry_is_written_before_measurements(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    store = collector.open_store(spark, tables, "test-order")
    collector.ingest(store, tables.messages(), "feed")
    order = [e.table for e in store.log()]
    assert order.index("rejects") < order.index(REGISTRY, 1) < order.index("measurements")


def test_store_root_is_fresh(spark):
    assert new_store_root(spark, "x") != new_store_root(spark, "x")


@pytest.mark.parametrize("scale", SCALES)
def test_moved_sensors_match_model(spark, scale):
    tables = data_dir(scale)
    sensors = {s["sensor_id"]: s for s in load(tables, "sensors")}
    newest = {}
    for r in accepted_readings(load(tables, "messages")):
        if r["sensor_id"] in sensors and (r["sensor_id"] not in newest or r["id"] > newest[r["sensor_id"]]["id"]):
            newest[r["sensor_id"]] = r
    want = [(sid, sensors[sid]["type"], sensors[sid]["latitude"], sensors[sid]["longitude"],
             r["latitude"], r["longitude"]) for sid, r in newest.items()
            if (r["latitude"], r["longitude"]) != (sensors[sid]["latitude"], sensors[sid]["longitude"])]
    assert want
    assert_same_rows(spark_rows(collector.moved_sensors(spark, tables)), want)


def test_store_init_is_idempotent(spark):
    root = new_store_root(spark, "test-init")
    first = collector.init_store(spark, root)
    assert first.sensors().count() == 0
    again = collector.init_store(spark, root)
    assert again.registry_versions() == 1


def _late_model(readings):
    """Brute force: a reading is late when a higher-id reading of its sensor
    arrived strictly earlier; it is overtaken by the highest such id."""
    by_sensor = {}
    for r in readings:
        by_sensor.setdefault(r["sensor_id"], []).append(r)
    out = []
    for rows in by_sensor.values():
        for r in rows:
            ahead = [s for s in rows if s["id"] > r["id"] and s["ts"] < r["ts"]]
            if ahead:
                top = max(ahead, key=lambda s: s["id"])
                delay = (r["ts"] - top["ts"]).total_seconds()
                out.append((r["sensor_id"], r["id"], r["ts"], top["id"], top["ts"], delay))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_late_readings_match_model(spark, scale):
    tables = data_dir(scale)
    want = _late_model(accepted_readings(load(tables, "messages")))
    assert want, "the feed is expected to hold late readings"
    readings = ops.decode_readings(Tables(spark, tables).messages())
    for block in (2_000_000, 400):
        assert_same_rows(spark_rows(ops.late_readings(readings, block)), want)


def test_a_batch_that_fails_midway_leaves_no_trace_and_its_rerun_is_whole(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    store = collector.open_store(spark, tables, "test-failure")
    before = len(store.log())

    class Lost(Exception):
        pass

    def fail(*args, **kwargs):
        raise Lost("task lost while writing measurements")

    broken = Store(spark, store.root)
    broken.append_measurements = fail
    with pytest.raises(Lost):
        collector.ingest(broken, tables.messages(), "feed")
    store.refresh()
    assert len(store.log()) == before
    assert store.registry_versions() == 1
    assert store.rejects().count() == 0

    appended = spark_rows(collector.ingest(store, tables.messages(), "feed"))
    clean = collector.open_store(spark, tables, "test-clean")
    collector.ingest(clean, tables.messages(), "feed")
    assert_same_rows(appended, spark_rows(clean.measurements()))
    assert_same_rows(spark_rows(store.sensors()), spark_rows(clean.sensors()))
    assert_same_rows(spark_rows(store.rejects()), spark_rows(clean.rejects()))


def test_cleanup_by_another_store_stays(spark):
    """A collector that has been open for long builds on the newest registry."""
    root = new_store_root(spark, "shared")
    collecting, cleaning = Store(spark, root).init(), Store(spark, root)
    add = lambda store, name: store.write_registry(
        spark.createDataFrame([(s, "humidity", 1.0, 2.0) for s in name], "sensor_id string, type string, latitude double, longitude double"), f"set-{name}")
    add(collecting, "ab")
    collecting.registry()
    add(cleaning, "a")
    with collecting.transaction():
        assert [r.sensor_id for r in collecting.registry().collect()] == ["a"]


def test_trailing_line_breaks_are_no_part_of_values(spark):
    texts = spark.createDataFrame([("12.5\n", "2025-10-02T10:00:00\n"), ("12.5\r\n", "2025-10-02T10:00:00\r\n"),
                                   (" 12.5 ", "2025-10-02T10:00:00")], "number string, clock string")
    rows = texts.select(finite_decimal(F.col("number")), parse_clock_text(F.col("clock")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(None, False), (None, False), (12.5, True)]
