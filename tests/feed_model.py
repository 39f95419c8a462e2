"""Plain-Python statements of the collector's registry rules, for the tests."""

import duckdb

from payload_model import decode, subscribed


def load(tables_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def accepted_readings(messages):
    """Accepted rows, repeats kept, as dicts with id = seq and ts = received_at."""
    out = []
    for m in messages:
        if not subscribed(m["topic"]):
            continue
        fields, _ = decode(bytes(m["payload"]))
        if fields:
            out.append({"id": m["seq"], "ts": m["received_at"], **fields})
    return out


def upsert(sensors, readings):
    """Registry dict sensor_id -> (type, latitude, longitude) after the feed."""
    registry = {s["sensor_id"]: (s["type"], s["latitude"], s["longitude"]) for s in sensors}
    first, last = {}, {}
    for r in readings:
        sid = r["sensor_id"]
        if sid not in first or r["id"] < first[sid]["id"]:
            first[sid] = r
        if sid not in last or r["id"] > last[sid]["id"]:
            last[sid] = r
    for sid, r in last.items():
        kind = registry[sid][0] if sid in registry else first[sid]["type"]
        registry[sid] = (kind, r["latitude"], r["longitude"])
    return registry
