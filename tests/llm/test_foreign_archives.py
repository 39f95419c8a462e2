"""Records as other tools write them. All archives here are made up for the tests."""

import base64
import gzip
import hashlib

import pytest

from sensorflow.llm import warc

PAYLOAD = b"<html>made up</html>"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"


def foreign(kind, block, *fields):
    head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:made-up>", *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


RECORDS = {
    "warcinfo": foreign("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"),
    "sha1": foreign("response", HTTP + b"Content-Length: 20\r\n\r\n" + PAYLOAD,
                    "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{sha1(PAYLOAD)}"),
    "no digest": foreign("response", HTTP + b"Content-Length: 20\r\n\r\n" + PAYLOAD, "Content-Type: application/http"),
    "no length": foreign("response", HTTP + b"\r\n" + PAYLOAD, "Content-Type: application/http"),
}


@pytest.mark.parametrize("name", RECORDS)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_of_other_tools_are_read(name, pack):
    found = list(warc.salvage(pack(RECORDS[name])))
    assert [r["status"] for r in found] == ["record"]
    if name != "warcinfo":
        assert (found[0]["payload_bytes"], found[0]["payload_digest"]) == (20, hashlib.sha256(PAYLOAD).hexdigest())


@pytest.mark.parametrize("name", ["sha1", "no digest"])
def test_their_damage_is_a_gap(name):
    damaged = RECORDS[name].replace(b"made up</html>", b"changed</html>").replace(b"Length: 20", b"Length: 21")
    assert [r["status"] for r in warc.salvage(damaged + RECORDS["warcinfo"])] == ["gap", "record"]


def test_written_records_are_dated(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string"),
                        str(tmp_path / "a"))
    data = gzip.decompress(b"".join(p.read_bytes() for p in (tmp_path / "a").glob("part-*")))
    assert b"\r\nWARC-Date: 20" in data
