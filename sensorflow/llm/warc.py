"""WARC archives: written with revisit records, read with a salvage reader.

Writing: each page is one record in a gzip member of its own. Of pages with the
same payload, that with the smallest id is a response; the others are revisits
that refer to it and hold no payload. Small payloads are always responses.

Reading: a member or record that fails its checks (compression, header, length,
digest) doesn't end the file. The reader looks for the next place where a valid
member or a version line begins, goes on from there, and reports the bytes
between as a gap. The same goes for the records inside a member: of a damaged
one, those before the damage that pass their own checks are read. Archives of other
tools are read too: any record type, digests in SHA-1 or missing, HTTP headers
without a length. A file is read whole, so it must fit into a task's memory.

Defined cases: a null payload is an empty one; pages that repeat an id and a
payload are all responses; a null id is written as an empty id and read as null.
"""

import base64
import contextlib
import gzip
import hashlib
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import shared_dir
from .common import read_table

MIN_REVISIT_BYTES = 100
BLOCK_BYTES = 4 << 20
BLOCKS_PER_FILE = 8
READ_BYTES = 1 << 16
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
# A gzip member without content: it ends each block of members, and readers skip it.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD_ID = "urn:page:"
RECORDS = ("file string, offset long, length long, status string, record_id string, page_id long, url string, record_type string, "
           "refers_to long, payload_bytes long, payload_digest string")


def record(page_id, url, payload: bytes, size: int, digest: str, first_id, dated: str) -> bytes:
    """One WARC record of the time ``dated``; ``first_id`` makes it a revisit of that page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if first_id is None else b"")
    name = lambda i: f"<{RECORD_ID}{'' if i is None else i}>"
    target = "".join((url or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
             f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {dated}", f"WARC-Target-URI: {target}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if first_id is not None:
        lines += [f"WARC-Refers-To: {name(first_id)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _blocks(dated: str):
    """Packs records, each compressed on its own, into blocks of bounded size."""
    def pack(batches):
        members, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                members.append(gzip.compress(record(*(v.as_py() for v in row), dated), 6, mtime=0))
                size += len(members[-1])
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], names=["block"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], names=["block"])
    return pack


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   dated: datetime | None = None) -> None:
    """Writes ``pages`` (``page_id, url, html``) as WARC files into ``folder``, with
    ``dated`` (now, if missing) as the time of capture."""
    stamp = (dated or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    firsts = (digested.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
              .where("pages > 1").select("digest", "first_id"))
    revisited = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    (digested.join(firsts, "digest", "left")
     .select("page_id", "url", F.when(revisited.isNull(), F.col("payload")).alias("payload"), "size", "digest",
             revisited.cast("long").alias("first_id"))
     .mapInArrow(_blocks(stamp), "block binary").select(F.col("block").cast("string"))
     # Blocks are bytes: the text writer puts them into the file as they are.
     .write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", BLOCKS_PER_FILE).text(folder))


def _inflate(data: memoryview, at: int) -> tuple[bytes, int, bool]:
    """Content of the gzip member at ``at``, where it ends, and whether it is
    whole. Of a damaged member, the content before the damage."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof and at < len(data):
        before, piece, k = member.copy(), data[at:at + READ_BYTES], 0
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            # A failed call returns nothing: byte by byte, only the damaged place is lost.
            with contextlib.suppress(zlib.error):
                for k in range(len(piece)):
                    parts.append(before.decompress(piece[k:k + 1]))
            return b"".join(parts), at + k, False
        at += len(piece)
    return b"".join(parts), at - len(member.unused_data), member.eof


def _fields(head: bytes) -> dict:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _page(value: str | None):
    number = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number.lstrip("-").isdigit() else None


def _agrees(content: bytes, digest: str | None) -> bool:
    """Whether ``content`` has the digest of a header: ``algorithm:value``, in hex or
    base 32. A missing digest, or one of an unknown algorithm, rules nothing out."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(algorithm.lower(), content).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record whose version line is at ``at``, checked, and where it ends."""
    head_end = data.find(b"\r\n\r\n", at) if data.startswith(VERSION, at) else -1
    if head_end < 0:
        raise ValueError("no record header")
    fields = _fields(data[at:head_end])
    start, length = head_end + 4, int(fields["content-length"])
    end = start + length
    if length < 0 or data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    payload, http, kind = data[start:end], {}, fields["warc-type"]
    if not _agrees(payload, fields.get("warc-block-digest")):
        raise ValueError("wrong block")
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(head)
    digest, size = fields.get("warc-payload-digest"), http.get("content-length", "")
    if kind == "revisit":
        size, digest = int(size) if size.isdigit() else None, digest and digest.removeprefix("sha256:")
    else:
        # Digests of chunked payloads are taken before or after joining the chunks.
        if "transfer-encoding" not in http and not _agrees(payload, digest):
            raise ValueError("wrong payload")
        if digest is None and size.isdigit() and int(size) != len(payload) and "warc-truncated" not in fields \
                and kind == "response":
            raise ValueError("payload cut short")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    record_id = fields.get("warc-record-id")
    return {"record_id": record_id, "page_id": _page(record_id), "url": fields.get("warc-target-uri"),
            "record_type": kind, "refers_to": _page(fields.get("warc-refers-to")),
            "payload_bytes": size, "payload_digest": digest}, end + 4


def _member_rows(content: bytes):
    """Each valid record and each gap of a member's content, in order."""
    at, in_gap = 0, False
    while 0 <= at < len(content):
        try:
            row, at = parse_record(content, at)
        except (ValueError, KeyError):
            if not in_gap:
                yield {"status": "gap"}
            in_gap, at = True, content.find(VERSION, at + 1)
            continue
        in_gap = False
        yield {"status": "record", **row}


def salvage(data: bytes):
    """Yields each valid record and each gap of ``data``, in order. Those inside a
    member have the offset and length of the member."""
    view, at, gap = memoryview(data), 0, None
    saved, saved_to = [], 0
    while at < len(data):
        whole = True
        try:
            if data.startswith(MEMBER, at):
                content, end, whole = _inflate(view, at)
                rows = list(_member_rows(content))
                if not any(r["status"] == "record" for r in rows) and (rows or not whole):
                    raise ValueError("no valid record")
            else:
                row, end = parse_record(data, at)
                rows = [{"status": "record", **row}]
                # A damaged member can hold records uncompressed, which were read with it.
                if at < saved_to and rows[0] in saved:
                    raise ValueError("known record")
        except (ValueError, KeyError):
            gap = at if gap is None else gap
            at = _next_place(data, at)
            continue
        if not whole:
            saved, saved_to, end = rows, end, _next_place(data, at)
            if rows[-1]["status"] == "record":
                rows = [*rows, {"status": "gap"}]
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "status": "gap"}
            gap = None
        yield from ({"offset": at, "length": end - at, **row} for row in rows)
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "status": "gap"}


def _next_place(data: bytes, at: int) -> int:
    """Where the next member or record after ``at`` may begin."""
    return min((p for p in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if p > 0), default=len(data))


def _read(batches):
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("status", pa.string()),
                        ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            rows = [{"file": path.as_py(), **row} for row in salvage(content.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps (``status``) of the archives in ``folder``."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read, RECORDS)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives and returns the records read back."""
    folder = f"{shared_dir(spark)}/llm/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).where("status = 'record'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
