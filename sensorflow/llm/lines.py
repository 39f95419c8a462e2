"""Line dedup: repeated lines go from all documents but the last that has them.

A line's key is the line without white space at its ends, in lower case. Keys of
``min_chars`` characters found in ``min_docs`` documents lose all their lines,
except in the document with the largest id.

Hashed keys are range-partitioned by key and descending document id, so one key
shared by a large part of the corpus spreads over several partitions. Each
partition is read once in that order: the first document of a key keeps its
lines, later ones lose them. The few keys cut by a partition border are settled
from one summary row per border. What comes back is no text but one compressed
bitmap per document that loses lines.

Defined cases: a null or empty text is one empty line; rows that repeat an id
with the same text count as one document, with another text as another one; a
null id sorts below all others.
"""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import shared_dir
from .common import BLANKS, lower_ascii, read_table, text_key, with_text

MIN_CHARS = 20
MIN_DOCS = 3
ORDER = ["h1", "h2", "neg_id", "text_key"]
DIGEST = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                       T.StructField("kept_sha256", T.StringType())])


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """A row per line long enough: 128 bits of its key, document and position."""
    line = F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("pos", "line")
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key"), line)
            .select("doc_id", "text_key", "pos", key.alias("key"))
            .where(F.length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                    # -id - 1, so that ascending order is descending id
                    F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit(2 ** 63 - 1)).alias("neg_id"),
                    "text_key", "pos"))


def _runs(batches):
    """The columns of a sorted partition, the first row of each key, and each
    row's place among the documents of its key."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return None
    table = pa.Table.from_batches(batches)
    columns = [c.to_numpy() for c in table.columns]
    new = np.ones((2, len(columns[0])), bool)
    changed = [c[1:] != c[:-1] for c in columns[:4]]
    new[0, 1:] = changed[0] | changed[1]
    new[1, 1:] = np.logical_or.reduce(changed)
    starts, docs = np.flatnonzero(new[0]), np.cumsum(new[1])
    sizes = np.diff(np.append(starts, len(docs)))
    return columns, starts, sizes, docs - np.repeat(docs[starts] - 1, sizes)


def _borders(batches):
    """The first and the last key of a partition, with their documents."""
    runs = _runs(batches)
    if runs:
        (h1, h2, *_), starts, sizes, places = runs
        edges = sorted({0, len(starts) - 1})
        yield pa.RecordBatch.from_pylist([
            {"part": TaskContext.get().partitionId(), "edge": e, "h1": int(h1[starts[e]]), "h2": int(h2[starts[e]]),
             "docs": int(places[starts[e] + sizes[e] - 1])} for e in edges],
            schema=pa.schema([("part", pa.int32()), ("edge", pa.int32()), ("h1", pa.int64()), ("h2", pa.int64()),
                              ("docs", pa.int64())]))


def _settle(borders) -> dict:
    """By partition and edge: documents of that key in earlier partitions, and in all."""
    total, before = {}, {}
    for b in sorted(borders, key=lambda b: (b.part, b.edge)):
        before[b.part, b.edge] = total.get((b.h1, b.h2), 0), (b.h1, b.h2)
        total[b.h1, b.h2] = before[b.part, b.edge][0] + b.docs
    return {at: (seen, total[key]) for at, (seen, key) in before.items()}


def _gone(settled: dict, min_docs: int):
    """The lines of a partition that go."""
    def stream(batches):
        runs = _runs(batches)
        if not runs:
            return
        (_, _, neg_id, key, pos), starts, sizes, places = runs
        seen = np.zeros(len(starts), np.int64)
        total = places[starts + sizes - 1].astype(np.int64)
        for e in {0, len(starts) - 1}:
            seen[e], total[e] = settled[TaskContext.get().partitionId(), e]
        go = (places + np.repeat(seen, sizes) > 1) & (np.repeat(total, sizes) >= min_docs)
        yield pa.RecordBatch.from_arrays([pa.array(c[go]) for c in (neg_id, key, pos)],
                                         names=["neg_id", "text_key", "pos"])
    return stream


def pack(positions) -> bytes:
    """A compressed bitmap with a set bit for each position."""
    bits = np.zeros(max(positions) + 1, np.uint8)
    bits[positions] = 1
    return zlib.compress(np.packbits(bits).tobytes())


def unpack(bitmap: bytes | None, n: int) -> np.ndarray:
    """``n`` booleans from :func:`pack`; none set where there is no bitmap."""
    bits = np.zeros(n, bool)
    if bitmap:
        found = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n]
        bits[:len(found)] = found
    return bits


def _bitmaps(batches):
    for batch in batches:
        packed = [pack(p) for p in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                         names=["neg_id", "text_key", "dropped"])


def drop_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``neg_id, text_key, dropped``: the lines that each document loses.
    Documents that lose none have no row."""
    lines = keyed_lines(docs, min_chars)
    shared_dir(docs.sparkSession)  # names the checkpoint folder where the session has none
    # A checkpoint keeps the partitions as they are for both passes.
    ordered = lines.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).checkpoint()
    borders = ordered.mapInArrow(_borders, "part int, edge int, h1 long, h2 long, docs long").collect()
    gone = ordered.mapInArrow(_gone(_settle(borders), min_docs), "neg_id long, text_key long, pos int")
    return (gone.groupBy("neg_id", "text_key").agg(F.collect_set("pos").alias("pos"))
            .mapInArrow(_bitmaps, "neg_id long, text_key long, dropped binary"))


def with_dropped(docs: DataFrame, **limits) -> DataFrame:
    """``doc`` (the row of ``docs``) and ``dropped``: the bitmap of the lines it
    loses, null if none."""
    found = drop_bitmaps(docs, **limits)
    rows = docs.select(F.struct("*").alias("doc"))
    neg_id = F.coalesce(F.bitwise_not(F.col("doc.doc_id").cast("long")), F.lit(2 ** 63 - 1))
    return rows.join(found, (neg_id == F.col("neg_id")) & (text_key(F.col("doc.text")) == F.col("text_key")),
                     "left").select("doc", "dropped")


def _split(text, bitmap):
    """Lines, which of them go, and the text that stays."""
    lines = (text or "").split("\n")
    gone = unpack(bitmap, len(lines))
    return lines, gone, "\n".join(line for line, g in zip(lines, gone, strict=True) if not g)


@F.pandas_udf(T.StringType())
def _left(text: pd.Series, dropped: pd.Series) -> pd.Series:
    return pd.Series([t if b is None else _split(t, b)[2] for t, b in zip(text, dropped, strict=True)], dtype=object)


@F.pandas_udf(DIGEST)
def _digest(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = [_split(t, b) for t, b in zip(text, dropped, strict=True)]
    return pd.DataFrame({"n_lines": [len(lines) for lines, _, _ in rows],
                         "n_dropped": [int(gone.sum()) for _, gone, _ in rows],
                         "kept_sha256": [hashlib.sha256(left.encode()).hexdigest() for _, _, left in rows]})


def drop_repeated(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without the repeated lines; documents left without any text go."""
    out = with_text(with_dropped(docs, **limits), _left("doc.text", "dropped"))
    return out.where(F.btrim("text", F.lit(BLANKS)) != "")


def line_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and lines dropped of every document, and the hash of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (with_dropped(docs).select("doc.doc_id", _digest("doc.text", "dropped").alias("digest"))
            .select("doc_id", "digest.*"))
