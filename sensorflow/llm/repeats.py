"""Repeated byte strings across documents, by parsing texts into phrases.

A byte goes when it is part of a string of ``SPAN`` bytes that also starts in a
document with a smaller id. Comparing all strings would take a row per byte.
Phrases make it affordable:

1. A rolling hash picks triggers: in every string of ``SPAN`` bytes, the leftmost
   smallest hash of ``GRAM`` bytes. Neighbouring strings with one trigger form a
   phrase. Equal strings have equal triggers, so phrases whose trigger occurs in one
   document only hold nothing repeated.
2. Of the others, phrases known from an earlier document are repeated as a whole.
3. What is left is the dictionary: each phrase where it first occurs. Where phrases
   share a trigger, their single strings are compared, which finds matches that begin
   or end inside a phrase.

Each step asks one question about the keys of a piece of the corpus (triggers,
phrases, strings): were they seen elsewhere, or earlier? Keys are made distinct per
piece, dealt out by hash, merged in sorted order and answered with a byte each. The
texts are written once, bucketed by piece, and never shuffled.

Defined cases: a null text is empty; texts shorter than ``SPAN`` neither lose
bytes nor cause losses; rows with the same id don't count as earlier than each
other; a null id is later than all others; an empty table gives an empty result.
Texts of any length are parsed in segments. Keys are 64-bit hashes.
"""

import hashlib
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import shared_dir
from .common import read_table, written
from .shingles import BASE, mixed, powers

SPAN, GRAM = 50, 24
WINDOW = SPAN - GRAM + 1
SEGMENT = 1 << 16
PIECE_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
LAST_ID = 2 ** 63 - 1
UP, DOWN = powers(BASE, SEGMENT + SPAN + 1), powers(pow(BASE, -1, 2 ** 64), SEGMENT + SPAN + 1)
VALUE = np.random.default_rng(50).integers(0, 2 ** 64, 256, np.uint64)
EARLIER, SEVERAL = 1, 2
PIECES = pa.schema([("piece", pa.int64()), ("n_bytes", pa.int64()), ("docs", pa.list_(pa.int64())),
                    ("texts", pa.list_(pa.binary()))])
SPANS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                   ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                   ("kept_sha256", pa.string())])
ASKED = pa.schema([("bucket", pa.int32()), ("piece", pa.int64()), ("columns", pa.list_(pa.binary()))])
ANSWERED = pa.schema([("piece", pa.int64()), ("bucket", pa.int32()), ("flags", pa.binary())])


def _pack(batches):
    """Packs documents into pieces of about ``PIECE_BYTES``."""
    docs, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc, text in zip(*batch.columns, strict=True):
            docs.append(doc.as_py())
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= PIECE_BYTES:
                yield pa.RecordBatch.from_pylist([dict(piece=number, n_bytes=size, docs=docs, texts=texts)], PIECES)
                docs, texts, size, number = [], [], 0, number + 1
    if docs:
        yield pa.RecordBatch.from_pylist([dict(piece=number, n_bytes=size, docs=docs, texts=texts)], PIECES)


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Trigger, phrase hash, first string and number of strings of each phrase of the
    texts in ``data``, which end at ``ends``."""
    # Strings that begin in a text's last bytes would run into the next text.
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(ends - SPAN + 1, np.append(0, ends[:-1])), 1)
    np.add.at(edge, ends, -1)
    inside = np.cumsum(edge) == 0
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(data) - SPAN + 1, SEGMENT):
        segment = data[at:at + SEGMENT + SPAN - 1]
        sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(VALUE[segment] * UP[:len(segment)], out=sums[1:])
        n = len(segment) - GRAM + 1
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * DOWN[:n])
        # Upper bits of the hash, then the place: the smallest is the leftmost of equals.
        low = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(n, dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        whole = inside[at:at + len(low)]
        new = whole.copy()
        new[1:] &= (low[1:] != low[:-1]) | ~whole[:-1]
        starts = np.flatnonzero(new)
        if len(starts):
            place = (low[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
            strings = np.add.reduceat(whole, starts, dtype=np.int64)
            phrase = mixed((sums[starts + strings - 1 + SPAN] - sums[starts]) * DOWN[starts])
            out.append((grams[place], phrase + mixed((place - starts).astype(np.uint64)), starts + at, strings))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def string_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.zeros(len(places), np.uint64)
    for k in range(SPAN):
        out = out * np.uint64(BASE) + VALUE[data[places + k]]
    return mixed(out)


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts rows by ``keys``, where each distinct key begins in it, and
    the number of every row's key."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), number


def lowest(values: np.ndarray, order: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values[order], begins) if len(begins) else values[:0]


def examine(docs: np.ndarray, data: np.ndarray, ends: np.ndarray, answers: list):
    """The next question about a piece, given the answers so far: distinct keys with
    the first document of each. With all three answers, which bytes are repeated."""
    trigger, phrase, start, strings = phrases(data, ends)
    doc = docs[np.searchsorted(ends, start, "right")]
    order, begins, number = distinct(trigger)
    if not answers:
        first = lowest(doc, order, begins)
        return [trigger[order[begins]], first, -lowest(-doc, order, begins) - first]

    shared = (answers[0](trigger[order[begins]], lowest(doc, order, begins)) & SEVERAL > 0)[number]
    trigger, phrase, start, strings, doc = (x[shared] for x in (trigger, phrase, start, strings, doc))
    order, begins, number = distinct(trigger, phrase)
    first = lowest(doc, order, begins)
    if len(answers) == 1:
        return [trigger[order[begins]], first, phrase[order[begins]]]

    flags = answers[1](trigger[order[begins]], first)[number]
    known = (flags & EARLIER > 0) | (doc > first[number])
    split = ~known & (flags & SEVERAL > 0)
    count = strings[split]
    places = np.repeat(start[split] - np.cumsum(count) + count, count) + np.arange(count.sum())
    doc, string = np.repeat(doc[split], count), string_hashes(data, places)
    order, begins, number = distinct(string)
    first = lowest(doc, order, begins)
    if len(answers) == 2:
        return [string[order[begins]], first]

    places = places[(answers[2](string[order[begins]], first)[number] & EARLIER > 0) | (doc > first[number])]
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, np.concatenate([start[known], places]), 1)
    np.add.at(depth, np.concatenate([(start + strings)[known] + SPAN - 1, places + SPAN]), -1)
    return np.cumsum(depth)[:-1] > 0


def dealt(keys: np.ndarray, first: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, and the order in which keys are sent: by bucket, then by
    document, so that the column of documents packs well."""
    bucket = ((mixed(keys) >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
    return bucket, np.lexsort((first, bucket))


def _examined(batches, buckets: int):
    """Each piece of ``batches`` with what ``examine`` says about it."""
    def answer(flags: bytes):
        def placed(keys, first):
            out = np.empty(len(keys), np.uint8)
            out[dealt(keys, first, buckets)[1]] = np.frombuffer(flags, np.uint8)
            return out
        return placed

    for batch in batches:
        for row in batch.to_pylist():
            docs = np.array([LAST_ID if d is None else d for d in row["docs"]], np.int64)
            ends = np.cumsum([len(t) for t in row["texts"]])
            data = np.frombuffer(b"".join(row["texts"]), np.uint8)
            answers = [answer(b"".join(flags or [])) for name, flags in row.items() if name.startswith("flags")]
            yield row, data, ends, examine(docs, data, ends, answers)


def _ask(buckets: int):
    def ask(batches):
        for row, _, _, columns in _examined(batches, buckets):
            bucket, order = dealt(columns[0], columns[1], buckets)
            found, begins = np.unique(bucket[order], return_index=True)
            parts = zip(found.tolist(), begins, np.append(begins, len(order))[1:], strict=True)
            yield pa.RecordBatch.from_pylist([
                {"bucket": b, "piece": row["piece"], "columns": [c[order[start:end]].tobytes() for c in columns]}
                for b, start, end in parts], ASKED)
    return ask


def _answers(step: int):
    """Per key of a bucket: whether an earlier document has it (``EARLIER``), and whether
    a trigger occurs in several documents or, in the second step, phrases (``SEVERAL``)."""
    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        columns = [np.frombuffer(b"".join(parts), np.int64)
                   for parts in zip(*(r["columns"] for r in rows), strict=True)]
        keys, first = columns[0].view(np.uint64), columns[1]
        order, begins, number = distinct(keys)
        flags = np.zeros(len(keys), np.uint8)
        if step == 0:
            last = -lowest(-(first + columns[2]), order, begins)
            flags[(lowest(first, order, begins) < last)[number]] = SEVERAL
        elif step == 1:
            forms = columns[2]
            flags[(lowest(forms, order, begins) < ~lowest(~forms, order, begins))[number]] = SEVERAL
            order, begins, number = distinct(keys, forms)
        if step:
            flags[lowest(first, order, begins)[number] < first] |= EARLIER
        ends = np.cumsum([len(r["columns"][0]) // 8 for r in rows])
        return pa.Table.from_pylist([
            {"piece": r["piece"], "bucket": r["bucket"], "flags": flags[end - len(r["columns"][0]) // 8:end].tobytes()}
            for r, end in zip(rows, ends, strict=True)], ANSWERED)
    return answer


def _spans(buckets: int):
    def spans(batches):
        for row, data, ends, gone in _examined(batches, buckets):
            out = []
            for doc, start, end in zip(row["docs"], [0, *ends[:-1]], ends, strict=True):
                own = gone[start:end]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
                out.append({"doc_id": doc, "n_bytes": len(own), "spans": [
                    {"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()],
                    "kept_sha256": hashlib.sha256(data[start:end][~own].tobytes()).hexdigest()})
            yield pa.RecordBatch.from_pylist(out, SPANS)
    return spans


def _bucketed(pieces: DataFrame) -> DataFrame:
    """``pieces`` written with one bucket per shuffle partition: joins by piece then
    move the answers only. The catalog's entry goes again, the files stay."""
    spark, name = pieces.sparkSession, f"pieces_{uuid.uuid4().hex}"
    (pieces.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "piece")
     .option("compression", "zstd").option("path", f"{shared_dir(spark)}/llm/{name}").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept_sha256`` for each row of ``docs``: the byte ranges
    that repeat earlier documents, and the hash of the other bytes."""
    pieces = _bucketed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack, "piece long, n_bytes long, docs array<long>, texts array<binary>"))
    buckets = max(1, math.ceil((pieces.agg(F.sum("n_bytes")).first()[0] or 0) / BUCKET_BYTES))
    for step in range(3):
        answers = (pieces.mapInArrow(_ask(buckets), "bucket int, piece long, columns array<binary>")
                   .groupBy("bucket").applyInArrow(_answers(step), "piece long, bucket int, flags binary"))
        answers = written(answers, "answers").groupBy("piece").agg(
            F.array_sort(F.collect_list(F.struct("bucket", "flags")))["flags"].alias(f"flags{step}"))
        pieces = pieces.join(answers.hint("shuffle_hash"), "piece", "left")
    return pieces.mapInArrow(
        _spans(buckets), "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept_sha256 string")


def repeat_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and repeated bytes of every document, and the hash of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return repeated_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
