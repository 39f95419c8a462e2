"""Benchmark items inside documents, by size-partitioned MinHash containment.

Test items are short and documents long, so their plain similarity is near
zero. Items are therefore split into classes by size (powers of two), and each
class is searched in windows of four times its smallest item: there an item's
signature agrees with the window's in several places. Items that agree in at
least one are checked exactly: an item is contained when ``share`` of its
five-word shingles occur in the document.

Items are searched in blocks of bounded total length. Only one block is in memory
at a time: its index is released once its results are written. Documents are never
shuffled.

Defined cases: items of fewer than five words, empty and null items match
nothing; null and empty documents contain nothing; repeated items each match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table, written
from .minhash import signatures
from .shingles import SHINGLE_WORDS, shingles, text_blocks

SHARE = 0.8
BINS = 64
BLOCK_CHARS = 1 << 24
SIEVE_BITS = 22
MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("n_shared", T.LongType())]))


class ItemIndex:
    """Shingle sets and signatures of one block of items."""

    def __init__(self, rows: list):
        texts = pa.array([r.text for r in rows], pa.string())
        self.ids, self.sets = [], []
        for first, words, starts in text_blocks(texts):
            for k, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                if b - a >= SHINGLE_WORDS:
                    self.ids.append(rows[first + k].item_id)
                    self.sets.append(np.unique(shingles(words[a:b])))
        size_class = np.array([math.ceil(math.log2(len(s))) for s in self.sets], int)
        signed = signatures(self.sets, BINS)
        self.classes = [(1 << int(c), np.flatnonzero(size_class == c), signed[size_class == c])
                        for c in np.unique(size_class)]
        self.marks = np.unique(signed)
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[(self.marks >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)] = True

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        """Places of shingles that are part of some item's signature."""
        found = np.flatnonzero(self.sieve[(hashes >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)])
        return found[np.isin(hashes[found], self.marks)]

    def candidates(self, hashes: np.ndarray, found: np.ndarray) -> set[int]:
        """Items whose signature agrees with a window's in at least one bin.

        Only a window that holds a shingle marked in ``found`` can agree, so the
        others need no signature of their own.
        """
        out: set[int] = set()
        for step, items, signed in self.classes:
            near = found // step
            windows = np.unique(np.concatenate([near, near[near > 0] - 1]))
            sets = [np.unique(hashes[w * step:(w + 2) * step]) for w in windows.tolist()]
            for values in signatures(sets, BINS):
                out.update(items[(signed == values).any(axis=1)].tolist())
        return out

    def matches(self, hashes: np.ndarray, found: np.ndarray, share: float) -> list[dict]:
        """Items contained in a document, exactly."""
        out = []
        for i in sorted(self.candidates(hashes, found)):
            shared = int(np.isin(self.sets[i], hashes).sum())
            if shared >= share * len(self.sets[i]):
                out.append({"item_id": self.ids[i], "n_shingles": len(self.sets[i]), "n_shared": shared})
        return out


def _search(index, share: float):
    """Column function: the items of ``index`` that a text contains."""
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        out: list = [[]] * len(texts)
        for first, words, starts in text_blocks(texts):
            hashes = shingles(words)
            found = index.value.marked(hashes)
            owner = np.searchsorted(starts, found, "right") - 1
            for k in np.unique(owner).tolist():
                # shingles that run over the text's end are left out
                a, b = int(starts[k]), max(int(starts[k]), int(starts[k + 1]) - SHINGLE_WORDS + 1)
                mine = found[(found >= a) & (found < b)] - a
                if len(mine):
                    out[first + k] = index.value.matches(hashes[a:b], mine, share)
        return pa.array(out, pa.list_(pa.struct([
            ("item_id", pa.int64()), ("n_shingles", pa.int64()), ("n_shared", pa.int64())])))
    return search


def contained_items(items: DataFrame, share: float = SHARE, block_chars: int = BLOCK_CHARS) -> Iterator[tuple]:
    """For each block of ``items`` (``item_id, text``), a column function that finds
    them and whether the block is the last. Taking the next block releases the index
    of the one before, whose results must be written by then."""
    context = items.sparkSession.sparkContext
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = items.where(part == block).select(F.col("item_id").cast("long").alias("item_id"), "text").collect()
        index = context.broadcast(ItemIndex(rows))
        yield _search(index, share), block == blocks - 1
        if block < blocks - 1:
            index.destroy()


def contamination(docs: DataFrame, items: DataFrame, share: float = SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """A row per document and item it contains, with the shingles they share."""
    text: Column = F.coalesce(F.col("text"), F.lit(""))
    found = None
    for search, last in contained_items(items, share, block_chars):
        part = docs.select("doc_id", F.explode(search(text)).alias("m")).select("doc_id", "m.*")
        part = part if last else written(part, "leaks")
        found = part if found is None else found.union(part)
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def remove_contaminated(docs: DataFrame, items: DataFrame, share: float = SHARE,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    for search, last in contained_items(items, share, block_chars):
        docs = docs.where(F.size(search(F.coalesce(F.col("text"), F.lit("")))) == 0)
        docs = docs if last else written(docs, "clean")
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
