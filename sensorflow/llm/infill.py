"""Fill-in-the-middle examples: a text is cut twice and its middle moved to the end.

Cuts fall between units: lines, sentences or words. A wavelet matrix holds which
kind of border, if any, each character of a text is. The number of units up to
a place is a sum of ranks, one per kind of border that ends such a unit, so
bisection on that sum finds the end of any unit without a list of all of them.

Where to cut and which form to use follow from a hash of the document's id, so a
repeated run gives the same examples.

Defined cases: a null text is empty; empty texts and texts that hold one of the
markers stay as they are (form ``plain``); a null id counts as an empty one; rows
that repeat an id are cut by the same draw.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
LINE, SENTENCE, WORD = 1, 2, 3
UNITS = {"lines": (LINE,), "sentences": (LINE, SENTENCE), "words": (LINE, SENTENCE, WORD)}
BLANK, STOP = 1, 2
_CHARACTER = np.zeros(0x110000, np.uint8)
_CHARACTER[[9, 11, 12, 13, 32]] = BLANK
_CHARACTER[[ord(c) for c in ".!?…。！？"]] = STOP
CUTS = T.StructType([T.StructField(n, T.LongType()) for n in ("n", "first", "second")])


class Bits:
    """A bitmap that counts its set bits up to any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: int) -> int:
        word = int(self.words[end >> 6]) & ((1 << (end & 63)) - 1)
        return int(self.before[end >> 6]) + word.bit_count()


class WaveletMatrix:
    """Counts of each symbol up to any place of a sequence, from one bitmap per
    binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            high = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, Bits(high)))
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def rank(self, symbol: int, end: int) -> int:
        """How many of the first ``end`` symbols equal ``symbol``."""
        start = 0
        for digit, bits in self.levels:
            if symbol >> digit & 1:
                start, end = bits.zeros + bits.ones(start), bits.zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start


def borders(text: str) -> np.ndarray:
    """For each character the border that it is: the end of a line, the last blank
    after a sentence or after another word, or none (0)."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    characters = np.pad(_CHARACTER[codes], 1)
    turns = np.flatnonzero(np.diff(characters == BLANK))  # where runs of blanks begin and end, in turn
    kinds = np.zeros(len(codes), np.uint8)
    kinds[turns[1::2] - 1] = np.where(characters[turns[::2]] == STOP, SENTENCE, WORD)
    kinds[codes == 10] = LINE
    return kinds


class Units:
    """The units of a text: how many there are, and where each ends."""

    def __init__(self, text: str, unit: str):
        self.length, self.kinds = len(text), UNITS[unit]
        self.matrix = WaveletMatrix(borders(text), 2)
        self.ended = self.count(self.length)
        self.n = self.ended + (self.length > 0 and self.count(self.length - 1) == self.ended)

    def count(self, end: int) -> int:
        """Units that end within the first ``end`` characters."""
        return sum(self.matrix.rank(kind, end) for kind in self.kinds)

    def end(self, k: int) -> int:
        """Characters in the first ``k`` units."""
        if k > self.ended:
            return self.length
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.count(middle) < k:
                low = middle + 1
            else:
                high = middle
        return low


def cut_places(unit: str):
    """Column function: the number of units of a text, and where two draws cut it."""
    @F.arrow_udf(CUTS)
    def cuts(texts: pa.Array, draw1: pa.Array, draw2: pa.Array) -> pa.Array:
        rows = []
        for text, a, b in zip(texts, draw1.to_pylist(), draw2.to_pylist(), strict=True):
            units = Units(text.as_py(), unit)
            first, second = sorted((a % (units.n + 1), b % (units.n + 1)))
            rows.append((units.n, units.end(first), units.end(second)))
        table = np.array(rows, np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], names=[f.name for f in CUTS])
    return cuts


def draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 for each ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = lambda k: F.get(F.split(output, "|".join(map(re.escape, MARKERS)), -1), k)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))


def examples(docs: DataFrame, unit: str = "lines", percent: int = 100, suffix_first_percent: int = 50,
             seed: int = 7) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``percent`` of the documents are cut; of these, ``suffix_first_percent``
    begin with the suffix (form ``spm``), the others with the prefix (``psm``).
    """
    h1, h2, h3, h4 = draws(seed)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), h1.alias("h1"), h2.alias("h2"),
                       h3.alias("h3"), h4.alias("h4"))
    whole = (F.col("text") == "") | (F.col("h3") % 100 >= percent)
    for marker in MARKERS:
        whole |= F.contains("text", F.lit(marker))
    form = F.when(whole, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = rows.select("doc_id", "text", form.alias("form"), cut_places(unit)("text", "h1", "h2").alias("cut"))

    def piece(start, end):
        return F.substr("text", (start + 1).cast("int"), (end - start).cast("int"))

    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), piece(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), piece(second, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), piece(first, second))
    output = (F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    is_cut = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(is_cut, first).alias("prefix_chars"),
                      F.when(is_cut, second - first).alias("middle_chars"), output.alias("output"))


def infill_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document's example, with hashes of the example and
    of the text rebuilt from it."""
    made = examples(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
