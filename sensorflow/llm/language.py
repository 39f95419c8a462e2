"""Language of a text, by multinomial naive Bayes over hashed character n-grams.

Learning counts the n-grams of labelled texts by language. Their logarithmic
shares form a matrix of one column per language and one row per hash value,
which every executor gets: its size depends on the number of languages, not of
texts. A text's scores are the sums of the rows of its n-grams.

N-grams are runs of one to four letters in lower case, with the border of a word
as a letter of its own; they never run over a whole word's end. Everything that
isn't a letter is such a border.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and
so is every text where nothing was learned; of languages that are equally likely
the first by code point is taken; very long texts are read in pieces, each of
which ends a word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_table

MAX_LENGTH = 4
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
#: Labelled texts that each language is learned from, about.
TEXTS_PER_LANGUAGE = 20_000
BLOCK_CHARS = 1 << 18
UNDETERMINED = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def blocks(texts: pa.Array):
    """The characters of ``texts`` in blocks: codes, 0 for all but letters, and the
    number of each text in the block with its first character. Each text begins
    with a border, and one ends the block."""
    pieces, owners, starts, size = [], [], [], 0

    def block():
        codes = np.frombuffer(("\n" + "\n".join(pieces) + "\n").encode("utf-32-le"), np.uint32)
        return np.where(_LETTERS[codes], codes, np.uint32(0)), np.array(owners), np.array(starts)

    for number, text in enumerate(texts):
        text = text.as_py() or ""
        for at in range(0, len(text), BLOCK_CHARS):
            piece = text[at:at + BLOCK_CHARS].lower()
            pieces.append(piece)
            owners.append(number)
            starts.append(size)
            size += len(piece) + 1
            if size >= BLOCK_CHARS:
                yield block()
                pieces, owners, starts, size = [], [], [], 0
    if pieces:
        yield block()


def ngrams(codes: np.ndarray):
    """For each length, the hashed n-grams of a block and where they begin."""
    letter, hashes = codes > 0, np.zeros(len(codes), np.uint32)
    inner = np.ones(len(codes), bool)
    for length in range(1, MAX_LENGTH + 1):
        n = len(codes) - length + 1
        if n <= 0:
            return
        hashes = hashes[:n] * np.uint32(0x01000193) + codes[length - 1:]
        if length > 2:
            inner = inner[:n] & letter[length - 2:length - 2 + n]
        # Borders stand only at the ends, and never alone.
        wanted = letter if length == 1 else inner[:n] & (letter[:n] | letter[length - 1:]) if length == 2 else inner[:n]
        places = np.flatnonzero(wanted)
        mixed = (hashes[places] + np.uint32(length)) * np.uint32(0x9E3779B1)
        yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS), places


def _count(batches):
    """The n-grams of a partition by language, one row per language."""
    counts, texts = {}, {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for lang in langs:
            texts[lang] = texts.get(lang, 0) + 1
        for codes, owners, starts in blocks(batch.column(1)):
            ends = np.append(starts[1:], len(codes))
            for buckets, places in ngrams(codes):
                cuts = np.searchsorted(places, np.append(starts, ends[-1]))
                for k, owner in enumerate(owners):
                    lang = langs[owner]
                    if lang not in counts:
                        counts[lang] = np.zeros(BUCKETS, np.int64)
                    np.add.at(counts[lang], buckets[cuts[k]:cuts[k + 1]], 1)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([texts[lang]], pa.int64()), pa.array([used.astype(np.int32)], pa.list_(pa.int32())),
             pa.array([found[used]], pa.list_(pa.int64()))], names=["lang", "texts", "buckets", "counts"])


class Model:
    """Logarithmic shares of hashed n-grams, a row per language."""

    def __init__(self, langs: list[str], texts: np.ndarray, counts: np.ndarray):
        self.langs = langs
        shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
        self.shares, self.prior = np.log(shares).astype(np.float32), np.log(texts / texts.sum())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood of each text (rows) in each language (columns)."""
        out = np.tile(self.prior, (len(texts), 1))
        for codes, owners, starts in blocks(texts):
            borders = np.append(starts, len(codes))
            for buckets, places in ngrams(codes):
                cuts = np.searchsorted(places, borders)
                for k, shares in enumerate(self.shares):
                    sums = np.concatenate([[0.0], np.cumsum(shares[buckets], dtype=np.float64)])
                    np.add.at(out[:, k], owners, sums[cuts[1:]] - sums[cuts[:-1]])
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, by number, and its probability."""
        scores = self.scores(texts)
        best = scores.argmax(axis=1)
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return best, 1 / chances.sum(axis=1)


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """A model from ``text, lang``. Languages with more texts than
    ``texts_per_language`` are learned from about as many, chosen by hash."""
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # One row per language, like the model itself: texts stay where they are.
    chosen = known.join(F.broadcast(sizes), "lang").where(place * F.col("n") < texts_per_language).select("lang", "text")
    counted = chosen.mapInArrow(_count, "lang string, texts long, buckets array<int>, counts array<long>")
    # One pass gives both: bucket -1 counts texts.
    pairs = F.arrays_zip(F.concat(F.array(F.lit(-1)), "buckets").alias("bucket"),
                         F.concat(F.array("texts"), "counts").alias("n"))
    summed = (counted.select("lang", F.explode(pairs).alias("p")).groupBy("lang", "p.bucket").agg(F.sum("p.n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")))
    rows = sorted(summed.collect(), key=lambda r: r.lang)
    if not rows:
        return None
    counts = np.zeros((len(rows), BUCKETS + 1))
    for row, (_, found) in zip(counts, rows, strict=True):
        row[[bucket for bucket, _ in found]] = [n for _, n in found]
    return Model([r.lang for r in rows], counts[:, -1], counts[:, :-1])


def identify(text: Column, model: Model | None) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        best, chance = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(shared.value.langs).take(pa.array(best)), pa.array(chance)],
                                          names=["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
