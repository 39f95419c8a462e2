"""Near-duplicate documents by MinHash bands, confirmed on whole shingle sets.

1. Each document becomes a set of five-word shingles, a fingerprint of the set
   and the band keys of a one-permutation MinHash signature.
2. Documents with equal sets are one class; only one document of it goes on.
3. Classes with a band key in common are a bucket. One member, the hub, is
   compared with all others, which makes a star, not all pairs.
4. Buckets whose members are still in several components get more hubs, until
   every pair of members is either connected or compared. So a bucket's size
   bounds neither the result nor the rows of one task.
5. Candidates are confirmed on the full sets; links form components.

Defined cases: lower case is A-Z only; a text of one to four words is one
shingle; a text without words links with nothing; a null id never names a
component with other ids; of rows with equal ids and texts one stays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, text_key, written
from .components import components
from .minhash import band_keys, signatures
from .shingles import mixed, shingle_sets

BINS, BANDS, ROWS = 256, 36, 6
DOCS_AT_ONCE = 500
FEATURES = ("row long, doc_id long, text_key long, n_shingles long, set1 long, set2 long, "
            "sketch array<long>, bands array<long>")


def packed(bits: np.ndarray) -> np.ndarray:
    """A matrix of zeros and ones, 64 of them to a number."""
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether an odd number of its hashes falls into each of ``BINS``
    parts. Two sets differ in no more places than they have shingles apart."""
    if not sets:
        return np.zeros((0, BINS), np.int64)
    part = (mixed(np.concatenate(sets)) % np.uint64(BINS)).astype(np.int64)
    part += np.repeat(np.arange(len(sets)) * BINS, [len(s) for s in sets])
    return np.bincount(part, minlength=len(sets) * BINS).reshape(-1, BINS) & 1


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists, null where a document has none."""
    ends = np.concatenate([[0], np.cumsum(present)]) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.view(np.int64).ravel()),
                                    mask=pa.array(~present))


def _features(percent: int):
    """Set size, set fingerprint, sketch and band keys of each text."""
    def stream(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                sets = list(shingle_sets(part.column(3)))
                sums = np.array([[mixed(h).sum(dtype=np.uint64), mixed(h ^ np.uint64(7)).sum(dtype=np.uint64)]
                                 for h in sets], np.uint64).view(np.int64)
                sizes = np.array([len(h) for h in sets])
                # The closest other set has one shingle more; smaller sets are alike only if equal.
                large = 100 * sizes >= percent * (sizes + 1)
                values = signatures([h for h, is_large in zip(sets, large, strict=True) if is_large], BINS)
                sketch = np.concatenate([packed(values & np.uint64(1)), packed(parities(
                    [h for h, is_large in zip(sets, large, strict=True) if is_large]))], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(sizes), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     _lists(sketch, large), _lists(band_keys(values[:, :BANDS * ROWS], ROWS), large)],
                    names=["row", "doc_id", "text_key", "n_shingles", "set1", "set2", "sketch", "bands"])
    return stream


def _confirm(percent: int):
    """The pairs of texts that are alike by ``percent``, on their full sets."""
    def stream(batches):
        last, hub = None, None
        for batch in batches:
            hubs = batch.column(0).to_pylist()
            keep = np.zeros(batch.num_rows, bool)
            for i, other in enumerate(shingle_sets(batch.column(3))):
                if hubs[i] != last:
                    last, hub = hubs[i], next(shingle_sets(batch.column(2).slice(i, 1)))
                common = len(np.intersect1d(hub, other, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(hub) + len(other) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return stream


def _similar(percent: int):
    """Whether sizes and sketches allow hub ``h`` and member ``m`` to be alike."""
    sizes = F.least("h.n", "m.n") * 100 >= F.greatest("h.n", "m.n") * percent
    half = BINS // 64
    differing = [F.bit_count(F.col("h.sketch")[i].bitwiseXOR(F.col("m.sketch")[i])) for i in range(2 * half)]
    # Alike sets have few shingles apart, and so few odd parts: this loses no pair, and tells small sets well.
    close = sum(differing[half:]) * (100 + percent) <= (F.col("h.n") + F.col("m.n")) * (100 - percent)
    share = percent / 100
    # In large sets signature bits tell more. They differ with half the distance as their chance; five
    # deviations more are let through, which grow where many bins copy one shingle and differ together.
    chance = (1 - share) / 2
    variance = BINS * chance * (1 - chance) * (1 + BINS / F.least("h.n", "m.n"))
    return sizes & close & (sum(differing[:half]) <= BINS * chance + 5 * F.sqrt(variance))


def _pairs(members: DataFrame, hubs_per_bucket: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Hubs of each bucket, and the pairs of a hub with a member of another
    component that may be alike."""
    salt = F.pmod(F.xxhash64("node"), F.lit(hubs_per_bucket))
    hubs = members.groupBy("key", salt.alias("salt")).agg(
        F.min(F.struct("node", "n", "root", "sketch")).alias("h")).select("key", "h.*")
    pairs = (hubs.alias("h").join(members.alias("m"), "key")
             .where((F.col("h.root") != F.col("m.root")) & _similar(percent))
             .select(F.least("h.node", "m.node").alias("a"), F.greatest("h.node", "m.node").alias("b")).distinct())
    return hubs.select("key", "node"), pairs


def link_classes(docs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """``node, root`` of all classes linked with another; classes are named by a
    row of ``features``."""
    first = features.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("row").alias("row"))
    nodes = features.where("bands is not null").join(first.select("row"), "row", "left_semi")
    keyed = nodes.select(F.explode("bands").alias("key"), F.col("row").alias("node"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    sketches = nodes.select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), "sketch")
    members = written(keyed.join(shared, "key").join(sketches, "node").withColumn("root", F.col("node")), "buckets")

    same = F.col("f.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("f.text_key") == text_key(F.col("d.text")))
    wanted = features.join(members.select(F.col("node").alias("row")).distinct(), "row").select(
        "row", "doc_id", "text_key")
    texts = written(wanted.alias("f").join(docs.select("doc_id", "text").alias("d"), same)
                    .select(F.col("f.row").alias("node"), "d.text"), "texts")

    linked, hubs_per_bucket = None, 1
    while True:
        hubs, pairs = _pairs(members, hubs_per_bucket, percent)
        found = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                 .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                 .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "a long, b long"))
        found = written(found, "found")
        if linked is None or not found.isEmpty():
            linked = components(found if linked is None else found.union(linked.select("node", "root")))
        members = (members.drop("root").join(hubs, ["key", "node"], "left_anti").join(linked, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")))
        still_apart = members.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
        members = written(members.join(still_apart.select("key"), "key"), "buckets")
        if members.isEmpty():
            return linked
        hubs_per_bucket *= 32


def groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, leads``, one row per row of
    ``docs``. ``component_id`` is the smallest id of the group, and ``leads``
    is true for one row of it."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       text_key(F.col("text")).alias("text_key"), "text")
    features = written(rows.mapInArrow(_features(percent), FEATURES), "features")
    linked = link_classes(docs, features, percent)
    classes = (features.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("row").alias("node"))
               .join(linked, "node", "left").select("set1", "set2", F.coalesce("root", "node").alias("root")))
    # Texts without words stay alone: they have no class.
    placed = (features.select("row", "doc_id", "text_key", "n_shingles", "set1", "set2")
              .join(classes, (F.col("n_shingles") > 0) & (features["set1"] == classes["set1"])
                    & (features["set2"] == classes["set2"]), "left")
              .select("row", "doc_id", "text_key", "n_shingles", F.coalesce("root", "row").alias("root")))
    placed = written(placed, "placed")
    leaders = placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("leader"))
    return placed.join(leaders, "root").select(
        "doc_id", "text_key", "n_shingles", F.col("leader.doc_id").alias("component_id"),
        (F.col("row") == F.col("leader.row")).alias("leads"))


def dedup(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = (groups(docs, percent).groupBy("doc_id", "text_key")
            .agg(F.count("*").alias("rows"), F.max("leads").alias("leads")).where("leads"))
    kept = written(kept, "kept")
    same = F.col("doc.doc_id").eqNullSafe(F.col("k.doc_id")) & (text_key(F.col("doc.text")) == F.col("k.text_key"))
    rows = docs.select(F.struct("*").alias("doc"))
    once = rows.join(kept.where("rows = 1").alias("k"), same, "left_semi").select("doc.*")
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return once
    return once.union(rows.join(repeated.alias("k"), same, "left_semi").groupBy("doc.doc_id", "doc.text")
                      .agg(F.first("doc").alias("doc")).select("doc.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, alike by 85 percent."""
    return groups(read_table(spark, tables_dir, "documents"), 85).select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
