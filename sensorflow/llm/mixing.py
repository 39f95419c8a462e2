"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has sent up to its end, divided by the
source's target. All queues are merged in the order of these times and the
merged stream is cut at the total budget. The document that a source is sending
when its target is reached counts with the words sent by then, so a source ends
at its target however long its documents are. A source whose target exceeds its
size starts over, ``max_repeats`` times at most.

Defined cases: a null source is a source of its own, ordered last; documents
without words are never taken; rows with equal ids are documents of their own;
an empty table gives an empty mix.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, slices, text_key, text_words, with_running_total, written

ROWS_PER_SLICE = 100_000
MAX_REPEATS = 3


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code point
    order, null last. ``sizes`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def targets(weighted: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``: each source's part of ``share`` of all words.

    ``weighted`` has ``source_size`` and ``weight`` per source. A target stops
    at ``max_repeats`` times the source's size; what is left over goes to the
    other sources by weight. Each pass finds one rate of words per unit of
    weight, and passes end when no further source reaches its limit.
    """
    limit = F.col("source_size") * max_repeats
    rate = 0.0
    while True:
        full = F.col("weight") * rate >= limit
        sums = weighted.agg(F.sum("source_size"), F.sum(F.when(full, limit)),
                            F.sum(F.when(~full, F.col("weight")))).first()
        if not sums[0] or not sums[2]:
            break
        new = (sums[0] * share - (sums[1] or 0)) / sums[2]
        if new <= rate:
            break
        rate = new
    return weighted.withColumn("target", F.least(F.col("weight") * rate, limit.cast("double")))


def mix(docs: DataFrame, weigh=cyclic_weights, share: float = 1.0, max_repeats: int = MAX_REPEATS,
        seed: int = 17, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """How often the mix takes each document: ``doc_id, text_key, source, size,
    source_size, target, copies, taken``, one row per row of ``docs``."""
    sized = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"), "source",
        F.size(text_words(F.col("text"))).cast("long").alias("size")), "sizes")
    n = slices(sized.count(), rows_per_slice)
    sources = targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), share, max_repeats)
    sources = sources.select(F.struct("source").alias("queue"), "source_size", "target")

    shuffled = (sized.withColumn("queue", F.struct("source"))
                .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
                .withColumn("slice", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * n)))
    queued = (with_running_total(shuffled, ["queue"], "slice", ["place", "doc_id", "text_key", "row"], "size", "sent")
              .drop("slice").join(sources, "queue"))
    queued = written(queued, "queues")

    # A copy sends its words, or those left until its source's target is reached.
    before = F.col("sent") - F.col("size") + F.col("source_size") * F.col("repeat")
    sent = (queued.where("size > 0 and target > 0")
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
            .withColumn("part", F.least("size", F.floor("target") - before))
            .where("part > 0")
            .withColumn("finish", (before + F.col("part")) / F.col("target"))
            .withColumn("slice", F.floor(F.col("finish") * n)))
    merged = with_running_total(sent, [], "slice", ["finish", "place", "doc_id", "text_key", "row", "repeat"],
                                "part", "merged")
    taken = (merged.where(F.col("merged") <= total_words(sources))
             .groupBy("row").agg(F.sum("part").alias("taken"), F.min("finish").alias("finish")))
    return queued.join(taken, "row", "left").select(
        "doc_id", "text_key", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), "finish")


def total_words(sources: DataFrame) -> Column:
    """The total of all targets."""
    return F.lit(sources.agg(F.sum("target")).first()[0] or 0.0)


def draw(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, in the
    order of their finish times. A document's next copy finishes one round of its
    source later, so every stretch of the mix holds the sources in their target
    shares. Parts of a document are rounded to whole ones."""
    copies = F.round(F.max(F.col("taken") / F.col("size"))).cast("int")
    plan = (mix(docs, **options).where("taken > 0")
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("source").alias("_source"))
            .agg(copies.alias("_copies"), F.min("finish").alias("_first"),
                 F.max(F.col("source_size") / F.col("target")).alias("_round")).where("_copies > 0"))
    rows = docs.select(F.struct("*").alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("doc.text")) == F.col("_key"))
            & F.col("doc.source").eqNullSafe(F.col("_source")))
    return (rows.join(plan, same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("_finish", F.col("_first") + F.col("_copy") * F.col("_round"))
            .repartitionByRange("_finish").sortWithinPartitions("_finish")
            .select("doc.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with the targets."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
