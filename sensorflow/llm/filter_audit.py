"""What each of several text filters removes, in every order they could run in.

Filters overlap: what one removes depends on those before it. The audit runs no
filter twice. Each document is checked once against all filters, documents that
fail the same ones are counted together, and these few counts are folded along
every possible order.

Filters, by letter: few words (A), repetitive words (B), many capitals (C), a
symbol of markup or code (D), and a copy of a document with a smaller id (E).

Defined cases: a null text is empty; a null part counts as the empty string; rows
that repeat an id are not copies of each other; a null id is larger than all
others and has no labels; a document that is labelled several times is good or
toxic if one of its labels says so; without documents there are no rows.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, text_words

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOL = "[#$%&*|]"
FILTERS = "ABCDE"
LAST_ID = 2 ** 63 - 1


def checked(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id, part, text1, text2, failed``: a fingerprint of each text and the
    letters of the filters it fails on its own, all but the last."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"),
                       text_words(text).alias("words"))
    n_words = F.size("words")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = {"A": n_words < MIN_WORDS,
             "B": 100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * n_words,
             "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length("text"),
             "D": F.col("text").rlike(SYMBOL)}
    return rows.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "part",
        F.xxhash64("text").alias("text1"), F.xxhash64(F.lit(1), "text").alias("text2"),
        F.concat(*[F.when(fail, letter).otherwise("") for letter, fail in fails.items()]).alias("failed"))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, failed, docs, good, toxic``: documents by the filters they fail.

    Copies are found without gathering them: rows are counted by text and id,
    then by text, and only the count of the smallest id passes the last filter.
    """
    marks = (labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    text, kind = ["text1", "text2"], ["part", "failed", "good", "toxic"]
    known = checked(docs, part).join(marks, "doc_id", "left").select(
        "doc_id", *text, "part", "failed", *[F.coalesce(c, F.lit(False)).cast("long").alias(c) for c in kind[2:]])
    by_id = known.groupBy(*text, *kind, "doc_id").agg(F.count("*").alias("n"))
    by_text = by_id.groupBy(*text, *kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    first_id = F.min("first.doc_id").over(Window.partitionBy(*text))
    originals = F.when(F.col("first.doc_id") == first_id, F.col("first.n")).otherwise(0)
    split = by_text.withColumn("originals", originals).select(*kind, F.explode(F.array(
        F.struct(F.lit("").alias("copied"), F.col("originals").alias("docs")),
        F.struct(F.lit(FILTERS[-1]).alias("copied"), (F.col("n") - F.col("originals")).alias("docs")))).alias("s"))
    return (split.where("s.docs > 0").groupBy("part", F.concat("failed", "s.copied").alias("failed"))
            .agg(F.sum("s.docs").alias("docs"), *[F.sum(F.col("s.docs") * F.col(c)).alias(c) for c in kind[2:]]))


def along(order: Column, failed: Column) -> Column:
    """What happens at each step of ``order`` to a document that fails the filters
    ``failed``: an array of structs of zeros and ones."""
    outcome = "array<struct<letter:string,kept:long,removed:long,redundant:long,unique:long>>"

    def step(state, letter):
        fails, present = failed.contains(letter), state["present"]
        flags = {"kept": present & ~fails, "removed": present & fails, "redundant": ~present & fails,
                 "unique": failed == letter}
        return F.struct(flags["kept"].alias("present"), F.concat(state["steps"], F.array(F.struct(
            letter.alias("letter"), *[flag.cast("long").alias(name) for name, flag in flags.items()]))).alias("steps"))

    start = F.struct(F.lit(True).alias("present"), F.array().cast(outcome).alias("steps"))
    return F.aggregate(F.split(order, "(?<=.)(?=.)"), start, step, lambda state: state["steps"])


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """``part, filter_order, step`` with the documents kept, removed and so on,
    for every order of ``filters``, from :func:`failure_counts`."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    runs = F.transform(orders, lambda order: F.struct(
        order.alias("filter_order"), along(order, F.col("failed")).alias("steps")))
    steps = (counts.select("part", "docs", "good", "toxic", F.explode(runs).alias("run"))
             .select("part", "docs", "good", "toxic", "run.filter_order", F.posexplode("run.steps").alias("at", "s")))
    weighted = lambda flag, weight="docs": F.sum(F.col(f"s.{flag}") * F.col(weight))
    summed = steps.groupBy("part", "filter_order", (F.col("at") + 1).alias("step"), "s.letter").agg(
        weighted("kept").alias("kept"), weighted("removed").alias("removed"), weighted("redundant").alias("redundant"),
        weighted("unique").alias("unique_fails"), weighted("removed", "good").alias("good_lost"),
        weighted("removed", "toxic").alias("toxic_lost"))
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit(failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
