"""Helpers that the operators share: written intermediate tables, row keys and
running totals over more rows than one task holds."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import shared_dir
from ..sources.tables import table_path

# White space in every operator here: space, tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    plans that use the table several times compute it once. The folder stays, for
    results that are read later; the caller may delete ``llm/`` in the shared folder
    once no result is in use.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_words(text: Column) -> Column:
    """Words of ``text``, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def text_key(text: Column) -> Column:
    """64-bit fingerprint of a text, to tell rows with the same id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The documents in the struct column ``doc`` with another text, and with
    its length in ``n_chars`` where they have that column."""
    fields = {f.name: f.dataType for f in rows.schema["doc"].dataType.fields}
    rows = rows.select("doc", text.alias("text"))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in fields:
        doc = doc.withField("n_chars", F.length("text").cast(fields["n_chars"]))
    return rows.select(doc.alias("doc")).select("doc.*")


def with_running_total(df: DataFrame, groups: list[str], block: str, order: list, value: str,
                       total: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to and including each row.

    ``block`` numbers consecutive slices of the order within ``groups``. Sums
    per slice are added up first, so a task sorts one slice, never a whole
    group, however large the group is. ``groups`` must not hold nulls.
    """
    keys = [*groups, block]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_slice_sum"))
    earlier = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_slice_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_within", F.sum(value).over(within))
            .join(offsets, keys)
            .withColumn(total, F.col("_offset") + F.col("_within"))
            .drop("_offset", "_within"))


def slices(rows: int, rows_per_slice: int) -> int:
    return max(1, math.ceil(rows / rows_per_slice))
