"""URL filtering against block lists as they were when a page was fetched.

List entries are dated: a domain is added to a list, removed, perhaps added
again. They become intervals of validity, and each capture is judged by the
entries of its host and parent domains that were active at its fetch time.

Defined cases: a capture without a host or fetch time is never blocked; an entry
without domain, list or date is ignored; repeated additions or removals change
nothing; of entries with the same date, the removal counts. Repeated captures
each keep their row.

Distinct pairs of host and time are judged once, so a host with many captures
costs few rows; joins that stay uneven are split by adaptive execution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def url_host(url: Column) -> Column:
    """Host of ``url`` in lower case, null if it has none."""
    host = F.rtrim(F.regexp_extract(F.lower(F.trim(url)), HOST, 1), F.lit("."))
    return F.when(host != "", host)


def validity(entries: DataFrame) -> DataFrame:
    """``list, domain, valid_from, valid_to`` from dated entries (``list, domain,
    added, dated``). ``valid_to`` is excluded, and null while an entry is active."""
    days = (entries.where("list is not null and domain is not null and dated is not null")
            .groupBy("list", F.lower("domain").alias("domain"), F.col("dated").cast("timestamp").alias("dated"))
            .agg(F.min(F.coalesce("added", F.lit(False))).alias("added")))
    history = Window.partitionBy("list", "domain").orderBy("dated")
    changes = (days.withColumn("before", F.coalesce(F.lag("added").over(history), F.lit(False)))
               .where("added != before"))
    return (changes.withColumn("valid_to", F.lead("dated").over(history)).where("added")
            .select("list", "domain", F.col("dated").alias("valid_from"), "valid_to"))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, host, blocked, lists, matched_domain`` for
    every capture; ``matched_domain`` is the most specific one."""
    hosted = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                             url_host(F.col("url")).alias("host"))
    visits = hosted.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    verdicts = (visits.withColumn("domain", F.explode(parents)).join(validity(entries), "domain").where(active)
                .groupBy("host", "fetched_at")
                .agg(F.sort_array(F.collect_set("list")).alias("lists"),
                     F.max_by("domain", F.length("domain")).alias("matched_domain")))
    return hosted.join(verdicts, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("lists").isNotNull().alias("blocked"), "lists", "matched_domain")
