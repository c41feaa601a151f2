"""Filtering captures by block lists as they stood when each page was fetched.

A list is a log of dated entries: a domain is put on it or taken off.  Entries
become validity intervals, and a capture is judged by the intervals open at its
fetch time.  Entries hold for subdomains too, and the most specific domain with
an open interval decides.

A domain's last entry holds for ever, and it is one row, so joining these first
decides all later captures and drops domains that were never listed.  What is
left is joined with the earlier intervals on domain and month: those are cut
at month ends, so a domain with very many entries spreads over many tasks, and a
capture meets the few intervals of its own month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-cased host of a URL, without port, user or a final dot; NULL if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``valid_from``, ``valid_to`` (exclusive) and ``action`` of each entry's validity.

    Needs ``domain``, ``listed_at`` and ``action``.  An entry holds until the
    domain's next one; ``valid_to`` is NULL for the last.  Of entries with the
    same time, the greatest action counts.  Entries without a domain, time or
    action are left out.
    """
    dated = (
        entries.where("domain IS NOT NULL AND listed_at IS NOT NULL AND action IS NOT NULL")
        .groupBy(F.lower("domain").alias("domain"), F.col("listed_at").cast("timestamp_ntz").alias("valid_from"))
        .agg(F.max("action").alias("action"))
    )
    return dated.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from")))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``decided_by`` (domain), ``action`` and ``listed_at``, NULL where no entry was active.

    ``captures`` needs ``url`` and ``fetched_at``; captures without a host or a
    time are returned undecided, and repeated ones all come back.  Each host and
    time is judged once.  Input columns with a result's name are replaced.
    """
    captures = captures.drop("host", "decided_by", "action", "listed_at").withColumn("host", host(F.col("url")))
    month = lambda time: F.trunc(time, "month")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."))
    asked = (
        captures.where("host IS NOT NULL AND fetched_at IS NOT NULL").select("host", "fetched_at").distinct()
        .withColumn("at", F.col("fetched_at").cast("timestamp_ntz")).withColumn("domain", F.explode(domains))
    )
    listed = intervals(entries)
    last = listed.where("valid_to IS NULL").select("domain", F.col("valid_from").alias("last_from"), F.col("action").alias("last_action"))
    earlier = listed.where("valid_to IS NOT NULL").withColumn(
        "month", F.explode(F.sequence(month(F.col("valid_from")), month(F.col("valid_to")), F.expr("INTERVAL 1 MONTH")))
    )
    known = asked.join(last, "domain").withColumn("month", F.when(F.col("at") < F.col("last_from"), month(F.col("at"))))
    held = known.alias("k").join(
        earlier.alias("e"), F.expr("k.domain = e.domain AND k.month = e.month AND e.valid_from <= k.at AND k.at < e.valid_to"), "left"
    )
    entry = F.when(F.col("k.month").isNull(), F.struct("k.domain", F.col("last_action").alias("action"), F.col("last_from").alias("valid_from"))).when(
        F.col("e.domain").isNotNull(), F.struct("k.domain", "e.action", "e.valid_from")
    )
    decided = (
        held.select("host", "fetched_at", entry.alias("entry")).where("entry IS NOT NULL")
        .groupBy("host", "fetched_at").agg(F.max_by("entry", F.length("entry.domain")).alias("entry"))
        .select("host", "fetched_at", F.col("entry.domain").alias("decided_by"), "entry.action", F.col("entry.valid_from").alias("listed_at"))
    )
    order = [*captures.columns, "decided_by", "action", "listed_at"]
    return captures.join(decided, ["host", "fetched_at"], "left").select(*order)
