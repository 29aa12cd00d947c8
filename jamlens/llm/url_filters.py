"""URL filtering against block lists as they stood when a page was fetched.

A list is a log of dated entries that add or remove a domain. Entries become
validity intervals, and an as-of join looks every capture up among the entries
that were active at its fetch time. Everything is plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Host of a URL: what follows the scheme and any user, up to the port or path.
# Crawled URLs often break the URI rules after the host, so only this is read.
HOST_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?[/\\]{2}(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\?#:\s]*)"


def entry_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, domain, valid_from, valid_to)`` from a log of entries
    ``(list_name, domain, action, dated)``, ``action`` being add or remove.

    An entry holds until the next one of its list and domain, the last one
    without end. Of entries with the same date a removal wins, repeated ones
    count once. Rows with a null or another action are ignored.
    """
    known = entries.select("list_name", F.lower("domain").alias("domain"), "action", F.col("dated").cast("timestamp").alias("dated")).dropna().filter(F.col("action").isin("add", "remove"))
    daily = known.groupBy("list_name", "domain", "dated").agg(F.max("action").alias("action"))
    following = Window.partitionBy("list_name", "domain").orderBy("dated")
    return (
        daily.withColumn("valid_to", F.lead("dated").over(following)).filter("action = 'add'")
        .select("list_name", "domain", F.col("dated").alias("valid_from"), "valid_to")
    )


def _host(url) -> F.Column:
    """The URL's host in lower case, without a final dot; null if it has none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(".")), F.lit(""))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture ``(page_id, url, fetched_at)``: whether it was
    blocked when fetched, by which lists, and since when.

    A domain covers its subdomains. Captures without a readable host or fetch
    time are not blocked. Rows that repeat a ``page_id`` give one result, blocked
    if any of them is.

    Hosts meet the lists once each, before captures do; a host with a large
    share of all captures is one side of an inner join, which adaptive execution
    splits.
    """
    seen = captures.select("page_id", _host("url").alias("host"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    hosts = seen.select("host").dropna().distinct().withColumn("labels", labels).select("host", F.explode(suffixes).alias("domain"))
    active = hosts.join(entry_intervals(entries), "domain")
    hits = (
        seen.join(active, "host")
        .filter((F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .select("page_id", "list_name", "valid_from")
    )
    return (
        seen.select("page_id", F.lit(None).cast("string").alias("list_name"), F.lit(None).cast("timestamp").alias("valid_from")).unionByName(hits)
        .groupBy("page_id").agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.min("valid_from").alias("blocked_since"))
        .select("page_id", (F.size("lists") > 0).alias("blocked"), "lists", "blocked_since")
    )
