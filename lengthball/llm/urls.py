"""URL filtering against block lists that change over time.

A list's dated entries (a domain was listed, or taken off) become validity
intervals.  An as-of join then gives each capture the lists that held its host,
or a domain above it, at the moment it was fetched, so a page is judged by what
was known then and a later listing doesn't reach back.

The lists are matched to the distinct hosts first.  Captures then join one row
per host, a join that Spark may broadcast or split when a few hosts hold most
captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The lower-case host of an absolute URL; null if there is none."""
    found = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    found = F.regexp_replace(F.lower(found), r"\.+$", "")
    return F.when(found != "", found)


def intervals(entries: DataFrame) -> DataFrame:
    """(list_name, domain, listed_from, listed_until) from (list_name, domain, listed, changed_at).

    An entry holds until the next one of the same list and domain; the last one
    holds for good (null ``listed_until``).  Of entries at the same moment a
    listing wins.  Entries without a domain or a date say nothing and are left out.
    """
    clean = (entries.where(F.col("domain").isNotNull() & F.col("changed_at").isNotNull())
             .groupBy("list_name", F.lower("domain").alias("domain"), "changed_at")
             .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    later = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (clean.withColumn("listed_until", F.lead("changed_at").over(later)).where("listed")
            .select("list_name", "domain", F.col("changed_at").alias("listed_from"), "listed_until"))


def domains_above(host_col: str) -> Column:
    """The host and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(F.col(host_col), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture (page_id, url, fetched_at) was listed when it was fetched.

    Returns a row for every capture: page_id, host, fetched_at, ``lists`` (the
    names of the lists that held it, in order, without repeats) and ``blocked``.
    A capture whose URL or fetch time is null or unreadable is on no list;
    repeated captures are judged each; with no entries nothing is blocked.
    """
    seen = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at")
    hosts = seen.select("host").where(F.col("host").isNotNull()).distinct()
    listed = (hosts.select(F.col("host").alias("listed_host"), F.explode(domains_above("host")).alias("domain"))
              .join(intervals(entries), "domain")
              .groupBy("listed_host")
              .agg(F.collect_list(F.struct("list_name", "listed_from", "listed_until")).alias("history")))
    active = F.filter("history", lambda e: (e.listed_from <= F.col("fetched_at"))
                      & (e.listed_until.isNull() | (F.col("fetched_at") < e.listed_until)))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda e: F.coalesce(e.list_name, F.lit("")))))
    return (seen.join(listed, F.col("host") == F.col("listed_host"), "left")
            .select("page_id", "host", "fetched_at", F.coalesce(names, F.array().cast("array<string>")).alias("lists"))
            .withColumn("blocked", F.size("lists") > 0))
