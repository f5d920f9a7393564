"""Filtering of captured URLs by dated domain lists, as they stood when each page was fetched.

Dated entries become intervals in which a domain's latest action holds. Every host and day of the
captures is looked up once for all its parent domains, and the most specific active entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 64
"""Intervals are cut at multiples of this, which bounds the entries that a lookup compares."""


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, else null."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.rtrim(host, F.lit(".")))


def validity_intervals(entries: DataFrame, horizon: Column | int) -> DataFrame:
    """Intervals (domain, action, from_day, to_day) in which an entry is the latest of its domain.

    ``entries`` has domain, action (block, allow or remove) and listed_on. Of several entries for a
    domain on one day the smallest action in alphabetical order holds: allow, block, remove.
    Removed domains have no interval until they are listed again; ``horizon`` closes the last one.
    Entries with a null or unknown value are ignored.
    """
    daily = (entries.filter("domain is not null and listed_on is not null and action in ('block', 'allow', 'remove')")
             .groupBy(F.lower("domain").alias("domain"), F.unix_date(F.to_date("listed_on")).alias("from_day"))
             .agg(F.min("action").alias("action")))
    later = F.lead("from_day").over(Window.partitionBy("domain").orderBy("from_day"))
    return daily.withColumn("to_day", F.coalesce(later, F.lit(horizon))).filter("action <> 'remove' and from_day < to_day")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every row of ``captures`` (page_id, url, fetched_at) by the entries active on its day.

    Returns page_id, url, fetched_at, host, matched_domain, listed_on, action and kept. An entry
    counts for its domain and all subdomains; the longest matching domain decides. Rows without a
    host, a fetch time or an active entry are kept with a null match. Repeated rows are judged each.
    """
    placed = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"), F.unix_date(F.to_date("fetched_at")).alias("day"))
    last = captures.agg(F.max(F.unix_date(F.to_date("fetched_at")))).first()[0]
    intervals = validity_intervals(entries, (last or 0) + 1).withColumn(
        "period", F.explode(F.sequence(F.expr(f"from_day div {PERIOD_DAYS}"), F.expr(f"(to_day - 1) div {PERIOD_DAYS}"))))

    # one lookup for each host and day, however many pages were fetched
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    lookups = (placed.filter("host is not null and day is not null").select("host", "day").distinct()
               .select("host", "day", F.explode(domains).alias("domain")).withColumn("period", F.expr(f"day div {PERIOD_DAYS}")))
    active = lookups.join(intervals, ["domain", "period"]).filter("day >= from_day and day < to_day")
    entry = F.struct(F.length("domain").alias("size"), "domain", "from_day", "action")
    decided = active.groupBy("host", "day").agg(F.max(entry).alias("entry"))
    return placed.join(decided, ["host", "day"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("entry.domain").alias("matched_domain"), F.date_from_unix_date("entry.from_day").alias("listed_on"),
        F.col("entry.action").alias("action"), (F.coalesce("entry.action", F.lit("allow")) != "block").alias("kept"))
