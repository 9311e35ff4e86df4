"""Filters web captures by dated URL lists, as each list stood when the page was fetched.

List entries say that a pattern joined or left a list on a date.  They become validity intervals,
and every capture meets the intervals that hold at its fetch time.

A pattern is a domain (``example.org``, which covers its subdomains) or a host with the beginning
of a path in whole segments (``www.example.org/shop``).  Each capture is looked up by all patterns
that could cover it: an equality join, however long the lists are.

If a pattern joins and leaves a list at the same moment, it is off the list.  Entries with a null
list, pattern or date are ignored.  Captures with a null URL or fetch time match nothing.  Repeated
captures each get their row.  Extra columns pass through; ``lists`` and ``blocked`` are replaced.
Without entries nothing is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: str) -> Column:
    """Host and path in lower case, without scheme, user, port, query, fragment and final slash."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(rest, "/", 1), r"^.*@|:\d*$|\.$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/]*(/.*)$", 1), r"/+$", "")
    return F.concat(host, path)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, pattern, valid_from, valid_to) from columns list, pattern, listed (boolean) and at.

    ``valid_to`` is null while the entry holds.
    """
    entries = entries.select("list", normal_url("pattern").alias("pattern"), "listed", "at").dropna()
    changes = entries.groupBy("list", "pattern", "at").agg(F.min("listed").alias("listed"))
    following = F.lead("at").over(Window.partitionBy("list", "pattern").orderBy("at"))
    changes = changes.withColumn("valid_to", following).where("listed")
    return changes.select("list", "pattern", F.col("at").alias("valid_from"), "valid_to")


def _patterns(url: Column, depth: Column, labels: Column) -> Column:
    """All patterns that cover a normal URL, with at most so many path segments or host labels."""
    parts = F.split(url, "/")
    names = F.split(parts[0], r"\.")
    count = F.size(names)
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(count, labels))),
        lambda n: F.array_join(F.slice(names, count - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(parts), depth))),
        lambda n: F.array_join(F.slice(parts, 1, n), "/"),
    )
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lists``, the lists that covered the capture's URL at ``fetched_at``, and ``blocked``."""
    intervals = validity_intervals(entries)
    longest = intervals.agg(
        F.coalesce(F.max(F.size(F.split("pattern", "/"))), F.lit(1)).alias("depth"),
        F.coalesce(F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))), F.lit(1)).alias("labels"),
    ).first()
    captures = captures.drop("lists", "blocked")
    looked_up = captures.select("url", "fetched_at").dropna().distinct()
    patterns = _patterns(normal_url("url"), F.lit(longest.depth), F.lit(longest.labels))
    active = "fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)"
    found = looked_up.withColumn("pattern", F.explode(patterns)).join(intervals, "pattern").where(active)
    found = found.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    joined = captures.join(found, ["url", "fetched_at"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return joined.select(*[f"`{c}`" for c in captures.columns], lists.alias("lists")).withColumn(
        "blocked", F.size("lists") > 0
    )
