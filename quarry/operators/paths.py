"""Ways that visitors commonly take through a site.

A visit follows a sequence of pages when it requests them in that order, each at a later time than
the one before; other requests may lie between.  Sequences grow by one page per turn.  All parts of
a common sequence are common too, so a visit tries a longer sequence only if it follows both the
sequence without its last page and the one without its first.

Of each visit and sequence only the earliest moment is kept at which the visit has completed it.  A
proxy's endless visit is therefore no longer than its list of common sequences, and its requests
are searched page by page, never gathered in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.weblog import request_path
from quarry.session import stored

VISIT = ["host", "visit_start"]
ONE_IN = 200


def page_requests(logs: DataFrame, visits: DataFrame) -> DataFrame:
    """``host, visit_start, page, time``: the pages that each visit requests, once per second.

    A page is a path that ends in ``/`` or ``.html`` before its query text.  Logs have the columns
    ``host, time, request``.
    """
    path = request_path(F.col("request"))
    name = F.lower(F.substring_index(path, "?", 1))
    pages = logs.filter(name.endswith("/") | name.endswith(".html")).select("host", "time", path.alias("page")).distinct()
    days = F.explode(F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))).alias("day")
    # A host has at most 48 visits a day, so few visits are tried for each request.
    by_day = pages.withColumn("day", F.to_date("time")).join(visits.select(*VISIT, "visit_end", days), ["host", "day"])
    return by_day.filter(F.col("time").between(F.col("visit_start"), F.col("visit_end"))).select(*VISIT, "page", "time")


def _one_page_longer(followed: DataFrame, requests: DataFrame) -> DataFrame:
    """The sequences of one more page that visits follow, each with its earliest end."""
    others = F.size("pages") - 1
    ends = followed.select(*VISIT, F.slice("pages", 1, others).alias("common"), F.element_at("pages", -1).alias("page"))
    tried = followed.select(*VISIT, F.slice("pages", 2, others).alias("common"), "time", "pages")
    tried = tried.join(ends, [*VISIT, "common"]).drop("common")

    # Going back in time, the last request seen is the next one after a sequence's end.  Requests of
    # the same second come after the sequence, as they are not later.
    moments = tried.unionByName(requests, allowMissingColumns=True)
    is_request = F.col("pages").isNull()
    backwards = Window.partitionBy(*VISIT, "page").orderBy(F.desc("time"), is_request)
    backwards = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.last(F.when(is_request, F.col("time")), ignorenulls=True).over(backwards)
    found = moments.withColumn("next", following).filter("pages is not null and next is not null")
    return found.select(*VISIT, F.concat("pages", F.array("page")).alias("pages"), F.col("next").alias("time"))


def frequent_paths(logs: DataFrame, visits: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``pages, visits``: every sequence of pages that at least one in ``one_in`` visits follow.

    ``pages`` joins the pages with spaces.  Visits without pages count among all visits.
    """
    visits = stored(visits, "visits")
    least = -(-visits.count() // one_in)
    requests = stored(page_requests(logs, visits), "page_requests")
    followed = requests.groupBy(*VISIT, F.array("page").alias("pages")).agg(F.min("time").alias("time"))
    found = []
    while not found or not found[-1].isEmpty():
        followed = stored(followed, "followed_paths")
        counts = followed.groupBy("pages").agg(F.count(F.lit(1)).alias("visits")).filter(F.col("visits") >= least)
        common = stored(counts, "common_paths")
        if not found:
            requests = requests.join(common.select(F.col("pages")[0].alias("page")), "page", "left_semi")
        found.append(common)
        followed = _one_page_longer(followed.join(common.select("pages"), "pages", "left_semi"), requests)
    return reduce(DataFrame.unionByName, found).select(F.array_join("pages", " ").alias("pages"), "visits")
