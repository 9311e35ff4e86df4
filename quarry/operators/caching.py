"""How many requests a cache in front of the server would answer.

A cache of ``c`` paths that drops the one unused for longest holds a path exactly if fewer than ``c``
others were requested since its last request.  So one number per request, its *distance*, gives the
hits at every size.  With all requests numbered in order, request ``i`` with its path's last request at
``p`` has the distance

    i - p - 1 - (requests before i whose own last request lies after p),

as each of the latter repeats a path already counted.  Requests before ``i`` with a later ``p`` are
counted in blocks of numbers, so that no task needs more than one block:

* those in the same block by ``i``, and those in the same block by ``p``, inside that block;
* the others from a grid of counts per pair of blocks.  Up to two million million requests, the
  grid has fewer cells than there are requests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.weblog import request_path
from quarry.session import stored

BLOCK = 1 << 20


def numbered_requests(logs: DataFrame) -> DataFrame:
    """``path, n, i``: requests in order of time, then path, numbered from 0; ``n`` equal ones are one row.

    The numbers come from counts per second and per day, so no task sorts more than a second's paths.
    """
    path = request_path(F.col("request")).alias("path")
    requests = logs.select("time", path).filter("time is not null and path is not null")
    requests = stored(requests.groupBy("time", "path").agg(F.count(F.lit(1)).alias("n")), "requests_by_second")
    seconds = requests.groupBy("time").agg(F.count(F.lit(1)).alias("rows")).withColumn("day", F.to_date("time"))

    def before(window) -> Column:
        return F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = seconds.groupBy("day").agg(F.sum("rows").alias("rows"))
    days = days.select("day", before(Window.orderBy("day")).alias("days_before"))  # one row per date
    seconds = seconds.withColumn("before", before(Window.partitionBy("day").orderBy("time"))).join(days, "day")
    place = F.row_number().over(Window.partitionBy("time").orderBy("path")) - 1
    placed = requests.withColumn("place", place).join(seconds, "time")
    return placed.select("path", "n", (F.col("days_before") + F.col("before") + F.col("place")).alias("i"))


def earlier_and_greater(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each row, the number of rows with a smaller key and a greater value; values are distinct.

    Rows are dealt by the bits of their value's rank, highest first, in the order of their keys.  Two
    rows part at the highest bit in which they differ, where the greater one has a 1.
    """
    order = np.lexsort((value, key))  # rows with equal keys ascend, so none counts another
    rank = np.empty(len(value), np.int64)
    rank[np.argsort(value)] = np.arange(len(value))
    dealt = rank[order]
    counts = np.zeros(len(value), np.int64)  # by rank
    for bit in reversed(range(len(value).bit_length())):
        one = (dealt >> bit) & 1
        ones_before = np.cumsum(one) - one
        group_start = (dealt >> (bit + 1)) << (bit + 1)
        counts[dealt] += np.where(one == 0, ones_before - ones_before[group_start], 0)
        dealt = dealt[np.argsort(dealt >> bit, kind="stable")]
    return counts[rank]


def _within_blocks(reused: DataFrame, block: str, key: str) -> DataFrame:
    """``i, later``: rows of the same ``block`` with a smaller ``key`` and a greater ``p``."""

    def count(rows: pa.Table) -> pa.Table:
        later = earlier_and_greater(rows["key"].to_numpy(), rows["p"].to_numpy())
        return pa.table({"i": rows["i"], "later": later})

    rows = reused.select(F.col(block).alias("block"), F.col(key).alias("key"), "i", "p")
    return rows.groupBy("block").applyInArrow(count, "i long, later long")


def _between_blocks(reused: DataFrame, blocks: int) -> DataFrame:
    """``i_block, p_block, others``: rows of earlier blocks by ``i`` and later blocks by ``p``."""
    cells = reused.groupBy("i_block", "p_block").agg(F.count(F.lit(1)).alias("rows"))
    grid = reused.sparkSession.range(blocks).select(
        F.col("id").alias("i_block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("id"))).alias("p_block")
    )
    grid = grid.join(cells, ["i_block", "p_block"], "left")
    earlier = Window.partitionBy("p_block").orderBy("i_block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("i_block").orderBy(F.desc("p_block")).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("before", F.sum("rows").over(earlier))
    return grid.select("i_block", "p_block", F.coalesce(F.sum("before").over(later), F.lit(0)).alias("others"))


def last_requests(requests: DataFrame, block: int = BLOCK) -> DataFrame:
    """``i, p``: every numbered request whose path was requested before, and the number of that last request.

    A path is looked up within each block of numbers, and a block's first request of it among the
    ends of earlier blocks, so that a path with a large share of all requests fills no task.
    """
    rows = requests.select("path", "i", F.floor(F.col("i") / block).alias("i_block"))
    inside = rows.select("i", F.lag("i").over(Window.partitionBy("path", "i_block").orderBy("i")).alias("p"))
    ends = rows.groupBy("path", "i_block").agg(F.min("i").alias("i"), F.max("i").alias("last"))
    across = ends.select("i", F.lag("last").over(Window.partitionBy("path").orderBy("i_block")).alias("p"))
    return inside.union(across).filter("p is not null")


def reuse_distances(requests: DataFrame, block: int = BLOCK) -> DataFrame:
    """``i, distance`` of every numbered request whose path was requested before."""
    reused = last_requests(requests, block)
    reused = reused.withColumns({f"{c}_block": F.floor(F.col(c) / block) for c in ("i", "p")})
    reused = stored(reused, "repeated_requests")
    blocks = (reused.agg(F.max("i_block")).first()[0] or 0) + 1
    inside = _within_blocks(reused, "i_block", "i").union(_within_blocks(reused, "p_block", "i_block"))
    others = reused.join(_between_blocks(reused, blocks), ["i_block", "p_block"]).select("i", "others")
    repeats = inside.union(others).groupBy("i").agg(F.sum("later").alias("repeats"))
    return reused.join(repeats, "i").select("i", (F.col("i") - F.col("p") - 1 - F.col("repeats")).alias("distance"))


def _doublings(n: Column) -> Column:
    """How often 1 must double to exceed ``n``."""
    return F.when(n > 0, F.length(F.bin(n))).otherwise(0)


def cache_hit_rates(logs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``capacity, hits, hit_rate`` of caches of 1, 2, 4 and more paths, up to one that holds them all."""
    requests = stored(numbered_requests(logs), "numbered_requests")
    # Repeats within a second follow each other, so a cache of one path answers them.
    at_once = requests.agg(F.lit(0).alias("doublings"), F.sum(F.col("n") - 1).alias("hits"))
    reused = reuse_distances(requests, block).groupBy(_doublings(F.col("distance")).alias("doublings"))
    hits = at_once.union(reused.agg(F.count(F.lit(1)).alias("hits"))).groupBy("doublings").agg(F.sum("hits").alias("hits"))

    totals = requests.agg(F.sum("n").alias("requests"), F.countDistinct("path").alias("paths")).filter("paths > 0")
    sizes = totals.select("requests", F.explode(F.sequence(F.lit(0), _doublings(F.col("paths") - 1))).alias("doublings"))
    answered = F.sum(F.coalesce("hits", F.lit(0))).over(Window.orderBy("doublings"))  # at most 64 rows
    rows = sizes.join(hits, "doublings", "left").withColumn("hits", answered)
    return rows.select(F.expr("shiftleft(1L, doublings)").alias("capacity"), "hits", (F.col("hits") / F.col("requests")).alias("hit_rate"))
