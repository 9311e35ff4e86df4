"""Connected components of a link table, as a few rounds of joins and groupings.

Joins are merge joins, however small a round's tables are: tables sent to every task pass through Spark's
driver and stay in its memory for a while, and these rounds would add dozens of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.session import new_output_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps start from it."""
    path = new_output_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _stored_links(links: DataFrame) -> tuple[DataFrame, dict]:
    """The table, stored, with its number of rows and a digest of them, both taken while it is written."""
    state = Observation()
    digest = F.sum(F.xxhash64("node", "root") % 2**31)
    return stored(links.observe(state, F.count(F.lit(1)).alias("rows"), digest.alias("digest")), "links"), state.get


def components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component, as (node, root); ``links`` has columns a and b.

    Every round points the larger neighbours of a node, then the smaller ones, at the least
    neighbour, until each component is a star around its least node.  Links of a node with
    itself, nulls and repeated links do no harm.  Nodes without links do not occur.
    """
    star, before = _stored_links(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while True:
        both = star.union(star.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("node"), F.col("m").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = (
            large.join(least.hint("merge"), "node")
            .select(F.col("root").alias("node"), F.col("m").alias("root"))
            .union(least)
            .where("node <> root")
            .distinct()
        )
        star, after = _stored_links(small)
        if after == before:
            return star
        before = after

