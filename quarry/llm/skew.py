"""Joins that spread the rows of frequent keys over many tasks, at any size of the input.

Fewer than ``SHARES`` keys can each hold more than one in ``SHARES`` of all rows.  A table of these
frequent keys is therefore small whatever the input, and can go to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000
_BLOCKS, _BLOCK = "_blocks", "_block"


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Fewer than ``SHARES`` rows: the keys with more than their share of the rows, and the number of blocks to cut them into."""
    total = max(1, rows.count())
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(f"count * {SHARES} > {total}")
    return counts.select(key, F.ceil(F.col("count") * SHARES / total).alias(_BLOCKS))


def attach(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join with a table that has one row for each key.  Rows without a key get nulls.

    Both tables are read several times and should be stored ones.
    """
    hot = frequent_keys(rows, key).select(key)
    hot_facts = facts.join(F.broadcast(hot), key)
    keyed = rows.where(F.col(key).isNotNull())
    parts = [
        keyed.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_facts), key, "left"),
        keyed.join(F.broadcast(hot), key, "left_anti").join(facts, key, "left"),
        rows.where(F.col(key).isNull()),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2], allowMissingColumns=True)


def join_in_blocks(few: DataFrame, many: DataFrame, key: str) -> DataFrame:
    """Inner join in which ``many`` may hold very many rows of a key: they are cut into blocks, and ``few`` meets each."""
    hot = F.broadcast(frequent_keys(many, key))
    blocks = F.coalesce(_BLOCKS, F.lit(1))
    many = many.join(hot, key, "left").withColumn(_BLOCK, F.pmod(F.xxhash64(*many.columns), blocks)).drop(_BLOCKS)
    few = few.join(hot, key, "left").withColumn(_BLOCK, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop(_BLOCKS)
    return few.join(many, [key, _BLOCK]).drop(_BLOCK)
