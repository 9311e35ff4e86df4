"""Exact search for the vectors with the highest inner product, in three phases.

The dimensions are cut into ``LISTS`` parts, and each part gives every vector a partial score.

1. From each list the best entries are gathered and scored in full.  The k-th best of these full
   scores is a cutoff that no result can lie below.
2. The cutoff goes back to all tasks.  A total that reaches it has at least one partial score of
   cutoff / LISTS or more, so only entries that reach this in some list are collected.
3. The collected entries are scored exactly, and the best k of each query remain.

Queries and candidates meet in blocks of fixed size; every task sees one block of each.

Components are scaled, rounded down and treated as integers, so results do not depend on the order
of additions.  Vectors that are null, or hold null or non-finite components, take no part.  Missing
components of a shorter vector count as 0.  Exactly repeated rows count once.  Ties go to the
smaller ``vec_id``.  Extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored

K = 20
SCALE = 64
LISTS = 4
QUERY_BLOCK = 256
ROW_BLOCK = 2048


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(key, vec_id, vector): usable vectors with components floor(scale * x)."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform(number, lambda x: F.floor(x * scale).cast("long"))
    vectors = embeddings.where(usable).select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return vectors.withColumn("key", F.xxhash64("vec_id", "vector")).dropDuplicates(["key"])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = (
        lists.flatten().to_numpy()
    )
    return out


def _partial_scores(queries: pa.Table, rows: pa.Table) -> np.ndarray:
    """Partial scores by list, query and row; the queries' own vectors get the least number."""
    width = max(max((len(v) for v in t["vector"]), default=0) for t in (queries, rows))
    a, b = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if largest < 2**53:  # then sums of doubles are exact, and much faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    parts = np.array_split(np.arange(width), LISTS)
    scores = np.stack([a[:, p] @ b[:, p].T for p in parts]).astype(np.int64)
    own = queries["vec_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()[None]
    scores[:, own] = np.iinfo(np.int64).min // (2 * LISTS)
    return scores


def _blocks(queries: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Send each query to every block of rows, and each row to every block of queries."""
    across = -(-queries.count() // QUERY_BLOCK) or 1
    down = -(-vectors.count() // ROW_BLOCK) or 1

    def place(n: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = queries.withColumn("across", place(across)).withColumn("down", all_of(down))
    return queries, vectors.withColumn("down", place(down)).withColumn("across", all_of(across))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best vectors of each query, as query_id, rank, vec_id and score.

    Both tables come from :func:`whole_vectors`.  A query's own ``vec_id`` is no candidate.
    """
    least = np.iinfo(np.int64).min // 4

    def gather(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"key": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        scores = _partial_scores(queries, rows)
        total = scores.sum(axis=0)
        n = min(k, len(rows))
        chosen = np.zeros(total.shape, bool)
        for part in scores:
            np.put_along_axis(chosen, np.argpartition(-part, n - 1, axis=1)[:, :n], True, axis=1)
        best = np.sort(np.where(chosen, total, least), axis=1)[:, -n:]
        kept = best > least
        return pa.table({"key": np.repeat(queries["key"].to_numpy(), kept.sum(axis=1)), "score": best[kept]})

    def collect(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ("key", "query_id", "vec_id", "score")
        if not len(queries) or not len(rows):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        scores = _partial_scores(queries, rows)
        cutoff = queries["cutoff"].fill_null(least).to_numpy()
        query, row = np.nonzero((scores * LISTS >= cutoff[None, :, None]).any(axis=0))
        total = scores[:, query, row].sum(axis=0)
        kept = (total >= cutoff[query]) & (total > least)
        query, row, total = query[kept], row[kept], total[kept]
        vec_id = rows["vec_id"].to_numpy()[row]
        order = np.lexsort((vec_id, -total, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k]
        columns = (queries["key"].to_numpy()[query], queries["vec_id"].to_numpy()[query], vec_id, total)
        return pa.table({n: c[order] for n, c in zip(names, columns)})

    def meet(queries: DataFrame, work, schema: str) -> DataFrame:
        left, right = _blocks(queries, vectors)
        return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(work, schema)

    by_score = Window.partitionBy("key").orderBy(F.desc("score"))
    cutoffs = meet(queries, gather, "key long, score long").withColumn("rank", F.row_number().over(by_score))
    cutoffs = cutoffs.where(f"rank = {k}").select("key", F.col("score").alias("cutoff"))
    queries = stored(queries.join(cutoffs, "key", "left"), "query-cutoffs")
    found = meet(queries, collect, "key long, query_id long, vec_id long, score long")
    by_score = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(f"rank <= {k}").select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all other vectors."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "whole-vectors")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)
