"""Groups of near-duplicate texts by MinHash bands and sequential Bayesian verification.

Two texts link when the Jaccard similarity of their sets of word shingles reaches the threshold.
Every link is confirmed on the full sets, so none is false; ``MISS`` bounds the probability that a
pair at the very threshold is missed, by banding and by verification each.

1. **Signatures.**  Each distinct set gets the least value of several hash functions over its
   shingles.  Texts with equal sets are one class from the start, so copies cost no comparisons.
2. **Bands.**  Sets that agree in all ``BAND`` values of a band share a bucket.  The number of bands
   follows from ``MISS`` and the threshold.
3. **Sequential verification.**  A candidate pair's signatures are compared batch by batch.  From a
   uniform prior, the number of agreements so far gives the posterior probability that the pair
   reaches the threshold; when it falls below the permitted miss probability the pair is dropped and
   costs no more.  Bands favour agreeing values, which errs on the side of keeping a pair.
4. **Exact check.**  Survivors are compared by their full sets.

Buckets of many near copies are not expanded into all pairs.  In each turn a set is paired with its
next neighbour in a random order of the bucket, and components join what links.  Once further turns join
little, the last one takes all remaining pairs of different components, so that no candidate is skipped.
Its join compares odd sketches, which tell whether a set holds an odd number of shingles in each of 1024
cells: cells that differ bound the difference of two sets from below, so most pairs that cannot link
never leave the join.  Sorting by range and joining in blocks spread a bucket of any size over many tasks.

Null and empty texts, and texts of white space, have no shingles and link with nothing.  A text with
fewer words than a shingle is one shingle.  Repeated rows and null ids are allowed: a component's id
is its least ``doc_id`` that is not null.  Extra columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components, stored
from quarry.llm.filters import member_test
from quarry.llm.skew import attach, join_in_blocks
from quarry.llm.text import U64, blocks, distinct, mix, shingles, text_bytes

SHINGLE_WORDS = 4
THRESHOLD_PERCENT = 80
BAND = 5
MISS = 1e-6
BATCH = 25  # values compared before the next decision
SKETCH_BITS = 1024
_ROW = "_row"
_TURN = U64(0x9E3779B97F4A7C15)


def band_count(percent: int = THRESHOLD_PERCENT, miss: float = MISS) -> int:
    """How many bands let a pair at the threshold share a bucket, but for the permitted probability."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** BAND)))


def least_agreements(values: int, percent: int, miss: float = MISS) -> list[tuple[int, int]]:
    """After how many values to decide, and how many must agree by then for a pair to stay.

    With a uniform prior, ``s`` agreements in ``m`` values leave the threshold ``t`` a posterior
    probability of P(Binomial(m + 1, t) <= s).  Values are compared by their last byte, which
    different shingles share once in 256.
    """
    t = percent / 100
    t += (1 - t) / 256
    ends = [*range(BATCH, values, BATCH), values]
    plan = []
    for m in ends:
        posterior, s = (1 - t) ** (m + 1), 0
        while posterior < miss / len(ends):
            s += 1
            posterior += math.comb(m + 1, s) * t**s * (1 - t) ** (m + 1 - s)
        plan.append((m, s))
    return plan


def signatures(text: np.ndarray, digest: np.ndarray, values: int) -> np.ndarray:
    """One row for each text with shingles: the least value of each hash function."""
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, int)
    factors = np.random.default_rng(11).integers(2**32, size=values, dtype=np.uint32) | np.uint32(1)
    short = (digest >> U64(32)).astype(np.uint32)
    found = np.zeros((values, len(first)), np.uint32)
    if len(first):
        for row, factor in zip(found, factors):
            np.minimum.reduceat(short * factor, first, out=row)
    return found.T


def _buckets(signature: np.ndarray) -> np.ndarray:
    """The bucket of each band, by text."""
    bands = signature.reshape(len(signature), signature.shape[1] // BAND, BAND).astype(U64)
    key = np.arange(bands.shape[1], dtype=U64) + U64(1)
    for i in range(BAND):
        key = mix(key * _TURN + bands[:, :, i])
    return key.view(np.int64)


def odd_sketches(text: np.ndarray, digest: np.ndarray, rows: int) -> np.ndarray:
    """For each row, which cells hold an odd number of its shingles, packed into integers."""
    cell = text * SKETCH_BITS + (digest % U64(SKETCH_BITS)).astype(np.int64)
    odd = (np.bincount(cell, minlength=rows * SKETCH_BITS) % 2).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple]:
    """Blocks of rows with distinct shingles, and each row's set id (0 without words) and set size."""
    for block in (b for batch in batches for b in blocks(batch, "text")):
        text, digest = distinct(*shingles(*text_bytes(block.column("text")), words))
        size = np.bincount(text, minlength=block.num_rows)
        sums = np.r_[U64(0), np.cumsum(digest)]
        ends = np.cumsum(size)
        set_id = mix(sums[ends] - sums[ends - size] + size.astype(U64)).view(np.int64)
        yield block, text, digest, set_id, size


def _lists(values: np.ndarray, size: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.array(values))


def _banded(documents: DataFrame, words: int, bands: int) -> DataFrame:
    """Each document with its set's id and size and, once for each block and set, the set's buckets."""

    def rows(batches):
        for block, text, digest, set_id, size in _sets(batches, words):
            filled = np.flatnonzero(size)
            new = np.zeros(len(size), bool)
            new[filled[np.unique(set_id[filled], return_index=True)[1]]] = True
            wanted = new[text]
            buckets = _buckets(signatures(text[wanted], digest[wanted], bands * BAND))
            columns = [
                block.column(_ROW),
                block.column("doc_id"),
                pa.array(set_id, mask=size == 0),
                pa.array(size),
                _lists(buckets.ravel(), new * bands),
            ]
            yield pa.RecordBatch.from_arrays(columns, [_ROW, "doc_id", "set_id", "n", "buckets"])

    return documents.mapInArrow(rows, f"{_ROW} long, doc_id long, set_id long, n long, buckets array<long>")


def _with_next(members: DataFrame, order: Column) -> DataFrame:
    """Rows that share their bucket, each with the next row of the bucket as columns ``other_...``.

    Buckets are sorted across tasks.  At the borders of tasks a row has no next one and always stays.
    """
    names = [c for c in members.columns if c != "bucket"]

    def rows(batches):
        held, accompanied = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            bucket = batch.column("bucket").to_numpy()
            same = bucket[1:] == bucket[:-1]
            before = np.r_[accompanied, same]
            held, accompanied = batch.slice(batch.num_rows - 1), before[-1]
            kept = np.flatnonzero(before[:-1] | same)
            following = pa.array(kept + 1, mask=~same[kept])
            own = batch.take(pa.array(kept))
            columns = [*own.columns, *(batch.column(c).take(following) for c in names)]
            yield pa.RecordBatch.from_arrays(columns, [*own.schema.names, *(f"other_{c}" for c in names)])
        if held is not None:
            columns = [*held.columns, *(pa.nulls(1, pa.int64()) for _ in names)]
            yield pa.RecordBatch.from_arrays(columns, [*held.schema.names, *(f"other_{c}" for c in names)])

    schema = ", ".join(f"{c} long" for c in [*members.columns, *(f"other_{c}" for c in names)])
    ranged = members.repartitionByRange("bucket", order, "set_id").sortWithinPartitions("bucket", order, "set_id")
    return ranged.mapInArrow(rows, schema)


def _full_sets(documents: DataFrame, rows_wanted: DataFrame, words: int, values: int) -> DataFrame:
    """Signature, odd sketch and shingles of each set that one of the given documents has."""
    wanted = member_test(rows_wanted)

    def rows(batches):
        chosen = (b.filter(pa.array(wanted(b.column(_ROW).to_numpy()))) for b in batches)
        for _, text, digest, set_id, size in _sets(chosen, words):
            filled = size > 0
            signature = np.ascontiguousarray(signatures(text, digest, values).astype(np.uint8))
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(values), len(signature), [None, pa.py_buffer(signature)])
            sketch = _lists(odd_sketches(text, digest, len(size)), np.full(len(size), SKETCH_BITS // 64)).filter(pa.array(filled))
            shingle_lists = _lists(digest.view(np.int64), size[filled])
            columns = [pa.array(set_id[filled]), packed.cast(pa.binary()), sketch, shingle_lists]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "signature", "sketch", "shingles"])

    schema = "set_id long, signature binary, sketch array<long>, shingles array<long>"
    return documents.mapInArrow(rows, schema).dropDuplicates(["set_id"])


def _likely_pairs(pairs: DataFrame, sets: DataFrame, values: int, percent: int) -> DataFrame:
    """The pairs that sequential verification does not rule out."""
    plan = least_agreements(values, percent)

    def rows(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, values) for c in ("of_a", "of_b"))
            alive, agreed, start = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for stop, least in plan:
                agreed[alive] += np.count_nonzero(a[alive, start:stop] == b[alive, start:stop], axis=1)
                alive, start = alive[agreed[alive] >= least], stop
            yield batch.select(["a", "b"]).take(pa.array(alive))

    for side in ("a", "b"):
        pairs = pairs.join(sets.selectExpr(f"set_id {side}", f"signature of_{side}"), side)
    return pairs.mapInArrow(rows, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.selectExpr(f"set_id {side}", f"shingles of_{side}"), side)
    pairs = pairs.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), F.expr("size(of_a) + size(of_b)").alias("n"))
    return pairs.where(f"100 * common >= {percent} * (n - common)").select("a", "b")


def _pairs(candidates: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of different components whose sizes allow a link."""
    able = f"root <> other_root and 100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    return candidates.where(able).selectExpr("least(set_id, other_set_id) a", "greatest(set_id, other_set_id) b").distinct()


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Buckets that hold more than one component, with the one that has most sets there."""
    parts = members.groupBy("bucket", "root").count().groupBy("bucket")
    parts = parts.agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("most"), F.sum("count").alias("held"))
    return parts.where("held > most")


def _remaining_pairs(members: DataFrame, mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components in a bucket whose sketches allow a link.

    The largest component of the bucket is only on one side of the join.
    """
    members = attach(members, mixed.select("bucket", "main"), "bucket").where("main is not null")
    members = stored(members.join(sets.select("set_id", "sketch"), "set_id"), "mixed-buckets")
    others = members.selectExpr("bucket", "set_id other_set_id", "n other_n", "root other_root", "sketch other_sketch")
    pairs = join_in_blocks(members.where("root <> main"), others, "bucket")
    differ = " + ".join(f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH_BITS // 64))
    near = f"{100 + percent} * ({differ}) <= {100 - percent} * (n + other_n)"
    return _pairs(pairs.where("other_root = main or set_id < other_set_id").where(near), percent)


def _roots(shared: DataFrame, sets: DataFrame, values: int, percent: int) -> DataFrame:
    """(set_id, root) of all sets that link with another."""

    def joined(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
        pairs = stored(pairs, "candidate-pairs")
        links = _links(stored(_likely_pairs(pairs, sets, values, percent), "likely-pairs"), sets, percent)
        return components(links if roots is None else links.union(roots)).toDF("set_id", "root")

    first = shared.selectExpr("set_id", "n", "set_id root", "other_set_id", "other_n", "other_set_id other_root")
    roots, turn, before = joined(_pairs(first, percent), None), 0, math.inf
    while True:
        turn += 1
        members = shared.select("bucket", "set_id", "n").join(roots, "set_id", "left")
        members = stored(members.withColumn("root", F.coalesce("root", "set_id")), "bucket-members")
        mixed = stored(_mixed_buckets(members), "buckets-left")
        size, left = mixed.agg(F.sum("held"), F.sum(F.expr("(held - most) * held"))).first()
        if not left:
            return roots
        if left <= 8 * size or left > 0.7 * before:  # few pairs are left, or further turns would join little
            return joined(_remaining_pairs(members, mixed, sets, percent), roots)
        before = left
        roots = joined(_pairs(_with_next(members, F.xxhash64("bucket", "set_id", F.lit(turn))), percent), roots)


def near_duplicates(documents: DataFrame, percent: int = THRESHOLD_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its group's least doc_id) and whether it is ``kept``.

    Of each group the document with the least ``doc_id`` is kept; rows that repeat it are kept, too.
    """
    bands = band_count(percent)
    documents = documents.select(F.xxhash64("doc_id", "text").alias(_ROW), F.col("doc_id").cast("long"), "text")
    rows = stored(_banded(documents, words, bands), "banded-sets")
    sets = rows.where("size(buckets) > 0").select(_ROW, "set_id", "n", "buckets").dropDuplicates(["set_id"])
    sets = stored(sets, "distinct-sets")
    postings = sets.select(F.explode("buckets").alias("bucket"), "set_id", "n")
    shared = stored(_with_next(postings, F.col("set_id")), "shared-buckets")
    wanted = stored(sets.join(shared.select("set_id").distinct(), "set_id").select(_ROW), "documents-of-sets")
    full = stored(_full_sets(documents, wanted, words, bands * BAND), "full-sets")
    roots = _roots(shared, full, bands * BAND, percent)

    classes = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    classes = stored(classes, "classes")
    groups = stored(classes.groupBy("root").agg(F.min("least").alias("component_id")), "groups")
    of_set = stored(attach(classes.select("set_id", "root"), groups, "root").select("set_id", "component_id"), "groups-of-sets")
    found = attach(rows.select("doc_id", "set_id", "n"), of_set, "set_id")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def minhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.80 over four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
