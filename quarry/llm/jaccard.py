"""Groups of near-duplicate texts: an exact set-similarity join with vertical partitions.

Two texts link when the Jaccard similarity of their sets of word shingles reaches the threshold.
Texts with equal sets form one class from the start, so thousands of copies cost as much as one.

1. All shingles get one global order, rare ones first.  Counts come from a table of fixed size
   over the whole corpus; a count that is too high only costs time.
2. Sets that link share a shingle among the first quarter of each (the prefix).  Only shingles
   found in two prefixes matter from here on.
3. Each set has a bitmap of at least two bits per shingle: whether it holds an odd number of
   shingles of each cell.  Bits that differ bound the overlap of a pair from above, which rules out
   most pairs, of long texts too.
4. The global order is cut into fragments.  Each set is stored as one segment per fragment; a
   pair's partial overlaps are counted fragment by fragment and summed.
5. A few rounds compare each set only with its next neighbour under a shingle and join what links.
   The last round compares every remaining pair of sets that share a prefix shingle and are not
   in one component yet.  No link between components is missed, and a large group of near copies
   never expands into all its pairs.  The rounds use merge joins, as in ``quarry.llm.components``.

Null and empty texts, and texts of white space, have no shingles and link with nothing.  Repeated
rows and null ids are allowed: a component's id is its least ``doc_id`` that is not null.  Extra
columns are ignored by :func:`near_duplicate_groups` and kept by :func:`keep_one_of_each_group`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components, stored
from quarry.llm.filters import member_test
from quarry.llm.skew import attach, join_in_blocks
from quarry.llm.text import blocks, distinct, mix, shingles, text_bytes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
FRAGMENTS = 4
COUNT_BITS = 18  # the order's count table has 2**18 cells

PARITY_BITS = 1024  # of the shortest bitmaps; longer ones have a power of two times as many
TURNS = 3
_ROW, _EXTRA = "_row", "_extra"

Sets = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[Sets]:
    """Blocks of rows with the index of each shingle's text and the digests, distinct in each text."""
    for batch in batches:
        for block in blocks(batch, "text"):
            yield block, *distinct(*shingles(*text_bytes(block.column("text")), words))


def _set_ids(text: np.ndarray, digest: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, a digest of its whole set, and the set's size."""
    size = np.bincount(text, minlength=rows)
    sums = np.r_[np.uint64(0), np.cumsum(digest)]
    ends = np.cumsum(size)
    return mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64), size


class GlobalOrder:
    """Shingles in the order of their cell's count class, then by digest; cut into even fragments."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.classes = np.zeros(1 << COUNT_BITS, np.uint64)
        self.classes[cells] = np.minimum(255, 4 * np.log2(counts + 1.0)).astype(np.uint64)
        ordered = np.argsort(self.classes[cells], kind="stable")
        reached = np.cumsum(counts[ordered]) - counts[ordered]
        self.fragments = np.zeros(1 << COUNT_BITS, np.int32)
        self.fragments[cells[ordered]] = FRAGMENTS * reached // max(1, counts.sum())

    @staticmethod
    def cell(digest: np.ndarray) -> np.ndarray:
        return (digest >> np.uint64(64 - COUNT_BITS)).astype(np.int64)

    def key(self, digest: np.ndarray) -> np.ndarray:
        return (self.classes[self.cell(digest)] << np.uint64(56)) | (digest >> np.uint64(8))

    def fragment(self, digest: np.ndarray) -> np.ndarray:
        return self.fragments[self.cell(digest)]


def _global_order(documents: DataFrame, words: int) -> GlobalOrder:
    """Count in how many texts the shingles of each cell occur, over the whole corpus."""

    def count(batches):
        cells = np.zeros(1 << COUNT_BITS, np.int64)
        for _, _, digest in _sets(batches, words):
            cells += np.bincount(GlobalOrder.cell(digest), minlength=len(cells))
        found = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(cells[found])], ["cell", "n"])

    counts = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = counts.orderBy("cell").toArrow()  # at most 2**18 rows
    return GlobalOrder(table["cell"].to_numpy(), table["n"].to_numpy())


def _lists(values: np.ndarray, size: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.array(values))


def _parities(text: np.ndarray, digest: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each row, which cells hold an odd number of its shingles, packed into integers."""
    bits = PARITY_BITS << np.ceil(np.log2(np.maximum(1, 2 * size / PARITY_BITS))).astype(np.int64)
    cell = (np.cumsum(bits) - bits)[text] + (digest % bits[text].astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(cell, minlength=bits.sum()) % 2).astype(np.uint8)
    return _lists(np.packbits(odd).view(np.int64), bits // 64)


def _row_key():
    return F.xxhash64("doc_id", "text").alias(_ROW)


def _prefixes(documents: DataFrame, order: GlobalOrder, words: int, percent: int) -> DataFrame:
    """Each document with its set's id and size and, once per block and set, the set's prefix."""

    def rows(batches):
        for block, text, digest in _sets(batches, words):
            set_id, size = _set_ids(text, digest, block.num_rows)
            ranked = np.argsort(order.key(digest), kind="stable")
            ranked = ranked[np.argsort(text[ranked], kind="stable")]
            place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            new = np.zeros(len(size), bool)
            new[np.unique(set_id, return_index=True)[1]] = True
            wanted = np.where(new & (size > 0), size - -(-size * percent // 100) + 1, 0)
            kept = place < wanted[text]
            prefix = _lists(digest[ranked][kept].view(np.int64), wanted)
            parity = _parities(text, digest, size)
            own = [block.column(_ROW), block.column("doc_id")]
            columns = [*own, pa.array(set_id, mask=size == 0), pa.array(size), prefix, parity]
            yield pa.RecordBatch.from_arrays(columns, [_ROW, "doc_id", "set_id", "n", "prefix", "parity"])

    return documents.select(_row_key(), F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, f"{_ROW} long, doc_id long, set_id long, n long, prefix array<long>, parity array<long>"
    )


def _shared_postings(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, set_id, n, rest) where another set of a fitting size has the same shingle in its prefix.

    ``rest`` counts the set's shingles from this one on.  No more than these can be common to a pair
    whose first common shingle it is, so a late shingle only serves to meet smaller sets.
    """
    common = sets.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().where("count > 1")
    common = stored(common.select("shingle"), "shared-shingles")
    may_share = member_test(common)

    def rows(batches):
        for batch in batches:
            lists = batch.column("prefix")
            shingle = lists.flatten().to_numpy()
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            row = np.repeat(np.arange(len(lists)), np.diff(starts))
            rest = batch.column("n").to_numpy()[row] - (np.arange(len(row)) - starts[row])
            kept = may_share(shingle)
            own = batch.select(["set_id", "n"]).take(pa.array(row[kept]))
            columns = [pa.array(shingle[kept]), *own.columns, pa.array(rest[kept])]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "set_id", "n", "rest"])

    postings = sets.where("size(prefix) > 0").select("set_id", "n", "prefix")
    postings = postings.mapInArrow(rows, "shingle long, set_id long, n long, rest long").join(common, "shingle").distinct()
    by_size = Window.partitionBy("shingle").orderBy("n")
    near = {
        "smaller": F.max("n").over(by_size.rangeBetween(Window.unboundedPreceding, -1)),
        "before": F.lag("n").over(by_size),
        "after": F.lead("n").over(by_size),
    }
    least = "case when before = n then n else after end"  # of the other sets that are no smaller
    able = f"100 * smaller >= {percent} * n or {100 + percent} * rest >= {percent} * (n + {least})"
    return postings.withColumns(near).where(able).drop(*near)


def _segments(documents: DataFrame, set_ids: DataFrame, words: int, order: GlobalOrder) -> DataFrame:
    """The given sets and few others, cut into one segment per fragment of the global order.

    Texts with equal sets may give the same segment more than once.
    """
    wanted = member_test(set_ids)

    def rows(batches):
        for block, text, digest in _sets(batches, words):
            set_id, size = _set_ids(text, digest, block.num_rows)
            new = np.zeros(len(size), bool)
            new[np.unique(set_id, return_index=True)[1]] = True
            needed = new & wanted(set_id)
            text, digest = text[needed[text]], digest[needed[text]]
            group = text * FRAGMENTS + order.fragment(digest)
            ranked = np.argsort(group, kind="stable")
            group, count = np.unique(group, return_counts=True)
            row = group // FRAGMENTS
            columns = [
                pa.array(set_id[row]),
                pa.array(size[row]),
                pa.array((group % FRAGMENTS).astype(np.int32)),
                _lists(digest[ranked].view(np.int64), count),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "fragment", "segment"])

    return documents.select("text").mapInArrow(rows, "set_id long, n long, fragment int, segment array<long>")


def _xor(x: Column, y: Column) -> Column:
    return x.bitwiseXOR(y)


def _folded(parity: str, words: Column) -> Column:
    """A bitmap in fewer, larger cells, so that it compares with one of ``words`` integers."""
    starts = F.sequence(words + 1, F.size(parity), words)
    folded = F.aggregate(starts, F.slice(parity, 1, words), lambda x, i: F.zip_with(x, F.slice(parity, i, words), _xor))
    return F.when(F.size(parity) > words, folded).otherwise(F.col(parity))


def _able_pairs(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps allow a link."""
    for side in ("a", "b"):
        pairs = pairs.join(bitmaps.toDF(side, f"n_{side}", f"parity_{side}").hint("merge"), side)
    words = F.least(F.size("parity_a"), F.size("parity_b"))
    differ = F.zip_with(_folded("parity_a", words), _folded("parity_b", words), lambda x, y: F.bit_count(_xor(x, y)))
    pairs = pairs.withColumn("most", (F.col("n_a") + F.col("n_b") - F.aggregate(differ, F.lit(0), lambda t, x: t + x)) / 2)
    return pairs.where(f"100 * most >= {percent} * (n_a + n_b - most)").select("a", "b")


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose partial overlaps add up to the threshold."""
    left = segments.selectExpr("set_id a", "n n_a", "fragment", "segment of_a")
    right = segments.selectExpr("set_id b", "n n_b", "fragment", "segment of_b")
    partial = F.size(F.array_intersect("of_a", "of_b"))
    overlaps = pairs.hint("merge").join(left, "a").join(right.hint("merge"), ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b", "fragment")
    overlaps = overlaps.agg(F.max(partial).alias("partial")).groupBy("a", "b", "n_a", "n_b")
    overlaps = overlaps.agg(F.sum("partial").alias("common"))
    return overlaps.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def _pairs(candidates: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of different components whose sizes allow a link."""
    able = f"root <> other_root and 100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    pair = ("least(set_id, other) a", "greatest(set_id, other) b")
    return candidates.where(able).selectExpr(*pair).distinct()


def _neighbour_pairs(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each set with the next one that has the shingle, in a random order."""
    # The first order is the same for all shingles, so that most groups join by few pairs.
    key = F.xxhash64("set_id", F.lit(turn), *(["shingle"] if turn else []))
    order = Window.partitionBy("shingle").orderBy(key, "set_id")
    following = {"other": "set_id", "other_n": "n", "other_root": "root"}
    return _pairs(members.withColumns({k: F.lead(v).over(order) for k, v in following.items()}), percent)


def _remaining_pairs(members: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that share a shingle and whose bitmaps allow a link.

    The largest component under a shingle is only on one side of the join.  The join itself compares
    the bitmaps, folded to the shortest length, so that pairs without a chance never leave it.
    """
    members = stored(members, "posting-members")
    largest = members.groupBy("shingle", "root").count().groupBy("shingle")
    largest = largest.agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    largest = stored(largest.where("roots > 1").select("shingle", "main"), "mixed-shingles")
    words = PARITY_BITS // 64
    folded = bitmaps.select("set_id", _folded("parity", F.lit(words)).alias("bits"))
    mixed = stored(attach(members, largest, "shingle").where("main is not null").join(folded, "set_id"), "mixed-postings")

    others = mixed.selectExpr("shingle", "set_id other", "n other_n", "rest other_rest", "root other_root", "bits other_bits")
    pairs = join_in_blocks(mixed.where("root <> main"), others, "shingle")
    # A pair that links passes this under its first common shingle.
    first = f"{100 + percent} * least(rest, other_rest) >= {percent} * (n + other_n)"
    differ = " + ".join(f"bit_count(bits[{i}] ^ other_bits[{i}])" for i in range(words))
    near = f"{100 + percent} * ({differ}) <= {100 - percent} * (n + other_n)"
    return _pairs(pairs.where("other_root = main or set_id < other").where(first).where(near), percent)


def _grouped(documents: DataFrame, percent: int, words: int) -> DataFrame:
    """Each document's row key, doc_id, set size n and its component's root; no root without words."""
    order = _global_order(documents, words)
    sets = stored(_prefixes(documents, order, words, percent), "shingle-sets")
    postings = stored(_shared_postings(sets, percent), "shared-postings")
    bitmaps = sets.join(postings.select("set_id").distinct(), "set_id").select("set_id", "n", "parity").distinct()
    bitmaps = stored(bitmaps, "set-bitmaps")

    links, tested, roots = None, None, None
    for turn in range(TURNS + 1):
        members = postings.withColumn("root", F.col("set_id"))
        if roots is not None:
            members = postings.join(roots.withColumnRenamed("node", "set_id").hint("merge"), "set_id", "left")
            members = members.withColumn("root", F.coalesce("root", "set_id"))
        pairs = _neighbour_pairs(members, percent, turn) if turn < TURNS else _remaining_pairs(members, bitmaps, percent)
        if tested is not None:
            pairs = pairs.join(tested.hint("merge"), ["a", "b"], "left_anti")
        pairs = stored(_able_pairs(pairs, bitmaps, percent), "candidate-pairs")
        tested = pairs if tested is None else tested.union(pairs)
        able = pairs.select("a").union(pairs.select("b"))
        segments = stored(_segments(documents, able, words, order), "set-segments")
        found = _links(pairs, segments, percent)
        links = found if links is None else found.union(roots.toDF("a", "b"))
        roots = components(links)

    groups = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return groups.select(_ROW, "doc_id", "n", F.coalesce("root", "set_id").alias("root"))


def near_duplicate_groups(
    documents: DataFrame, percent: int = THRESHOLD_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, its group's least doc_id."""
    groups = _grouped(documents, percent, words)
    least = groups.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return groups.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(
    documents: DataFrame, percent: int = THRESHOLD_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the least doc_id stays.

    Documents without words all stay.
    """
    groups = _grouped(documents, percent, words)
    first = F.min_by(_ROW, F.struct(F.col("doc_id").isNull(), "doc_id", _ROW)).alias(_ROW)
    stay = groups.where("root is not null").groupBy("root").agg(first).select(_ROW, F.lit(0).alias(_EXTRA))
    wordless = groups.where("root is null").select(_ROW, F.lit(None).cast("int").alias(_EXTRA)).distinct()
    # Repeated rows share a key: one of them stays, but every one without words.
    own = F.coalesce(_EXTRA, F.monotonically_increasing_id())
    kept = documents.withColumn(_ROW, _row_key()).join(stay.union(wordless), _ROW).withColumn(_EXTRA, own)
    return kept.dropDuplicates([_ROW, _EXTRA]).drop(_ROW, _EXTRA)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.75 over five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
