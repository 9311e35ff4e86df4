"""Removal of long byte strings that occur more than once in a corpus, by blockwise suffix sorting.

A suffix matters only up to its first ``width`` bytes: a byte goes if it lies in a string of
``width`` bytes that also starts anywhere else.  The suffixes of all texts are far more than fit
in memory or in one sort, so they are settled bucket by bucket:

* **Cover sample.**  Each suffix looks at the short strings that start in its next ``3/8 width``
  bytes, and the place of the one with the least digest is sampled (the first, if equal).  Only the
  suffix's first ``width`` bytes decide where that is.  So two suffixes that tie over ``width``
  bytes meet sample positions at the same distance, which is what a difference cover is for.
* **Buckets.**  A suffix belongs to the bucket of its sample's rank (the digest).  Suffixes in a
  row with the same sample form a run.  Buckets with one run hold nothing that repeats.
* **Long ties.**  Runs of one bucket with equal rank over their whole extent tie in every suffix
  and are settled at once.  This covers the inside of copies, however many there are.
* **The rest** are runs at the edges of repeated passages.  Only their suffixes are sorted one by
  one, by the rank of their first ``width`` bytes; neighbours that tie are repeated.

Ranks order strings by digest rather than by alphabet, which leaves ties as they are.  A text
adds at most one suffix to a tie for each of its occurrences, so no sort key gathers the corpus.

Null and short texts lose nothing.  Repeated rows count as further occurrences.  Extra columns
pass through, but ``kept`` and ``n_spans`` are replaced.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.filters import member_test
from quarry.llm.text import Digests, blocks, text_bytes

WIDTH = 400
_PLACE = np.uint64(2**32 - 1)
_ROW, _SETTLED, _OPEN, _STARTS, _KEPT, _SPANS = "_row", "_settled", "_open", "_starts", "kept", "n_spans"


def suffix_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share a cover sample: first start, end, bucket rank and rank of the whole run."""
    reach = max(1, width * 3 // 8)
    digests = Digests(data)
    sample = digests.rolling(width - reach + 1)
    # The least digest of each `reach` neighbours, by doubling; the position breaks ties.
    least = (sample & ~_PLACE) | np.arange(len(sample), dtype=np.uint64)
    step = 1
    while step < reach:
        hop = min(step, reach - step)
        least = np.minimum(least[:-hop], least[hop:])
        step += hop
    at = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    end = np.r_[first[1:], len(at)]
    whole = digests.of(first, end - 1 + width)
    return first, end, sample[at[first]].view(np.int64), whole.view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in batches:
        for block in blocks(batch, "text"):
            data, offsets = text_bytes(block.column("text"))
            for i in np.flatnonzero(np.diff(offsets) >= width).tolist():
                yield block, i, data[offsets[i] : offsets[i + 1]]


def _emit(parts: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*parts)] or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _in_parts(rows: Iterator[tuple], schema: pa.Schema, size: int = 200_000) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for row in rows:
        parts.append(row)
        held += len(row[0])
        if held >= size:
            yield _emit(parts, schema)
            parts, held = [], 0
    if parts:
        yield _emit(parts, schema)


def _runs(texts: DataFrame, width: int) -> DataFrame:
    """Distinct runs of each text with the number of times they occur there."""
    schema = pa.schema([(n, pa.int64()) for n in ("row", "bucket", "whole", "n")])

    def rows(batches):
        for block, i, data in _texts(batches, width):
            _, _, bucket, whole = suffix_runs(data, width)
            whole, first, n = np.unique(whole, return_index=True, return_counts=True)
            yield np.full(len(n), block.column(_ROW)[i].as_py()), bucket[first], whole, n

    return texts.select(_ROW, "text").mapInArrow(
        lambda batches: _in_parts(rows(batches), schema), "row long, bucket long, whole long, n long"
    )


def _in_buckets(runs: DataFrame, buckets: DataFrame) -> DataFrame:
    """The runs whose bucket may be among the given ones."""
    wanted = member_test(buckets)

    def rows(batches):
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column("bucket").to_numpy())))

    return runs.mapInArrow(rows, runs.schema)


def _edge_suffixes(texts: DataFrame, width: int) -> DataFrame:
    """Every suffix in the open runs of a text: its rank over ``width`` bytes and its start."""
    schema = pa.schema([(n, pa.int64()) for n in ("rank", "row", "start")])

    def rows(batches):
        for block, i, data in _texts(batches, width):
            first, end, _, whole = suffix_runs(data, width)
            wanted = np.isin(whole, block.column(_OPEN)[i].values.to_numpy())
            first, size = first[wanted], (end - first)[wanted]
            ends = np.cumsum(size)
            start = np.repeat(first - ends + size, size) + np.arange(size.sum())
            rank = Digests(data).of(start, start + width).view(np.int64)
            yield rank, np.full(len(rank), block.column(_ROW)[i].as_py()), start

    return texts.mapInArrow(lambda batches: _in_parts(rows(batches), schema), "rank long, row long, start long")


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Extend the removed bytes to all bytes of their characters."""
    character = np.cumsum((data & 0xC0) != 0x80)
    hit = np.zeros(len(data) + 1, bool)
    hit[character[gone]] = True
    return hit[character]


def _cut(texts: DataFrame, width: int, whole_characters: bool) -> DataFrame:
    """Drop the repeated bytes; adds the remaining bytes and the number of removed runs."""

    def cut(batches):
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            data, offsets = text_bytes(batch.column("text"))
            kept, spans = [], []
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                own = data[a:b]
                change = np.zeros(len(own) + 1, np.int64)
                settled, starts = batch.column(_SETTLED)[i], batch.column(_STARTS)[i]
                if settled.is_valid and len(own) >= width:
                    first, end, _, whole = suffix_runs(own, width)
                    gone = np.isin(whole, settled.values.to_numpy())
                    np.add.at(change, first[gone], 1)
                    np.add.at(change, end[gone] - 1 + width, -1)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + width, -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    gone = _whole_characters(own, gone)
                kept.append(own[~gone].tobytes())
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            columns = [batch.column(n) for n in batch.schema.names if n not in (_ROW, _SETTLED, _STARTS)]
            names = [n for n in batch.schema.names if n not in (_ROW, _SETTLED, _STARTS)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], [*names, _KEPT, _SPANS]
            )

    shown = texts.drop(_ROW, _SETTLED, _STARTS)
    schema = shown.withColumns({_KEPT: F.lit(b""), _SPANS: F.lit(0).cast("long")}).schema
    return texts.mapInArrow(cut, schema)


def remove_repeats(documents: DataFrame, width: int = WIDTH, whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (the bytes left of ``text``) and ``n_spans`` (the number of removed runs).

    A removed run may begin or end inside a character.  With ``whole_characters`` the rest of that
    character goes too, so that ``kept`` is valid text.
    """
    texts = documents.drop(_KEPT, _SPANS).withColumn(_ROW, F.xxhash64(*[F.col(f"`{c}`") for c in ("doc_id", "text")]))

    runs = stored(_runs(texts, width), "suffix-runs")
    buckets = runs.groupBy("bucket").agg(F.sum("n").alias("held")).where("held > 1").select("bucket")
    buckets = stored(buckets, "shared-buckets")
    shared = stored(_in_buckets(runs, buckets).join(buckets, "bucket"), "shared-runs")

    tied = shared.groupBy("bucket", "whole").agg(F.sum("n").alias("copies"), F.min("row").alias("first_row"))
    edges = tied.where("copies = 1").select("bucket").distinct().withColumn("has_edge", F.lit(True))
    tied = tied.join(edges, "bucket", "left").drop("bucket")
    ranked = shared.join(tied, "whole")
    settled = ranked.where("copies > 1").groupBy("row").agg(F.collect_set("whole").alias(_SETTLED))
    # One of the tied runs stands for all of them when the edges of its bucket are sorted.
    opened = ranked.where("copies = 1 or (has_edge and row = first_row)")
    opened = opened.groupBy("row").agg(F.collect_set("whole").alias(_OPEN))

    suffixes = _edge_suffixes(texts.join(opened.withColumnRenamed("row", _ROW), _ROW), width)
    by_rank = Window.partitionBy("rank").orderBy("row", "start")
    repeated = suffixes.select(
        "row", "start", F.lag("row").over(by_rank).alias("before"), F.lead("row").over(by_rank).alias("after")
    ).where("before is not null or after is not null")
    starts = repeated.groupBy("row").agg(F.collect_set("start").alias(_STARTS))
    found = settled.join(starts, "row", "full").withColumnRenamed("row", _ROW)
    return _cut(texts.join(found, _ROW, "left"), width, whole_characters)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated strings of 400 bytes, and a digest of what is left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(documents).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length(_KEPT)).alias("n_removed"),
        _SPANS,
        F.sha2(_KEPT, 256).alias("kept_sha256"),
    )
