"""Best-fit packing of token sequences in bulk rounds.

Documents become pieces of at most ``limit`` tokens.  Only longer documents are cut: into full
pieces, with the shorter rest first.  Pieces then share sequences of ``limit`` tokens so that
few sequences are needed.

Pieces of one length are interchangeable, and so are gaps of one size.  A round therefore takes
the longest unplaced length and sweeps the gaps from the tightest that fits upwards.  Each gap
takes one piece; the k-th piece of the length meets the k-th gap of the sweep, so no two pieces
ask for the same gap.  The gaps shrink and the next round begins.  A round needs only the number
of pieces per length (``limit`` counts, whatever the input), and its result is a short table of
runs "pieces a to b of length n go to sequences s onwards at offset o".  Spark ranks the pieces
within their length, in salted groups, and looks each one up in that table.

Null and empty texts become a piece that holds only the end token.  Rows with a null or repeated
``doc_id`` are packed like any other.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import blocks
from quarry.llm.tokens import encoder
from quarry.session import new_output_dir

LIMIT = 1024
END_TOKEN = 2
SALTS = 256
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(
    documents: DataFrame, vocabulary: str, limit: int = LIMIT, end: int = END_TOKEN, keep_ids: bool = False
) -> DataFrame:
    """Token pieces of every text: place in its document, length and CRC-32 of the ids.

    With ``keep_ids`` the column ``ids`` holds the ids themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            ids, offsets = encoder(vocabulary).encode_all(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            total = np.diff(offsets)
            pieces = -(-total // limit)
            text = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = total[text] - (pieces[text] - 1 - piece) * limit
            start = np.maximum(stop - limit, 0)
            raw = memoryview(ids.tobytes())
            places = zip((4 * (offsets[text] + start)).tolist(), (4 * (offsets[text] + stop)).tolist())
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(text)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(stop - start),
                "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in places], pa.int64()),
            }
            if keep_ids:
                ends = np.r_[0, np.cumsum(stop - start)].astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    schema = _PIECE + (", ids array<int>" if keep_ids else "")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit_runs(counts: dict[int, int], limit: int = LIMIT) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; returns runs (length, first, last, sequence, offset).

    Pieces ``first`` to ``last`` of that length go to the sequences from ``sequence`` on.
    """
    runs = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    opened = 0
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        while placed < count:
            sizes = sorted(g for g, held in gaps.items() if g >= length and held)
            if not sizes:
                new = -(-(count - placed) // (limit // length))
                gaps[limit].append((opened, new))
                opened += new
                sizes = [limit]
            swept = [(g, run) for g in sizes for run in gaps.pop(g)]
            for free, (sequence, held) in swept:
                take = min(held, count - placed)
                if take:
                    runs.append((length, placed, placed + take - 1, sequence, limit - free))
                    placed += take
                    if free > length:
                        gaps[free - length].append((sequence, take))
                if held > take:
                    gaps[free].append((sequence + take, held - take))
    return runs


def pack(pieces: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` of 1 to ``limit``.

    The pieces are written to the shared folder first, so that a lost executor cannot change
    their salts and ranks.
    """
    spark = pieces.sparkSession
    path = new_output_dir(spark, "token-pieces")
    pieces.withColumn("salt", (F.rand() * SALTS).cast("int")).write.parquet(path)
    stored = spark.read.parquet(path)

    groups = stored.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}  # at most `limit` rows
    runs = spark.createDataFrame(
        best_fit_runs(counts, limit), "run_length long, first long, last long, sequence long, offset long"
    )

    others = [c for c in pieces.columns if c != "length"]
    ranked = stored.withColumn(
        "place", F.row_number().over(Window.partitionBy("length", "salt").orderBy(*others)) - 1
    ).join(groups, ["length", "salt"])
    place = F.col("ahead") + F.col("place")
    fits = (F.col("length") == F.col("run_length")) & place.between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(runs), fits).select(
        *pieces.columns, (F.col("sequence") + place - F.col("first")).alias("sequence_id"), "offset"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, one row per piece."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(token_pieces(documents, default_vocabulary()))
