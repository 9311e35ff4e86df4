"""Encodes texts as SentencePiece ids by the shortest path through a weighted transducer.

The transducer is compiled from a SentencePiece model.  Its arcs are the normaliser (a space
becomes the piece mark, and the text starts with one), the pieces with their costs, and one dear
arc for each single byte.  Composed with a text it gives a lattice; the path with the least sum of
costs (the tropical semiring) is the encoding.

Costs are negative log-probabilities.  A unigram model's scores are used as they are.  A BPE model
scores its pieces by rank, so a piece costs the logarithm of its rank, as by Zipf's law; its ids
can differ from those that merging in order would give, and decode to the same text.

As no piece reaches from a word into the mark after it, lattices are solved for the distinct words
of a block of texts, all at once, and the results are put together.

Null and empty texts have no ids.  Every other text decodes to itself, byte by byte; only the mark
character itself comes back as a space.  Repeated rows and extra columns do no harm; ``ids`` is
replaced.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import Digests, blocks, text_bytes

MARK = "▁"
BLOCK = 1 << 20
BYTE_COST = 100.0


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of many ranges, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Transducer:
    """Pieces as a trie over text bytes, with a space in place of the mark."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        by_rank = np.array_equal(scores, np.round(scores)) and scores.min() < -1000
        costs = np.log(2.0 - scores) if by_rank else -scores
        states: dict[tuple[int, int], int] = {}
        self.bytes = [b""] * size  # what each id decodes to
        final, byte_ids = {}, np.zeros(256, np.int64)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = piece.replace(MARK, " ").encode()
                if b" " in self.bytes[i].lstrip(b" "):
                    continue  # would join two words
                state = 0
                for b in self.bytes[i]:
                    state = states.setdefault((state, b), len(states) + 1)
                final[state] = i
        keys = np.array([s * 256 + b for s, b in states])
        order = np.argsort(keys)
        self._keys, self._next = keys[order], np.array(list(states.values()))[order]
        self._final = np.full(len(states) + 1, -1)
        self._final[list(final)] = list(final.values())
        self._costs, self._byte_ids = costs, byte_ids
        self._size = np.array([len(b) for b in self.bytes])
        self._start = np.cumsum(self._size) - self._size
        self._all_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)

    def _arcs(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """All arcs of the lattices: start, end, cost and id.  ``stop`` is the end of each byte's word."""
        at = np.arange(len(data))
        found = [(at, at + 1, np.full(len(at), BYTE_COST), self._byte_ids[data])]
        state, depth = np.zeros(len(at), np.int64), 0
        while len(at):
            key = state * 256 + data[at + depth]
            place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[place] == key
            at, state, depth = at[known], self._next[place[known]], depth + 1
            piece = self._final[state]
            ends = piece >= 0
            found.append((at[ends], at[ends] + depth, self._costs[piece[ends]], piece[ends]))
            more = at + depth < stop[at]
            at, state = at[more], state[more]
        return tuple(np.concatenate(c) for c in zip(*found))

    def shortest_paths(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that lie end to end in ``data``, and how many each word has."""
        word_stop = np.cumsum(size)
        word_start = word_stop - size
        start, end, cost, piece = self._arcs(data, np.repeat(word_stop, size))
        offset = end - np.repeat(word_start, size)[end - 1]
        order = np.lexsort((end, offset))
        start, end, cost, piece, offset = (c[order] for c in (start, end, cost, piece, offset))
        entered = np.zeros(len(data) + 1, np.int64)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[word_start] = True
        step = np.flatnonzero(np.r_[True, offset[1:] != offset[:-1]])
        # A word's last position is the next word's first, so each word keeps its start at 0.
        reached = np.zeros(len(data) + 1)
        for a, b in zip(step, np.r_[step[1:], len(offset)]):
            total = np.where(is_start[start[a:b]], 0.0, reached[start[a:b]]) + cost[a:b]
            first = np.flatnonzero(np.r_[True, end[a + 1 : b] != end[a : b - 1]])
            least = np.minimum.reduceat(total, first)
            group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, b - a]))
            hit = np.flatnonzero(total == least[group])[::-1]
            entered[end[a + hit]] = a + hit
            reached[end[a + first]] = least
        steps, word, at = [], np.arange(len(size)), word_stop
        while len(word):
            arc = entered[at]
            steps.append((word, piece[arc]))
            going = start[arc] > word_start[word]
            word, at = word[going], start[arc][going]
        word, ids = (np.concatenate(c[::-1]) for c in zip(*steps))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(size))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text's ids."""
        data, offsets = text_bytes(column)
        marked = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[marked], 0x20)  # every text that is not empty starts with a mark
        offsets = offsets + np.searchsorted(marked, np.arange(len(offsets)))
        if not len(data):
            return np.zeros(0, np.int64), offsets
        space = data == 0x20
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = space[1:] & ~space[:-1]
        edge[offsets] = True
        edge = np.flatnonzero(edge)
        start, stop = edge[:-1], edge[1:]
        _, first, word = np.unique(Digests(data).of(start, stop), return_index=True, return_inverse=True)
        size = (stop - start)[first]
        ids, count = self.shortest_paths(data[gather(start[first], size)], size)
        at = np.cumsum(count) - count
        ends = np.r_[0, np.cumsum(count[word])]
        return ids[gather(at[word], count[word])], ends[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The text of each run of ids, without the mark it starts with."""
        data = self._all_bytes[gather(self._start[ids], self._size[ids])].tobytes()
        places = np.r_[0, np.cumsum(self._size[ids])][offsets].tolist()
        return [data[a + 1 : b] for a, b in zip(places, places[1:])]


@functools.lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of a model file, made once in each Python process."""
    return Transducer(path)


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode_texts(documents: DataFrame, model: str, decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the piece ids of each whole text, and, if ``decoded`` names a column, the text they stand for."""

    def rows(batches):
        for block in (b for batch in batches for b in blocks(batch, "text", BLOCK)):
            ids, offsets = transducer(model).encode(block.column("text"))
            block = block.append_column("ids", _lists(ids, offsets))
            yield block.append_column(decoded, _texts(transducer(model), ids, offsets)) if decoded else block

    documents = documents.drop("ids", *([decoded] if decoded else []))
    added = {"ids": F.array().cast("array<int>")} | ({decoded: F.lit("")} if decoded else {})
    return documents.mapInArrow(rows, documents.withColumns(added).schema)


def _texts(pieces: Transducer, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(pieces.decode(ids, offsets), pa.binary()).cast(pa.string())


def decode_ids(encoded: DataFrame, model: str, column: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for."""

    def rows(batches):
        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.flatten().to_numpy().astype(np.int64), lists.offsets.to_numpy()
            yield batch.append_column(column, _texts(transducer(model), ids, offsets - offsets[0]))

    return encoded.mapInArrow(rows, encoded.withColumn(column, F.lit("")).schema)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = encode_texts(documents, model, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), same.alias("round_trip"))
