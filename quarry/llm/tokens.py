"""Byte-level BPE token ids of many texts at once.

No token reaches from a word into the space or line end after it.  A block of texts is therefore
cut at those places, and each distinct unit is encoded once.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import tiktoken

from quarry.llm.text import Digests, text_bytes

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GAP = np.zeros(256, bool)
_GAP[[0x20, 0x0A]] = True
# Other white space joins the spaces after it in one token: no unit ends there.
_OTHER_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85      　" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def _ends_in_other_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space other than a space or line end."""
    found = np.zeros(len(at), bool)
    for size in (1, 2, 3):
        codes = [int.from_bytes(c.encode(), "big") for c in _OTHER_SPACE if len(c.encode()) == size]
        near = np.flatnonzero(at >= size)
        code = np.zeros(len(near), np.int64)
        for k in range(size, 0, -1):
            code = code * 256 + data[at[near] - k]
        found[near] |= np.isin(code, codes)
    return found


class Encoder:
    """Encodes texts with the ranks of a ``.tiktoken`` vocabulary file.

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._size = np.zeros(max(ranks.values()) + 1, np.int64)
        self._size[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), np.uint32)

    def _encode_units(
        self, data: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all units, and where each unit's ids start and how many there are.

        Units that start with a gap and end in a word can stand in a row, and take one call.
        """
        row = _GAP[data[start]] & ~_GAP[data[stop - 1]] & ~_ends_in_other_space(data, stop)
        alone = [self.encode(data[a:b].tobytes().decode()) for a, b in zip(start[~row], stop[~row])]
        size = (stop - start)[row]
        ends = np.cumsum(size)
        joined = data[np.repeat(start[row] - ends + size, size) + np.arange(size.sum())]
        ids = self.encode(joined.tobytes().decode())
        stops = np.searchsorted(np.cumsum(self._size[ids]), ends, "right")
        count = np.zeros(len(start), np.int64)
        count[row] = np.diff(stops, prepend=0)
        count[~row] = [len(a) for a in alone]
        at = np.zeros(len(start), np.int64)
        at[row] = stops - count[row]
        at[~row] = len(ids) + np.cumsum([0, *map(len, alone)], dtype=np.int64)[:-1]
        return np.concatenate([ids, *alone]), at, count

    def encode_all(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offset of each text's ids; null counts as empty."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        gap = _GAP[data]
        cut = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
        cut = cut[~_ends_in_other_space(data, cut)]
        edge = np.zeros(len(data) + 1, bool)
        edge[cut] = True
        edge[offsets] = True
        edge = np.flatnonzero(edge)
        start, stop = edge[:-1], edge[1:]
        _, first, unit = np.unique(Digests(data).of(start, stop), return_index=True, return_inverse=True)
        ids, at, count = self._encode_units(data, start[first], stop[first])
        count = count[unit]
        ends = np.cumsum(count)
        places = np.repeat(at[unit] - ends + count, count) + np.arange(ends[-1])
        return ids[places], np.r_[0, ends][np.searchsorted(start, offsets)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, made once in each Python process."""
    return Encoder(path)
