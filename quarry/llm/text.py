"""Fast digests of words, word shingles and byte strings for Arrow batches of texts.

All functions work on the UTF-8 bytes of many texts at once.  A digest is a polynomial over
random byte values modulo 2**64 with a final mix, so the digest of any substring follows from
two prefix sums.  Equal strings have equal digests; two given unequal strings share one with a
probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 19

_rng = np.random.default_rng(20_240_601)
_BYTE = _rng.integers(1, 2**64 - 1, 256, dtype=U64)
_STEP = _rng.integers(1, 2**64 - 1, 64, dtype=U64) | U64(1)
_powers: dict[int, np.ndarray] = {}

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; a longer text stands alone."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the offsets of each text; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base % 2**64, U64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


class Digests:
    """Digests of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_BYTE[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])

    def rolling(self, width: int) -> np.ndarray:
        """The digest of every range of ``width`` bytes, by its start."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[: len(self.sums) - width])


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than white space (0x20, 0x09-0x0D), with A-Z in lower case if ``fold``.

    Returns the bytes and, for each word, the index of its text, its start and its end.
    """
    data = _FOLD[data] if fold else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    stop = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return data, np.searchsorted(offsets, start, "right") - 1, start, stop


def word_ranges(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts that lie end to end into ranges of about ``size`` bytes, without cutting a word."""
    start = 0
    while start < len(data):
        stop = start + size
        if stop < len(data):
            gaps = np.flatnonzero(~_IS_WORD[data[start:stop]])
            if len(gaps):
                stop = start + int(gaps[-1]) + 1
            else:  # one long word: up to the end of its text, or to its first white space if that comes earlier
                text_end = int(offsets[np.searchsorted(offsets, stop)])
                gaps = np.flatnonzero(~_IS_WORD[data[stop:text_end]])
                stop = stop + int(gaps[0]) + 1 if len(gaps) else text_end
        stop = min(stop, len(data))
        yield start, stop
        start = stop


def word_digests(
    data: np.ndarray, offsets: np.ndarray, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word the index of its text, its start, its end and its digest.

    Long texts are read range by range, so that memory follows the number of words, not of bytes.
    """
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)]
    for a, b in word_ranges(data, offsets):
        part, text, start, stop = words(data[a:b], np.clip(offsets, a, b) - a, fold)
        found.append((text, start + a, stop + a, Digests(part).of(start, stop)))
    return tuple(np.concatenate(c) for c in zip(*found))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all runs of ``size`` words, in text order, with the index of their text.

    A text of fewer words gives one digest of all its words; a text without words gives none.
    """
    text, _, _, word = word_digests(data, offsets)
    if not len(text):
        return text, word
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    count = np.diff(np.r_[first, len(text)])
    total = np.zeros(len(word), U64)
    for k in range(size):
        total[: len(word) - k] += word[k:] * _STEP[k]
    whole = np.arange(len(word)) + size <= np.repeat(first + count, count)
    total = mix(total)
    for at, n in zip(first[count < size], count[count < size]):
        total[at] = mix((word[at : at + n] * _STEP[:n]).sum(keepdims=True, dtype=U64) + _STEP[size + n])[0]
        whole[at] = True
    return text[whole], total[whole]


def distinct(text: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct digests, sorted by text and digest."""
    order = np.argsort(digest)
    order = order[np.argsort(text[order], kind="stable")]
    text, digest = text[order], digest[order]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])
    return text[keep], digest[keep]
