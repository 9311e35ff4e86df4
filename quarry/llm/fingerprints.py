"""Short fingerprints of texts by one-permutation MinHash, and their likeness.

Every five-word shingle is hashed once.  The hash's top bits choose one of ``BINS`` bins; each bin
keeps its least hash.  An empty bin copies the bin that a sequence of hashes of its own number
first finds filled (optimal densification), so two texts with the same filled bins copy alike.
A copied hash is mixed with the number of the bin that it fills, so that a text of few shingles does
not repeat one digit.  Of each bin only the lowest four bits stay, as one hexadecimal digit.

Unequal bins agree in those bits once in 16, which :func:`likeness` takes out of the share of
agreeing bins.  The result estimates the Jaccard similarity of the shingle sets; its standard
error is about 0.03.

Null and empty texts, and texts of white space, have an empty fingerprint: alike to each other and
to nothing else.  Equal texts have equal fingerprints.  Repeated rows and extra columns do no harm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import blocks, mix, shingles, text_bytes

BIN_BITS = 8
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
_EMPTY = np.uint64(2**64 - 1)


def _densify(bins: np.ndarray) -> np.ndarray:
    """Fill each text's empty bins (rows have at least one filled bin)."""
    filled = bins != _EMPTY
    out, turn = bins.copy(), 0
    row, column = np.nonzero(~filled)
    while len(row):
        turn += 1
        source = (mix(column.astype(np.uint64) + np.uint64(turn * BINS)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        found = filled[row, source]
        copied = bins[row[found], source[found]]
        out[row[found], column[found]] = mix(copied + column[found].astype(np.uint64))
        row, column = row[~found], column[~found]
    return out


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprints of all texts of an Arrow array."""
    text, digest = shingles(*text_bytes(column))
    bins = np.full(len(column) * BINS, _EMPTY)
    np.minimum.at(bins, text * BINS + (digest >> np.uint64(64 - BIN_BITS)).astype(np.int64), digest)
    bins = bins.reshape(-1, BINS)
    has_words = np.bincount(text, minlength=len(column)) > 0
    digits = (_densify(bins[has_words]) & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.uint8)
    packed = (digits[:, ::2] << 4) | digits[:, 1::2]
    found = iter(packed)
    return [next(found).tobytes().hex() if h else "" for h in has_words]


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps the new names to text columns."""

    def rows(batches):
        for batch in batches:
            for block in blocks(batch, next(iter(columns.values()))):
                for name, source in columns.items():
                    block = block.append_column(name, pa.array(fingerprint_texts(block.column(source))))
                yield block

    texts = texts.drop(*columns)
    return texts.mapInArrow(rows, texts.withColumns({name: F.lit("") for name in columns}).schema)


def likeness(a: str, b: str) -> Column:
    """Estimated similarity of two fingerprint columns, from 0 to 1."""
    pairs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int"))
    agreeing = F.aggregate(pairs, F.lit(0), lambda total, x: total + x) / BINS
    chance = 2.0**-DIGIT_BITS
    corrected = F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(corrected)
