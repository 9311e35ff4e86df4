"""Periodic runs in texts: the same words over and over, as crawled and generated pages have them.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal), of
at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, that no neighbouring word extends.

Words are met from left to right.  Each looks up its earlier occurrence in the text; the distance
is the diagonal (lag) on which it matches, and that diagonal's match length grows by one.  When the
next word matches on another diagonal or none, the old one ends and, if it is long enough, gives a run.

A single common word has far too many earlier occurrences.  So a word counts with the words after
it, 12 in all, then 24, 48 and so on.  For periods from half that context up to all of it, the *latest*
earlier occurrence lies exactly one period back throughout a run: a nearer one would give the run
a smaller period.  One active diagonal for each context size is therefore enough, and a text of ``n``
words takes time and memory near ``n``, also when it repeats a single word.  Texts without any
repeated context leave after the first size.

Null and empty texts, and texts of white space, have no runs and collapse to an empty text.  Texts
are judged one by one, so repeated rows and null ids do no harm.  Extra columns pass through;
``runs`` and ``collapsed`` are replaced.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import U64, blocks, mix, text_bytes, word_digests

MIN_WORDS = 24
MIN_PERIODS = 3
_TURN = U64(0x9E3779B97F4A7C15)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _joined(digest: np.ndarray, step: int) -> np.ndarray:
    """Digests of each context with the one ``step`` words on; the last ones have no meaning."""
    after = np.zeros(len(digest), U64)
    after[: max(0, len(digest) - step)] = digest[step:]
    return mix(digest * _TURN + after)


def _latest_lags(key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places (ascending) whose key occurs earlier, and the distance to the latest such place."""
    ordered = np.sort(key)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return at[:0], at[:0]
    found = np.searchsorted(repeated, key)
    again = repeated[np.minimum(found, len(repeated) - 1)] == key
    found, at = found[again], at[again]
    order = np.argsort(found, kind="stable")
    same = np.flatnonzero(found[order][1:] == found[order][:-1])
    place, before = at[order[same + 1]], at[order[same]]
    order = np.argsort(place)
    return place[order], (place - before)[order]


def periodic_runs(text: np.ndarray, word: np.ndarray) -> Runs:
    """Start, length and period of all runs, by start and then period.

    ``word`` holds the digests of all words and ``text`` the index of each word's text, ascending.
    Starts count through all texts.
    """
    place = np.arange(len(word))
    if not len(word):
        return place, place, place
    context, found = MIN_WORDS // 2, []
    digest = _joined(word, 1)
    digest = mix(digest * _TURN + np.r_[word[2:], np.zeros(min(2, len(word)), U64)])  # three words
    for step in (3, 6):
        digest = _joined(digest, step)
    while len(word):
        size = np.bincount(text)
        rest = np.cumsum(size)[text] - np.arange(len(text))  # words from here to the end of the text
        whole = np.flatnonzero((rest >= context) & (size[text] >= max(MIN_WORDS, 3 * context // 2)))
        key = mix(digest[whole] + text[whole].astype(U64) * _TURN)
        at, lag = _latest_lags(key, whole)
        if not len(at):
            break
        first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(lag) != 0)])
        matched = np.diff(np.r_[first, len(at)])
        period = lag[first]
        length = matched - 1 + context + period
        fits = (period <= context) & ((period > context // 2) | (context == MIN_WORDS // 2))
        fits &= length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append((place[at[first[fits]] - period[fits]], length[fits], period[fits]))
        digest = _joined(digest, context)
        live = np.zeros(len(size), bool)
        live[text[at]] = True
        stay = live[text]
        text, digest, place, word = text[stay], digest[stay], place[stay], word[stay]
        context *= 2
    if not found:
        return place[:0], place[:0], place[:0]
    start, length, period = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(data: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray, kept: np.ndarray, rows: int) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    text, start, stop = text[kept], start[kept], stop[kept]
    last = np.r_[text[1:] != text[:-1], True] if len(text) else np.zeros(0, bool)
    out = data.copy()
    out[stop[~last]] = 0x20  # the white space after a word
    change = np.zeros(len(data) + 1, np.int8)
    change[start] += 1
    ends = stop + ~last
    np.subtract.at(change, ends, 1)
    out = out[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    size = np.bincount(text, weights=ends - start, minlength=rows).astype(np.int64)
    offsets = np.r_[0, np.cumsum(size)]
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _find(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without its repetitions."""
    data, offsets = text_bytes(column)
    text, start, stop, word = word_digests(data, offsets, fold=False)
    first, length, period = periodic_runs(text, word)
    change = np.zeros(len(word) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    own = text[first]
    values = [first - np.searchsorted(text, own), length, period]
    ends = np.r_[0, np.cumsum(np.bincount(own, minlength=len(column)))].astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(ends), structs), _collapsed(data, text, start, stop, kept, len(column))


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start) and ``collapsed`` to every whole text.

    ``collapsed`` keeps the first period of each run and drops its repetitions; its words are
    joined by single spaces.
    """

    def rows(batches):
        for block in (b for batch in batches for b in blocks(batch, "text")):
            runs, collapsed = _find(block.column("text"))
            yield block.append_column("runs", runs).append_column("collapsed", collapsed)

    documents = documents.drop("runs", "collapsed")
    runs = F.array().cast("array<struct<start:long,length:long,period:long>>")
    return documents.mapInArrow(rows, documents.withColumns({"runs": runs, "collapsed": F.lit("")}).schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and digests of runs and rest.

    The most repetitive run has the greatest length over period; ties go to the smaller start, then period.
    """
    more = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(runs, runs[0], (best, r) -> if({more}, r, best))")
    line = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
