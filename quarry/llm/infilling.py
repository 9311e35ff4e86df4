"""Reorders texts for fill-in-the-middle training, and restores them.

A text is cut at two random places into prefix, middle and suffix.  The middle moves to the end, so
that a model which reads from left to right learns to fill a gap:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is

All texts of a batch lie end to end.  Every part of a text moves by one displacement; a difference
array holds the change of displacement where a part starts, its running sum gives the displacement
of every byte, and one scatter writes the output.  The inverse reads the marks in the output, works
out the same displacements and gathers the bytes back.

Cuts and form follow from a SHA-256 digest of the seed and the ``doc_id``, so a lost task makes the
same choice again, and copies of a text under different ids are cut differently.  Places count code
points.  Empty and null texts, and texts that hold a mark themselves, stay plain.  A null ``doc_id``
counts as the empty word.  Repeated rows give equal results.  Extra columns pass through; the columns
named below are replaced.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK_SIZE = 3
PLAIN_PERCENT = 10
SPM_PERCENT = 20  # of the texts that are not plain
FORMS = ["plain", "psm", "spm"]
_STEP = 1 << 18


def _draw(seed: int, number: int) -> Column:
    """A random integer of 32 bits for each ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def choose_cuts(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``form``, ``prefix_chars`` and ``middle_chars``; the numbers are null for plain texts."""
    text = F.coalesce("text", F.lit(""))
    marked = [F.contains(text, F.lit(mark.decode())) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = (text == "") | marked[0] | marked[1] | marked[2] | (_draw(seed, 2) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < SPM_PERCENT, "spm").otherwise("psm")
    cuts = [_draw(seed, i) % (F.char_length(text) + 1) for i in (0, 1)]
    return documents.withColumns({"form": form, "prefix_chars": F.least(*cuts), "middle_chars": F.abs(cuts[0] - cuts[1])}).withColumns(
        {name: F.when(F.col("form") != "plain", F.col(name)) for name in ("prefix_chars", "middle_chars")}
    )


def _characters_before(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many characters start before each place; places ascend."""
    number, ahead = np.zeros(len(places), np.int64), 0
    for a in range(0, len(data), _STEP):
        begun = np.r_[0, np.cumsum((data[a : a + _STEP] & 0xC0) != 0x80)]
        i, j = np.searchsorted(places, (a, a + _STEP))
        number[i:j] = ahead + begun[places[i:j] - a]
        ahead += begun[-1]
    number[places >= len(data)] = ahead
    return number


def _bytes_of_characters(data: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The position of the first byte of each numbered character; numbers count through all texts."""
    place, ahead = np.full(len(number), len(data)), 0
    for a in range(0, len(data), _STEP):
        first = np.flatnonzero((data[a : a + _STEP] & 0xC0) != 0x80)
        own = (number >= ahead) & (number < ahead + len(first))
        place[own] = a + first[number[own] - ahead]
        ahead += len(first)
    return place


def _displaced(start: np.ndarray, shift: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Ranges of bytes and the place to which each byte goes; part i starts at ``start[i]`` and moves by ``shift[i]``."""
    jump, moved = np.diff(shift, prepend=0), 0
    for a in range(0, size, _STEP):
        b = min(a + _STEP, size)
        i, j = np.searchsorted(start, (a, b))
        change = np.zeros(b - a, np.int64)
        np.add.at(change, start[i:j] - a, jump[i:j])
        change[0] += moved
        shifts = np.cumsum(change)
        moved = shifts[-1]
        yield slice(a, b), np.arange(a, b) + shifts


def _layout(form: np.ndarray, parts: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where prefix, middle and suffix go in the output, and where each text's output ends.

    ``parts`` holds their sizes, and ``start`` where each output starts.
    """
    prefix, middle, suffix = parts.T
    mark = np.where(form == 0, 0, MARK_SIZE)
    spm = form == 2
    to_prefix = start + mark + np.where(spm, suffix + mark, 0)
    to_suffix = np.where(form == 0, start + prefix + middle, start + mark + np.where(spm, 0, prefix + mark))
    to_middle = np.where(form == 0, start + prefix, start + 3 * mark + prefix + suffix)
    return np.stack([to_prefix, to_middle, to_suffix], axis=1), start + parts.sum(axis=1) + 3 * mark


def _starts(parts: np.ndarray) -> np.ndarray:
    return (np.cumsum(parts) - parts.ravel()).reshape(parts.shape)


def rearranged(column: pa.Array, form: np.ndarray, prefix: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs of all texts, end to end, with their offsets.

    ``form`` indexes ``FORMS``; ``prefix`` and ``middle`` count code points, 0 for plain texts.
    """
    data, offsets = text_bytes(column)
    ahead = _characters_before(data, offsets[:-1])
    cuts = [_bytes_of_characters(data, ahead + n) for n in (prefix, prefix + middle)]
    bounds = np.stack([offsets[:-1], *cuts, offsets[1:]], axis=1)
    parts = np.diff(bounds, axis=1)

    size = np.diff(offsets) + np.where(form == 0, 0, 3 * MARK_SIZE)
    ends = np.r_[0, np.cumsum(size)]
    places, _ = _layout(form, parts, ends[:-1])
    out = np.zeros(ends[-1], np.uint8)
    for own, to in _displaced(bounds[:, :3].ravel(), (places - bounds[:, :3]).ravel(), len(data)):
        out[to] = data[own]
    cut = form != 0
    for mark, part in ((PREFIX, 0), (MIDDLE, 1), (SUFFIX, 2)):
        out[places[cut, part, None] - MARK_SIZE + np.arange(MARK_SIZE)] = np.frombuffer(mark, np.uint8)
    return out, ends


def restored(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts whose outputs lie end to end in ``data``, with their offsets."""
    inner = (data[1:-1] == PREFIX[1]) | (data[1:-1] == SUFFIX[1]) | (data[1:-1] == MIDDLE[1])
    marks = np.flatnonzero(inner & (data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])) if len(data) > 2 else np.zeros(0, int)
    cut = form != 0
    marks = marks[cut[np.searchsorted(offsets, marks, "right") - 1]].reshape(-1, 3)  # three in each text that is cut
    sizes = np.diff(np.c_[marks, offsets[1:][cut]], axis=1) - MARK_SIZE
    parts = np.zeros((len(form), 3), np.int64)  # prefix, middle, suffix
    parts[~cut, 0] = np.diff(offsets)[~cut]
    spm = form[cut] == 2
    parts[cut] = np.where(spm[:, None], sizes[:, [1, 2, 0]], sizes[:, [0, 2, 1]])
    places, _ = _layout(form, parts, offsets[:-1])
    start = _starts(parts)
    out = np.zeros(parts.sum(), np.uint8)
    for own, source in _displaced(start.ravel(), (places - start).ravel(), len(out)):
        out[own] = data[source]
    return out, np.r_[0, np.cumsum(parts.sum(axis=1))]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _forms(block: pa.RecordBatch) -> np.ndarray:
    return pc.index_in(block.column("form"), pa.array(FORMS)).to_numpy()


def fill_in_middle(documents: DataFrame, seed: int = 1, check: bool = False) -> DataFrame:
    """Add ``form``, ``prefix_chars``, ``middle_chars`` and the reordered text, ``output``.

    With ``check`` the column ``restored`` holds the text rebuilt from output and form alone.
    """
    names = ["output", "restored"] if check else ["output"]
    documents = choose_cuts(documents.drop(*names), seed)

    def rows(batches):
        for block in (b for batch in batches for b in blocks(batch, "text")):
            form = _forms(block)
            cuts = [block.column(n).fill_null(0).to_numpy() for n in ("prefix_chars", "middle_chars")]
            out, offsets = rearranged(block.column("text"), form, *cuts)
            block = block.append_column("output", _strings(out, offsets))
            yield block.append_column("restored", _strings(*restored(out, offsets, form))) if check else block

    return documents.mapInArrow(rows, documents.withColumns({n: F.lit("") for n in names}).schema)


def restore_texts(reordered: DataFrame) -> DataFrame:
    """Add ``restored``, the text that ``output`` was made of, from the columns output and form."""
    reordered = reordered.drop("restored")

    def rows(batches):
        for block in (b for batch in batches for b in blocks(batch, "output")):
            yield block.append_column("restored", _strings(*restored(*text_bytes(block.column("output")), _forms(block))))

    return reordered.mapInArrow(rows, reordered.withColumn("restored", F.lit("")).schema)


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of its reordered and its restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(documents, check=True).select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
