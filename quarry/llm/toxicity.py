"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the sum of three rows of one table: for the word, for its first four bytes and
for its first five.  The prefixes let the network know an insult by its stem.  Filters of one,
two and three words slide over the whole text; each filter's largest response enters a logistic output.

The network is trained on four fifths of all labelled texts, chosen by digest.  They are dealt to
Spark tasks.  In each pass a task goes through its texts in numpy, starting from the same network as the others;
the next pass starts from the average of what they learned.  Both labels weigh the same, however rare one is.

The other fifth, never trained on, sets a score threshold for each language: the lowest one at which
clean texts are rejected at most at the permitted rate.  The language selects a threshold, and is never an
input of the score.

Null and empty texts, and texts of white space, score like a text in which no filter responds.
Labels that are null or belong to no document are ignored.  Repeated rows are scored like any
other.  Extra columns pass through; ``score``, ``threshold`` and ``toxic`` are replaced.  With no
labels of one kind every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import BLOCK_BYTES, Digests, blocks, text_bytes, word_ranges, words

BUCKETS = 1 << 16
DIM = 12
WIDTHS = (1, 2, 3)
FILTERS = 12  # of each width
MAX_WORDS = 4000  # of a training text; a longer one is cut into several windows of one label
WORDS_AT_ONCE = 20_000  # when scoring; bounds the memory of long texts
EPOCHS = 2, 8  # passes over the training texts: at least, and at most
TEXTS_IN_ALL = 40_000  # texts to go through in all passes before fewer than the most will do
TEXTS_IN_TASK = 20_000  # worth a task of their own
MOST_TASKS = 100  # each returns a network
WORDS_LEFT_OUT = 0.4
FALSE_ALARMS = 0.002
SCORE_CUT = 0.7
_GAP = 3 * BUCKETS  # the row of the empty place between texts; always zero
_RESPONSES = FILTERS * len(WIDTHS)


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word the index of its text and its three rows of the embedding table."""
    data, offsets = text_bytes(_plain(column))
    texts, rows = [np.zeros(0, np.int32)], [np.zeros((0, 3), np.int32)]
    for a, b in word_ranges(data, offsets):
        part, text, start, stop = words(data[a:b], np.clip(offsets, a, b) - a)
        digests = Digests(part)
        keys = [digests.of(start, np.minimum(stop, start + size)) for size in (2**40, 4, 5)]
        texts.append(text.astype(np.int32))
        rows.append(np.stack([(k >> np.uint64(48)).astype(np.int32) + i * BUCKETS for i, k in enumerate(keys)], axis=1))
    return np.concatenate(texts), np.concatenate(rows)


def _plain(column: pa.Array) -> pa.Array:
    """Lower case, with white space for all but letters and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(column), r"[^\p{L}\p{N}\s]+", " ")


@dataclass
class Network:
    """Weights, as views of one matrix of ``DIM`` columns; Adagrad's sums of squares have the same form."""

    table: np.ndarray  # embeddings, with the zero row last
    filters: list[np.ndarray]  # for each width: (width * DIM, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Network:
        cuts = np.cumsum([(_GAP + 1) * DIM, *(w * DIM * FILTERS for w in WIDTHS), _RESPONSES, _RESPONSES, 1])
        table, *filters, bias, out, out_bias, _ = np.split(values.reshape(-1), cuts)
        return cls(table.reshape(-1, DIM), [f.reshape(-1, FILTERS) for f in filters], bias, out, out_bias)

    def weights(self) -> list[np.ndarray]:
        """All but the table."""
        return [*self.filters, self.bias, self.out, self.out_bias]

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Vectors of each word and the two after it, side by side; ``rows`` ends in two gaps."""
        vector = self.table[rows[:, 0]] + self.table[rows[:, 1]] + self.table[rows[:, 2]]
        return np.concatenate([vector[:-2], vector[1:-1], vector[2:]], axis=1)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        parts = [windows[:, : len(f)] @ f for f in self.filters]
        return np.maximum(np.concatenate(parts, axis=1) + self.bias, 0)

    def scores(self, text: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """The score of each of ``n`` texts from the rows of their words.

        Filters slide over ``WORDS_AT_ONCE`` words at a time, and each text keeps their largest responses so far.
        """
        pooled = np.zeros((n, len(self.bias)), np.float32)
        if len(text):
            text, rows = _spaced(text, rows)
        for a in range(0, len(text) - 2, WORDS_AT_ONCE):
            found = self.responses(self.windows(rows[a : a + WORDS_AT_ONCE + 2]))
            own = text[a : a + len(found)]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            pooled[own[first]] = np.maximum(pooled[own[first]], np.maximum.reduceat(found, first))
        return 1 / (1 + np.exp(-(pooled @ self.out + self.out_bias).astype(np.float64)))


def _spaced(text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put two empty places after each text, so that no filter reaches into the next."""
    last = np.flatnonzero(np.r_[text[1:] != text[:-1], True]) + 1
    at = np.repeat(last, 2)
    return np.insert(text, at, text[at - 1]), np.insert(rows, at, _GAP, axis=0)


def new_weights(seed: int = 7) -> np.ndarray:
    """The matrix of a network that has learned nothing."""
    rng = np.random.default_rng(seed)
    size = (_GAP + 1) * DIM + sum(WIDTHS) * DIM * FILTERS + 2 * _RESPONSES + 1
    values = np.zeros((-(-size // DIM), DIM), np.float32)
    net = Network.of(values)
    net.table[:_GAP] = rng.normal(0, 0.1, (_GAP, DIM))
    for part in (*net.filters, net.out):
        part[:] = rng.normal(0, 0.3, part.shape)
    net.out_bias[:] = -2
    return values


def train(net: Network, squares: Network, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, rng) -> None:
    """Improve a network by Adagrad in one pass over the word rows of each text and its label, 0 or 1.

    ``weight`` says how much each label counts.
    """
    rate, batch = 0.05, 32
    order = rng.permutation([i for i, t in enumerate(texts) if len(t)]).astype(int)
    for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
        text = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
        rows = np.concatenate([texts[i] for i in chosen])
        rows[rng.random(len(rows)) < WORDS_LEFT_OUT] = _GAP  # so that each word counts on its own
        text, rows = _spaced(text, rows)
        windows = net.windows(rows)
        found = net.responses(windows)
        first = np.flatnonzero(np.r_[True, text[1:-2] != text[:-3]])
        ends = np.r_[first[1:], len(found)]
        place = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(first, ends)])
        pooled = np.take_along_axis(found, place, axis=0)
        score = 1 / (1 + np.exp(-(pooled @ net.out + net.out_bias)))
        error = ((score - labels[chosen]) * weight[labels[chosen]] / len(chosen)).astype(np.float32)

        back = error[:, None] * net.out * (pooled > 0)
        steps = [np.zeros_like(f) for f in net.filters]
        touched = {}
        for k, (width, f) in enumerate(zip(WIDTHS, net.filters)):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            at, pull = place[:, own].ravel(), back[:, own]
            steps[k] = np.einsum("tfd,tf->df", windows[at, : len(f)].reshape(len(chosen), FILTERS, -1), pull)
            spread = (pull[:, :, None] * f.T[None]).reshape(-1, width, DIM)
            for j in range(width):
                touched[k, j] = (rows[at + j], spread[:, j])
        ids = np.concatenate([r for r, _ in touched.values()])
        pulls = np.concatenate([v for _, v in touched.values()])
        ids, inverse = np.unique(ids.ravel(), return_inverse=True)
        total = np.zeros((len(ids), DIM), np.float32)
        np.add.at(total, inverse.ravel(), np.repeat(pulls, 3, axis=0))
        total[ids == _GAP] = 0

        squares.table[ids] += total**2
        net.table[ids] -= rate * total / np.sqrt(squares.table[ids])
        gradients = [*steps, back.sum(axis=0), pooled.T @ error, error.sum()]
        for value, square, gradient in zip(net.weights(), squares.weights(), gradients):
            square += gradient**2
            value -= rate * gradient / np.sqrt(square)


def _tokenised(labelled: DataFrame) -> DataFrame:
    """``lang, label, held, words``: the table rows of each text's words, and whether the text is kept for thresholds."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text")):
            text, rows = word_rows(block.column("text"))
            rows = (rows - np.arange(3) * BUCKETS).astype(np.uint16)
            ends = np.searchsorted(text, np.arange(block.num_rows + 1))
            cells = pa.array([rows[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield block.drop_columns("text").append_column("words", cells)

    held = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(5)) == 4
    lang = F.coalesce("lang", F.lit("None"))
    rows = labelled.select("text", lang.alias("lang"), F.col("label").cast("int").alias("label"), held.alias("held"))
    return rows.mapInArrow(tokenise, "lang string, label int, held boolean, words binary")


def _word_rows_of(cells: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(c.as_py(), np.uint16).reshape(-1, 3) + np.arange(3, dtype=np.int32) * BUCKETS for c in cells]


def _learned(
    texts: DataFrame, values: np.ndarray, squares: np.ndarray, weight: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and sums of squares after one more pass, in which each partition of ``texts`` learns by itself.

    A row of weights becomes the average over the partitions that changed it.
    """
    shared = texts.sparkSession.sparkContext.broadcast((values, squares))
    names = [f"v{i}" for i in range(2 * DIM)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, squares = (x.copy() for x in shared.value)
        net, sums, rng = Network.of(values), Network.of(squares), np.random.default_rng(seed)
        for block in (b for batch in batches for b in blocks(batch, "words", 16 * BLOCK_BYTES)):
            pieces = [
                (t[i : i + MAX_WORDS], y)
                for t, y in zip(_word_rows_of(block.column("words")), block.column("label").to_pylist())
                for i in range(0, len(t), MAX_WORDS)
            ]
            train(net, sums, [p for p, _ in pieces], np.array([y for _, y in pieces], int), weight, rng)
        changed = np.flatnonzero((squares != shared.value[1]).any(axis=1))
        columns = np.concatenate([values[changed], squares[changed]], axis=1).T
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, columns)], ["row", *names])

    rows = texts.mapInArrow(learn, "row long, " + ", ".join(f"{n} float" for n in names))
    mean = rows.groupBy("row").agg(*[F.avg(n).cast("float").alias(n) for n in names]).toArrow()
    shared.destroy()
    values, squares, row = values.copy(), squares.copy(), mean["row"].to_numpy()
    for i, name in enumerate(names):
        (values if i < DIM else squares)[row, i % DIM] = mean[name].to_numpy()
    return values, squares


def _thresholds(calm: DataFrame, net: Network) -> dict[str | None, float]:
    """By language, and for all under None, the score that the permitted part of these clean texts exceeds."""
    shared = calm.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(np.zeros(len(t), int), t, 1) for t in _word_rows_of(batch.column("words"))]
            scores = pa.array(np.concatenate([np.zeros(0), *found]))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), scores], ["lang", "score"])

    scored = calm.select("lang", "words").mapInArrow(score, "lang string, score double").persist(StorageLevel.DISK_ONLY)
    each = scored.select(F.explode(F.array("lang", F.lit(None))).alias("lang"), "score")
    allowed = F.floor((F.count(F.lit(1)) - 1) * FALSE_ALARMS)
    sizes = each.groupBy("lang").agg(allowed.alias("allowed"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    high = each.where(F.col("score") > SCORE_CUT).withColumn("place", place).withColumnRenamed("lang", "of")
    found = sizes.join(high, F.col("lang").eqNullSafe(F.col("of")) & (F.col("place") == F.col("allowed") + 1), "left")
    result = {None: SCORE_CUT} | {r.lang: r.score or SCORE_CUT for r in found.select("lang", "score").collect()}
    scored.unpersist()
    return result


def fit(labelled: DataFrame) -> tuple[Network | None, dict[str | None, float]]:
    """Train on all rows of columns text, lang and label (0 or 1); returns the network and thresholds by language.

    The key None holds the threshold of languages without calibration texts.
    """
    labelled = labelled.where("label IN (0, 1)")
    sizes = [r["count"] for r in labelled.groupBy("label").count().orderBy("label").collect()]
    if len(sizes) < 2:
        return None, {None: 1.0}
    weight = sum(sizes) / 2 / np.array(sizes)
    least, most = EPOCHS
    tasks = min(MOST_TASKS, 1 + sum(sizes) // TEXTS_IN_TASK)
    texts = _tokenised(labelled).persist(StorageLevel.DISK_ONLY)
    known = texts.where("NOT held").coalesce(tasks)
    values = new_weights()
    squares = np.full_like(values, 1e-6)
    for epoch in range(min(most, max(least, TEXTS_IN_ALL // sum(sizes)))):
        values, squares = _learned(known, values, squares, weight, epoch)
    net = Network.of(values)
    thresholds = _thresholds(texts.where("held AND label = 0"), net)
    texts.unpersist()
    return net, thresholds


def score_texts(documents: DataFrame, net: Network | None) -> DataFrame:
    """Add ``score``, from 0 to 1, for every whole text."""
    documents = documents.drop("score")
    if net is None:
        return documents.withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def score(batches):
        for block in (b for batch in batches for b in blocks(batch, "text")):
            values = shared.value.scores(*word_rows(block.column("text")), block.num_rows)
            yield block.append_column("score", pa.array(values))

    return documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)


def classify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the language's ``threshold`` and the decision ``toxic``."""
    net, thresholds = fit(labelled)
    by_lang = F.create_map(*[F.lit(x) for k, v in thresholds.items() if k is not None for x in (k, v)] or [F.lit(""), F.lit(1.0)])
    lang = F.coalesce(F.col("lang"), F.lit("None"))
    scored = score_texts(documents.drop("threshold", "toxic"), net)
    scored = scored.withColumn("threshold", F.coalesce(by_lang[lang], F.lit(thresholds[None])))
    return scored.withColumn("toxic", F.col("score") >= F.col("threshold"))


def held_out() -> Column:
    """Documents whose labels are kept for evaluation: a third, by CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text with its toxicity label, without the held-out third."""
    labels = labels.where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    labels = labels.where("label IS NOT NULL").distinct().hint("shuffle_hash")
    return documents.where(~held_out()).join(labels, "doc_id").select("text", "lang", "label")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every document, from a network trained on two thirds of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return classify(documents, training_labels(documents, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= SCORE_CUT).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )
