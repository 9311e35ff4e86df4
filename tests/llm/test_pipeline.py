"""Stages of the corpus pipeline on hand-made texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa

import corpus_pipeline
from quarry.llm.packing import END_TOKEN, LIMIT, default_vocabulary
from quarry.llm.tokens import encoder

SCHEMA = "doc_id long, text string, n_chars long"


def words(seed: int, n: int) -> str:
    """Made-up words of four letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def without_repeats(spark, texts: list[str | None]) -> list[str | None]:
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(corpus_pipeline.drop_repeated_strings(spark, docs, "").collect())
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    return [r.text for r in rows]


def test_shared_passage_of_51_words_goes(spark):
    shared = f" {words(0, 51)} "
    texts = [words(1, 90) + shared + words(2, 80), words(3, 70) + shared + words(4, 60), words(5, 99), None]
    assert without_repeats(spark, texts) == [words(1, 90) + words(2, 80), words(3, 70) + words(4, 60), words(5, 99), None]


def test_only_characters_cut_in_half_go_with_a_passage(spark):
    # The made-up texts hold a replacement character of their own.  é and è share their first byte, é and ĩ their last.
    shared = words(0, 60)
    texts = [f"{words(1, 9)} \ufffd é{shared}é tail", f"{words(2, 9)} ĩ{shared}è end \ufffd"]
    assert without_repeats(spark, texts) == [f"{words(1, 9)} \ufffd  tail", f"{words(2, 9)}  end \ufffd"]


def test_sequences_hold_the_tokens_of_all_texts(spark):
    texts = [words(1, 900), words(2, 30), "", None, words(3, 200)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert all(len(s) <= LIMIT for s in sequences.values())

    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        read = [t for p in own for t in sequences[p.sequence_id][p.offset : p.offset + p.length]]
        assert read == [*encoder(default_vocabulary()).encode_all(pa.array([text or ""]))[0].tolist(), END_TOKEN]
