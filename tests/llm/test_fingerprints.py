"""Fingerprints: distinct for distinct short texts, and likeness close to the exact similarity."""

from __future__ import annotations

import random

import pytest

from quarry.llm.fingerprints import add_fingerprints, likeness

COLUMNS = {"fa": "a", "fb": "b"}


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_short_texts_have_their_own_fingerprints(spark):
    texts = [(f"{i} short text", f"{i} SHORT  text") for i in range(2000)]
    rows = add_fingerprints(spark.createDataFrame(texts, "a string, b string"), COLUMNS).collect()
    assert len({r.fa for r in rows}) == 2000
    assert all(r.fa == r.fb for r in rows)


def test_likeness_follows_exact_similarity(spark):
    """Pairs of made-up texts from 3 to 2,000 words with up to all words changed."""
    rng = random.Random(1)
    pairs = []
    for _ in range(600):
        a = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((3, 6, 12, 60, 300, 2000)))]
        share = rng.choice((0, 0.01, 0.05, 0.2, 1))
        pairs.append((" ".join(a), " ".join(w if rng.random() >= share else "new" + w for w in a)))
    frame = add_fingerprints(spark.createDataFrame(pairs, "a string, b string"), COLUMNS)
    errors = []
    for r in frame.withColumn("like", likeness("fa", "fb")).collect():
        x, y = shingles(r.a), shingles(r.b)
        errors.append(r.like - len(x & y) / len(x | y))
    assert sum(map(abs, errors)) / len(errors) < 0.04
    assert max(map(abs, errors)) < 0.35


def test_odd_texts(spark):
    rows = [(None, ""), (" \n", ""), ("a", None), ("a", "b"), ("a", "A")]
    frame = add_fingerprints(spark.createDataFrame(rows, "a string, b string"), COLUMNS)
    assert [r.like for r in frame.select(likeness("fa", "fb").alias("like")).collect()] == pytest.approx([1, 1, 0, 0, 1], abs=0.1)
    assert add_fingerprints(spark.createDataFrame([], "a string, b string"), COLUMNS).count() == 0
