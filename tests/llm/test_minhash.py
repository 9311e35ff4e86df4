"""Near duplicates by MinHash bands: comparison with all pairs of sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm.minhash import BAND, band_count, least_agreements, near_duplicates, signatures
from quarry.llm.skew import attach, join_in_blocks

SCHEMA = "doc_id long, text string, component_id string, n long"


def brute_force(rows) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Random words: edited copies at many distances, a shared passage, copies and very short texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    def edited(base, edits):
        out = list(base)
        for _ in range(edits):
            out[rng.randrange(len(out))] = rng.choice(vocabulary)
        return out

    common = words(60)
    texts = [" ".join(words(rng.randrange(1, 90)) + common) for _ in range(60)]
    for size in (12, 40, 150, 400):
        base = words(size)
        texts += [" ".join(edited(base, rng.randrange(1 + size // 15))) for _ in range(80)]
    texts += ["One two", "one  TWO\n", "one two three", "É b c d e f", "é b c d e f", " \n", "", None, None, texts[0], texts[0]]
    rng.shuffle(texts)
    return [(10 + i, t) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(frame).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text), (5, text), (5, text), (None, None), (7, "z"), (8, "")]
    got = sorted(map(str, map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())))
    want = [(None, 4, 5, False), (5, 4, 5, True), (5, 4, 5, True), (None, 0, None, True), (7, 1, 7, True), (8, 0, 8, True)]
    assert got == sorted(map(str, want))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_estimate_similarity():
    """Agreement follows the similarity, and pairs at the threshold pass every decision."""
    rng = np.random.default_rng(1)
    values = band_count() * BAND
    plan = least_agreements(values, 80)
    agreed = []
    for _ in range(300):
        pool = rng.integers(2**64, size=1000, dtype=np.uint64)
        text = np.repeat([0, 1], 900)
        a, b = signatures(text, np.r_[pool[:900], pool[100:]], values).astype(np.uint8)  # similarity 0.8
        agreed.append((a == b).mean())
        assert all(np.count_nonzero(a[:m] == b[:m]) >= least for m, least in plan)
    assert np.mean(agreed) == pytest.approx(0.8, abs=0.01)
    assert plan[-1][1] > 0.6 * values


def test_joins_of_frequent_keys(spark):
    """Half of all rows have one key, and some have none."""
    rows = spark.range(4000).selectExpr("id", "case when id % 2 = 0 then 7 when id % 5 > 0 then id end key")
    facts = spark.range(0, 3000, 7).selectExpr("id key", "id + 1 fact")
    want = {(r.id, r.fact) for r in rows.join(facts, "key", "left").collect()}
    got = [(r.id, r.fact) for r in attach(rows, facts, "key").collect()]
    assert len(got) == 4000 and set(got) == want

    few = facts.union(facts.limit(5))
    got = sorted((r.id, r.fact) for r in join_in_blocks(few, rows, "key").collect())
    assert got == sorted((r.id, r.fact) for r in few.join(rows, "key").collect()) and len(got) > 2000
