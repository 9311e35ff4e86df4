"""Repeated byte strings: comparison with a direct search over all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from quarry.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept string, lang string"


def brute_force(texts: list[bytes], width: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone) if not g), spans))
    return out


def made_up_texts() -> list[str | None]:
    """Random letters with planted passages of lengths around the limit, runs and copies."""
    rng = random.Random(5)

    def noise(n):
        return "".join(rng.choice("abcdé fgh\n") for _ in range(n))

    passages = [noise(n) for n in (24, 39, 40, 41, 60, 90, 200)]
    texts = [noise(rng.randrange(80)) + rng.choice(passages) + noise(rng.randrange(80)) for _ in range(150)]
    texts += [passages[6]] * 3 + ["x" * 39, "x" * 40, "y" * 41, "ab" * 60, noise(700) + "z" * 300]
    return texts + [None, "", None, noise(500), texts[3], texts[3]]


def test_matches_brute_force(spark):
    texts = made_up_texts()
    rows = [(i if i % 50 else None, t, "old", "en") for i, t in enumerate(texts)]
    rows.append(rows[-1])
    want = brute_force([(r[1] or "").encode() for r in rows], 40)
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), 40).collect()
    digest = lambda b: hashlib.sha256(bytes(b)).hexdigest()
    assert sorted((str(r.doc_id), r.text or "", digest(r.kept), r.n_spans) for r in got) == sorted(
        (str(r[0]), r[1] or "", digest(k), n) for r, (k, n) in zip(rows, want)
    )


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
