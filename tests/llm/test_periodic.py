"""Periodic runs: comparison with a search over all periods."""

from __future__ import annotations

import hashlib
import random
import re

from quarry.llm.periodic import find_periodic_runs, summarise_runs

SCHEMA = "doc_id long, text string, runs string, best int"


def brute_force(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found, dropped = {}, set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)  # the smallest period comes first
                start = i - period + 1
    runs = sorted((s, n, p) for (s, n), p in found.items())
    for start, length, period in runs:
        dropped.update(range(start + period, start + length))
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts() -> list[str | None]:
    """Random words over small alphabets with planted repetitions, some of them nested or side by side."""
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n", "a", "a " * 23, "a " * 24, "\ta" * 500, "A a " * 30, "é  b\x0bc " * 9]
    for _ in range(300):
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice((1, 2, 3, 26))]
        text: list[str] = []
        for _ in range(rng.randrange(1, 5)):
            text += rng.choices(letters, k=rng.randrange(0, 40))
            unit = rng.choices(letters, k=rng.randrange(1, 60))
            if rng.random() < 0.4:
                unit = unit[:7] * rng.randrange(1, 9) + unit
            size = rng.randrange(len(unit) * 5)
            text += [unit[i % len(unit)] for i in range(size)]
        out.append(rng.choice((" ", "\n", "  ")).join(text))
    return out


def test_matches_search_over_all_periods(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    frame = find_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in frame.collect()}
    want = {i: brute_force(t) for i, t, *_ in rows}
    assert sum(len(runs) > 1 for runs, _ in want.values()) > 20
    assert got == want


def test_long_texts_cost_little(spark):
    """A single word a million times, and a long text that repeats as a whole."""
    unit = " ".join(str(i) for i in range(70_000))
    frame = spark.createDataFrame([(1, "na " * 1_000_000), (2, f"{unit} {unit} {unit} 0")], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_periodic_runs(frame).collect()}
    assert [tuple(x) for x in rows[1].runs] == [(0, 1_000_000, 1)] and rows[1].collapsed == "na"
    assert [tuple(x) for x in rows[2].runs] == [(0, 210_001, 70_000)] and rows[2].collapsed == unit


def test_summary(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    frame = summarise_runs(find_periodic_runs(spark.createDataFrame([*rows, (None, None, None, None)], SCHEMA)))
    got = {r.doc_id: tuple(r)[1:] for r in frame.collect()}
    for i, text, *_ in [*rows, (None, None)]:
        runs, collapsed = brute_force(text)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed)]
        assert got[i] == (len(runs), *best, exponent, *digests)


def test_empty_table(spark):
    assert summarise_runs(find_periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
