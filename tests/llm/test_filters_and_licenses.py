"""Dated URL lists and licence notices on hand-made rows."""

from __future__ import annotations

import math
import random
from datetime import datetime

from quarry.llm.license_texts import TEXTS
from quarry.llm.licenses import TEMPLATES, THRESHOLD, find_licenses, template_bigrams
from quarry.llm.urlfilter import filter_captures


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def test_captures_meet_the_list_of_their_day(spark):
    entries = [
        ("spam", "Example.org", True, day(3)),
        ("spam", "example.org", False, day(6)),
        ("spam", "example.org", True, day(9)),
        ("adult", "a.example.org/shop", True, day(1)),
        ("adult", "b.test", True, day(2)),
        ("adult", "b.test", False, day(2)),
        ("adult", None, True, day(2)),
    ]
    cases = [
        ("http://a.example.org/x", day(2), []),
        ("https://user@A.Example.org:443/Shop/1?q=/#f", day(3), ["adult", "spam"]),
        ("http://example.org", day(5), ["spam"]),
        ("http://example.org", day(5), ["spam"]),
        ("http://example.org/", day(6), []),
        ("http://example.org", day(20), ["spam"]),
        ("http://a.example.org/shopping", day(7), []),
        ("http://notexample.org/", day(5), []),
        ("http://b.test/", day(4), []),
        ("", day(4), []),
        (None, day(4), []),
        ("http://example.org", None, []),
    ]
    captures = spark.createDataFrame([(u, t, "old", 1) for u, t, _ in cases], "url string, fetched_at timestamp, lists string, pattern int")
    entries = spark.createDataFrame(entries, "list string, pattern string, listed boolean, at timestamp")
    got = filter_captures(captures, entries).collect()
    assert sorted((str(r.url), str(r.fetched_at), r.lists, r.blocked) for r in got) == sorted(
        (str(u), str(t), found, bool(found)) for u, t, found in cases
    )
    assert not any(r.blocked for r in filter_captures(captures, entries.limit(0)).collect())
    assert filter_captures(captures.limit(0), entries).count() == 0


def test_license_notices(spark):
    texts = {
        1: "Some words.\nReleased under the MIT License.\nMore words follow here.",
        2: "licensed under the APACHE license version 2.0",
        3: "This work is licensed under the GNU\nGeneral Public License, version 3.\n\nOther paragraph.",
        4: "Licensed under CC BY-NC 4.0.",
        5: "The license of a driver is under the table of the house.",
        6: "",
        7: None,
        8: "word " * 50_000,
    }
    frame = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], "doc_id long, text string, notices string")
    got = {r.doc_id: sorted({n.license for n in r.notices}) for r in find_licenses(frame).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["GPL-3.0"], 4: ["CC-BY-NC-4.0"], 5: [], 6: [], 7: [], 8: []}


def test_notices_amid_other_text_and_whole_licences(spark):
    prose = "The quick brown fox jumps over the lazy dog and the end of the day. " * 20
    cases = [
        ("Copyright 2024 Jane Doe. Released under the MIT License.", ["MIT"]),
        (f"{prose}Licensed under the Apache License, Version 2.0. {prose}Licensed under CC BY 4.0. {prose}", ["Apache-2.0", "CC-BY-4.0"]),
        (prose, []),
        *((f"{prose}Copyright (c) 2024 Jane Doe\n\n{text}\n\n{prose}", [name]) for name, text in TEXTS),
    ]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: sorted({n.license for n in r.notices}) for r in find_licenses(frame).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def _best_dice(text: str) -> float:
    """The highest coefficient of any template with any window of up to 1.5 times its length."""
    pairs, best = template_bigrams(text), 0.0
    for _, template in TEMPLATES:
        wanted = template_bigrams(template)
        known, longest = set(wanted), math.ceil(len(wanted) * (2 - THRESHOLD) / THRESHOLD)
        for start in range(len(pairs)):
            window, common = set(), 0
            for pair in pairs[start : start + longest]:
                common += pair in known and pair not in window
                window.add(pair)
                best = max(best, 2 * common / (len(window) + len(known)))
    return best


def test_no_notice_at_the_threshold_is_missed(spark):
    """Made-up variants of notices: words left out, repeated or put in, so that many are close to the threshold."""
    rng = random.Random(11)
    texts = []
    for _ in range(90):
        words = rng.choice([text for _, text in TEMPLATES if len(text) < 700]).split()
        for _ in range(rng.randint(0, max(2, len(words) // 7))):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], [words[at], "other"], [words[at], words[at - 1]]]) or words[at + 1 : at + 2]
        texts.append(" ".join(["before", "it", *words, "and", "after"]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: max((n.dice for n in r.notices), default=None) for r in find_licenses(frame).collect()}
    best = {i: _best_dice(text) for i, text in enumerate(texts)}
    assert got == {i: dice if dice >= THRESHOLD else None for i, dice in best.items()}
    assert sum(THRESHOLD <= dice < 0.85 for dice in best.values()) >= 5 and min(best.values()) < THRESHOLD
