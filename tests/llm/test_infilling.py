"""Fill-in-the-middle texts: comparison with plain string slicing, and exact restoration."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from quarry.llm.infilling import fill_in_middle, restore_texts

SCHEMA = "doc_id long, text string, form string, output int"


def expected(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts() -> list[str | None]:
    """Random characters of one to four bytes, many of them parts of marks."""
    rng = random.Random(2)
    out = ["".join(rng.choices("<>PSMaé語😀 \n", k=rng.randrange(30))) for _ in range(2000)]
    return [None, "", "<P>", "<", "x<M>y", *out, "é語😀<S" * 200_000, "<P" * 3, "z" * 3_000_000]


def test_matches_string_slicing_and_restores(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())] + [(None, "no id", None, None), (7, "again", None, None), (7, "again", None, None)]
    frame = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3), check=True)
    got = Counter((r.doc_id, r.form, r.prefix_chars, r.middle_chars, r.output) for r in frame.drop("text").collect())
    assert got == Counter((i, *expected(i, t)) for i, t, *_ in rows)
    assert frame.where("restored <> coalesce(text, '')").count() == 0
    assert {r.form for r in frame.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_restores_from_stored_output(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts()[:500])]
    frame = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumnRenamed("text", "before")
    assert restore_texts(frame).where("restored <> coalesce(before, '')").count() == 0


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA), check=True).count() == 0
