"""Near-duplicate groups: comparison with all pairs of sets."""

from __future__ import annotations

import random
import re

from quarry.llm import components as linking
from quarry.llm.components import components
from quarry.llm.jaccard import keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string, n long"


def brute_force(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(s), root[d]) for d, s in sets.items()}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Random words: edited copies at many distances, a shared passage, copies and very short texts."""
    rng = random.Random(3)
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
    for size in (12, 40, 150):
        base = words(size)
        texts += [" ".join(edited(base, rng.randrange(1 + size // 12))) for _ in range(60)]
    texts += ["One two", "one  TWO\n", "one two three", "É b c d e f", "é b c d e f", " \n", "", None, None, texts[0], texts[0]]
    rng.shuffle(texts)
    return [(10 + i, t) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert got == brute_force(rows)


def test_long_texts_of_different_sizes(spark):
    """Their bitmaps differ in length, too."""
    word = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(word[:n])) for i, n in enumerate((2900, 2100, 1600, 480, 600))]
    rows.append((9, " ".join(word[1600:3000:2] + word[1601:3000:2])))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert got == brute_force(rows)
    assert got[4][1] == 3 and got[1][1] == got[2][1] == 1 and got[0][1] == 0


def test_repeated_rows_and_null_ids(spark):
    text = "a b c d e f g"
    rows = [(None, text), (5, text), (5, text), (None, None), (7, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, map(tuple, near_duplicate_groups(frame).collect())))
    assert got == sorted(map(str, [(None, 3, 5), (5, 3, 5), (5, 3, 5), (None, 0, None), (7, 1, 7)]))


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *rows[:9], (None, None)]], SCHEMA)
    got = keep_one_of_each_group(frame)
    assert got.columns == frame.columns
    groups = brute_force(rows)
    wordless = [d for d, t in [*rows, *rows[:9], (None, None)] if not (t or "").strip()]
    want = {root for n, root in groups.values() if n}
    assert sorted(map(str, [r.doc_id for r in got.collect()])) == sorted(map(str, [*want, *wordless]))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(500), 500)
    links = list(zip(order[:300], order[1:300])) + list(zip(order[301:], order[302:])) + [(order[0], order[0])]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: min(part) for part in (order[:300], order[301:]) for n in part}
    assert {**got, **{r: r for r in got.values()}} == want


def test_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans, stored = [], linking.stored

    def noted(frame, name):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return stored(frame, name)

    monkeypatch.setattr(linking, "stored", noted)
    groups = near_duplicate_groups(spark.createDataFrame(made_up_rows(), "doc_id long, text string"))
    assert groups.where("component_id <> doc_id").count() > 0
    assert len(plans) > 8 and sum("Join" in plan for plan in plans) > 8
    assert not any("BroadcastExchange" in plan for plan in plans)
