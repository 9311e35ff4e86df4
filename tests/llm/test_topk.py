"""Top-k search: comparison with all scores."""

from __future__ import annotations

import math
import random

from quarry.llm.topk import top_k, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def test_matches_all_scores(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, [0.5] * 8) for i in range(40)] + [(500, [0.0] * 8), (501, []), (502, [1.0])]
    bad = [(600, None), (620, [None] * 8), (640, [float("nan")] * 8), (660, [math.inf] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + bad + rows[:3]], SCHEMA).repartition(4)
    vectors = whole_vectors(frame)
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:7], 1)]
    got = top_k(vectors.where("vec_id % 20 = 0"), vectors, 7)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_fewer_rows_than_k_and_empty_table(spark):
    vectors = whole_vectors(spark.createDataFrame([(20, [1.0], ""), (3, [0.5], "")], SCHEMA))
    assert [tuple(r) for r in top_k(vectors.where("vec_id = 20"), vectors).collect()] == [(20, 1, 3, 64 * 32)]
    empty = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert top_k(empty, empty).count() == 0
