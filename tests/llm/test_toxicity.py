"""Toxicity: accuracy on texts never trained on, and odd rows."""

from __future__ import annotations

import random

from quarry.llm.toxicity import classify, fit, held_out, training_labels

SCHEMA = "doc_id long, text string, lang string, score string"


def made_up_texts(n: int, seed: int):
    """Invented words; every third text has one or two words of a made-up list of insults."""
    rng = random.Random(seed)
    insults = ["blorkface", "snurg", "vildwit"]
    rows = []
    for i in range(n):
        words = [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(rng.randrange(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(insults) + rng.choice(["", "s", "!"])
        rows.append((" ".join(words), "en" if i % 2 else "de", int(toxic)))
    return rows


def test_finds_insults_in_new_texts(spark):
    labelled = spark.createDataFrame(made_up_texts(2400, 1), "text string, lang string, label int")
    new = made_up_texts(300, 2)
    rows = [(i, t, lang, "old") for i, (t, lang, _) in enumerate(new)]
    rows += [(None, None, None, None), (None, "", "fr", None), (900, "snurg " + "a1 " * 50_000, "en", None)]
    got = classify(spark.createDataFrame(rows, SCHEMA), labelled).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    right = sum(r.toxic == bool(new[r.doc_id][2]) for r in got if r.doc_id is not None and r.doc_id < 300)
    assert right >= 291
    assert all(r.toxic == (r.doc_id == 900) for r in got if r.doc_id is None or r.doc_id == 900)


def test_without_labels_nothing_is_toxic(spark):
    labelled = spark.createDataFrame([], "text string, lang string, label int")
    got = classify(spark.createDataFrame([(1, "snurg", "en", None)], SCHEMA), labelled).first()
    assert (got.score, got.toxic) == (0.0, False)
    assert classify(spark.createDataFrame([], SCHEMA), labelled).count() == 0


def test_every_labelled_text_counts(spark):
    """Made-up texts in very many languages: each language gets a threshold only if its few texts are used."""
    rows = [(f"{text} w{i}", f"l{i % 250}", 0) for i, (text, _, toxic) in enumerate(made_up_texts(12_000, 3)) if not toxic]
    rows += [(f"snurg a{i}", "l0", 1) for i in range(300)]
    thresholds = fit(spark.createDataFrame(rows, "text string, lang string, label int"))[1]
    assert set(thresholds) == {None, *(lang for _, lang, _ in rows)}


def test_all_labels_outside_the_held_out_third_are_used(spark):
    documents = spark.range(7000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'en' AS lang")
    labels = documents.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    used = training_labels(documents, labels)
    assert used.count() == documents.where(~held_out()).count() > 4500
