"""Finds licence notices in texts by the Dice coefficient over word bigrams.

A text is read as one run of words: letters and digits in lower case, whatever stands between them.
For a window with ``a`` distinct bigrams and a template with ``b``, the coefficient is
2 * common / (a + b).  The best window begins and ends with a bigram of the template, so all such windows
are compared, up to the length at which the threshold is out of reach (1.5 times the template's at 0.8).  A
notice is thus found amid other text as well as on a line of its own.  As a window needs a least number of
the template's bigrams, places with fewer are skipped.  Of windows that overlap, the best one counts.

All work is done inside each row, so nothing is shuffled.  Null and empty texts hold no notice.
Repeated rows each get their result.  Extra columns pass through; ``notices`` is replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.license_texts import TEXTS

THRESHOLD = 0.8

# Usual short notices of licences, by SPDX identifier, and the texts themselves.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    *TEXTS,
]
_NOTICE = "struct<at:int,size:int,dice:double,license:string>"


def template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _matches(license: str, template: list[str], threshold: float) -> Column:
    """The best window at each place where one reaches the threshold."""
    known = sorted(set(template))
    reach = threshold / (2 - threshold)  # the least ratio of sizes at which the threshold is possible
    fewest, longest = max(1, math.ceil(len(known) * reach)), math.ceil(len(template) / reach)

    def best(at: Column) -> Column:
        # Single items are read in place, whereas a slice would copy the whole text's bigrams each time.
        ahead = F.transform(F.sequence(at, at + (longest - 1)), lambda i: F.get("_pairs", i))
        near = F.filter(ahead, lambda p: p.isNotNull())
        return _let(near, lambda near: _let(F.array_distinct(near), lambda distinct: best_of(at, near, distinct)))

    def best_of(at: Column, near: Column, distinct: Column) -> Column:
        # A window that ends with the template's m-th bigram here, the k-th distinct one, has m in common and k in all.
        ends = F.filter(F.transform(distinct, lambda p, k: F.when(p.isin(known), k + 1)), lambda k: k.isNotNull())
        dice = lambda k, m: F.struct((2 * (m + 1) / (k + len(known))).alias("dice"), (-k).alias("less"))
        return _let(
            F.array_max(F.transform(ends, dice)),
            lambda found: F.struct(
                at.alias("at"),
                F.array_position(near, F.get(distinct, -found["less"] - 1)).cast("int").alias("size"),
                found["dice"].alias("dice"),
                F.lit(license).alias("license"),
            ),
        )

    places = F.transform(F.filter("_hits", lambda h: h["pair"].isin(known)), lambda h: h["at"])
    dense = _let(places, lambda p: F.filter(p, lambda at, i: F.get(p, i + (fewest - 1)) - at < longest))
    return F.filter(F.transform(dense, best), lambda m: m["dice"] >= threshold)


def _best_of_overlapping(matches: Column) -> Column:
    """Matches in text order without those that overlap a better one; equally good licences all stay."""
    order = F.transform(matches, lambda m: F.struct(m["at"].alias("at"), (-m["dice"]).alias("d"), (-m["size"]).alias("s"), m.alias("m")))

    def add(held: Column, m: Column) -> Column:
        last = F.get(held, F.size(held) - 1)
        apart = last.isNull() | (m["at"] > last["at"] + last["size"])
        equal = (m["dice"] == last["dice"]) & (m["license"] != last["license"])
        before = F.filter(held, lambda h: m["at"] > h["at"] + h["size"])
        return (
            F.when(apart | equal, F.concat(held, F.array(m)))
            .when(m["dice"] > last["dice"], F.concat(before, F.array(m)))
            .otherwise(held)
        )

    return F.aggregate(F.transform(F.array_sort(order), lambda o: o["m"]), F.array().cast(f"array<{_NOTICE}>"), add)


def find_licenses(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``notices``: for each notice found, its licence, its coefficient and its words."""
    known = [(name, template_bigrams(text)) for name, text in TEMPLATES]
    every = sorted({pair for _, template in known for pair in template})
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    following = F.slice("_words", 2, F.size("_words"))
    pairs = F.zip_with("_words", following, lambda a, b: F.concat_ws(" ", a, b))
    hits = F.transform("_pairs", lambda p, i: F.when(p.isin(every), F.struct(i.alias("at"), p.alias("pair"))))
    matches = F.concat(*[_matches(name, template, threshold) for name, template in known])
    notice = lambda m: F.struct(
        m["license"].alias("license"),
        m["dice"].alias("dice"),
        F.array_join(F.slice("_words", m["at"] + 1, m["size"] + 1), " ").alias("passage"),
    )
    found = documents.drop("notices").withColumn("_words", words)
    found = found.withColumn("_pairs", F.slice(pairs, 1, F.size("_words") - 1))
    found = found.withColumn("_hits", F.filter(hits, lambda h: h.isNotNull()))
    found = found.withColumn("_matches", matches)
    notices = F.array_distinct(F.transform(_best_of_overlapping(F.col("_matches")), notice))
    return found.withColumn("notices", notices).drop("_words", "_pairs", "_hits", "_matches")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(documents).select("doc_id", "notices")
