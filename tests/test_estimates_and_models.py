"""Jobs without an exact answer: approximate estimates against exact counts, and model laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import genres as G
from quarry.operators import splits as S
from quarry.plans import ratings, recommend, weblog, weblog_sql
from quarry.sources.tables import read_movies, read_ratings
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_hosts_within_five_percent(spark, sf001):
    exact = duck(
        sf001,
        f"""WITH parsed AS ({weblog_sql.PARSED_LOG_SQL}), rules AS ({weblog_sql.RANKING_RULES_SQL})
        SELECT r.grp, CAST(p.time AS DATE) AS log_date, count(DISTINCT p.host) AS hosts
        FROM parsed p JOIN rules r ON ends_with(p.host, r.suffix) WHERE p.time IS NOT NULL GROUP BY ALL""",
    )
    want = {(r.grp, r.log_date.date()): r.hosts for r in exact.itertuples()}
    got = {(r["grp"], r["log_date"]): r["hosts"] for r in weblog.log_approx_distinct_hosts(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_heavy_hitters_bounds(spark, sf001):
    exact = duck(sf001, f"SELECT host, count(*) AS n FROM ({weblog_sql.PARSED_LOG_SQL}) WHERE host IS NOT NULL GROUP BY host")
    total = int(exact.n.sum())
    counts = dict(zip(exact.host, exact.n))
    got = {r["host"]: r["requests"] for r in weblog.log_heavy_hitter_hosts(spark, sf001).collect()}
    for host, n in counts.items():
        if n >= 0.01 * total:
            assert host in got, host
        if n < 0.009 * total:
            assert host not in got, host
    for host, est in got.items():
        assert abs(est - counts[host]) <= 0.001 * total, host


def test_bytes_quantiles_rank_error(spark, sf001):
    exact = duck(
        sf001,
        f"""WITH parsed AS ({weblog_sql.PARSED_LOG_SQL}), rules AS ({weblog_sql.RANKING_RULES_SQL})
        SELECT r.grp, list(p.bytes ORDER BY p.bytes) AS sizes
        FROM parsed p JOIN rules r ON ends_with(p.host, r.suffix) WHERE p.bytes IS NOT NULL GROUP BY r.grp""",
    )
    sizes = {r.grp: list(r.sizes) for r in exact.itertuples()}
    for row in weblog.log_approx_bytes_quantiles(spark, sf001).collect():
        values = sizes[row["grp"]]
        n = len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row["grp"], q)


def test_approx_cutoffs_between_neighbouring_exact_cutoffs(spark, sf001):
    r = read_ratings(spark, sf001)
    exact = S.split_cutoffs(r, (0.49, 0.51, 0.64, 0.66, 0.79, 0.81))
    for row in ratings.ratings_approx_split_cutoffs(spark, sf001).collect():
        f = row["fraction"]
        assert exact[round(f - 0.01, 2)] <= row["cutoff_ts"] <= exact[round(f + 0.01, 2)]


def test_approx_distinct_raters_within_five_percent(spark, sf001):
    r = read_ratings(spark, sf001)
    pairs = G.ratings_with_genres(G.high_ratings(r), G.item_genres(read_movies(spark, sf001)))
    exact = {row["genre"]: row["n"] for row in pairs.groupBy("genre").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {row["genre"]: row["users"] for row in ratings.genre_approx_distinct_raters(spark, sf001).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, g


def test_prediction_rows_are_exactly_the_scorable_test_rows(spark, sf001):
    from quarry.plans import ratings_sql
    from tests.conftest import assert_same_rows

    scorable = duck(
        sf001,
        f"""WITH {ratings_sql.SPLIT_CTE},
        tu AS (SELECT DISTINCT user_id FROM s WHERE fraction = 0.8 AND train AND usable),
        ti AS (SELECT DISTINCT item_id FROM s WHERE fraction = 0.8 AND train AND usable)
        SELECT user_id, item_id, rating, ts FROM s
        WHERE fraction = 0.8 AND NOT train AND usable
          AND user_id IN (SELECT user_id FROM tu) AND item_id IN (SELECT item_id FROM ti)""",
    )
    predictions = recommend.als_predictions(spark, sf001)
    assert predictions.columns == ["user_id", "item_id", "rating", "ts", "prediction"]
    assert dict(predictions.dtypes)["prediction"] == "float"
    assert_same_rows(predictions.drop("prediction"), scorable)
