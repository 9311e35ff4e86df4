"""Model jobs on the smallest tables: which rows they report, and how their results hang together."""

from __future__ import annotations

import math
import os
from itertools import product

import pytest

from quarry.operators import genres as G
from quarry.operators import splits as S
from quarry.plans import ratings_sql, recommend
from quarry.sources.tables import read_movies, read_ratings
from tests.conftest import assert_same_rows, data_root, duck


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_tuning_reports_all_settings_and_the_best(spark, data_dir):
    tuning = recommend.als_tuning(spark, data_dir).collect()
    assert {(r["rank"], r.max_iter, r.reg_param) for r in tuning} == set(product((10, 30, 50), (10, 30, 50), (0.05, 0.1, 0.2)))
    assert len(tuning) == 27 and all(math.isfinite(r.rmse) and r.rmse > 0 for r in tuning)
    best = recommend.als_best_params(spark, data_dir).collect()
    assert best == [min(tuning, key=lambda r: (r.rmse, r["rank"], r.max_iter, r.reg_param))]


def test_evaluation_covers_three_presets_at_three_splits(spark, data_dir):
    evaluation = recommend.als_evaluation(spark, data_dir)
    rows = evaluation.collect()
    assert {(r.preset, r.fraction) for r in rows} == set(product(("ALS_1", "ALS_2", "ALS_3"), (0.5, 0.65, 0.8))) and len(rows) == 9
    for r in rows:
        assert math.isclose(r.rmse**2, r.mse, rel_tol=1e-9) and 0 < r.mae <= r.rmse
    counts = duck(data_dir, ratings_sql.ALS_SCORED_COVERAGE_SQL)[["fraction", "n_test", "n_scored"]]
    for preset in ("ALS_1", "ALS_2", "ALS_3"):
        assert_same_rows(evaluation.where(f"preset = '{preset}'").select("fraction", "n_test", "n_scored"), counts)


def test_genres_are_those_of_the_largest_segment(spark, data_dir):
    assignments = recommend.user_cluster_assignments(spark, data_dir).toPandas()
    ratings, genres = read_ratings(spark, data_dir), G.item_genres(read_movies(spark, data_dir)).toPandas()
    split = S.temporal_split(ratings, S.split_cutoffs(ratings, S.FRACTIONS)).where("rating >= 4").toPandas()
    want = set()
    for fraction, users in assignments.groupby("fraction"):
        sizes = users["cluster"].value_counts()
        largest = min(sizes[sizes == sizes.max()].index)
        members = set(users[users["cluster"] == largest]["user_id"])
        liked = split[(split["fraction"] == fraction) & split["user_id"].isin(members)].merge(genres, on="item_id")
        for part, rows in liked.groupby("part"):
            counts = sorted((-n, genre) for genre, n in rows["genre"].value_counts().items())[:5]
            want |= {(fraction, part, i + 1, genre, -n) for i, (n, genre) in enumerate(counts)}
    got = recommend.als_segment_top_genres(spark, data_dir).select("fraction", "part", "rank", "genre", "n_ratings").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_report_writes_the_tables_of_the_single_jobs(spark, data_dir):
    report = {r.result: r for r in recommend.recommender_report(spark, data_dir).collect()}
    single = {
        "als_evaluation": recommend.als_evaluation,
        "user_segments": recommend.user_segments,
        "segment_top_genres": recommend.als_segment_top_genres,
    }
    assert set(report) == {"clean_ratings", "split_summary", *single}
    for name, job in single.items():
        written, want = spark.read.parquet(report[name].path), job(spark, data_dir)
        assert written.exceptAll(want).count() == 0 and written.count() == want.count() == report[name].rows
    assert_same_rows(spark.read.parquet(report["split_summary"].path), duck(data_dir, ratings_sql.SPLIT_SUMMARY_SQL))
