"""Rating offsets, taste vectors of new users and moves between segments, against direct computations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from quarry.operators import offsets as O
from quarry.operators import splits as S
from quarry.plans import ratings as ratings_plans
from quarry.plans import recommend
from quarry.sources.tables import read_ratings
from tests.conftest import data_root

RATINGS = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"


def test_offsets_solve_the_penalised_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 9)), int(rng.integers(1, 7)), float(rng.integers(1, 11)) / 2, t) for t in range(90)]
    rows += [rows[0], (1, None, 3.0, 5), (2, 3, None, 6), (50, 3, 4.0, 95), (50, 60, 4.0, 96), (3, 2, 1.5, None)]
    frame = spark.createDataFrame(rows, RATINGS)
    cutoffs = {0.5: 40, 0.8: 70}
    means, users, films = O.fit_offsets(frame, cutoffs)
    errors = {r.fraction: r for r in O.offset_errors(frame, cutoffs, means, users, films).collect()}
    for fraction, cutoff in cutoffs.items():
        good = [r for r in rows if r[1] is not None and r[2] is not None]
        train = [r for r in good if r[3] is None or r[3] <= cutoff]
        keys = sorted({("u", r[0]) for r in train} | {("i", r[1]) for r in train})
        design = np.array([[k in (("u", r[0]), ("i", r[1])) for k in keys] for r in train], float)
        mean = np.mean([r[2] for r in train])
        target = np.array([r[2] for r in train]) - mean
        best = dict(zip(keys, np.linalg.solve(design.T @ design + 5 * np.eye(len(keys)), design.T @ target)))
        got = {("u", r.user_id): r.offset for r in O.by_split(users, cutoffs).where(f"fraction = {fraction}").collect()}
        got |= {("i", r.item_id): r.offset for r in O.by_split(films, cutoffs).where(f"fraction = {fraction}").collect()}
        assert got == pytest.approx(best, abs=1e-6)
        test = [r for r in good if r[3] is not None and r[3] > cutoff]
        off = [r[2] - mean - best.get(("u", r[0]), 0) - best[("i", r[1])] for r in test if ("i", r[1]) in best]
        row = errors[fraction]
        assert (row.n_test, row.n_scored) == (len(test), len(off))
        assert (row.mse, row.mae) == pytest.approx((np.mean(np.square(off)), np.mean(np.abs(off))), abs=1e-6)


def test_offsets_of_no_ratings(spark):
    frame = spark.createDataFrame([], RATINGS)
    cutoffs = {0.5: None}
    means, users, films = O.fit_offsets(frame, cutoffs)
    assert users.count() == films.count() == 0
    assert [tuple(r) for r in O.offset_errors(frame, cutoffs, means, users, films).collect()] == [(0.5, 0, 0, None, None, None)]


def test_offsets_beat_film_means(spark, sf001):
    model = {r.fraction: r for r in ratings_plans.ratings_bias_model(spark, sf001).collect()}
    means = {r.fraction: r for r in ratings_plans.item_mean_baseline_metrics(spark, sf001).collect()}
    assert set(model) == set(means) == set(S.FRACTIONS)
    for fraction, row in means.items():
        assert (model[fraction].n_test, model[fraction].n_scored) == (row.n_test, row.n_scored)
        assert model[fraction].rmse < row.rmse


def test_new_users_are_predicted_better_than_by_film_means(spark, sf001):
    got = recommend.als_new_user_predictions(spark, sf001).toPandas()
    ratings = read_ratings(spark, sf001)
    cutoff = S.split_cutoffs(ratings, (0.8,))[0.8]
    usable = ratings.filter(S.usable()).toPandas()
    early = usable["ts"].isna() | (usable["ts"] <= cutoff)
    train, later = usable[early], usable[~early]
    later = later[~later["user_id"].isin(train["user_id"]) & later["item_id"].isin(train["item_id"])]
    later = later.sort_values(["user_id", "ts", "item_id", "rating"])
    place, n = later.groupby("user_id").cumcount(), later.groupby("user_id")["ts"].transform("size")
    scored = later[(place >= n // 2) & (n > 1)]
    columns = ["user_id", "item_id", "rating", "ts"]
    assert sorted(map(tuple, got[columns].to_numpy())) == sorted(map(tuple, scored[columns].to_numpy())) and len(got)
    film_mean = got["item_id"].map(train.groupby("item_id")["rating"].mean())
    assert ((got["rating"] - got["prediction"]) ** 2).mean() < ((got["rating"] - film_mean) ** 2).mean()


def test_segment_moves_cover_all_trained_users(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    sizes = recommend.user_cluster_assignments(spark, data_dir).groupBy("fraction", "cluster").count()
    moves = recommend.user_segment_moves(spark, data_dir).groupBy("from_fraction", "from_cluster").agg({"users": "sum", "share": "sum"})
    got = {(r.from_fraction, r.from_cluster): (r["sum(users)"], round(r["sum(share)"], 9)) for r in moves.collect()}
    assert got == {(r.fraction, r.cluster): (r["count"], 1.0) for r in sizes.where("fraction < 0.8").collect()}
