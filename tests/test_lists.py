"""Ranked film lists: brute-force comparison on small tables, and laws of the learned lists."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from quarry.plans import ratings_sql, recommend
from quarry.sources.tables import read_movies, read_ratings
from tests.conftest import assert_same_rows, data_root, duck


def test_recommendations(spark, sf001):
    lists = recommend.als_top_recommendations(spark, sf001).persist()
    assert lists.columns == ["user_id", "rank", "item_id", "title", "prediction"]
    ratings, movies = read_ratings(spark, sf001), read_movies(spark, sf001)
    usable = ratings.where("item_id is not null and rating is not null").persist()
    assert lists.join(ratings, ["user_id", "item_id"], "left_semi").count() == 0
    assert lists.join(usable, "item_id", "left_anti").count() == 0
    assert lists.join(movies, ["item_id", "title"], "left_semi").count() == lists.count()
    films = movies.join(usable, "item_id", "left_semi").select("item_id")
    rated = ratings.join(films, "item_id").groupBy("user_id").agg(F.countDistinct("item_id").alias("rated"))
    sizes = usable.select("user_id").distinct().join(rated, "user_id", "left")
    sizes = sizes.select("user_id", F.least(F.lit(10), films.count() - F.coalesce("rated", F.lit(0))).alias("n")).where("n > 0")
    got = lists.groupBy("user_id").agg(F.countDistinct("item_id").alias("n"), F.max("rank").alias("last")).where("n = last")
    assert got.select("user_id", F.col("n").cast("bigint")).exceptAll(sizes).count() == 0 == sizes.count() - got.count()
    later = lists.selectExpr("user_id", "rank - 1 rank", "prediction later")
    assert lists.join(later, ["user_id", "rank"]).where("later > prediction").count() == 0
    assert lists.agg(F.avg("prediction")).first()[0] > usable.agg(F.avg("rating")).first()[0]


def test_ranking_quality(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    quality = recommend.als_ranking_quality(spark, data_dir)
    assert_same_rows(quality.select("n_users", "popular_precision", "popular_hit_rate"), duck(data_dir, ratings_sql.POPULAR_RANKING_QUALITY_SQL))
    row = quality.first()
    assert row.n_users > 0 and 0 <= row.als_precision <= row.als_hit_rate <= 1
