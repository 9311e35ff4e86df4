"""Ratings and catalogue jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import ratings, ratings_sql, recommend
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (ratings.item_genres, ratings_sql.ITEM_GENRES_SQL),
    (ratings.genre_catalogue_counts, ratings_sql.GENRE_CATALOGUE_COUNTS_SQL),
    (ratings.ratings_with_genres, ratings_sql.RATINGS_WITH_GENRES_SQL),
    (ratings.high_ratings, ratings_sql.HIGH_RATINGS_SQL),
    (ratings.genre_rating_counts, ratings_sql.GENRE_RATING_COUNTS_SQL),
    (ratings.top_genres_overall, ratings_sql.TOP_GENRES_OVERALL_SQL),
    (ratings.genre_mean_ratings, ratings_sql.GENRE_MEAN_RATINGS_SQL),
    (ratings.user_activity_stats, ratings_sql.USER_ACTIVITY_STATS_SQL),
    (ratings.item_popularity, ratings_sql.ITEM_POPULARITY_SQL),
    (ratings.ratings_by_year, ratings_sql.RATINGS_BY_YEAR_SQL),
    (ratings.rating_value_distribution, ratings_sql.RATING_VALUE_DISTRIBUTION_SQL),
    (ratings.ratings_null_audit, ratings_sql.RATINGS_NULL_AUDIT_SQL),
    (ratings.ratings_duplicate_pairs, ratings_sql.RATINGS_DUPLICATE_PAIRS_SQL),
    (ratings.ratings_ingest, ratings_sql.RATINGS_INGEST_SQL),
    (ratings.movies_ingest, ratings_sql.MOVIES_INGEST_SQL),
    (ratings.ratings_csv_roundtrip, ratings_sql.RATINGS_CSV_ROUNDTRIP_SQL),
    (ratings.movies_csv_roundtrip, ratings_sql.MOVIES_CSV_ROUNDTRIP_SQL),
    (ratings.ratings_percent_rank, ratings_sql.RATINGS_PERCENT_RANK_SQL),
    (ratings.ratings_temporal_split, ratings_sql.RATINGS_TEMPORAL_SPLIT_SQL),
    (ratings.split_summary, ratings_sql.SPLIT_SUMMARY_SQL),
    (ratings.split_cold_start_rows, ratings_sql.SPLIT_COLD_START_ROWS_SQL),
    (ratings.item_mean_baseline_metrics, ratings_sql.ITEM_MEAN_BASELINE_METRICS_SQL),
    (ratings.top_genres_by_split, ratings_sql.TOP_GENRES_BY_SPLIT_SQL),
    (recommend.als_scored_coverage, ratings_sql.ALS_SCORED_COVERAGE_SQL),
    (recommend.films_liked_together, ratings_sql.FILMS_LIKED_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))
