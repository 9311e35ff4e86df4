"""Ratings and catalogue jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the ``ratings`` and ``movies`` tables.  Time splits are exact and global: the
cutoff times are computed once per job from the distinct times, then applied as predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import genres as G
from quarry.operators import offsets as O
from quarry.operators import ratings as R
from quarry.operators import splits as S
from quarry.operators.ingest import (
    MOVIES_STORED_SCHEMA,
    RATINGS_STORED_SCHEMA,
    ingest_movies,
    ingest_ratings,
    read_part,
)
from quarry.session import new_output_dir
from quarry.sources.files import read_movies_csv, read_ratings_csv, write_csv, write_table
from quarry.sources.tables import read_movies, read_ratings


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings, write the clean table and the quarantine; return the clean rows."""
    result = ingest_ratings(read_ratings(spark, data_dir), new_output_dir(spark, "ratings_ingest"))
    return read_part(spark, result.out_dir, RATINGS_STORED_SCHEMA)


def movies_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue, quarantining missing or repeated ids; return the kept films."""
    result = ingest_movies(read_movies(spark, data_dir), new_output_dir(spark, "movies_ingest"))
    return read_part(spark, result.out_dir, MOVIES_STORED_SCHEMA)


def ratings_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ratings as CSV with a header and read them back under the declared schema."""
    path = new_output_dir(spark, "ratings_csv")
    write_csv(read_ratings(spark, data_dir), path)
    return read_ratings_csv(spark, path)


def movies_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as quoted CSV and read it back unchanged."""
    path = new_output_dir(spark, "movies_csv")
    write_csv(read_movies(spark, data_dir), path)
    return read_movies_csv(spark, path)


def ratings_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with a missing user, film, rating or time."""
    return R.null_audit(read_ratings(spark, data_dir))


def ratings_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and film pairs rated more than once, with counts and time span."""
    return R.duplicate_pairs(read_ratings(spark, data_dir))


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per distinct rating value, NULL and off-scale values included."""
    return R.value_distribution(read_ratings(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct films, mean rating and activity span."""
    return R.user_activity(read_ratings(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film: ratings, distinct raters, mean rating and title."""
    return R.item_popularity(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per UTC calendar year."""
    return R.ratings_by_year(read_ratings(spark, data_dir))


def high_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of four stars or more."""
    return G.high_ratings(read_ratings(spark, data_dir))


def item_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film and listed genre."""
    return G.item_genres(read_movies(spark, data_dir))


def genre_catalogue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films and genre entries per genre in the catalogue."""
    return G.genre_catalogue_counts(read_movies(spark, data_dir))


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating once per genre of its film."""
    return G.ratings_with_genres(read_ratings(spark, data_dir), G.item_genres(read_movies(spark, data_dir)))


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High ratings per genre."""
    return G.genre_rating_counts(read_ratings(spark, data_dir), G.item_genres(read_movies(spark, data_dir)))


def top_genres_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five genres with the most high ratings."""
    return G.top_n(genre_rating_counts(spark, data_dir), 5)


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per genre."""
    return G.genre_mean_ratings(read_ratings(spark, data_dir), G.item_genres(read_movies(spark, data_dir)))


def genre_approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users with a high rating per genre."""
    return G.approx_distinct_raters(read_ratings(spark, data_dir), G.item_genres(read_movies(spark, data_dir)))


def ratings_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its exact percent rank in time over the whole table."""
    return S.with_time_percent_rank(read_ratings(spark, data_dir))


def split_cutoffs(spark: SparkSession, data_dir: str) -> dict[float, int | None]:
    """Exact cutoff times of the standard fractions for the ratings of ``data_dir``."""
    return S.split_cutoffs(read_ratings(spark, data_dir), S.FRACTIONS)


def ratings_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test tables per fraction (in folders by fraction and part); return them.

    Each table is written in a pass of its own: rows then stream into one file per task, while
    writing all tables at once would sort each task's rows by table.
    """
    ratings = read_ratings(spark, data_dir)
    path = new_output_dir(spark, "ratings_split")
    for fraction, cutoff in S.split_cutoffs(ratings, S.FRACTIONS).items():
        split = S.temporal_split(ratings, {fraction: cutoff})
        for part in ("train", "test"):
            rows = split.filter(F.col("part") == part).select(*S.RATING_COLUMNS)
            write_table(rows, f"{path}/fraction={fraction}/part={part}")
    stored = spark.read.schema(RATINGS_STORED_SCHEMA + ", fraction DOUBLE, part STRING").parquet(path)
    return stored.select("fraction", "part", *S.RATING_COLUMNS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoff, sizes, users and cold-start rows of each time split."""
    ratings = read_ratings(spark, data_dir)
    return S.split_summary(ratings, S.split_cutoffs(ratings, S.FRACTIONS))


def split_cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings whose user or film never appears in the usable training rows."""
    ratings = read_ratings(spark, data_dir)
    return S.cold_start_rows(ratings, S.split_cutoffs(ratings, S.FRACTIONS))


def ratings_approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate split cutoffs from one quantile sketch pass."""
    return S.approx_split_cutoffs(read_ratings(spark, data_dir), S.FRACTIONS)


def item_mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE and MAE of the per-film mean training rating on each split's test rows."""
    ratings = read_ratings(spark, data_dir)
    return S.item_mean_baseline(ratings, S.split_cutoffs(ratings, S.FRACTIONS))


def ratings_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE and MAE of mean + user offset + film offset on each split's test rows.

    The offsets are written as the tables ``user_offsets`` and ``film_offsets`` of one folder.
    """
    ratings = read_ratings(spark, data_dir)
    cutoffs = S.split_cutoffs(ratings, S.FRACTIONS)
    means, users, films = O.fit_offsets(ratings, cutoffs)
    out = new_output_dir(spark, "ratings_bias_model")
    write_table(O.by_split(users, cutoffs), f"{out}/user_offsets")
    write_table(O.by_split(films, cutoffs), f"{out}/film_offsets")
    return O.offset_errors(ratings, cutoffs, means, users, films)


def top_genres_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five genres with the most high ratings in each split part, for all users."""
    ratings = read_ratings(spark, data_dir)
    cutoffs = S.split_cutoffs(ratings, S.FRACTIONS)
    split = S.temporal_split(G.high_ratings(ratings).select("item_id", "ts"), cutoffs)
    per_item = split.filter(F.col("item_id").isNotNull()).groupBy("fraction", "part", "item_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    genres = G.item_genres(read_movies(spark, data_dir))
    return G.top_n(G.genre_totals(per_item, genres, ["fraction", "part"]), 5, ["fraction", "part"])
