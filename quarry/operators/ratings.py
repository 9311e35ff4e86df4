"""Descriptive operators over ratings: audits, repeats, per-user, per-film and per-year figures.

Every operator is one grouped aggregate; hot keys (a heavy rater, a popular film) are absorbed
by Spark's partial aggregation before the shuffle, and distinct counts are planned as a two-level
aggregate on (key, value) so no single task sees all rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.splits import RATING_COLUMNS


def null_audit(ratings: DataFrame) -> DataFrame:
    """Rows with any of the four rating columns NULL, unchanged."""
    missing = F.lit(False)
    for c in RATING_COLUMNS:
        missing = missing | F.col(c).isNull()
    return ratings.filter(missing).select(*RATING_COLUMNS)


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, n_rows, n_values, first_ts, last_ts`` for pairs rated more than once."""
    return (
        ratings.filter(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("rating").alias("n_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def value_distribution(ratings: DataFrame) -> DataFrame:
    """``rating, n, share``: rows per distinct rating value, NULL included; shares sum to 1."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, n_items, mean_rating, first_ts, last_ts`` per user."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``item_id, title, n_ratings, n_users, mean_rating`` for every rated film."""
    stats = (
        ratings.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return stats.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_users", "mean_rating"
    )


def utc_year(ts_col: str = "ts"):
    """Calendar year (UTC) of epoch seconds, independent of the session time zone."""
    days = F.floor(F.col(ts_col) / F.lit(86_400)).cast("int")
    return F.year(F.date_from_unix_date(days))


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """``year, n_ratings, n_users, mean_rating`` per UTC calendar year (NULL time as NULL year)."""
    return ratings.groupBy(utc_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
