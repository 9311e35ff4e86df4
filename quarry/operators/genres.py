"""Genre operators over the film catalogue.

The catalogue does not grow with the ratings, so every genre join below is between a rating
aggregate and the small ``item_id, genre`` table, and Spark's size check decides whether to
broadcast it.  Ratings are first reduced to one row per film (and split part, or segment), so
the genre join multiplies distinct films, never rating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIGH_RATING = 4.0


def item_genres(movies: DataFrame) -> DataFrame:
    """``item_id, genre``: one row per film and pipe-separated piece, pieces kept exactly.

    A NULL genre text gives no row; an empty text gives one empty genre; repeats stay.
    """
    return movies.select("item_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))


def genre_catalogue_counts(movies: DataFrame) -> DataFrame:
    """``genre, n_films, n_entries`` over the catalogue."""
    return item_genres(movies).groupBy("genre").agg(
        F.countDistinct("item_id").alias("n_films"), F.count(F.lit(1)).alias("n_entries")
    )


def ratings_with_genres(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Each rating once per genre piece of its film (inner match on ``item_id``)."""
    return ratings.join(genres, "item_id", "inner").select("user_id", "item_id", "rating", "ts", "genre")


def high_ratings(ratings: DataFrame, threshold: float = HIGH_RATING) -> DataFrame:
    """Rows with a non-NULL rating at or above ``threshold``."""
    return ratings.filter(F.col("rating") >= F.lit(threshold))


def genre_totals(item_counts: DataFrame, genres: DataFrame, keys: Sequence[str] = (), value: str = "n") -> DataFrame:
    """Sum a per-film count over the genre pieces of each film, grouped by ``keys`` and genre."""
    joined = item_counts.join(genres, "item_id", "inner")
    return joined.groupBy(*keys, "genre").agg(F.sum(value).cast("bigint").alias("n_ratings"))


def genre_rating_counts(ratings: DataFrame, genres: DataFrame, threshold: float = HIGH_RATING) -> DataFrame:
    """``genre, n_ratings``: high ratings per genre, one per rating and genre piece."""
    per_item = (
        high_ratings(ratings, threshold)
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return genre_totals(per_item, genres)


def top_n(counts: DataFrame, n: int, keys: Sequence[str] = (), by: str = "n_ratings", name: str = "genre") -> DataFrame:
    """Rank ``counts`` by ``by`` descending then ``name`` ascending within ``keys``; keep 1..n."""
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col(by).desc(), F.col(name).asc())
        ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    else:
        top = counts.orderBy(F.col(by).desc(), F.col(name).asc()).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(by).desc(), F.col(name).asc())))
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), name, by)


def genre_mean_ratings(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, n_ratings, mean_rating`` over rating rows with a rating, per genre piece."""
    per_item = (
        ratings.filter(F.col("rating").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    joined = per_item.join(genres, "item_id", "inner")
    return joined.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")
    )


def approx_distinct_raters(ratings: DataFrame, genres: DataFrame, threshold: float = HIGH_RATING, rsd: float = 0.01) -> DataFrame:
    """``genre, users``: estimated distinct users with a high rating in each genre.

    A HyperLogLog sketch per genre is merged across partitions; repeated ratings do not change it.
    """
    pairs = high_ratings(ratings, threshold).filter(F.col("item_id").isNotNull()).select("item_id", "user_id")
    return pairs.join(genres, "item_id", "inner").groupBy("genre").agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )
