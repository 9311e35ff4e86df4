"""Declared schemas and readers for the three input tables.

Every reader declares its schema instead of inferring it, so a job never spends a pass over the
data on inference and a malformed file fails loudly rather than changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG_SCHEMA = "value STRING"
RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES_SCHEMA = "item_id BIGINT, title STRING, genres STRING"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines (``value STRING``) stored as a Parquet table."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(data_dir, "access_log"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings (``user_id, item_id, rating, ts``) stored as a Parquet table."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film catalogue (``item_id, title, genres``) stored as a Parquet table."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(table_path(data_dir, "movies"))
