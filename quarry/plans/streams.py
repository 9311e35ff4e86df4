"""Streaming jobs run over the tables of ``data_dir`` until all present input is processed.

Each job starts its stream with an available-now trigger, waits for it to finish, and returns
the final result read from its output folder.  Pointing the same job at a folder that keeps
receiving files, with a processing-time trigger, runs it continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.genres import item_genres
from quarry.plans import ratings_sql, weblog_sql
from quarry.session import new_output_dir
from quarry.sources.tables import ACCESS_LOG_SCHEMA, RATINGS_SCHEMA, read_movies
from quarry.streaming import jobs


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table ``name`` (streaming sources need a pattern or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log as a stream into typed rows and a quarantine; return the kept rows."""
    out, ckpt = _folders(spark, "log_stream_ingest")
    lines = jobs.read_stream(spark, table_glob(data_dir, "access_log"), ACCESS_LOG_SCHEMA)
    _run(jobs.start_log_ingest(lines, out, ckpt, available_now=True))
    return jobs.read_log_ingest(spark, out)


def log_stream_group_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per group and event-time hour from the live log, late lines included."""
    out, ckpt = _folders(spark, "log_stream_group_hourly")
    lines = jobs.read_stream(spark, table_glob(data_dir, "access_log"), ACCESS_LOG_SCHEMA)
    _run(jobs.start_group_hourly(lines, out, ckpt, available_now=True))
    return jobs.read_group_hourly(spark, out)


def log_stream_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests per university host from the live log."""
    out, ckpt = _folders(spark, "log_stream_host_counts")
    lines = jobs.read_stream(spark, table_glob(data_dir, "access_log"), ACCESS_LOG_SCHEMA)
    _run(jobs.start_host_counts(lines, out, ckpt, available_now=True))
    return jobs.read_host_counts(spark, out)


def log_stream_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host share report maintained from the live log."""
    out, ckpt = _folders(spark, "log_stream_host_share")
    lines = jobs.read_stream(spark, table_glob(data_dir, "access_log"), ACCESS_LOG_SCHEMA)
    _run(jobs.start_host_share(lines, out, ckpt, available_now=True))
    return jobs.read_host_share(spark, out)


def log_stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's visits, kept up to date from the live log."""
    out, ckpt = _folders(spark, "log_stream_visits")
    lines = jobs.read_stream(spark, table_glob(data_dir, "access_log"), ACCESS_LOG_SCHEMA)
    _run(jobs.start_visits(lines, out, ckpt, available_now=True))
    return jobs.read_visits(spark, out)


def ratings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings as a stream; return the valid rows."""
    out, ckpt = _folders(spark, "ratings_stream_ingest")
    ratings = jobs.read_stream(spark, table_glob(data_dir, "ratings"), RATINGS_SCHEMA)
    _run(jobs.start_ratings_ingest(ratings, out, ckpt, available_now=True))
    return jobs.read_ratings_ingest(spark, out)


def ratings_stream_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live high-rating counts per genre."""
    out, ckpt = _folders(spark, "ratings_stream_genre_counts")
    ratings = jobs.read_stream(spark, table_glob(data_dir, "ratings"), RATINGS_SCHEMA)
    genres = item_genres(read_movies(spark, data_dir))
    _run(jobs.start_genre_counts(ratings, genres, out, ckpt, available_now=True))
    return jobs.read_genre_counts(spark, out)


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each film, merged from the ratings stream."""
    out, ckpt = _folders(spark, "ratings_latest_upsert")
    ratings = jobs.read_stream(spark, table_glob(data_dir, "ratings"), RATINGS_SCHEMA)
    _run(jobs.start_latest_ratings(ratings, out, ckpt, available_now=True))
    return jobs.read_latest_ratings(spark, out)


# Expected-result SQL (DuckDB dialect): the final result of each stream equals a batch statement.
LOG_STREAM_INGEST_SQL = weblog_sql.LOG_INGEST_SQL
LOG_STREAM_HOST_COUNTS_SQL = weblog_sql.LOG_REQUESTS_BY_HOST_SQL
LOG_STREAM_HOST_SHARE_SQL = weblog_sql.LOG_HOST_SHARE_SQL
LOG_STREAM_VISITS_SQL = weblog_sql.LOG_SESSION_STATS_SQL
RATINGS_STREAM_INGEST_SQL = ratings_sql.RATINGS_INGEST_SQL
RATINGS_STREAM_GENRE_COUNTS_SQL = ratings_sql.GENRE_RATING_COUNTS_SQL

LOG_STREAM_GROUP_HOURLY_SQL = f"""
WITH parsed AS ({weblog_sql.PARSED_LOG_SQL}), rules AS ({weblog_sql.RANKING_RULES_SQL})
SELECT r.grp, date_trunc('hour', p.time) AS window_start, date_trunc('hour', p.time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests
FROM parsed p JOIN rules r ON ends_with(p.host, r.suffix)
WHERE p.time IS NOT NULL
GROUP BY ALL
"""

RATINGS_LATEST_UPSERT_SQL = """
SELECT user_id, item_id, rating, ts
FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE item_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""
