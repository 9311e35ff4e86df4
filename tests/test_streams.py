"""Streaming jobs: final results equal batch SQL, and a stop and restart loses or repeats nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.genres import item_genres
from quarry.operators.weblog import parse_access_log, visits
from quarry.plans import streams
from quarry.sources.tables import ACCESS_LOG_SCHEMA, RATINGS_SCHEMA, read_access_log, read_movies, read_ratings
from quarry.streaming import jobs
from quarry.streaming.sinks import append_keyed
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (streams.log_stream_ingest, streams.LOG_STREAM_INGEST_SQL),
    (streams.log_stream_group_hourly, streams.LOG_STREAM_GROUP_HOURLY_SQL),
    (streams.log_stream_host_counts, streams.LOG_STREAM_HOST_COUNTS_SQL),
    (streams.log_stream_host_share, streams.LOG_STREAM_HOST_SHARE_SQL),
    (streams.log_stream_visits, streams.LOG_STREAM_VISITS_SQL),
    (streams.ratings_stream_ingest, streams.RATINGS_STREAM_INGEST_SQL),
    (streams.ratings_stream_genre_counts, streams.RATINGS_STREAM_GENRE_COUNTS_SQL),
    (streams.ratings_latest_upsert, streams.RATINGS_LATEST_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_duckdb(spark, job, sql):
    data_dir = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def _chunks(df, n, folder):
    """Write ``df`` as ``n`` Parquet folders under ``folder``, returning their paths."""
    paths = []
    parts = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    for i in range(n):
        path = os.path.join(folder, f"chunk{i}")
        parts.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, chunks, inbox, upto):
    """Copy the first ``upto`` chunks into the source folder as single files."""
    for i, path in enumerate(chunks[:upto]):
        target = os.path.join(inbox, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            files = [f for f in os.listdir(path) if f.endswith(".parquet")]
            os.link(os.path.join(path, files[0]), target)


@pytest.mark.parametrize("kind", ["log_ingest", "host_counts", "group_hourly", "host_share", "visits"])
def test_log_stream_resumes_after_stop(spark, kind):
    data_dir = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    inbox, out, ckpt = (os.path.join(work, x) for x in ("inbox", "out", "ckpt"))
    os.makedirs(inbox)
    chunks = _chunks(read_access_log(spark, data_dir), 4, os.path.join(work, "chunks"))
    start = {
        "log_ingest": jobs.start_log_ingest,
        "host_counts": jobs.start_host_counts,
        "group_hourly": jobs.start_group_hourly,
        "host_share": jobs.start_host_share,
        "visits": jobs.start_visits,
    }[kind]
    for upto in (1, 3, 4):
        _feed(spark, chunks, inbox, upto)
        lines = jobs.read_stream(spark, inbox, ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
        q = start(lines, out, ckpt, available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    read, sql = {
        "log_ingest": (jobs.read_log_ingest, streams.LOG_STREAM_INGEST_SQL),
        "host_counts": (jobs.read_host_counts, streams.LOG_STREAM_HOST_COUNTS_SQL),
        "group_hourly": (jobs.read_group_hourly, streams.LOG_STREAM_GROUP_HOURLY_SQL),
        "host_share": (jobs.read_host_share, streams.LOG_STREAM_HOST_SHARE_SQL),
        "visits": (jobs.read_visits, streams.LOG_STREAM_VISITS_SQL),
    }[kind]
    assert_same_rows(read(spark, out), duck(data_dir, sql))


@pytest.mark.parametrize("kind", ["ingest", "latest"])
def test_ratings_stream_resumes_after_stop(spark, kind):
    data_dir = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    inbox, out, ckpt = (os.path.join(work, x) for x in ("inbox", "out", "ckpt"))
    os.makedirs(inbox)
    chunks = _chunks(read_ratings(spark, data_dir), 3, os.path.join(work, "chunks"))
    start = jobs.start_ratings_ingest if kind == "ingest" else jobs.start_latest_ratings
    for upto in (1, 2, 3):
        _feed(spark, chunks, inbox, upto)
        q = start(jobs.read_stream(spark, inbox, RATINGS_SCHEMA, max_files_per_trigger=1), out, ckpt, available_now=True)
        q.awaitTermination()
    if kind == "ingest":
        assert_same_rows(jobs.read_ratings_ingest(spark, out), duck(data_dir, streams.RATINGS_STREAM_INGEST_SQL))
    else:
        assert_same_rows(jobs.read_latest_ratings(spark, out), duck(data_dir, streams.RATINGS_LATEST_UPSERT_SQL))


def test_compacted_latest_ratings_equal_the_merge(spark):
    data_dir = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    ratings = jobs.read_stream(spark, streams.table_glob(data_dir, "ratings"), RATINGS_SCHEMA)
    q = jobs.start_latest_ratings(ratings, os.path.join(work, "out"), os.path.join(work, "ckpt"), available_now=True)
    q.awaitTermination()
    snapshot = jobs.compact_latest_ratings(spark, os.path.join(work, "out"), os.path.join(work, "snapshot"))
    assert_same_rows(snapshot, duck(data_dir, streams.RATINGS_LATEST_UPSERT_SQL))


def test_genre_counts_resume_after_stop(spark):
    data_dir = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    inbox, out, ckpt = (os.path.join(work, x) for x in ("inbox", "out", "ckpt"))
    os.makedirs(inbox)
    chunks = _chunks(read_ratings(spark, data_dir), 4, os.path.join(work, "chunks"))
    genres = item_genres(read_movies(spark, data_dir))
    for upto in (1, 3, 4):
        _feed(spark, chunks, inbox, upto)
        rows = jobs.read_stream(spark, inbox, RATINGS_SCHEMA, max_files_per_trigger=1)
        jobs.start_genre_counts(rows, genres, out, ckpt, available_now=True).awaitTermination()
    assert_same_rows(jobs.read_genre_counts(spark, out), duck(data_dir, streams.RATINGS_STREAM_GENRE_COUNTS_SQL))


def _log_line(host, clock):
    return (f'{host} - - [01/Jul/1995:{clock} -0400] "GET / HTTP/1.0" 200 1',)


def test_late_lines_correct_visits_before_and_after_a_snapshot(spark):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    inbox, out, ckpt, old, new = (os.path.join(work, x) for x in ("inbox", "out", "ckpt", "old", "new"))

    def arrive(*clocks):
        rows = [_log_line("a.edu", c) for c in clocks]
        spark.createDataFrame(rows, "value STRING").coalesce(1).write.mode("append").parquet(inbox)
        jobs.start_visits(jobs.read_stream(spark, inbox, ACCESS_LOG_SCHEMA), out, ckpt, available_now=True).awaitTermination()

    def now(snapshot=None):
        rows = jobs.read_visits(spark, out, snapshot).orderBy("visit_start").collect()
        return [(f"{r.visit_start:%H:%M}", f"{r.visit_end:%H:%M}", r.length_s, r.requests) for r in rows]

    arrive("10:00:00", "10:50:00", "10:50:00")
    assert now() == [("10:00", "10:00", 0, 1), ("10:50", "10:50", 0, 2)]
    jobs.compact_visits(spark, out, old)
    arrive("10:25:00")  # joins both
    assert now() == now(old) == [("10:00", "10:50", 3000, 4)]
    jobs.compact_visits(spark, out, new, old)
    arrive("11:20:00", "09:30:01")  # the first is 30 minutes late, the second is not
    assert now() == now(old) == now(new) == [("09:30", "10:50", 4799, 5), ("11:20", "11:20", 0, 1)]


def test_a_repeated_batch_counts_once(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-stream-"), "out")
    logs = parse_access_log(spark.createDataFrame([_log_line("a.edu", "10:00:00")] * 3, "value STRING"))
    for batch_id in (0, 0, 1):
        append_keyed(visits(logs).drop("length_s"), batch_id, out)
    assert [r.requests for r in jobs.read_visits(spark, out).collect()] == [6]
