"""Hand-made inputs for the rules that are easy to get wrong.

All log lines, hosts, ratings and titles below are made up for these tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.functions.hosts import RANKING_RULES, TOTAL_RULES
from quarry.operators import genres as G
from quarry.operators import splits as S
from quarry.operators import weblog as W
from quarry.plans.ratings import ratings_temporal_split
from quarry.sources.files import read_movies_csv, write_csv
from quarry.sources.tables import read_ratings

T = "[02/Jan/2024:03:04:05 -0400]"
LINES = [
    (f'a.x.edu - - {T} "GET /a HTTP/1.0" 200 10', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), "GET /a HTTP/1.0", 200, 10)),
    (f'a.x.edu - - {T} "GET /a HTTP/1.0" 404 -', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), "GET /a HTTP/1.0", 404, None)),
    (f'a.x.edu - bob {T} "GET /a HTTP/1.0" 200 10', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), "GET /a HTTP/1.0", 200, 10)),
    (
        f'a.x.edu - - {T} "GET /a"b[1] HTTP/1.0" 200 3000000000',
        ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), 'GET /a"b[1] HTTP/1.0', 200, 3000000000),
    ),
    ('a.x.edu - - [10/Mar/2024:02:30:00 +0900] "GET /" 200 1', ("a.x.edu", datetime.datetime(2024, 3, 10, 2, 30), "GET /", 200, 1)),
    ('a.x.edu - - [31/Feb/2024:00:00:00 -0400] "GET /" 200 1', ("a.x.edu", None, "GET /", 200, 1)),
    ('a.x.edu - - [02/Foo/2024:00:00:00 -0400] "GET /" 200 1', ("a.x.edu", None, "GET /", 200, 1)),
    ('a.x.edu - - [02/jan/2024:00:00:00 -0400] "GET /" 200 1', ("a.x.edu", None, "GET /", 200, 1)),
    ('a.x.edu - - [02/Jan/2024:24:00:00 -0400] "GET /" 200 1', ("a.x.edu", None, "GET /", 200, 1)),
    ('a.x.edu - - [02/Jan/2024:23:59:60 -0400] "GET /" 200 1', ("a.x.edu", None, "GET /", 200, 1)),
    ('a.x.edu - - [29/Feb/2024:23:59:59 -0400] "GET /" 200 1', ("a.x.edu", datetime.datetime(2024, 2, 29, 23, 59, 59), "GET /", 200, 1)),
    ('a.x.edu - - [02/Jan/2024:03:04:05 -0400 "GET /" 200 1', ("a.x.edu", None, "GET /", 200, 1)),
    (f'a.x.edu - - {T} "GET /a', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), None, None, None)),
    (f'a.x.edu - - {T} "GET /" 200 12 ', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), "GET /", 12, None)),
    (f'a.x.edu - - {T} "GET /" +200 -5', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), "GET /", 200, -5)),
    (f'a.x.edu - - {T} "GET /" 99999999999 1', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), "GET /", None, 1)),
    (f'a.x.edu - - {T} "" 200 1', ("a.x.edu", datetime.datetime(2024, 1, 2, 3, 4, 5), None, 200, 1)),
    ("a.x.e", (None, None, None, None, None)),
    ("", (None, None, None, None, None)),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_log_fields_fail_alone(spark, ansi, zone):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = spark.createDataFrame([(line,) for line, _ in LINES], "value STRING")
        got = {r["value"]: tuple(r)[1:] for r in W.parse_access_log(lines, keep_value=True).collect()}
        for line, want in LINES:
            assert got[line][:5] == want, line
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
        spark.conf.unset("spark.sql.session.timeZone")


def test_ingest_and_unparsed_are_complementary(spark):
    lines = spark.createDataFrame([(line,) for line, _ in LINES], "value STRING")
    kept, rejected = W.split_readable_lines(lines)
    unparsed = W.unparsed_lines(lines)
    assert kept.count() + rejected.count() == len(LINES)
    # A signed byte count is not a well-formed count, though it reads as a number.
    signed = f'a.x.edu - - {T} "GET /" +200 -5'
    rejected_lines = sorted(r["value"] for r in rejected.collect())
    unparsed_lines = sorted(r["value"] for r in unparsed.collect())
    assert signed in rejected_lines
    assert rejected_lines == unparsed_lines
    failed = {r["value"]: r["failed"] for r in unparsed.collect()}
    assert failed[""] == "host,time,request,status,bytes"
    assert failed[f'a.x.edu - - {T} "GET /" 200 12 '] == "bytes"


def _logs(spark, rows):
    return spark.createDataFrame(rows, "host STRING, time TIMESTAMP_NTZ")


def test_others_row_and_shares(spark):
    hosts = ["a.u.edu"] * 5 + ["b.u.edu"] * 3 + ["c.u.edu"] * 3 + ["d.u.edu"]
    logs = _logs(spark, [(h, None) for h in hosts])
    two = {r["rank"]: r for r in W.host_share(logs, RANKING_RULES, 2).collect()}
    assert [(two[k]["host"], two[k]["requests"]) for k in (1, 2, 3)] == [("a.u.edu", 5), ("b.u.edu", 3), ("Others", 4)]
    assert abs(sum(r["pct"] for r in two.values()) - 100.0) < 1e-9
    nine = {r["rank"]: r for r in W.host_share(logs, RANKING_RULES, 9).collect()}
    assert nine[10]["host"] == "Others" and nine[10]["requests"] == 0


def test_total_and_ranking_rules_differ_by_a_dot(spark):
    logs = _logs(spark, [("x.kamac.jp", None), ("y.u-t.ac.jp", None), ("Z.U.AC.JP", None), (None, None)])
    totals = {r["grp"]: r["requests"] for r in W.requests_by_group(logs, TOTAL_RULES).collect()}
    assert totals == {"JP": 2, "UK": 0, "US": 0}
    ranked = W.requests_by_host(logs, RANKING_RULES).collect()
    assert [(r["grp"], r["host"]) for r in ranked] == [("JP", "y.u-t.ac.jp")]
    decoys = W.decoy_hosts(logs).collect()
    assert [(r["grp"], r["host"], r["requests"]) for r in decoys] == [("JP", "x.kamac.jp", 1)]


def test_grid_fills_quiet_days(spark):
    counts = spark.createDataFrame(
        [("US", "u.edu", 2, 5, 3), ("US", "u.edu", 4, 7, 1)], "grp STRING, institution STRING, day INT, hour INT, requests BIGINT"
    )
    grid = W.dense_day_hour_grid(counts).collect()
    assert len(grid) == 72
    assert sum(r["requests"] for r in grid if r["day"] == 3) == 0
    assert sum(r["requests"] for r in grid) == 4
    wide = W.day_hour_matrix(W.dense_day_hour_grid(counts)).collect()
    assert len(wide) == 24
    row5 = [r for r in wide if r["hour"] == 5][0]
    assert row5["d02"] == 3 and row5["d03"] == 0 and row5["d01"] is None and row5["d05"] is None


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")


def test_percent_rank_and_split_keep_ties_together(spark):
    times = [10, 20, 20, 30, 30, 30, 40, 50, 60]
    ratings = _ratings(spark, [(i, i, 3.0, t) for i, t in enumerate(times)])
    ranks = sorted((r["ts"], r["pr"]) for r in S.with_time_percent_rank(ratings, bucket_seconds=25).collect())
    assert [p for _, p in ranks] == [0, 0.125, 0.125, 0.375, 0.375, 0.375, 0.75, 0.875, 1.0]
    cutoffs = S.split_cutoffs(ratings, (0.5, 0.65, 0.75, 0.8))
    split = S.temporal_split(ratings, cutoffs).filter(F.col("part") == "train").groupBy("fraction").count().collect()
    assert {r["fraction"]: r["count"] for r in split} == {0.5: 6, 0.65: 6, 0.75: 7, 0.8: 7}


def test_percent_rank_with_null_times_and_one_row(spark):
    ratings = _ratings(spark, [(1, 1, 1.0, None), (2, 2, 1.0, None), (3, 3, 1.0, 5), (4, 4, 1.0, 7)])
    ranks = sorted(((r["ts"] is None, r["ts"]), r["pr"]) for r in S.with_time_percent_rank(ratings).collect())
    assert [p for _, p in ranks] == [2 / 3, 1.0, 0.0, 0.0]
    single = _ratings(spark, [(1, 1, 1.0, 9)])
    assert S.with_time_percent_rank(single).first()["pr"] == 0.0


def test_genre_pieces_are_kept_exactly(spark):
    movies = spark.createDataFrame(
        [(1, "a", "A|B"), (2, "b", "A|A"), (3, "c", ""), (4, "d", None), (5, "e", "drama| Crime")],
        "item_id BIGINT, title STRING, genres STRING",
    )
    pieces = sorted((r["item_id"], r["genre"]) for r in G.item_genres(movies).collect())
    assert pieces == [(1, "A"), (1, "B"), (2, "A"), (2, "A"), (3, ""), (5, " Crime"), (5, "drama")]


def test_quoted_csv_round_trip(spark):
    movies = spark.createDataFrame(
        [(1, 'A "B", C (1999)', "X|Y"), (2, "  trailing blank ", ""), (3, "Ёжик: 東京", None)],
        "item_id BIGINT, title STRING, genres STRING",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-csv-"), "movies")
    write_csv(movies, path)
    back = sorted(tuple(r) for r in read_movies_csv(spark, path).collect())
    assert back == sorted(tuple(r) for r in movies.collect())


def test_visits_cross_midnight_and_split_at_thirty_minutes(spark):
    day = datetime.datetime(2024, 3, 9, 23, 50)
    minutes = (0, 0, 15, 44, 74, 103)
    logs = _logs(spark, [("a", day + datetime.timedelta(minutes=m)) for m in minutes] + [("b", day), ("b", None), (None, day)])
    got = sorted((r["host"], r["visit_start"], r["length_s"], r["requests"]) for r in W.visits(logs).collect())
    later = day + datetime.timedelta(minutes=74)
    assert got == [("a", day, 44 * 60, 4), ("a", later, 29 * 60, 2), ("b", day, 0, 1)]


def test_split_summary_counts_cold_rows(spark):
    ratings = _ratings(
        spark,
        [(1, 1, 3.0, 1), (1, 2, 3.0, 2), (2, 1, 3.0, 3), (1, 3, 3.0, 4), (3, 1, 3.0, 5), (1, None, 3.0, 6), (1, 1, None, None)],
    )
    cutoffs = S.split_cutoffs(ratings, (0.5,))
    row = S.split_summary(ratings, cutoffs).first()
    assert row["cutoff_ts"] == 3
    assert (row["n_train"], row["n_test"]) == (4, 3)
    assert (row["cold_users"], row["cold_items"]) == (1, 1)
    cold = sorted((r["user_id"], r["item_id"], r["cold_user"], r["cold_item"]) for r in S.cold_start_rows(ratings, cutoffs).collect())
    assert cold == [(1, 3, False, True), (3, 1, True, False)]


def test_sql_host_counts_equal_the_dataframe_path(spark):
    from quarry.plans.weblog import parsed_log
    from tests.conftest import data_root

    logs = parsed_log(spark, os.path.join(data_root(), "sf0.01"), ["host"])
    W.register_logs(logs, "logs_under_test")
    via_sql = sorted(tuple(r) for r in W.requests_by_host_sql(spark, "logs_under_test").collect())
    via_df = sorted(tuple(r) for r in W.requests_by_host(logs).collect())
    assert via_sql == via_df


def test_result_writer_formats(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k INT, v STRING")
    base = tempfile.mkdtemp(prefix="quarry-result-")
    from quarry.sources.files import read_csv, write_result

    write_result(df, os.path.join(base, "p"), "parquet")
    write_result(df, os.path.join(base, "c"), "csv")
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(base, "p")).collect()) == [(1, "a"), (2, None)]
    assert sorted(tuple(r) for r in read_csv(spark, os.path.join(base, "c"), "k INT, v STRING").collect()) == [(1, "a"), (2, None)]
    with pytest.raises(ValueError):
        write_result(df, os.path.join(base, "x"), "xml")


def test_split_tables_are_written_without_sorting(spark, sf0001, monkeypatch):
    """A write that deals rows out by column sorts each task's rows, in memory that grows with the table."""
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    split = ratings_temporal_split(spark, sf0001)
    ratings = read_ratings(spark, sf0001)
    whole = S.temporal_split(ratings, S.split_cutoffs(ratings))
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
