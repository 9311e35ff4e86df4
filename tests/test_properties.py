"""Property checks: rerunnable date-partitioned writes and the exact percent rank."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import splits as S
from quarry.plans import weblog
from tests.conftest import data_root


def test_write_by_day_replaces_only_the_dates_written(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    kept = weblog.log_ingest(spark, data_dir)
    table = os.path.join(tempfile.mkdtemp(prefix="quarry-by-day-"), "log")
    first = {r["log_date"]: r["rows"] for r in weblog.write_log_by_day(kept, table).collect()}
    again = {r["log_date"]: r["rows"] for r in weblog.write_log_by_day(kept, table).collect()}
    assert first == again
    assert sum(first.values()) == kept.count()
    one_day = min(first)
    partial = kept.filter(F.to_date("time") == F.lit(one_day))
    after = {r["log_date"]: r["rows"] for r in weblog.write_log_by_day(partial, table).collect()}
    assert after == first


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_percent_rank_equals_the_window(spark, seed):
    # Made-up ratings: few distinct times so ties are heavy, some NULL times.
    rng = random.Random(seed)
    rows = [(i, i, 3.0, rng.choice([None, 0, 1, 5, 86_399, 86_400, 90_000, 10**9])) for i in range(300)]
    df = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    expected = df.withColumn("want", F.percent_rank().over(Window.orderBy(F.col("ts").asc_nulls_first())))
    for width in (1, 7, 86_400):
        got = S.with_time_percent_rank(df, bucket_seconds=width)
        joined = got.join(expected.select("user_id", "want"), "user_id")
        assert joined.filter(F.abs(F.col("pr") - F.col("want")) > 1e-12).count() == 0
    cutoffs = S.split_cutoffs(df, (0.5, 0.65, 0.8))
    for f, c in cutoffs.items():
        train = expected.filter(F.col("want") <= f)
        assert train.count() == df.filter(S.is_train(F.col("ts"), c)).count()
