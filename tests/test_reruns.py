"""Results follow their input, and carriage returns stay part of a line."""

from __future__ import annotations

import pytest

from quarry.functions.logparse import bytes_token_ok, log_bytes
from quarry.plans import recommend
from quarry.sources.files import read_log_lines, write_log_text


def save(spark, folder, users: int) -> None:
    rows = [(u, i, 4.0, 1_000_000_000 + u) for u in range(users) for i in range(3)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    ratings.write.mode("append").parquet(f"{folder}/ratings.parquet")


def test_result_follows_changed_table(spark, tmp_path):
    save(spark, tmp_path, 2)
    spark.createDataFrame([(1, "t", "g")], "item_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    builds = []

    def job():
        def build():
            builds.append(1)
            if len(builds) == 1:
                raise RuntimeError("made-up failure")
            return spark.read.parquet(f"{tmp_path}/ratings.parquet")

        return recommend._once(spark, "job", str(tmp_path), build).count()

    with pytest.raises(RuntimeError):
        job()
    assert (job(), job(), len(builds)) == (6, 6, 2)
    save(spark, tmp_path, 1)
    assert (job(), len(builds)) == (9, 3)


def test_carriage_return_is_kept_and_not_read_as_a_number(spark, tmp_path):
    line = 'a.edu - - [01/Aug/2025:00:00:01 -0400] "GET / HTTP/1.0" 200 12\r'
    frame = spark.createDataFrame([(line,)], "value string")
    assert frame.select(log_bytes(frame.value), bytes_token_ok(frame.value)).first()[:] == (None, False)
    write_log_text(frame, f"{tmp_path}/log")
    assert read_log_lines(spark, f"{tmp_path}/log", "\n").first().value == line
