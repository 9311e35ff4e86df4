"""Common ways through the site and cache sizes, against plain Python and Spark's own pattern mining."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from quarry.operators import caching, paths, weblog
from quarry.plans.weblog import log_cache_hit_rates, log_frequent_paths, parsed_log
from tests.conftest import data_root

LOG = "host STRING, time TIMESTAMP_NTZ, request STRING"


def _log(spark, rows):
    """Parsed log lines made up of (host, seconds, path)."""
    lines = spark.createDataFrame(rows, "host STRING, s INT, path STRING")
    time = F.lit("1995-07-01 23:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("s"))
    return lines.select("host", time.alias("time"), F.concat(F.lit("GET "), "path", F.lit(" HTTP/1.0")).alias("request"))


def _follows(visit, pages):
    now = -1
    for page in pages:
        now = min((s for s, p in visit if p == page and s > now), default=None)
        if now is None:
            return False
    return True


def test_frequent_paths_equal_a_search_of_all_sequences(spark):
    draw = random.Random(4)
    sites = ["/", "/a.HTML", "/a.html?x=/b", "/logo.gif"]
    rows = [(f"h{h}", draw.randrange(12) * 400, draw.choice(sites)) for h in range(12) for _ in range(6)]
    rows = [*rows, rows[0], ("h0", 2000, None), (None, 5, "/")]
    logs = _log(spark, rows)

    visits = []
    for host in {h for h, _, _ in rows if h}:
        last = None
        for s, page in sorted((s, p or "") for h, s, p in rows if h == host):
            if last is None or s - last >= 1800:
                visits.append([])
            visits[-1].append((s, page))
            last = s
    expected = {}
    for length in range(1, 8):
        for pages in product(sites[:3], repeat=length):
            n = sum(_follows(v, pages) for v in visits)
            if n * 5 >= len(visits):
                expected[" ".join(pages)] = n
    assert max(len(p.split()) for p in expected) in (2, 3, 4, 5)
    found = paths.frequent_paths(logs, weblog.visits(logs), one_in=5).collect()
    assert len(found) == len(expected) and {r.pages: r.visits for r in found} == expected


def test_frequent_paths_equal_prefix_span(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    visits = weblog.visits(parsed_log(spark, data_dir, ["host", "time"]))
    least = -(-visits.count() // 200)
    requests = paths.page_requests(parsed_log(spark, data_dir, ["host", "time", "request"]), visits)
    seconds = requests.groupBy("host", "visit_start", "time").agg(F.collect_set("page").alias("pages"))
    lists = seconds.groupBy("host", "visit_start").agg(F.sort_array(F.collect_list(F.struct("time", "pages"))).alias("s"))
    lists = lists.select(F.col("s.pages").alias("sequence")).cache()
    miner = PrefixSpan(minSupport=(least - 0.5) / lists.count(), maxPatternLength=50)
    mined = miner.findFrequentSequentialPatterns(lists).filter("forall(sequence, x -> size(x) = 1)").collect()
    expected = {" ".join(x[0] for x in r.sequence): r.freq for r in mined}
    assert {r.pages: r.visits for r in log_frequent_paths(spark, data_dir).collect()} == expected


def _hit_rates(requests):
    """Distances by a list of the paths, most recently requested first."""
    recent, distances = [], []
    for _, path in sorted(requests):
        if path in recent:
            distances.append(recent.index(path))
            recent.remove(path)
        recent.insert(0, path)
    rows, capacity = [], 1
    while requests:
        hits = sum(d < capacity for d in distances)
        rows.append((capacity, hits, hits / len(requests)))
        if capacity >= len(recent):
            break
        capacity *= 2
    return rows


@pytest.mark.parametrize("block", [7, 64, caching.BLOCK])
def test_hit_rates_equal_a_simulated_cache(spark, block):
    draw = random.Random(block)
    rows = [("h", draw.randrange(90) * 100, f"/{int(draw.paretovariate(0.6)) % 40}") for _ in range(400)]
    logs = _log(spark, [*rows, ("h", 3, None)])
    found = [tuple(r) for r in caching.cache_hit_rates(logs, block).orderBy("capacity").collect()]
    assert found == _hit_rates([(s, p) for _, s, p in rows])


def test_hit_rates_of_the_whole_log(spark):
    data_dir = os.path.join(data_root(), "odd")
    path = weblog.request_path(F.col("request")).alias("path")
    rows = parsed_log(spark, data_dir).select("time", path).filter("time is not null and path is not null").collect()
    found = [tuple(r) for r in log_cache_hit_rates(spark, data_dir).orderBy("capacity").collect()]
    assert found == _hit_rates([(r.time, r.path) for r in rows])


def test_logs_without_requests_or_with_one_path(spark):
    empty = spark.createDataFrame([], LOG)
    assert caching.cache_hit_rates(empty).collect() == []
    assert paths.frequent_paths(empty, weblog.visits(empty)).collect() == []
    same = _log(spark, [("h", 1, "/"), ("h", 1, "/"), ("h", 9, "/")])
    assert [tuple(r) for r in caching.cache_hit_rates(same).collect()] == [(1, 2, 2 / 3)]


def test_a_path_with_most_requests_is_looked_up_in_blocks(spark):
    rows = [("/" if i % 10 else f"/{i % 30}", 1, i) for i in range(1000)]
    last = caching.last_requests(spark.createDataFrame(rows, "path string, n long, i long"), 64)
    expected, seen = {}, {}
    for path, _, i in rows:
        if path in seen:
            expected[i] = seen[path]
        seen[path] = i
    found = [tuple(r) for r in last.collect()]
    assert len(found) == len(expected) and dict(found) == expected
    windows = [x for x in last._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in x]
    assert len(windows) == 2 and all("i_block#" in x for x in windows)


def test_rows_before_with_greater_values():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 8, 100):
        key, value = draw.integers(0, 1 + n // 2, n), draw.permutation(n) * 3
        expected = [int(((key < k) & (value > v)).sum()) for k, v in zip(key, value)]
        assert caching.earlier_and_greater(key, value).tolist() == expected
