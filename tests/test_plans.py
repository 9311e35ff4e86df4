"""Plan shape: native execution, early top-n limits, and predicates that reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from quarry.functions.hosts import RANKING_RULES
from quarry.operators import weblog as W
from quarry.plans import ratings, recommend, weblog
from tests.conftest import data_root


def host_share_plan(spark, data_dir):
    """The host share report before it is written."""
    return W.host_share(weblog.parsed_log(spark, data_dir, ["host"]), RANKING_RULES, 9)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        weblog.log_parse,
        host_share_plan,
        weblog.activity_grid,
        weblog.log_unparsed_lines,
        ratings.ratings_percent_rank,
        ratings.split_summary,
        ratings.top_genres_by_split,
        recommend.als_scored_coverage,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [host_share_plan, weblog.log_top_hosts, ratings.top_genres_by_split], ids=lambda f: f.__name__)
def test_top_n_is_limited_before_the_shuffle(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_split_cutoffs_reach_the_scan(spark):
    plan = _plan(ratings.item_mean_baseline_metrics(spark, os.path.join(data_root(), "sf0.001")))
    assert "GreaterThan(ts," in plan
