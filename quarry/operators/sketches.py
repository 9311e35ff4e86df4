"""Approximate summaries that stay cheap at any scale.

Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which aggregate partially on each partition and shuffle only
small sketches.  Heavy hitters are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hosts import RANKING_RULES, GroupRule
from quarry.operators.weblog import tag_host_groups


def approx_distinct_hosts(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, rsd: float = 0.01) -> DataFrame:
    """``grp, log_date, hosts``: estimated distinct hosts per group and calendar date."""
    timed = logs.filter(F.col("time").isNotNull()).select("host", F.to_date("time").alias("log_date"))
    return tag_host_groups(timed, rules).groupBy("grp", "log_date").agg(
        F.approx_count_distinct("host", rsd).alias("hosts")
    )


def approx_bytes_quantiles(
    logs: DataFrame,
    rules: Sequence[GroupRule] = RANKING_RULES,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """``grp, p50, p90, p99``: reply-size quantiles per group (rank error about n / accuracy)."""
    sized = tag_host_groups(logs.filter(F.col("bytes").isNotNull()).select("host", "bytes"), rules)
    q = sized.groupBy("grp").agg(F.percentile_approx("bytes", list(probabilities), accuracy).alias("q"))
    names = [f"p{round(p * 100)}" for p in probabilities]
    return q.select("grp", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``key, requests`` for every key holding at least ``support - error`` of the non-NULL rows.

    Counts are exact and partially aggregated before the shuffle, so a frequent key costs no more
    than a rare one.  The total is the sum of the counts, so ``df`` is read once.
    """
    counts = df.select(F.col(key).cast("string").alias(key)).dropna().groupBy(key).agg(F.count("*").alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    return counts.where(F.col("requests") >= F.lit(support - error) * total)
