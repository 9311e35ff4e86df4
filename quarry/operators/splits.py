"""Exact, global time splits of ratings.

A row's percent rank is (rows with a strictly earlier ``ts``) / (n - 1), NULL times first.  The
standard window form (``percent_rank() OVER (ORDER BY ts)``) sorts the whole table in one task.
Here the rank is computed on the *distinct* times instead: count rows per time, cut times into
fixed-width buckets, take a running sum inside each bucket (parallel across buckets, and a bucket
holds at most ``bucket_seconds`` distinct times whatever the data volume), and add each bucket's
offset from a running sum over the bucket totals (one row per bucket, so tiny).  A time shared
by a third of all rows is still one row here.

A split at fraction f only needs the cutoff c(f): the largest time whose rank is <= f.  Train is
then ``ts IS NULL OR ts <= c(f)``, a plain predicate that reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRACTIONS = (0.5, 0.65, 0.8)
RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
DAY_SECONDS = 86_400
# Bucket for NULL times; sorts before every real bucket.
_NULL_BUCKET = -(2**62)


def time_percent_ranks(ratings: DataFrame, ts: str = "ts", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``ts, n, before, pr`` for every distinct time (NULL included) of ``ratings``."""
    counts = ratings.groupBy(ts).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "bucket", F.coalesce(F.floor(F.col(ts) / F.lit(bucket_seconds)), F.lit(_NULL_BUCKET))
    )
    buckets = counts.groupBy("bucket").agg(F.sum("n").alias("bucket_rows"))
    ordered = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    buckets = buckets.select(
        "bucket",
        F.coalesce(F.sum("bucket_rows").over(ordered), F.lit(0)).alias("offset"),
        F.sum("bucket_rows").over(everything).alias("total"),
    )
    inside = Window.partitionBy("bucket").orderBy(F.col(ts).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = counts.withColumn("local_before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    ranked = local.join(buckets, "bucket")
    before = F.col("offset") + F.col("local_before")
    pr = F.when(F.col("total") > 1, before.cast("double") / (F.col("total") - 1).cast("double")).otherwise(F.lit(0.0))
    return ranked.select(ts, "n", before.alias("before"), pr.alias("pr"))


def with_time_percent_rank(ratings: DataFrame, ts: str = "ts", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``ratings`` plus ``pr``, its exact percent rank in time over the whole table."""
    ranks = time_percent_ranks(ratings, ts, bucket_seconds).select(F.col(ts).alias("_ts"), "pr")
    joined = ratings.join(ranks, ratings[ts].eqNullSafe(ranks["_ts"]), "left")
    return joined.drop("_ts")


def split_cutoffs(ratings: DataFrame, fractions: Sequence[float] = FRACTIONS, ts: str = "ts") -> dict[float, int | None]:
    """Exact cutoff per fraction: the largest non-NULL time whose percent rank is <= f.

    ``None`` means no non-NULL time qualifies, so only NULL-time rows are train.  This runs one
    small job and returns a handful of scalars.
    """
    ranks = time_percent_ranks(ratings, ts)
    row = ranks.agg(
        *[F.max(F.when(F.col(ts).isNotNull() & (F.col("pr") <= F.lit(f)), F.col(ts))).alias(f"c{i}") for i, f in enumerate(fractions)]
    ).first()
    return {f: (None if row[f"c{i}"] is None else int(row[f"c{i}"])) for i, f in enumerate(fractions)}


def is_train(ts: Column, cutoff: int | None) -> Column:
    """Train predicate for one cutoff: NULL times and times up to the cutoff."""
    if cutoff is None:
        return ts.isNull()
    return ts.isNull() | (ts <= F.lit(cutoff))


def is_test(ts: Column, cutoff: int | None) -> Column:
    """Test predicate for one cutoff (never NULL, and simple enough to reach the Parquet scan)."""
    if cutoff is None:
        return ts.isNotNull()
    return ts.isNotNull() & (ts > F.lit(cutoff))


def cutoffs_column(cutoffs: dict[float, int | None]) -> Column:
    """The cutoffs as a literal ``ARRAY<STRUCT<fraction DOUBLE, cutoff BIGINT>>``."""
    return F.array(
        *[
            F.struct(F.lit(float(f)).alias("fraction"), F.lit(c).cast("bigint").alias("cutoff"))
            for f, c in cutoffs.items()
        ]
    )


def temporal_split(ratings: DataFrame, cutoffs: dict[float, int | None], ts: str = "ts") -> DataFrame:
    """``fraction, part`` plus the rating columns: every row once per fraction, as train or test."""
    cols = [c for c in ratings.columns]
    exploded = ratings.select(F.inline(cutoffs_column(cutoffs)), *cols)
    t = F.col(ts)
    train = t.isNull() | (F.col("cutoff").isNotNull() & (t <= F.col("cutoff")))
    part = F.when(train, F.lit("train")).otherwise(F.lit("test"))
    return exploded.select("fraction", part.alias("part"), *cols)


def usable() -> Column:
    """A rating a model can learn from or be scored on: film and rating present."""
    return F.col("item_id").isNotNull() & F.col("rating").isNotNull()


def first_usable_times(ratings: DataFrame, key: str) -> DataFrame:
    """``key, has_null_ts, first_ts`` over usable rows: enough to know, for any cutoff, whether
    the key has a usable training row (``has_null_ts OR first_ts <= cutoff``)."""
    return (
        ratings.filter(usable() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.col("ts").isNull()).alias("has_null_ts"), F.min("ts").alias("first_ts"))
    )


def trained_at(has_null: Column, first_ts: Column, cutoff: int | None) -> Column:
    """True when a key with these first-usable times has a usable row at or before ``cutoff``."""
    if cutoff is None:
        return F.coalesce(has_null, F.lit(False))
    return F.coalesce(has_null | (first_ts <= F.lit(cutoff)), F.lit(False))


def split_summary(ratings: DataFrame, cutoffs: dict[float, int | None]) -> DataFrame:
    """Per fraction: cutoff, train/test sizes, distinct users and cold-start test rows.

    One aggregate per user and one per film replace joins: a user is cold at f when its first
    usable time is after c(f), so its usable test rows can be summed without revisiting rows.
    """
    ts = F.col("ts")
    fr = list(cutoffs.items())
    per_user = ratings.groupBy("user_id").agg(
        F.max(usable() & ts.isNull()).alias("u_null"),
        F.min(F.when(usable(), ts)).alias("u_first"),
        *[F.count_if(is_train(ts, c)).alias(f"train{i}") for i, (_, c) in enumerate(fr)],
        *[F.count_if(is_test(ts, c)).alias(f"test{i}") for i, (_, c) in enumerate(fr)],
        *[F.count_if(usable() & is_test(ts, c)).alias(f"utest{i}") for i, (_, c) in enumerate(fr)],
    )
    user_side = per_user.agg(
        *[F.sum(f"train{i}").alias(f"n_train{i}") for i in range(len(fr))],
        *[F.sum(f"test{i}").alias(f"n_test{i}") for i in range(len(fr))],
        *[F.count_if(F.col(f"train{i}") > 0).alias(f"train_users{i}") for i in range(len(fr))],
        *[F.count_if(F.col(f"test{i}") > 0).alias(f"test_users{i}") for i in range(len(fr))],
        *[
            F.sum(F.when(~trained_at(F.col("u_null"), F.col("u_first"), c), F.col(f"utest{i}")).otherwise(0)).alias(f"cold_users{i}")
            for i, (_, c) in enumerate(fr)
        ],
    )
    per_item = (
        ratings.filter(usable())
        .groupBy("item_id")
        .agg(
            F.max(ts.isNull()).alias("i_null"),
            F.min(ts).alias("i_first"),
            *[F.count_if(is_test(ts, c)).alias(f"utest{i}") for i, (_, c) in enumerate(fr)],
        )
    )
    item_side = per_item.agg(
        *[
            F.sum(F.when(~trained_at(F.col("i_null"), F.col("i_first"), c), F.col(f"utest{i}")).otherwise(0)).alias(f"cold_items{i}")
            for i, (_, c) in enumerate(fr)
        ]
    )
    metrics = ("n_train", "n_test", "train_users", "test_users", "cold_users", "cold_items")

    def long(side: DataFrame, present: Sequence[str]) -> DataFrame:
        structs = []
        for i, (f, c) in enumerate(fr):
            fields = [F.lit(float(f)).alias("fraction"), F.lit(c).cast("bigint").alias("cutoff_ts")]
            for m in metrics:
                val = F.col(f"{m}{i}") if m in present else F.lit(0)
                fields.append(F.coalesce(val, F.lit(0)).cast("bigint").alias(m))
            structs.append(F.struct(*fields))
        return side.select(F.inline(F.array(*structs)))

    both = long(user_side, metrics[:5]).unionByName(long(item_side, metrics[5:]))
    return both.groupBy("fraction", "cutoff_ts").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics]).select(
        "fraction", "cutoff_ts", *metrics
    )


def cold_start_rows(ratings: DataFrame, cutoffs: dict[float, int | None]) -> DataFrame:
    """Usable test rows whose user or film has no usable training row, per fraction."""
    users = first_usable_times(ratings, "user_id").withColumnsRenamed({"has_null_ts": "u_null", "first_ts": "u_first"})
    items = first_usable_times(ratings, "item_id").withColumnsRenamed({"has_null_ts": "i_null", "first_ts": "i_first"})
    known = [c for c in cutoffs.values() if c is not None]
    low = min(known) if len(known) == len(cutoffs) else None
    ts = F.col("ts")
    rows = ratings.filter(usable() & is_test(ts, low)).select(*RATING_COLUMNS)
    joined = rows.join(users, "user_id", "left").join(items, "item_id", "left")
    exploded = joined.select(F.inline(cutoffs_column(cutoffs)), *joined.columns)
    cut = F.col("cutoff")
    test = ts.isNotNull() & (cut.isNull() | (ts > cut))
    cold_user = ~F.coalesce(F.col("u_null") | (F.col("u_first") <= cut), F.lit(False))
    cold_item = ~F.coalesce(F.col("i_null") | (F.col("i_first") <= cut), F.lit(False))
    return exploded.filter(test & (cold_user | cold_item)).select(
        "fraction", *RATING_COLUMNS, cold_user.alias("cold_user"), cold_item.alias("cold_item")
    )


def scored_coverage(ratings: DataFrame, cutoffs: dict[float, int | None]) -> DataFrame:
    """Per fraction: usable test rows, and how many have both user and film in training."""
    cold = cold_start_rows(ratings, cutoffs).groupBy("fraction").agg(F.count(F.lit(1)).alias("n_cold"))
    ts = F.col("ts")
    tests = ratings.filter(usable()).agg(
        *[F.count_if(is_test(ts, c)).alias(f"t{i}") for i, c in enumerate(cutoffs.values())]
    )
    n_test = tests.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(float(f)).alias("fraction"), F.col(f"t{i}").alias("n_test"))
                    for i, f in enumerate(cutoffs)
                ]
            )
        )
    )
    out = n_test.join(cold, "fraction", "left").withColumn("n_cold", F.coalesce(F.col("n_cold"), F.lit(0)))
    return out.select("fraction", "n_test", (F.col("n_test") - F.col("n_cold")).alias("n_scored"), "n_cold")


def item_mean_baseline(ratings: DataFrame, cutoffs: dict[float, int | None]) -> DataFrame:
    """Per fraction: RMSE, MSE and MAE of predicting each film's mean training rating."""
    ts = F.col("ts")
    fr = list(cutoffs.items())
    good = ratings.filter(usable())
    stats = good.groupBy("item_id").agg(
        *[F.sum(F.when(is_train(ts, c), F.col("rating"))).alias(f"s{i}") for i, (_, c) in enumerate(fr)],
        *[F.count_if(is_train(ts, c)).alias(f"k{i}") for i, (_, c) in enumerate(fr)],
    )
    known = [c for c in cutoffs.values() if c is not None]
    low = min(known) if len(known) == len(cutoffs) else None
    tests = good.filter(is_test(ts, low)).select("item_id", "rating", "ts").join(stats, "item_id", "left")
    aggs = []
    for i, (_, c) in enumerate(fr):
        t = is_test(ts, c)
        scored = t & F.coalesce(F.col(f"k{i}") > 0, F.lit(False))
        err = F.col("rating") - F.col(f"s{i}") / F.col(f"k{i}")
        aggs += [
            F.count_if(t).alias(f"n_test{i}"),
            F.count_if(scored).alias(f"n_scored{i}"),
            F.avg(F.when(scored, err * err)).alias(f"mse{i}"),
            F.avg(F.when(scored, F.abs(err))).alias(f"mae{i}"),
        ]
    row = tests.agg(*aggs)
    out = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(float(f)).alias("fraction"),
                        F.col(f"n_test{i}").alias("n_test"),
                        F.col(f"n_scored{i}").alias("n_scored"),
                        F.sqrt(F.col(f"mse{i}")).alias("rmse"),
                        F.col(f"mse{i}").alias("mse"),
                        F.col(f"mae{i}").alias("mae"),
                    )
                    for i, (f, _) in enumerate(fr)
                ]
            )
        )
    )
    return out


def approx_split_cutoffs(ratings: DataFrame, fractions: Sequence[float] = FRACTIONS, accuracy: int = 10_000) -> DataFrame:
    """``fraction, cutoff_ts`` from one approximate-quantile pass (rank error about n / accuracy).

    NULL times count as earliest in the exact rank, so each fraction is shifted onto the
    non-NULL times before asking for the quantile; the answer is always a time in the table.
    """
    counts = ratings.agg(F.count(F.lit(1)).alias("n"), F.count("ts").alias("m")).first()
    n, m = int(counts["n"]), int(counts["m"])
    nulls = n - m
    probs = []
    for f in fractions:
        if m <= 1:
            probs.append(0.0)
        else:
            probs.append(min(1.0, max(0.0, (f * (n - 1) - nulls) / (m - 1))))
    q = ratings.agg(F.percentile_approx("ts", probs, accuracy).alias("q"))
    return q.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(float(f)).alias("fraction"), F.col("q")[i].cast("bigint").alias("cutoff_ts"))
                    for i, f in enumerate(fractions)
                ]
            )
        )
    )
