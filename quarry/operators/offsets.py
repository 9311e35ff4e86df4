"""User and film offsets: how generously a user rates, and how well a film is liked.

A rating is explained as mean + user offset + film offset.  The offsets minimise the squared errors
of the training rows plus ``penalty`` times the squares of all offsets.  They are found in turns:
film offsets fixed, each user's best offset is a plain average over that user's rows, and the other way
round, until nothing moves any more.  Moving all users up and all films down by the same amount hardly
changes the errors, so turns alone would settle that balance very slowly; it has a closed form,
which is applied after every turn.

All splits are fitted together: each user and film pair is one row with its count and sum per split.
Sums are pre-aggregated before each shuffle, so a popular film or a heavy rater fills no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.splits import is_test, is_train, usable
from quarry.session import stored

PENALTY = 5.0
TOLERANCE = 1e-7  # largest change of an offset, in stars, at which it counts as settled


def _refit(pairs: DataFrame, known: DataFrame, key: str, splits: range, penalty: float) -> DataFrame:
    """Best offsets ``b0, b1, ...`` of each ``key`` beside the ``known`` ones; NULL without training rows."""
    other = "item_id" if key == "user_id" else "user_id"
    left = lambda i: F.sum(F.col(f"e{i}") - F.col(f"n{i}") * F.col(f"b{i}"))
    rows = lambda i: F.sum(f"n{i}")
    return (
        pairs.join(known, other)
        .groupBy(key)
        .agg(*[F.when(rows(i) > 0, left(i) / (rows(i) + penalty)).alias(f"b{i}") for i in splits])
    )


def _moved(offsets: DataFrame, by: list[float]) -> DataFrame:
    return offsets.withColumns({f"b{i}": F.col(f"b{i}") + F.lit(step) for i, step in enumerate(by)})


def fit_offsets(
    ratings: DataFrame, cutoffs: dict[float, int | None], penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> tuple[list[float], DataFrame, DataFrame]:
    """Mean rating per split, user offsets and film offsets (``user_id`` or ``item_id``, ``b0, b1, ...``).

    ``b0`` belongs to the first of ``cutoffs``, and so on; it is NULL for a user or film without usable
    training rows there.
    """
    splits, ts = range(len(cutoffs)), F.col("ts")
    sums = ratings.filter(usable()).groupBy("user_id", "item_id").agg(
        *[F.count_if(is_train(ts, c)).alias(f"n{i}") for i, c in enumerate(cutoffs.values())],
        *[F.coalesce(F.sum(F.when(is_train(ts, c), F.col("rating"))), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate(cutoffs.values())],
    )
    sums = stored(sums.filter(F.greatest(*[F.col(f"n{i}") for i in splits], F.lit(0)) > 0), "offset_pairs")
    totals = sums.agg(*[(F.sum(f"s{i}") / F.sum(f"n{i}")).alias(f"m{i}") for i in splits]).first()
    means = [totals[i] or 0.0 for i in splits]
    pairs = sums.withColumns({f"e{i}": F.col(f"s{i}") - F.col(f"n{i}") * F.lit(means[i]) for i in splits})
    films = pairs.groupBy("item_id").agg(*[F.when(F.sum(f"n{i}") > 0, F.lit(0.0)).alias(f"b{i}") for i in splits])
    while True:
        users = stored(_refit(pairs, films, "user_id", splits, penalty), "user_offsets")
        new = stored(_refit(pairs, users, "item_id", splits, penalty), "film_offsets")
        both = new.drop("item_id").union(users.select(*[-F.col(f"b{i}") for i in splits]))
        balance = both.agg(*[F.avg(f"b{i}") for i in splits]).first()
        by = [balance[i] or 0.0 for i in splits]
        users, new = _moved(users, by), _moved(new, [-step for step in by])
        old = films.select("item_id", *[F.col(f"b{i}").alias(f"old{i}") for i in splits])
        change = new.join(old, "item_id").agg(F.max(F.greatest(F.lit(0.0), *[F.abs(F.col(f"b{i}") - F.col(f"old{i}")) for i in splits])))
        films = new
        if (change.first()[0] or 0.0) <= tolerance:
            return means, users, films


def offset_errors(
    ratings: DataFrame, cutoffs: dict[float, int | None], means: list[float], users: DataFrame, films: DataFrame
) -> DataFrame:
    """``fraction, n_test, n_scored, rmse, mse, mae`` of the offsets on each split's usable test rows.

    Test rows of films without an offset aren't scored; a user without one counts as average.
    """
    ts = F.col("ts")
    known = films.select("item_id", *[F.col(f"b{i}").alias(f"f{i}") for i in range(len(means))])
    rows = ratings.filter(usable() & ts.isNotNull()).select("user_id", "item_id", "rating", "ts")
    rows = rows.join(known, "item_id", "left").join(users, "user_id", "left")

    def figures(i: int, fraction: float, cutoff: int | None):
        test = is_test(ts, cutoff)
        error = F.when(test, F.col("rating") - F.lit(means[i]) - F.coalesce(f"b{i}", F.lit(0.0)) - F.col(f"f{i}"))
        mse = F.avg(error * error)
        return F.struct(
            F.lit(float(fraction)).alias("fraction"),
            F.count_if(test).alias("n_test"),
            F.count(error).alias("n_scored"),
            F.sqrt(mse).alias("rmse"),
            mse.alias("mse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    per_split = [figures(i, f, c).alias(f"r{i}") for i, (f, c) in enumerate(cutoffs.items())]
    return rows.agg(*per_split).select(F.inline(F.array(*[f"r{i}" for i in range(len(means))])))


def by_split(offsets: DataFrame, cutoffs: dict[float, int | None]) -> DataFrame:
    """Offsets as one row per split and user or film: ``fraction``, the id and ``offset``."""
    key = offsets.columns[0]
    each = [F.struct(F.lit(float(f)).alias("fraction"), F.col(f"b{i}").alias("offset")) for i, f in enumerate(cutoffs)]
    return offsets.select(key, F.inline(F.array(*each))).filter("offset is not null").select("fraction", key, "offset")
