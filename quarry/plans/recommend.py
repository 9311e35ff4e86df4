"""Recommender jobs: ALS evaluation and tuning, user factors, taste segments and their genres.

Each job is a function of ``(spark, data_dir)``.  Fitted-model outputs that several jobs share
(user factors and cluster assignments of the rank-10 model, the tuning table) are written once
per Spark application and state of the input files below the shared checkpoint folder and read back by later jobs, so
asking for the segment sizes after the assignments does not fit the models again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import genres as G
from quarry.operators import lists as L
from quarry.operators import recommend as M
from quarry.operators import segments as SEG
from quarry.operators import splits as S
from quarry.plans import ratings as ratings_plans
from quarry.session import new_output_dir, shared_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_movies, read_ratings

_WRITTEN: dict[tuple[str, ...], str] = {}


def _key(spark: SparkSession, name: str, data_dir: str) -> tuple[str, ...]:
    """Identifies a result by application, job and the state of the input files."""
    state = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = read_ratings(spark, data_dir).select(*state).union(read_movies(spark, data_dir).select(*state)).distinct()
    digest = files.agg(F.sum(F.xxhash64(*files.columns) % 2**40)).first()[0]
    return spark.sparkContext.applicationId, name, data_dir, str(digest)


def _once(spark: SparkSession, name: str, data_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build and write ``name`` once per application and state of the input; read it back."""
    key = _key(spark, name, data_dir)
    if key not in _WRITTEN:
        path = new_output_dir(spark, name)
        write_table(build(), path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])


def als_scored_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: usable test rows and how many a model trained earlier can score (exact, no fit)."""
    ratings = read_ratings(spark, data_dir)
    return S.scored_coverage(ratings, S.split_cutoffs(ratings, S.FRACTIONS))


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the rank-10 model trained on the earlier 80% for the later 20%."""
    ratings = read_ratings(spark, data_dir)
    cutoff = S.split_cutoffs(ratings, (0.8,))[0.8]
    model = M.fit_als(M.training_rows(ratings, cutoff), M.ALS_1)
    test = ratings.filter(S.usable() & S.is_test(F.col("ts"), cutoff)).select(*S.RATING_COLUMNS)
    path = new_output_dir(spark, "als_predictions")
    write_table(M.predict_ratings(model, test).select(*S.RATING_COLUMNS, "prediction"), path)
    return spark.read.parquet(path)


def evaluate_presets(
    ratings: DataFrame, cutoffs: dict[float, int | None], presets=M.PRESETS, seed: int = M.SEED
) -> list[tuple]:
    """``(preset, fraction, n_test, n_scored, rmse, mse, mae)`` for every preset and fraction.

    The splits are independent, so their fits are submitted from parallel threads and Spark
    schedules their tasks side by side; each split's training and test rows are cached for the
    presets that share them and released afterwards.
    """

    def one(item) -> list[tuple]:
        fraction, cutoff = item
        train = M.training_rows(ratings, cutoff).persist()
        test = ratings.filter(S.usable() & S.is_test(F.col("ts"), cutoff)).select(*S.RATING_COLUMNS).persist()
        laid_out = M.lay_out(train, fits_at_once=len(cutoffs))
        try:
            n_test = test.count()
            rows = []
            for preset in presets:
                model = M.fit_als(train, preset, seed, laid_out=laid_out)
                m = M.error_metrics(M.predict_ratings(model, test)).first()
                rows.append((preset.name, float(fraction), n_test, m["n_scored"], m["rmse"], m["mse"], m["mae"]))
            return rows
        finally:
            laid_out.close()
            train.unpersist()
            test.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, len(cutoffs))) as pool:
        return [row for rows in pool.map(one, cutoffs.items()) for row in rows]


EVALUATION_SCHEMA = "preset STRING, fraction DOUBLE, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, mse DOUBLE, mae DOUBLE"


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE and MAE of the three ALS presets at the three time splits (nine fits)."""

    def build() -> DataFrame:
        ratings = read_ratings(spark, data_dir)
        rows = evaluate_presets(ratings, S.split_cutoffs(ratings, S.FRACTIONS))
        return spark.createDataFrame(rows, EVALUATION_SCHEMA)

    return _once(spark, "als_evaluation", data_dir, build)


TUNING_SCHEMA = "rank INT, max_iter INT, reg_param DOUBLE, rmse DOUBLE"


def tune_als(
    train: DataFrame,
    folds: int = 3,
    seed: int = M.SEED,
    parallelism: int = 4,
    ranks=M.TUNING_RANKS,
    iters=M.TUNING_ITERS,
    regs=M.TUNING_REGS,
) -> list[tuple]:
    """``(rank, max_iter, reg_param, mean fold RMSE)`` for every setting of the tuning grid.

    Folds are seeded random thirds of the training rows; each fold's rows whose user or film is
    missing from the other two folds are dropped before scoring.  ``parallelism`` settings are
    fitted at once.  Settings that differ only in their number of iterations are stages of one fit.
    """
    drawn = train.withColumn("_draw", F.rand(seed)).persist()

    def one(fold: int, pool: ThreadPoolExecutor) -> dict[tuple, float]:
        held = (F.col("_draw") >= fold / folds) & (F.col("_draw") < (fold + 1) / folds)
        known, unseen = drawn.filter(~held).drop("_draw"), drawn.filter(held).drop("_draw")
        laid_out = M.lay_out(known, fits_at_once=parallelism)

        def stages(start: M.FactorModel, reg: float) -> dict[tuple, float]:
            errors, model, done = {}, start, 0
            for n in sorted(iters):
                model, done = M.improve_model(model, laid_out, n - done, reg), n
                rmse = M.error_metrics(M.predict_ratings(model, unseen)).first()["rmse"]
                errors[start.rank, n, reg] = float("nan") if rmse is None else rmse
            return errors

        try:
            starts = list(pool.map(lambda rank: M.starting_model(known, rank, seed), ranks))
            fits = list(pool.map(lambda fit: stages(*fit), product(starts, regs)))
            return {setting: rmse for errors in fits for setting, rmse in errors.items()}
        finally:
            laid_out.close()

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            errors = [one(fold, pool) for fold in range(folds)]
    finally:
        drawn.unpersist()
    return [(*setting, fmean(e[setting] for e in errors)) for setting in product(ranks, iters, regs)]


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE of 27 ALS settings on the 80% training part."""

    def build() -> DataFrame:
        ratings = read_ratings(spark, data_dir)
        cutoff = S.split_cutoffs(ratings, (0.8,))[0.8]
        train = M.training_rows(ratings, cutoff).persist()
        try:
            rows = tune_als(train)
        finally:
            train.unpersist()
        return spark.createDataFrame(rows, TUNING_SCHEMA)

    return _once(spark, "als_tuning", data_dir, build)


def als_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning setting with the lowest RMSE (ties: smaller rank, iterations, regularisation)."""
    return als_tuning(spark, data_dir).orderBy("rmse", "rank", "max_iter", "reg_param").limit(1)


def _factors_and_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> tuple[DataFrame, DataFrame]:
    """Per fraction, the rank-10 user factors and their k-means clusters, each written once."""

    def fit_all() -> None:
        ratings = read_ratings(spark, data_dir)
        cutoffs = S.split_cutoffs(ratings, S.FRACTIONS)

        def one(item):
            fraction, cutoff = item
            train = M.training_rows(ratings, cutoff)
            factors = M.user_factors(M.fit_als(train, M.ALS_1, fits_at_once=len(cutoffs))).persist()
            clusters = M.cluster_users(factors, k=k)
            lit = F.lit(float(fraction)).alias("fraction")
            return factors.select(lit, "user_id", "features"), clusters.select(lit, "user_id", "cluster"), factors

        with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
            parts = list(pool.map(one, cutoffs.items()))
        factors_df = parts[0][0]
        clusters_df = parts[0][1]
        for f, c, _ in parts[1:]:
            factors_df = factors_df.unionByName(f)
            clusters_df = clusters_df.unionByName(c)
        _once(spark, "user_factors", data_dir, lambda: factors_df)
        _once(spark, "user_clusters", data_dir, lambda: clusters_df)
        for _, _, cached in parts:
            cached.unpersist()

    if _key(spark, "user_clusters", data_dir) not in _WRITTEN:
        fit_all()
    return (
        _once(spark, "user_factors", data_dir, lambda: None),
        _once(spark, "user_clusters", data_dir, lambda: None),
    )


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank-10 latent vector of every trained user at each time split."""
    return _factors_and_clusters(spark, data_dir)[0]


def user_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained user's taste segment (k-means, k = 20, on rank-10 factors) per split."""
    return _factors_and_clusters(spark, data_dir)[1]


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the three largest taste segments at each split, written as a table."""
    sizes = SEG.cluster_sizes(user_cluster_assignments(spark, data_dir))
    return _once(spark, "user_segments", data_dir, lambda: SEG.top_clusters(sizes, 3))


def user_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether taste segments last: users of each segment by their segment at the next time split."""
    steps = list(zip(S.FRACTIONS, S.FRACTIONS[1:]))
    return SEG.segment_moves(user_cluster_assignments(spark, data_dir), steps)


def als_segment_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five genres of the largest learned segment per split part, written as a table."""
    assignments = user_cluster_assignments(spark, data_dir)
    largest = SEG.largest_cluster(SEG.cluster_sizes(assignments))
    members = SEG.cluster_members(assignments, largest)
    ratings = read_ratings(spark, data_dir)
    cutoffs = S.split_cutoffs(ratings, S.FRACTIONS)
    genres = SEG.segment_top_genres(ratings, cutoffs, members, G.item_genres(read_movies(spark, data_dir)))
    return _once(spark, "segment_top_genres", data_dir, lambda: genres)


def films_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film the ten films most liked by the same users, written as a table."""
    return _once(spark, "films_liked_together", data_dir, lambda: L.films_liked_together(read_ratings(spark, data_dir)))


def als_new_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of users who joined after the model was trained, predicted from the first half of their ratings.

    The rank-10 model is trained on the earlier 80% and stays as it is: each new user's taste vector is
    fitted to the known half alone.  Written as a table.
    """

    def build() -> DataFrame:
        ratings = read_ratings(spark, data_dir)
        cutoff = S.split_cutoffs(ratings, (0.8,))[0.8]
        train = M.training_rows(ratings, cutoff)
        films = _films(M.fit_als(train, M.ALS_1))
        later = ratings.filter(S.usable() & S.is_test(F.col("ts"), cutoff)).select(*S.RATING_COLUMNS)
        rows = later.join(train, "user_id", "left_anti").join(films, "item_id", "left_semi")
        user = Window.partitionBy("user_id")
        place = F.row_number().over(user.orderBy("ts", "item_id", "rating"))
        rows = rows.withColumns({"place": place, "n": F.count(F.lit(1)).over(user)})
        known = F.col("place") <= F.floor(F.col("n") / 2)
        users = M.fold_in_users(rows.filter(known), films, M.ALS_1.reg_param)
        scored = rows.filter(~known).join(users.withColumnRenamed("features", "taste"), "user_id").join(films, "item_id")
        products = F.zip_with("taste", "features", lambda a, b: a * b)
        prediction = F.aggregate(products, F.lit(0.0), lambda total, x: total + x).cast("float")
        return scored.select(*S.RATING_COLUMNS, prediction.alias("prediction"))

    return _once(spark, "als_new_user_predictions", data_dir, build)


def _seen(rows: DataFrame) -> DataFrame:
    """``user_id, seen``: the films of each user, at most the catalogue."""
    return rows.filter(F.col("item_id").isNotNull()).groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))


def _films(model: M.FactorModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features")


def als_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unrated films that the rank-10 model expects each user to like best, written as a table."""

    def build() -> DataFrame:
        ratings = read_ratings(spark, data_dir)
        titles = read_movies(spark, data_dir).select("item_id", "title")
        model = M.fit_als(ratings.filter(S.usable()).select("user_id", "item_id", "rating"), M.ALS_1)
        users = M.user_factors(model).join(_seen(ratings), "user_id", "left")
        lists = L.top_unseen(users, _films(model).join(titles, "item_id", "left_semi"))
        return lists.join(titles, "item_id").select("user_id", "rank", "item_id", "title", "prediction")

    return _once(spark, "als_top_recommendations", data_dir, build)


QUALITY_SCHEMA = (
    "n_users BIGINT, als_precision DOUBLE, als_hit_rate DOUBLE, popular_precision DOUBLE, popular_hit_rate DOUBLE"
)


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ten-film lists hold films that users later rate highly: the model's against the most popular films.

    Lists are made from the earlier 80% of ratings.  Users count who have a rating there and later
    rate a new film highly.
    """
    ratings = read_ratings(spark, data_dir)
    cutoff = S.split_cutoffs(ratings, (0.8,))[0.8]
    train = M.training_rows(ratings, cutoff).persist()
    later = L.likes(ratings.filter(S.usable() & S.is_test(F.col("ts"), cutoff)))
    targets = later.join(train, ["user_id", "item_id"], "left_anti").join(train, "user_id", "left_semi").persist()
    try:
        evaluated = _seen(train).join(targets, "user_id", "left_semi")
        model = M.fit_als(train, M.ALS_1)
        by_model = L.top_unseen(evaluated.join(M.user_factors(model), "user_id"), _films(model))
        # With a film's number of ratings as its only feature, the best films are the most popular ones.
        counts = train.groupBy("item_id").agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
        by_count = L.top_unseen(evaluated.withColumn("features", F.array(F.lit(1.0))), counts)
        n_users = targets.select("user_id").distinct().count()
        row = (n_users, *L.list_quality(by_model, targets), *L.list_quality(by_count, targets))
    finally:
        targets.unpersist()
        train.unpersist()
    return spark.createDataFrame([row], QUALITY_SCHEMA)


def recommender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole ratings analysis and write each result as a table.

    Ingest (clean ratings and quarantine), split summary, the nine model evaluations, the user
    segment sizes and the largest segment's genres; returns one row per table with its path and
    row count.
    """
    out = new_output_dir(spark, "recommender_report")
    tables = {
        "clean_ratings": ratings_plans.ratings_ingest(spark, data_dir),
        "split_summary": ratings_plans.split_summary(spark, data_dir),
        "als_evaluation": als_evaluation(spark, data_dir),
        "user_segments": user_segments(spark, data_dir),
        "segment_top_genres": als_segment_top_genres(spark, data_dir),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_table(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "result STRING, path STRING, rows BIGINT")
