"""Structured Streaming versions of the ingest and counting jobs.

Every ``start_*`` function takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the running ``StreamingQuery``.  Progress (source offsets and aggregation
state) lives in the checkpoint folder, so stopping a query at any point and starting it again
with the same folders resumes where it stopped.  The matching ``read_*`` functions give the
current result of the output folder.

Window counts keep every late line: no watermark is set, because the jobs must count lines that
arrive hours after their time.  The state is one counter per group and hour (or host, or genre),
which grows with the time range and the number of keys, not with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.hosts import RANKING_RULES, GroupRule
from quarry.operators import weblog
from quarry.operators.genres import HIGH_RATING
from quarry.operators.ingest import KEPT, LOG_STORED_SCHEMA, QUARANTINE, RATINGS_STORED_SCHEMA, valid_rating_row
from quarry.operators.weblog import PARSED_COLUMNS, fully_read, parse_access_log
from quarry.streaming.sinks import BATCH_COL, append_keyed, keyed_writer, read_keyed_latest, read_latest_snapshot


def read_stream(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming source over files at ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _split_stream(rows: DataFrame, ok, cols: Sequence[str], out_dir: str, checkpoint: str, available_now: bool, interval):
    part = F.when(ok, F.lit(KEPT)).otherwise(F.lit(QUARANTINE)).alias("part")
    writer = (
        rows.select(*cols, part)
        .writeStream.format("parquet")
        .partitionBy("part")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(out_dir)


def start_log_ingest(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Parse arriving lines; append kept typed rows and quarantined raw lines (``part`` partitions)."""
    parsed = parse_access_log(lines, keep_value=True)
    flagged = parsed.select(*parsed.columns, fully_read(parsed).alias("_ok"))
    ok = F.col("_ok")
    stored = flagged.select(
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"), *PARSED_COLUMNS, "_ok"
    )
    return _split_stream(stored, ok, ["value", *PARSED_COLUMNS], out_dir, checkpoint, available_now, interval)


def read_ingested(spark: SparkSession, out_dir: str, schema: str, part: str = KEPT) -> DataFrame:
    """Committed rows of one side of a streaming ingest (the commit log hides failed attempts)."""
    return spark.read.schema(f"{schema}, part STRING").parquet(out_dir).filter(F.col("part") == part).drop("part")


def read_log_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept typed rows of a streaming log ingest."""
    return read_ingested(spark, out_dir, LOG_STORED_SCHEMA).select(*PARSED_COLUMNS)


def start_ratings_ingest(
    ratings: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Validate arriving ratings; append valid rows and the quarantine (``part`` partitions)."""
    cols = ["user_id", "item_id", "rating", "ts"]
    return _split_stream(ratings, valid_rating_row(ratings), cols, out_dir, checkpoint, available_now, interval)


def read_ratings_ingest(spark: SparkSession, out_dir: str, part: str = KEPT) -> DataFrame:
    """Valid (or quarantined) rows of a streaming ratings ingest."""
    return read_ingested(spark, out_dir, RATINGS_STORED_SCHEMA, part)


def _stateful(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool, interval, mode: str = "update"):
    writer = agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(keyed_writer(out_dir))
    return _trigger(writer, available_now, interval).start()


def start_host_counts(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    rules: Sequence[GroupRule] = RANKING_RULES,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Running requests per group and host; each batch appends the counts it changed."""
    tagged = weblog.tag_host_groups(parse_access_log(lines, columns=["host"]), rules)
    counts = tagged.groupBy("grp", "host").agg(F.count(F.lit(1)).alias("requests"))
    return _stateful(counts, out_dir, checkpoint, available_now, interval)


HOST_COUNTS_SCHEMA = "grp STRING, host STRING, requests BIGINT"


def read_host_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``grp, host, requests``."""
    return read_keyed_latest(spark, out_dir, ["grp", "host"], HOST_COUNTS_SCHEMA)


def start_group_hourly(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    rules: Sequence[GroupRule] = RANKING_RULES,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Requests per group and one-hour event-time window; late lines are always counted.

    Times are wall-clock ``TIMESTAMP_NTZ`` values, so windows follow the clock as written in the
    log; each window's counter is kept, and a line arriving hours late still updates it.
    """
    parsed = parse_access_log(lines, columns=["host", "time"]).filter(F.col("time").isNotNull())
    tagged = weblog.tag_host_groups(parsed, rules)
    counts = tagged.groupBy("grp", F.window("time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    flat = counts.select(
        "grp",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "requests",
    )
    return _stateful(flat, out_dir, checkpoint, available_now, interval)


GROUP_HOURLY_SCHEMA = "grp STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, requests BIGINT"


def read_group_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``grp, window_start, window_end, requests``."""
    return read_keyed_latest(spark, out_dir, ["grp", "window_start"], GROUP_HOURLY_SCHEMA)


def start_host_share(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    rules: Sequence[GroupRule] = RANKING_RULES,
    n: int = 9,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the host share report after every batch from the running host counts."""
    tagged = weblog.tag_host_groups(parse_access_log(lines, columns=["host"]), rules)
    counts = tagged.groupBy("grp", "host").agg(F.count(F.lit(1)).alias("requests"))

    def report(batch: DataFrame) -> DataFrame:
        return weblog.share_from_host_counts(batch, rules, n)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_writer(out_dir, report))
    )
    return _trigger(writer, available_now, interval).start()


HOST_SHARE_SCHEMA = "grp STRING, rank INT, host STRING, institution STRING, requests BIGINT, pct DOUBLE"


def read_host_share(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report written by the latest batch."""
    return read_latest_snapshot(spark, out_dir, HOST_SHARE_SCHEMA)


def start_visits(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Keep every host's visits up to date, however late and in whatever order lines arrive.

    Each batch appends the visits of its own lines.  Visits of several batches join into those of
    all their lines, so a late line can lengthen a visit or connect two of them, and no state has
    to be held for hosts that may come back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        found = weblog.visits(parse_access_log(batch, columns=["host", "time"]))
        append_keyed(found.drop("length_s"), batch_id, out_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


BATCH_VISITS_SCHEMA = (
    f"host STRING, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, requests BIGINT, {BATCH_COL} BIGINT"
)


def _batch_visits(spark: SparkSession, out_dir: str, snapshot_dir: str | None) -> DataFrame:
    """The visits of each batch once, though a restart may have written a batch twice."""
    log = spark.read.schema(BATCH_VISITS_SCHEMA).parquet(out_dir)
    if snapshot_dir is None:
        return log.dropDuplicates(["host", "visit_start", BATCH_COL])
    snapshot = spark.read.schema(BATCH_VISITS_SCHEMA).parquet(snapshot_dir)
    last = snapshot.agg(F.max(BATCH_COL)).first()[0]
    newer = log.filter(F.col(BATCH_COL) > F.lit(-1 if last is None else last))
    return newer.dropDuplicates(["host", "visit_start", BATCH_COL]).unionByName(snapshot)


def read_visits(spark: SparkSession, out_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Current ``host, visit_start, visit_end, length_s, requests``.

    With a snapshot from :func:`compact_visits`, only the batches after it are read from ``out_dir``.
    """
    return weblog.joined_visits(_batch_visits(spark, out_dir, snapshot_dir))


def compact_visits(spark: SparkSession, out_dir: str, snapshot_dir: str, older_snapshot: str | None = None) -> None:
    """Write the visits of all batches so far to ``snapshot_dir``, one row each, while no batch is being written."""
    parts = _batch_visits(spark, out_dir, older_snapshot)
    last = parts.agg(F.max(BATCH_COL)).first()[0]
    current = weblog.joined_visits(parts).drop("length_s").withColumn(BATCH_COL, F.lit(last).cast("bigint"))
    current.write.mode("errorifexists").parquet(snapshot_dir)


def start_genre_counts(
    ratings: DataFrame,
    genres: DataFrame,
    out_dir: str,
    checkpoint: str,
    threshold: float = HIGH_RATING,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Running high-rating counts per genre: each arriving rating joins the static catalogue."""
    high = ratings.filter(F.col("rating") >= F.lit(threshold)).select("item_id")
    counts = high.join(genres, "item_id", "inner").groupBy("genre").agg(F.count(F.lit(1)).alias("n_ratings"))
    return _stateful(counts, out_dir, checkpoint, available_now, interval)


def read_genre_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``genre, n_ratings``."""
    return read_keyed_latest(spark, out_dir, ["genre"], "genre STRING, n_ratings BIGINT")


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """The winning row per (user, film): largest ``ts``, then largest rating, NULLs lowest."""
    best = (
        ratings.filter(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max(F.struct("ts", "rating")).alias("best"))
    )
    return best.select("user_id", "item_id", F.col("best.rating").alias("rating"), F.col("best.ts").alias("ts"))


def start_latest_ratings(
    ratings: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Merge arriving ratings into a table of each user's current rating of each film.

    Each batch appends its per-pair winners; the table is the winner over all appended rows.
    The winner rule is a maximum, so the result does not depend on batch boundaries, order of
    arrival, or a batch being applied twice after a restart.
    """
    writer = ratings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        keyed_writer(out_dir, latest_per_pair)
    )
    return _trigger(writer, available_now, interval).start()


def read_latest_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``user_id, item_id, rating, ts`` per pair."""
    log = spark.read.schema(RATINGS_STORED_SCHEMA + ", batch_id BIGINT").parquet(out_dir)
    return latest_per_pair(log.drop("batch_id"))


def compact_latest_ratings(spark: SparkSession, out_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current winner of every pair to ``snapshot_dir`` as one table and read it back.

    The merge log grows with every batch; a snapshot holds one row per pair.  A later stream can
    start from the snapshot by merging it with newer batches, since the winner rule is a maximum.
    """
    read_latest_ratings(spark, out_dir).write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.schema(RATINGS_STORED_SCHEMA).parquet(snapshot_dir)
