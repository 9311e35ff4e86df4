"""Restart-safe sinks for streaming jobs, built only from appends.

* Row streams (ingest) use Spark's file sink.  Its commit log (``_spark_metadata``) lists the
  files of committed micro-batches, so a batch replayed after a failure is never counted twice
  and readers of the folder see exactly-once output.
* Running aggregates use a *keyed log*: every micro-batch appends the current value of each key
  it changed, tagged with the batch id.  Spark recomputes a replayed batch from the same state
  and offsets, so a replay appends identical rows under the same id.  Reading the table takes,
  per key, the rows of its latest batch and drops repeats.  Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def append_keyed(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's changed rows to the keyed log at ``path``."""
    batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def keyed_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch (optionally transformed) to a keyed log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is None:
            append_keyed(batch, batch_id, path)
            return
        batch = batch.persist()  # a report may read its batch several times
        try:
            append_keyed(transform(batch), batch_id, path)
        finally:
            batch.unpersist()

    return write


def read_keyed_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current values of every key: those of its highest batch id, found without sorting the history."""
    log = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(path)
    columns = [c for c in log.columns if c != BATCH_COL]
    latest = log.groupBy(*keys).agg(*[F.max_by(c, BATCH_COL).alias(c) for c in columns if c not in keys])
    return latest.select(*columns)


def read_latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written by the highest batch id of a snapshot log, repeats dropped."""
    log = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(path)
    top = log.agg(F.max(BATCH_COL).alias("_top"))
    return log.join(top, log[BATCH_COL] == top["_top"]).drop("_top", BATCH_COL).distinct()
