"""Prepares a corpus for training in four stages, each written as Parquet before the next begins.

Toxic documents go, one document of each near-duplicate group stays, byte strings repeated across
the corpus are removed, and the rest is packed into sequences.  Each stage works on all that the
one before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jaccard, packing, repeats, toxicity
from quarry.llm.components import stored

PASSAGE_BYTES = 250  # 51 short words


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below their language's toxicity threshold; the table ``labels`` trains the network."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.classify(docs, toxicity.training_labels(docs, labels))
    return scored.where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return jaccard.keep_one_of_each_group(docs).select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of over 50 words that occur elsewhere too; null texts stay null.

    Passages are told by their size, ``PASSAGE_BYTES``, so that texts without spaces are covered too.
    A character of which only some bytes are repeated goes as a whole.  Documents that end up empty stay.
    """
    changed = repeats.remove_repeats(docs, PASSAGE_BYTES, whole_characters=True)
    text = F.when(F.col("n_spans") > 0, F.col("kept").cast("string"))
    text = F.coalesce(text, "text")
    columns = {"text": text} | ({"n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return changed.withColumns(columns).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of at most 1024 tokens.

    The ``ids`` of one ``sequence_id``, joined by ``offset``, are a training sequence.
    """
    return packing.pack(packing.token_pieces(docs, packing.default_vocabulary(), keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
