"""File readers and writers: gzip text logs, CSV exports and date-partitioned tables.

Readers always declare their schema.  Writers never delete anything except the partitions they
replace on purpose (dynamic partition overwrite), and only below the folder they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import ACCESS_LOG_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA


def write_log_text(lines: DataFrame, path: str, compression: str = "gzip", value_col: str = "value") -> None:
    """Write one line per row as compressed text files (one file per partition)."""
    lines.select(F.col(value_col).alias("value")).write.mode("errorifexists").option(
        "compression", compression
    ).text(path)


def read_log_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read plain or compressed text files as ``value STRING``, one row per line.

    Gzip files cannot be split, so each file is one task; write many files (or repartition after
    reading a single large file) to keep the following stages parallel.  Lines end in any usual
    line break unless ``line_sep`` names one; files of this library end theirs in a line feed.
    """
    return spark.read.schema(ACCESS_LOG_SCHEMA).text(path, lineSep=line_sep)


# NULL marker of CSV exports; an empty string is written as "" and stays distinct from NULL.
CSV_NULL = "\\N"

# CSV options that make a write-then-read round trip exact: quotes are escaped by doubling,
# blanks around values are kept, and NULL is written as a marker instead of an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": CSV_NULL,
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, quoting with doubled-quote escapes."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = True, unreadable: str | None = None
) -> DataFrame:
    """Read CSV files with a header under a declared schema, doubled quotes as escapes.

    A row that doesn't fit the schema stops the job, unless ``unreadable`` names a column that then
    holds the text of such rows.  Without ``multi_line``, large files are read in many splits.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    if unreadable:
        schema = f"{schema}, {unreadable} STRING"
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", unreadable)
    return reader.schema(schema).csv(path)


def read_ratings_csv(
    spark: SparkSession, path: str, infer: bool = False, unreadable: str | None = None
) -> DataFrame:
    """Ratings export: ``user_id, item_id, rating, ts`` with a header, one row per line.

    ``infer=True`` lets Spark infer the types from the values instead (an extra pass over the
    files); the declared schema is the default.
    """
    if infer:
        return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return read_csv(spark, path, RATINGS_SCHEMA, multi_line=False, unreadable=unreadable)


def read_movies_csv(
    spark: SparkSession, path: str, infer: bool = False, unreadable: str | None = None
) -> DataFrame:
    """Film catalogue: ``item_id, title, genres`` with a header and quoted titles."""
    if infer:
        return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return read_csv(spark, path, MOVIES_SCHEMA, unreadable=unreadable)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun (or a retry after a failure) replace the same
    partitions instead of appending a second copy, and leaves every other partition alone.
    Rows are first gathered by partition, in even pieces, so that each gets few files.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet (fails if the folder already exists)."""
    df.write.mode("errorifexists").parquet(path)


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a result table as Parquet or as CSV with a header (fails if the folder exists)."""
    if fmt == "parquet":
        write_table(df, path)
    elif fmt == "csv":
        write_csv(df, path)
    else:
        raise ValueError(f"unsupported result format {fmt!r}; use 'parquet' or 'csv'")
