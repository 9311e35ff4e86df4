"""Web-log jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the ``access_log`` table (one raw line per row).  Jobs that must persist
results write below the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hosts import RANKING_RULES, TOTAL_RULES
from quarry.operators import caching, paths, sketches, weblog
from quarry.operators.ingest import LOG_STORED_SCHEMA, ingest_access_log, read_part
from quarry.session import new_output_dir
from quarry.sources.files import read_log_lines, write_log_text, write_partitioned, write_table
from quarry.sources.tables import read_access_log


def parsed_log(spark: SparkSession, data_dir: str, columns=weblog.PARSED_COLUMNS) -> DataFrame:
    """The typed log of ``data_dir``, reading only the fields in ``columns``."""
    return weblog.parse_access_log(read_access_log(spark, data_dir), columns=columns)


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as ``host, time, request, status, bytes``; unreadable fields are NULL."""
    return parsed_log(spark, data_dir)


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log, write kept rows and the raw-line quarantine, and return the kept rows."""
    result = ingest_access_log(read_access_log(spark, data_dir), new_output_dir(spark, "log_ingest"))
    return read_part(spark, result.out_dir, LOG_STORED_SCHEMA).select(*weblog.PARSED_COLUMNS)


def log_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot be fully read, with the names of the failed fields."""
    return weblog.unparsed_lines(read_access_log(spark, data_dir))


def log_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once, with their number of copies."""
    return weblog.duplicate_lines(read_access_log(spark, data_dir))


def written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the result table ``name`` below the shared folder and read it back."""
    path = new_output_dir(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def log_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per university group under the total rules (no dot required before ``ac``); written as a table."""
    return written(spark, "group_totals", weblog.requests_by_group(parsed_log(spark, data_dir, ["host"]), TOTAL_RULES))


def log_suffix_filter(spark: SparkSession, data_dir: str, suffix: str = ".edu") -> DataFrame:
    """Parsed lines whose host ends with ``suffix`` exactly."""
    return weblog.filter_host_suffix(parsed_log(spark, data_dir), suffix)


def log_tag_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines labelled with their university group under the ranking rules."""
    return weblog.tag_host_groups(parsed_log(spark, data_dir), RANKING_RULES)


def log_requests_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per group and exact host string."""
    return weblog.requests_by_host(parsed_log(spark, data_dir, ["host"]), RANKING_RULES)


def log_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine busiest hosts of each group with their institution."""
    return weblog.top_hosts(parsed_log(spark, data_dir, ["host"]), RANKING_RULES, 9)


def log_top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine busiest institutions of each group, shortening hosts before counting."""
    return weblog.top_institutions(parsed_log(spark, data_dir, ["host"]), RANKING_RULES, 9)


def log_host_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every university host and its institution."""
    return weblog.host_institutions(parsed_log(spark, data_dir, ["host"]), RANKING_RULES)


def log_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine busiest hosts per group, an ``Others`` row and each row's share; written as a table."""
    return written(spark, "host_share", weblog.host_share(parsed_log(spark, data_dir, ["host"]), RANKING_RULES, 9))


def log_institution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine busiest institutions per group, ``Others`` and shares."""
    return weblog.institution_share(parsed_log(spark, data_dir, ["host"]), RANKING_RULES, 9)


def log_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed lines with their day of month and hour of day."""
    return weblog.with_day_hour(parsed_log(spark, data_dir, ["host", "time"])).select("host", "time", "day", "hour")


def log_top_institution_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line from the institution of each group's busiest host."""
    return weblog.top_institution_requests(parsed_log(spark, data_dir), RANKING_RULES)


def log_day_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and hour for each group's top institution, hours with traffic only."""
    return weblog.day_hour_counts(parsed_log(spark, data_dir, ["host", "time"]), RANKING_RULES)


def log_top_institution_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense day-by-hour grid for each group's top institution, quiet hours as 0; written as a table."""
    return written(spark, "activity_grid", activity_grid(spark, data_dir))


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense day-by-hour grid, not yet written."""
    return weblog.dense_day_hour_grid(log_day_hour_counts(spark, data_dir))


def log_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity grid with one row per hour and one column per day of month."""
    return weblog.day_hour_matrix(activity_grid(spark, data_dir))


def log_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with traffic from each group's top institution, with the first and last."""
    return weblog.active_days(log_day_hour_counts(spark, data_dir))


def log_decoy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts counted in a group's total but not in its ranking."""
    return weblog.decoy_hosts(parsed_log(spark, data_dir, ["host"]), TOTAL_RULES, RANKING_RULES)


def log_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per reply code."""
    return weblog.status_counts(parsed_log(spark, data_dir, ["status", "bytes"]))


def log_group_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes, lines without a byte count and distinct hosts per group."""
    return weblog.group_bytes(parsed_log(spark, data_dir, ["host", "bytes"]), RANKING_RULES)


def log_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct hosts and bytes per calendar date and hour."""
    return weblog.hourly_traffic(parsed_log(spark, data_dir, ["host", "time", "bytes"]))


def log_daily_group_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per group and calendar date."""
    return weblog.daily_group_requests(parsed_log(spark, data_dir, ["host", "time"]), RANKING_RULES)


def log_distinct_hosts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct hosts and institutions per group."""
    return weblog.distinct_hosts_by_group(parsed_log(spark, data_dir, ["host"]), RANKING_RULES)


def log_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested paths."""
    return weblog.top_resources(parsed_log(spark, data_dir, ["request"]), 20)


def log_not_found_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty paths most often answered with 404."""
    return weblog.top_resources(parsed_log(spark, data_dir, ["request", "status"]), 20, status=404)


def log_bytes_by_resource_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per type of requested file: html, gif, jpg and other."""
    return weblog.bytes_by_resource_type(parsed_log(spark, data_dir, ["request", "bytes"]))


def log_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's visits, split where it was idle for 30 minutes, with their length and requests."""
    return weblog.visits(parsed_log(spark, data_dir, ["host", "time"]))


def log_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of each date: the most visits open at the same time."""
    return weblog.concurrent_visits(log_session_stats(spark, data_dir))


def log_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts and outages: hours with far more or fewer requests than usual for their weekday and time of day."""
    return weblog.unusual_hours(parsed_log(spark, data_dir, ["time"]))


def log_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the hosts first seen on a date come back on each later date."""
    return weblog.visitor_retention(parsed_log(spark, data_dir, ["host", "time"]))


def log_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of pages that at least one in 200 visits follow, with their number of visits."""
    visits = weblog.visits(parsed_log(spark, data_dir, ["host", "time"]))
    return paths.frequent_paths(parsed_log(spark, data_dir, ["host", "time", "request"]), visits)


def log_cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of requests that a cache in front of the server would answer, for each size."""
    return caching.cache_hit_rates(parsed_log(spark, data_dir, ["time", "request"]))


def log_sql_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the parsed log to SQL as the view ``logs`` and count every host's requests with a query."""
    weblog.register_logs(parsed_log(spark, data_dir), "logs")
    return spark.sql("SELECT host, COUNT(*) AS requests FROM logs WHERE host IS NOT NULL GROUP BY host")


def log_approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per group and calendar date."""
    return sketches.approx_distinct_hosts(parsed_log(spark, data_dir, ["host", "time"]), RANKING_RULES)


def log_approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile reply size per group."""
    return sketches.approx_bytes_quantiles(parsed_log(spark, data_dir, ["host", "bytes"]), RANKING_RULES)


def log_heavy_hitter_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts sending at least 1% of all lines, with counts accurate to 0.1% of the lines."""
    return sketches.heavy_hitters(parsed_log(spark, data_dir, ["host"]), "host", support=0.01, error=0.001)


def log_gzip_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw log as gzip text files and read the lines back."""
    path = new_output_dir(spark, "log_gzip")
    write_log_text(read_access_log(spark, data_dir), path, "gzip")
    return read_log_lines(spark, path, "\n")


def write_log_by_day(kept: DataFrame, table_path: str) -> DataFrame:
    """Write typed rows partitioned by ``log_date``, replacing only those dates; return rows per date."""
    write_partitioned(kept.withColumn("log_date", F.to_date("time")), table_path, "log_date")
    spark = kept.sparkSession
    stored = spark.read.schema(LOG_STORED_SCHEMA.replace("value STRING, ", "") + ", log_date DATE").parquet(table_path)
    return stored.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows"))


def log_write_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into a date-partitioned table and report the rows stored per date."""
    kept = log_ingest(spark, data_dir)
    return write_log_by_day(kept, new_output_dir(spark, "log_by_day"))


def weblog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole web-log analysis and write each result as a table.

    The log is parsed once into per-host hourly cells, which are checkpointed to the shared
    folder; the group totals, the host and institution share reports and the top-institution
    activity grid and matrix are all derived from those cells.  Returns one row per written
    table with its path and row count.
    """
    out = new_output_dir(spark, "weblog_report")
    cells = weblog.host_hour_cells(parsed_log(spark, data_dir, ["host", "time"])).checkpoint(eager=True)
    counts = weblog.day_hour_counts_from_cells(cells, RANKING_RULES)
    grid = weblog.dense_day_hour_grid(counts)
    tables = {
        "group_totals": weblog.requests_by_group(cells, TOTAL_RULES, weight="requests"),
        "host_share": weblog.host_share(cells, RANKING_RULES, 9, weight="requests"),
        "institution_share": weblog.institution_share(cells, RANKING_RULES, 9, weight="requests"),
        "activity_grid": grid,
        "activity_matrix": weblog.day_hour_matrix(grid),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_table(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "result STRING, path STRING, rows BIGINT")
