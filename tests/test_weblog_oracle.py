"""Web-log jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import weblog, weblog_sql
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (weblog.log_parse, weblog_sql.LOG_PARSE_SQL),
    (weblog.log_ingest, weblog_sql.LOG_INGEST_SQL),
    (weblog.log_unparsed_lines, weblog_sql.LOG_UNPARSED_LINES_SQL),
    (weblog.log_duplicate_lines, weblog_sql.LOG_DUPLICATE_LINES_SQL),
    (weblog.log_group_totals, weblog_sql.LOG_GROUP_TOTALS_SQL),
    (weblog.log_suffix_filter, weblog_sql.LOG_SUFFIX_FILTER_SQL),
    (weblog.log_tag_host_groups, weblog_sql.LOG_TAG_HOST_GROUPS_SQL),
    (weblog.log_requests_by_host, weblog_sql.LOG_REQUESTS_BY_HOST_SQL),
    (weblog.log_host_institutions, weblog_sql.LOG_HOST_INSTITUTIONS_SQL),
    (weblog.log_top_hosts, weblog_sql.LOG_TOP_HOSTS_SQL),
    (weblog.log_top_institutions, weblog_sql.LOG_TOP_INSTITUTIONS_SQL),
    (weblog.log_host_share, weblog_sql.LOG_HOST_SHARE_SQL),
    (weblog.log_institution_share, weblog_sql.LOG_INSTITUTION_SHARE_SQL),
    (weblog.log_top_institution_requests, weblog_sql.LOG_TOP_INSTITUTION_REQUESTS_SQL),
    (weblog.log_day_hour_counts, weblog_sql.LOG_DAY_HOUR_COUNTS_SQL),
    (weblog.log_top_institution_activity, weblog_sql.LOG_TOP_INSTITUTION_ACTIVITY_SQL),
    (weblog.log_activity_matrix, weblog_sql.LOG_ACTIVITY_MATRIX_SQL),
    (weblog.log_active_days, weblog_sql.LOG_ACTIVE_DAYS_SQL),
    (weblog.log_day_hour, weblog_sql.LOG_DAY_HOUR_SQL),
    (weblog.log_decoy_hosts, weblog_sql.LOG_DECOY_HOSTS_SQL),
    (weblog.log_status_counts, weblog_sql.LOG_STATUS_COUNTS_SQL),
    (weblog.log_group_bytes, weblog_sql.LOG_GROUP_BYTES_SQL),
    (weblog.log_hourly_traffic, weblog_sql.LOG_HOURLY_TRAFFIC_SQL),
    (weblog.log_daily_group_requests, weblog_sql.LOG_DAILY_GROUP_REQUESTS_SQL),
    (weblog.log_distinct_hosts_by_group, weblog_sql.LOG_DISTINCT_HOSTS_BY_GROUP_SQL),
    (weblog.log_top_resources, weblog_sql.LOG_TOP_RESOURCES_SQL),
    (weblog.log_not_found_resources, weblog_sql.LOG_NOT_FOUND_RESOURCES_SQL),
    (weblog.log_gzip_roundtrip, weblog_sql.LOG_GZIP_ROUNDTRIP_SQL),
    (weblog.log_write_by_day, weblog_sql.LOG_WRITE_BY_DAY_SQL),
    (weblog.log_bytes_by_resource_type, weblog_sql.LOG_BYTES_BY_RESOURCE_TYPE_SQL),
    (weblog.log_session_stats, weblog_sql.LOG_SESSION_STATS_SQL),
    (weblog.log_sql_host_counts, weblog_sql.LOG_SQL_HOST_COUNTS_SQL),
    (weblog.log_visitor_retention, weblog_sql.LOG_VISITOR_RETENTION_SQL),
    (weblog.log_concurrent_visits, weblog_sql.LOG_CONCURRENT_VISITS_SQL),
    (weblog.log_unusual_hours, weblog_sql.LOG_UNUSUAL_HOURS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_report_tables_equal_the_single_jobs(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    written = {r["result"]: r["path"] for r in weblog.weblog_report(spark, data_dir).collect()}
    singles = {
        "group_totals": weblog_sql.LOG_GROUP_TOTALS_SQL,
        "host_share": weblog_sql.LOG_HOST_SHARE_SQL,
        "institution_share": weblog_sql.LOG_INSTITUTION_SHARE_SQL,
        "activity_grid": weblog_sql.LOG_TOP_INSTITUTION_ACTIVITY_SQL,
        "activity_matrix": weblog_sql.LOG_ACTIVITY_MATRIX_SQL,
    }
    for name, sql in singles.items():
        assert_same_rows(spark.read.parquet(written[name]), duck(data_dir, sql))
