"""Expected-result SQL (DuckDB dialect) for the web-log jobs, used by the tests as an independent check.

Each constant computes, over a view ``access_log(value)``, the same table as the job of the same
name in ``quarry.plans.weblog``.  They restate the rules directly in SQL instead of reusing the
Spark expressions.
"""

# Typed fields of every log line; the base of every other statement here.
PARSED_LOG_SQL = r"""
SELECT
  nullif(regexp_extract(value, '^([^ ]+) [^ ]+ [^ ]+ \[', 1), '') AS host,
  CASE WHEN regexp_full_match(substr(regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1), 1, 20),
         '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]')
       THEN try_strptime(substr(regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1), 1, 20), '%d/%b/%Y:%H:%M:%S')
  END AS time,
  nullif(regexp_extract(value, '(?s)^[^"]*"(.*)"', 1), '') AS request,
  CASE WHEN regexp_full_match(string_split(value, ' ')[-2], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(value, ' ')[-2] AS INTEGER) END AS status,
  CASE WHEN regexp_full_match(string_split(value, ' ')[-1], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(value, ' ')[-1] AS BIGINT) END AS bytes,
  value,
  regexp_full_match(string_split(value, ' ')[-1], '[0-9]+') OR string_split(value, ' ')[-1] = '-' AS bytes_token_ok
FROM access_log
"""

# Ranking rules as a relation: group, suffix, institution depth.
RANKING_RULES_SQL = "SELECT * FROM (VALUES ('JP', '.ac.jp', 3), ('UK', '.ac.uk', 3), ('US', '.edu', 2)) AS r(grp, suffix, depth)"

_BASE = f"parsed AS ({PARSED_LOG_SQL}), rules AS ({RANKING_RULES_SQL}), " + """
tagged AS (SELECT r.grp, r.depth, p.* FROM parsed p JOIN rules r ON ends_with(p.host, r.suffix))
"""


def _inst(host: str, depth: str) -> str:
    return (
        f"CASE WHEN len(string_split({host}, '.')) <= {depth} THEN {host} "
        f"ELSE array_to_string(string_split({host}, '.')[-{depth}:], '.') END"
    )


LOG_PARSE_SQL = f"SELECT host, time, request, status, bytes FROM ({PARSED_LOG_SQL})"

LOG_INGEST_SQL = f"""
SELECT host, time, request, status, bytes FROM ({PARSED_LOG_SQL})
WHERE host IS NOT NULL AND time IS NOT NULL AND request IS NOT NULL AND status IS NOT NULL AND bytes_token_ok
"""

LOG_UNPARSED_LINES_SQL = f"""
SELECT value, failed FROM (
  SELECT value, concat_ws(',',
      CASE WHEN host IS NULL THEN 'host' END, CASE WHEN time IS NULL THEN 'time' END,
      CASE WHEN request IS NULL THEN 'request' END, CASE WHEN status IS NULL THEN 'status' END,
      CASE WHEN NOT bytes_token_ok OR (bytes IS NULL AND string_split(value, ' ')[-1] <> '-') THEN 'bytes' END) AS failed
  FROM ({PARSED_LOG_SQL}))
WHERE failed <> ''
"""

LOG_BYTES_BY_RESOURCE_TYPE_SQL = f"""
WITH paths AS (
  SELECT string_split(string_split(request, ' ')[2], '?')[1] AS path, bytes FROM ({PARSED_LOG_SQL})
  WHERE len(string_split(request, ' ')) >= 2)
SELECT coalesce(nullif(lower(regexp_extract(path, '(?i)\\.(html|gif|jpg)$', 1)), ''), 'other') AS resource_type,
  count(*) AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM paths GROUP BY 1
"""

LOG_SESSION_STATS_SQL = f"""
WITH timed AS (SELECT host, time FROM ({PARSED_LOG_SQL}) WHERE host IS NOT NULL AND time IS NOT NULL),
marked AS (
  SELECT *, time - lag(time) OVER (PARTITION BY host ORDER BY time) < INTERVAL 30 MINUTE AS same FROM timed),
numbered AS (
  SELECT *, count(*) FILTER (same IS NOT TRUE)
    OVER (PARTITION BY host ORDER BY time, same NULLS FIRST ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT host, min(time) AS visit_start, max(time) AS visit_end,
  date_diff('second', min(time), max(time)) AS length_s, count(*) AS requests
FROM numbered GROUP BY host, visit
"""

# The number of open visits is greatest at some visit's start or at midnight.
LOG_CONCURRENT_VISITS_SQL = f"""
WITH visits AS ({LOG_SESSION_STATS_SQL}),
dates AS (SELECT DISTINCT unnest(generate_series(visit_start::DATE, visit_end::DATE, INTERVAL 1 DAY))::DATE AS date FROM visits),
moments AS (SELECT date::TIMESTAMP AS moment FROM dates UNION SELECT visit_start FROM visits),
counted AS (
  SELECT moment, count(*) AS n FROM moments JOIN visits ON visit_start <= moment AND visit_end >= moment GROUP BY moment)
SELECT moment::DATE AS date, max(n) AS peak_visits, arg_min(moment, (-n, moment)) AS peak_time FROM counted GROUP BY ALL
"""

LOG_UNUSUAL_HOURS_SQL = f"""
WITH lines AS (SELECT date_trunc('hour', time) AS hour_start FROM ({PARSED_LOG_SQL}) WHERE time IS NOT NULL),
grid AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM lines),
hours AS (
  SELECT g.hour_start, count(l.hour_start) AS requests, dayofweek(g.hour_start) AS d, hour(g.hour_start) AS h
  FROM grid g LEFT JOIN lines l USING (hour_start) GROUP BY g.hour_start),
medians AS (SELECT d, h, median(requests) AS expected FROM hours GROUP BY d, h),
spreads AS (
  SELECT d, h, expected, greatest(1, sqrt(expected), 1.4826 * median(abs(requests - expected))) AS spread
  FROM hours JOIN medians USING (d, h) GROUP BY d, h, expected)
SELECT hour_start, requests, expected, spread FROM hours JOIN spreads USING (d, h)
WHERE abs(requests - expected) > 3 * spread
"""

LOG_SQL_HOST_COUNTS_SQL = f"""
SELECT host, count(*) AS requests FROM ({PARSED_LOG_SQL}) WHERE host IS NOT NULL GROUP BY host
"""

LOG_VISITOR_RETENTION_SQL = f"""
WITH seen AS (SELECT DISTINCT host, time::DATE AS date FROM ({PARSED_LOG_SQL}) WHERE host IS NOT NULL AND time IS NOT NULL),
firsts AS (SELECT host, min(date) AS first_date FROM seen GROUP BY host),
cohorts AS (SELECT first_date, count(*) AS size FROM firsts GROUP BY first_date)
SELECT first_date, date_diff('day', first_date, date)::INTEGER AS days_later, count(*) AS hosts, count(*) / any_value(size) AS share
FROM seen JOIN firsts USING (host) JOIN cohorts USING (first_date) GROUP BY ALL
"""

LOG_GROUP_TOTALS_SQL = f"""
WITH parsed AS ({PARSED_LOG_SQL}),
totals(grp, suffix) AS (VALUES ('JP', 'ac.jp'), ('UK', 'ac.uk'), ('US', '.edu'))
SELECT t.grp, t.suffix, count(p.host) AS requests
FROM totals t LEFT JOIN parsed p ON ends_with(p.host, t.suffix)
GROUP BY t.grp, t.suffix
"""

LOG_SUFFIX_FILTER_SQL = f"SELECT host, time, request, status, bytes FROM ({PARSED_LOG_SQL}) WHERE ends_with(host, '.edu')"

LOG_TAG_HOST_GROUPS_SQL = f"WITH {_BASE} SELECT grp, host, time, request, status, bytes FROM tagged"

LOG_REQUESTS_BY_HOST_SQL = f"WITH {_BASE} SELECT grp, host, count(*) AS requests FROM tagged GROUP BY grp, host"

LOG_HOST_INSTITUTIONS_SQL = f"""
WITH {_BASE} SELECT DISTINCT grp, host, {_inst('host', 'depth')} AS institution FROM tagged
"""

_HOST_COUNTS = f"""
WITH {_BASE},
counts AS (SELECT grp, depth, host, count(*) AS requests FROM tagged GROUP BY grp, depth, host),
ranked AS (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY requests DESC, host) AS rank FROM counts)
"""

LOG_TOP_HOSTS_SQL = f"""
{_HOST_COUNTS}
SELECT grp, CAST(rank AS INTEGER) AS rank, host, {_inst('host', 'depth')} AS institution, requests
FROM ranked WHERE rank <= 9
"""

LOG_HOST_SHARE_SQL = f"""
{_HOST_COUNTS},
totals AS (SELECT grp, sum(requests) AS total FROM counts GROUP BY grp),
top AS (SELECT grp, rank, host, {_inst('host', 'depth')} AS institution, requests FROM ranked WHERE rank <= 9),
report AS (
  SELECT * FROM top
  UNION ALL
  SELECT t.grp, 10, 'Others', 'Others', t.total - coalesce((SELECT sum(requests) FROM top WHERE top.grp = t.grp), 0)
  FROM totals t)
SELECT r.grp, CAST(r.rank AS INTEGER) AS rank, r.host, r.institution, CAST(r.requests AS BIGINT) AS requests,
       100.0 * r.requests / t.total AS pct
FROM report r JOIN totals t USING (grp)
"""

_INSTITUTION_COUNTS = f"""
WITH {_BASE},
counts AS (SELECT grp, {_inst('host', 'depth')} AS institution, count(*) AS requests FROM tagged GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY requests DESC, institution) AS rank FROM counts)
"""

LOG_TOP_INSTITUTIONS_SQL = f"""
{_INSTITUTION_COUNTS}
SELECT grp, CAST(rank AS INTEGER) AS rank, institution, requests FROM ranked WHERE rank <= 9
"""

LOG_INSTITUTION_SHARE_SQL = f"""
{_INSTITUTION_COUNTS},
totals AS (SELECT grp, sum(requests) AS total FROM counts GROUP BY grp),
top AS (SELECT grp, rank, institution, requests FROM ranked WHERE rank <= 9),
report AS (
  SELECT * FROM top
  UNION ALL
  SELECT t.grp, 10, 'Others', t.total - coalesce((SELECT sum(requests) FROM top WHERE top.grp = t.grp), 0)
  FROM totals t)
SELECT r.grp, CAST(r.rank AS INTEGER) AS rank, r.institution, CAST(r.requests AS BIGINT) AS requests,
       100.0 * r.requests / t.total AS pct
FROM report r JOIN totals t USING (grp)
"""

_TOP_INSTITUTION = f"""
{_HOST_COUNTS},
tops AS (SELECT grp, {_inst('host', 'depth')} AS institution FROM ranked WHERE rank = 1),
selected AS (SELECT t.grp, t.institution, p.* FROM tops t JOIN parsed p ON ends_with(p.host, t.institution))
"""

LOG_TOP_INSTITUTION_REQUESTS_SQL = f"""
{_TOP_INSTITUTION}
SELECT grp, institution, host, time, request, status, bytes FROM selected
"""

LOG_DAY_HOUR_COUNTS_SQL = f"""
{_TOP_INSTITUTION}
SELECT grp, institution, CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour, count(*) AS requests
FROM selected WHERE time IS NOT NULL GROUP BY ALL
"""

_GRID = f"""
{_TOP_INSTITUTION},
cells AS (SELECT grp, institution, day(time) AS day, hour(time) AS hour, count(*) AS requests
          FROM selected WHERE time IS NOT NULL GROUP BY ALL),
bounds AS (SELECT grp, institution, min(day) AS first, max(day) AS last FROM cells GROUP BY ALL),
grid AS (SELECT b.grp, b.institution, d.day, h.hour
         FROM bounds b, range(1, 32) d(day), range(0, 24) h(hour)
         WHERE d.day BETWEEN b.first AND b.last),
dense AS (SELECT g.grp, g.institution, CAST(g.day AS INTEGER) AS day, CAST(g.hour AS INTEGER) AS hour,
                 CAST(coalesce(c.requests, 0) AS BIGINT) AS requests
          FROM grid g LEFT JOIN cells c USING (grp, institution, day, hour))
"""

LOG_TOP_INSTITUTION_ACTIVITY_SQL = f"{_GRID} SELECT * FROM dense"

LOG_ACTIVITY_MATRIX_SQL = (
    f"{_GRID} SELECT grp, institution, hour, "
    + ", ".join(f"sum(CASE WHEN day = {d} THEN requests END) AS d{d:02d}" for d in range(1, 32))
    + " FROM dense GROUP BY grp, institution, hour"
)

LOG_ACTIVE_DAYS_SQL = f"""
{_TOP_INSTITUTION},
days AS (SELECT DISTINCT grp, institution, CAST(day(time) AS INTEGER) AS day FROM selected WHERE time IS NOT NULL)
SELECT grp, institution, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       list(day ORDER BY day) AS days
FROM days GROUP BY grp, institution
"""

LOG_DAY_HOUR_SQL = f"""
SELECT host, time, CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour
FROM ({PARSED_LOG_SQL}) WHERE time IS NOT NULL
"""

LOG_DECOY_HOSTS_SQL = f"""
WITH parsed AS ({PARSED_LOG_SQL}),
pairs(grp, total, ranked) AS (VALUES ('JP', 'ac.jp', '.ac.jp'), ('UK', 'ac.uk', '.ac.uk'), ('US', '.edu', '.edu'))
SELECT r.grp, p.host, count(*) AS requests
FROM parsed p JOIN pairs r ON ends_with(p.host, r.total) AND NOT ends_with(p.host, r.ranked)
GROUP BY ALL
"""

LOG_DUPLICATE_LINES_SQL = "SELECT value, count(*) AS copies FROM access_log GROUP BY value HAVING count(*) >= 2"

LOG_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE bytes IS NULL) AS no_bytes
FROM ({PARSED_LOG_SQL}) GROUP BY status
"""

LOG_GROUP_BYTES_SQL = f"""
WITH {_BASE}
SELECT grp, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE bytes IS NULL) AS no_bytes, count(DISTINCT host) AS hosts
FROM tagged GROUP BY grp
"""

LOG_HOURLY_TRAFFIC_SQL = f"""
SELECT CAST(time AS DATE) AS log_date, CAST(hour(time) AS INTEGER) AS hour, count(*) AS requests,
       count(DISTINCT host) AS hosts, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM ({PARSED_LOG_SQL}) WHERE time IS NOT NULL GROUP BY ALL
"""

LOG_DAILY_GROUP_REQUESTS_SQL = f"""
WITH {_BASE}
SELECT grp, CAST(time AS DATE) AS log_date, count(*) AS requests FROM tagged WHERE time IS NOT NULL GROUP BY ALL
"""

LOG_DISTINCT_HOSTS_BY_GROUP_SQL = f"""
WITH {_BASE}
SELECT grp, count(DISTINCT host) AS hosts, count(DISTINCT {_inst('host', 'depth')}) AS institutions
FROM tagged GROUP BY grp
"""

_PATHS = f"""
paths AS (SELECT string_split(request, ' ')[2] AS path, status FROM ({PARSED_LOG_SQL})
          WHERE request IS NOT NULL AND len(string_split(request, ' ')) >= 2)
"""

LOG_TOP_RESOURCES_SQL = f"""
WITH {_PATHS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS rank, path, count(*) AS requests
FROM paths GROUP BY path ORDER BY rank LIMIT 20
"""

LOG_NOT_FOUND_RESOURCES_SQL = f"""
WITH {_PATHS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS rank, path, count(*) AS requests
FROM paths WHERE status = 404 GROUP BY path ORDER BY rank LIMIT 20
"""

LOG_WRITE_BY_DAY_SQL = f"SELECT CAST(time AS DATE) AS log_date, count(*) AS rows FROM ({LOG_INGEST_SQL}) GROUP BY ALL"

LOG_GZIP_ROUNDTRIP_SQL = "SELECT value FROM access_log"
