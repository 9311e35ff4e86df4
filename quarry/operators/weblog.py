"""Table operators for web access logs.

All operators take and return DataFrames.  They are built from native expressions, partial
(map-side) aggregation and tiny rule tables, so the one heavy input, the log, is scanned once per
job and shuffled only after it has been aggregated.  Hot hosts (a proxy may send a large share of
all lines) are absorbed by the partial aggregation before any exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hosts import RANKING_RULES, TOTAL_RULES, GroupRule, institution, matching_rules
from quarry.functions.logparse import (
    bytes_token_ok,
    log_bytes,
    log_host,
    log_last_token,
    log_request,
    log_stamp_text,
    log_status,
    parse_log_stamp,
)

PARSED_COLUMNS = ("host", "time", "request", "status", "bytes")
OTHERS = "Others"
_STAMP = "_stamp"


# --------------------------------------------------------------------------------------------
# Parsing and quality
# --------------------------------------------------------------------------------------------


FIELD_EXPRESSIONS = {
    "host": log_host,
    "request": log_request,
    "status": log_status,
    "bytes": log_bytes,
}


def parse_access_log(
    lines: DataFrame, value_col: str = "value", keep_value: bool = False, columns: Sequence[str] = PARSED_COLUMNS
) -> DataFrame:
    """Typed log: ``host, time, request, status, bytes``, one row per line, each field failing alone.

    ``columns`` names the fields to read; a job that needs only the host parses only the host.
    The fields are emitted through a one-element generator.  Without it, Catalyst inlines the
    field expressions into every later predicate (``time IS NOT NULL``, the quarantine rule)
    and pushes them into the scan, where filter code re-runs the parse once per reference; with
    it, each line is parsed once and predicates test the parsed values.  The time text is cut out in
    such a step of its own, as the parts of the time refer to it again and again.
    """
    v = F.col(value_col)
    if "time" in columns:
        lines = lines.select(F.inline(F.array(F.struct(v.alias(value_col), log_stamp_text(v).alias(_STAMP)))))
    fields = [(parse_log_stamp(F.col(_STAMP)) if c == "time" else FIELD_EXPRESSIONS[c](v)).alias(c) for c in columns]
    if keep_value:
        fields = [v.alias("value"), *fields, bytes_token_ok(v).alias("bytes_token_ok")]
    return lines.select(F.inline(F.array(F.struct(*fields))))


def fully_read(parsed: DataFrame) -> Column:
    """True when host, time, request and status were read and the byte token is well formed."""
    ok = (
        F.col("host").isNotNull()
        & F.col("time").isNotNull()
        & F.col("request").isNotNull()
        & F.col("status").isNotNull()
        & F.col("bytes_token_ok")
    )
    return F.coalesce(ok, F.lit(False))


def split_readable_lines(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(kept typed rows, rejected raw lines)``.

    A line is kept when host, time, request and status are present and its last token is digits
    or a dash.  Every line lands on exactly one side.
    """
    parsed = parse_access_log(lines, value_col, keep_value=True)
    ok = fully_read(parsed)
    kept = parsed.filter(ok).select(*PARSED_COLUMNS)
    rejected = parsed.filter(~ok).select("value")
    return kept, rejected


def unparsed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw lines with at least one unreadable field, and the failed field names in order.

    The byte count fails unless the last token is a dash or unsigned digits that fit BIGINT.
    """
    parsed = parse_access_log(lines, value_col, keep_value=True)
    bytes_read = F.col("bytes_token_ok") & (F.col("bytes").isNotNull() | (log_last_token(F.col("value")) == "-"))
    failed = F.concat_ws(
        ",",
        F.when(F.col("host").isNull(), F.lit("host")),
        F.when(F.col("time").isNull(), F.lit("time")),
        F.when(F.col("request").isNull(), F.lit("request")),
        F.when(F.col("status").isNull(), F.lit("status")),
        F.when(~bytes_read, F.lit("bytes")),
    )
    return parsed.select("value", failed.alias("failed")).filter(F.col("failed") != "")


def duplicate_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct raw lines occurring at least twice, with their number of copies.

    A first pass counts 64-bit hashes; only lines whose hash repeats are then shuffled and compared.
    """
    hashed = lines.select(F.col(value_col).alias("value"), F.xxhash64(value_col).alias("_hash"))
    repeated = hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


# --------------------------------------------------------------------------------------------
# Domain groups
# --------------------------------------------------------------------------------------------


def filter_host_suffix(logs: DataFrame, suffix: str) -> DataFrame:
    """Lines whose host ends with ``suffix``: literal and case-sensitive."""
    return logs.filter(F.col("host").endswith(F.lit(suffix)))


def group_depth(grp: Column, rules: Sequence[GroupRule]) -> Column:
    """Institution depth of a group name under ``rules``."""
    expr = None
    for r in rules:
        expr = F.when(grp == F.lit(r.grp), F.lit(r.depth)) if expr is None else expr.when(grp == F.lit(r.grp), F.lit(r.depth))
    return expr


def group_institution(grp: Column, host: Column, rules: Sequence[GroupRule]) -> Column:
    """Institution of ``host`` using its group's depth."""
    return institution(host, group_depth(grp, rules))


def tag_host_groups(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """Prefix ``grp`` to every line, once per rule its host matches; unmatched lines drop out.

    Tagging is a generator over a literal rule array, so it is a narrow, shuffle-free step.
    """
    cols = [c for c in logs.columns if c != "grp"]
    exploded = logs.select(F.explode(matching_rules(F.col("host"), rules)).alias("_rule"), *cols)
    return exploded.select(F.col("_rule.grp").alias("grp"), *cols)


def _lines(weight: str | None) -> Column:
    """Number of lines a row stands for: 1 for a raw line, its ``weight`` for a pre-aggregate."""
    return F.lit(1) if weight is None else F.col(weight)


def requests_by_group(logs: DataFrame, rules: Sequence[GroupRule] = TOTAL_RULES, weight: str | None = None) -> DataFrame:
    """``grp, suffix, requests``: one row per rule, 0 when nothing matches, in a single pass.

    ``weight`` names a per-row line count when ``logs`` is already aggregated (e.g. host cells).
    """
    counts = logs.agg(
        *[
            F.coalesce(
                F.sum(F.when(F.coalesce(F.col("host").endswith(F.lit(r.suffix)), F.lit(False)), _lines(weight))),
                F.lit(0),
            ).cast("bigint").alias(f"n{i}")
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r.grp).alias("grp"), F.lit(r.suffix).alias("suffix"), F.col(f"n{i}").alias("requests"))
                    for i, r in enumerate(rules)
                ]
            )
        )
    )


def decoy_hosts(
    logs: DataFrame,
    total_rules: Sequence[GroupRule] = TOTAL_RULES,
    ranking_rules: Sequence[GroupRule] = RANKING_RULES,
) -> DataFrame:
    """``grp, host, requests`` for hosts in a group's total but not in its ranking."""
    pairs = [(t, r) for t in total_rules for r in ranking_rules if t.grp == r.grp]
    rules = F.array(
        *[F.struct(F.lit(t.grp).alias("grp"), F.lit(t.suffix).alias("total"), F.lit(r.suffix).alias("ranked")) for t, r in pairs]
    )
    host = F.col("host")
    hit = F.filter(
        rules, lambda x: F.coalesce(F.endswith(host, x["total"]) & ~F.endswith(host, x["ranked"]), F.lit(False))
    )
    tagged = logs.select(F.explode(hit).alias("_rule"), "host").select(F.col("_rule.grp").alias("grp"), "host")
    return tagged.groupBy("grp", "host").agg(F.count(F.lit(1)).alias("requests"))


# --------------------------------------------------------------------------------------------
# Counting and ranking
# --------------------------------------------------------------------------------------------


def requests_by_host(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, weight: str | None = None) -> DataFrame:
    """``grp, host, requests`` per group and exact host string."""
    tagged = tag_host_groups(logs.select("host", _lines(weight).alias("_n")), rules)
    return tagged.groupBy("grp", "host").agg(F.sum("_n").cast("bigint").alias("requests"))


def requests_by_institution(
    logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, weight: str | None = None
) -> DataFrame:
    """``grp, institution, requests``, shortening each host before counting."""
    tagged = tag_host_groups(logs.select("host", _lines(weight).alias("_n")), rules)
    return (
        tagged.select("grp", group_institution(F.col("grp"), F.col("host"), rules).alias("institution"), "_n")
        .groupBy("grp", "institution")
        .agg(F.sum("_n").cast("bigint").alias("requests"))
    )


def host_institutions(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, host, institution`` for every distinct host matching a group."""
    return (
        tag_host_groups(logs.select("host"), rules)
        .distinct()
        .withColumn("institution", group_institution(F.col("grp"), F.col("host"), rules))
    )


def rank_within_groups(counts: DataFrame, key: str, n: int, by: str = "requests", group: str = "grp") -> DataFrame:
    """Rows ranked 1..n inside each group by ``by`` descending, then ``key`` ascending.

    ``row_number() <= n`` plans as a per-partition group limit before the shuffle, so only n rows
    per group and partition move, however many keys a group has.
    """
    w = Window.partitionBy(group).orderBy(F.col(by).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def register_logs(logs: DataFrame, name: str = "logs") -> str:
    """Make a typed log available to Spark SQL as the temporary view ``name``."""
    logs.createOrReplaceTempView(name)
    return name


def requests_by_host_sql(spark, view: str = "logs", rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, host, requests`` written in Spark SQL over a registered log view.

    The rules become a ``VALUES`` relation joined with ``LIKE '%suffix'`` (an ends-with match
    after Catalyst's simplification); the plan is the same partial and final aggregate as
    ``requests_by_host``.  Suffixes must not hold the ``LIKE`` wildcards ``%`` or ``_``.
    """
    for r in rules:
        if any(ch in r.suffix for ch in "%_'\\"):
            raise ValueError(f"suffix {r.suffix!r} cannot be used in a LIKE pattern")
    values = ", ".join(f"('{r.grp}', '%{r.suffix}')" for r in rules)
    return spark.sql(
        f"""
        SELECT r.grp, l.host, COUNT(*) AS requests
        FROM {view} l JOIN (VALUES {values}) AS r(grp, pattern) ON l.host LIKE r.pattern
        GROUP BY r.grp, l.host
        """
    )


def top_hosts(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, n: int = 9) -> DataFrame:
    """``grp, rank, host, institution, requests``: the n busiest hosts of each group."""
    ranked = rank_within_groups(requests_by_host(logs, rules), "host", n)
    return ranked.select(
        "grp", "rank", "host", group_institution(F.col("grp"), F.col("host"), rules).alias("institution"), "requests"
    )


def top_institutions(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, n: int = 9) -> DataFrame:
    """``grp, rank, institution, requests``: the n busiest institutions of each group."""
    ranked = rank_within_groups(requests_by_institution(logs, rules), "institution", n)
    return ranked.select("grp", "rank", "institution", "requests")


def top_n_with_others(counts: DataFrame, key: str, n: int, labels: Sequence[str] = ()) -> DataFrame:
    """The top n keys of each group plus one rank n + 1 ``Others`` row and each row's share.

    ``counts`` has ``grp, <key>, requests``.  ``Others`` holds the group total minus the top n and
    is present even when 0.  ``pct`` is 100 * requests / group total.  The group totals are a
    second aggregate over the same counts, so Spark reuses the counts' shuffle for both branches.
    ``labels`` names extra columns of ``counts`` set to ``Others`` on the remainder row.
    """
    ranked = rank_within_groups(counts, key, n)
    totals = counts.groupBy("grp").agg(F.sum("requests").alias("total"))
    top_sum = ranked.groupBy("grp").agg(F.sum("requests").alias("top"))
    out_cols = ["grp", "rank", key, *labels, "requests"]
    others = totals.join(top_sum, "grp", "left").select(
        "grp",
        F.lit(n + 1).alias("rank"),
        F.lit(OTHERS).alias(key),
        *[F.lit(OTHERS).alias(c) for c in labels],
        (F.col("total") - F.coalesce(F.col("top"), F.lit(0))).alias("requests"),
    )
    report = ranked.select(*out_cols).unionByName(others)
    return report.join(totals, "grp").select(
        *out_cols, (F.lit(100.0) * F.col("requests") / F.col("total")).alias("pct")
    )


def host_share(
    logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, n: int = 9, weight: str | None = None
) -> DataFrame:
    """``grp, rank, host, institution, requests, pct``: top hosts, ``Others`` and shares."""
    counts = requests_by_host(logs, rules, weight).withColumn(
        "institution", group_institution(F.col("grp"), F.col("host"), rules)
    )
    return top_n_with_others(counts, "host", n, labels=("institution",)).select(
        "grp", F.col("rank").cast("int").alias("rank"), "host", "institution", "requests", "pct"
    )


def institution_share(
    logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, n: int = 9, weight: str | None = None
) -> DataFrame:
    """``grp, rank, institution, requests, pct``: counting after shortening hosts."""
    return top_n_with_others(requests_by_institution(logs, rules, weight), "institution", n).select(
        "grp", F.col("rank").cast("int").alias("rank"), "institution", "requests", "pct"
    )


def share_from_host_counts(counts: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES, n: int = 9) -> DataFrame:
    """The host share report from an existing ``grp, host, requests`` table (e.g. a live count)."""
    with_inst = counts.withColumn("institution", group_institution(F.col("grp"), F.col("host"), rules))
    return top_n_with_others(with_inst, "host", n, labels=("institution",)).select(
        "grp", F.col("rank").cast("int").alias("rank"), "host", "institution", "requests", "pct"
    )


# --------------------------------------------------------------------------------------------
# Time of day
# --------------------------------------------------------------------------------------------


def with_day_hour(logs: DataFrame) -> DataFrame:
    """Lines with a time, plus ``day`` (1-31) and ``hour`` (0-23) of the wall-clock time."""
    return logs.filter(F.col("time").isNotNull()).withColumn("day", F.dayofmonth("time")).withColumn(
        "hour", F.hour("time")
    )


def host_hour_cells(logs: DataFrame) -> DataFrame:
    """``host, day, hour, requests`` per host and hour of day; NULL day and hour for untimed lines.

    This pre-aggregate is far smaller than the log and carries everything the ranking and the
    activity grid need, so a report scans the log once.
    """
    return (
        logs.filter(F.col("host").isNotNull())
        .select("host", F.dayofmonth("time").alias("day"), F.hour("time").alias("hour"))
        .groupBy("host", "day", "hour")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def top_host_institutions(host_counts: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, institution``: the institution of each group's rank-1 host (at most one row per rule)."""
    top1 = rank_within_groups(host_counts, "host", 1)
    return top1.select("grp", group_institution(F.col("grp"), F.col("host"), rules).alias("institution"))


def institution_lines(rows: DataFrame, tops: DataFrame) -> DataFrame:
    """Rows whose host ends with a top institution (literal suffix, any group).

    ``tops`` has one row per group rule, a size fixed by the rules, so it is broadcast and the
    suffix match runs as a nested-loop join local to each partition of ``rows``.
    """
    return F.broadcast(tops).join(rows, F.endswith(rows["host"], tops["institution"]), "inner")


def top_institution_requests(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, institution`` and the typed columns of every line of each group's top institution."""
    tops = top_host_institutions(requests_by_host(logs, rules), rules)
    return institution_lines(logs, tops).select("grp", "institution", *PARSED_COLUMNS)


def _cells_per_group(cells: DataFrame, rules: Sequence[GroupRule]) -> DataFrame:
    host_counts = (
        tag_host_groups(cells.select("host", "requests"), rules)
        .groupBy("grp", "host")
        .agg(F.sum("requests").alias("requests"))
    )
    tops = top_host_institutions(host_counts, rules)
    # Untimed cells are dropped through an aggregate value rather than a filter on ``day``: a
    # filter on a grouping column would be pushed below the cell aggregate and make the two uses
    # of ``cells`` differ, costing a second scan of the log instead of a reused shuffle.
    timed = F.sum(F.when(F.col("day").isNotNull(), F.col("requests")))
    counts = (
        institution_lines(cells, tops)
        .groupBy("grp", "institution", "day", "hour")
        .agg(timed.alias("requests"))
    )
    return counts.filter(F.col("requests").isNotNull())


def day_hour_counts(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, institution, day, hour, requests`` for hours with traffic from each top institution."""
    return day_hour_counts_from_cells(host_hour_cells(logs), rules)


def day_hour_counts_from_cells(cells: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """As ``day_hour_counts``, from an existing ``host, day, hour, requests`` pre-aggregate."""
    return _cells_per_group(cells, rules).select(
        "grp", "institution", F.col("day").cast("int"), F.col("hour").cast("int"), "requests"
    )


def dense_day_hour_grid(counts: DataFrame) -> DataFrame:
    """Every hour of every day from each group's first to last active day; quiet hours are 0.

    A group has at most 31 x 24 cells, so its non-empty cells are gathered into one map (a size
    fixed by the calendar, not by the data) and the dense grid is generated from it by lookup.
    ``counts`` is read once: no join back to it, so its plan runs once.
    """
    keys = ["grp", "institution"]
    cell = F.col("day") * 100 + F.col("hour")
    per_group = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(cell.alias("k"), F.col("requests").alias("v")))).alias("cells"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    days = per_group.select(*keys, "cells", F.explode(F.sequence("first", "last")).alias("day"))
    grid = days.select(*keys, "cells", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.select(
        *keys,
        F.col("day").cast("int").alias("day"),
        F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.try_element_at("cells", cell), F.lit(0)).cast("bigint").alias("requests"),
    )


def day_hour_matrix(grid: DataFrame) -> DataFrame:
    """Wide grid: one row per group and hour, one column ``dNN`` per day of month (NULL outside range)."""
    days = list(range(1, 32))
    wide = grid.groupBy("grp", "institution", "hour").pivot("day", days).agg(F.sum("requests"))
    return wide.select(
        "grp", "institution", "hour", *[F.col(str(d)).cast("bigint").alias(f"d{d:02d}") for d in days]
    )


def active_days(counts: DataFrame) -> DataFrame:
    """``grp, institution, first_day, last_day, n_days, days`` from the non-empty cells."""
    agg = counts.groupBy("grp", "institution").agg(F.sort_array(F.collect_set("day")).alias("days"))
    return agg.select(
        "grp",
        "institution",
        F.element_at("days", 1).alias("first_day"),
        F.element_at("days", -1).alias("last_day"),
        F.size("days").alias("n_days"),
        "days",
    )


# --------------------------------------------------------------------------------------------
# Traffic summaries
# --------------------------------------------------------------------------------------------


def status_counts(logs: DataFrame) -> DataFrame:
    """``status, requests, bytes, no_bytes`` per reply code, NULL status included."""
    return logs.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("bytes").isNull()).alias("no_bytes"),
    )


def group_bytes(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, requests, bytes, no_bytes, hosts`` per group."""
    return (
        tag_host_groups(logs.select("host", "bytes"), rules)
        .groupBy("grp")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            F.count_if(F.col("bytes").isNull()).alias("no_bytes"),
            F.countDistinct("host").alias("hosts"),
        )
    )


def hourly_traffic(logs: DataFrame) -> DataFrame:
    """``log_date, hour, requests, hosts, bytes`` per calendar date and hour."""
    return (
        logs.filter(F.col("time").isNotNull())
        .groupBy(F.to_date("time").alias("log_date"), F.hour("time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("host").alias("hosts"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def daily_group_requests(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, log_date, requests`` per group and calendar date."""
    timed = logs.filter(F.col("time").isNotNull()).select("host", F.to_date("time").alias("log_date"))
    return tag_host_groups(timed, rules).groupBy("grp", "log_date").agg(F.count(F.lit(1)).alias("requests"))


def distinct_hosts_by_group(logs: DataFrame, rules: Sequence[GroupRule] = RANKING_RULES) -> DataFrame:
    """``grp, hosts, institutions``: exact distinct counts per group."""
    tagged = tag_host_groups(logs.select("host"), rules).distinct()
    return (
        tagged.withColumn("institution", group_institution(F.col("grp"), F.col("host"), rules))
        .groupBy("grp")
        .agg(F.count(F.lit(1)).alias("hosts"), F.countDistinct("institution").alias("institutions"))
    )


def request_path(request: Column) -> Column:
    """Second space-separated token of the request, NULL when there is none."""
    return F.try_element_at(F.split(request, " ", -1), F.lit(2))


RESOURCE_TYPES = ("html", "gif", "jpg")


def bytes_by_resource_type(logs: DataFrame) -> DataFrame:
    """``resource_type, requests, bytes``: traffic per file type of the path, its query text ignored."""
    path = F.lower(F.substring_index(request_path(F.col("request")), "?", 1))
    kind = F.lit("other")
    for name in RESOURCE_TYPES:
        kind = F.when(F.endswith(F.col("path"), F.lit(f".{name}")), F.lit(name)).otherwise(kind)
    typed = logs.select(path.alias("path"), "bytes").filter(F.col("path").isNotNull())
    return typed.groupBy(kind.alias("resource_type")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")
    )


VISIT_GAP_SECONDS = 1800


def visits(logs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``host, visit_start, visit_end, length_s, requests``: a host's requests split at idle gaps.

    Lines are first counted per host and second, so a busy second is one row from then on.
    """
    timed = logs.filter(F.col("host").isNotNull() & F.col("time").isNotNull())
    seconds = timed.groupBy("host", F.col("time").alias("visit_start")).agg(F.count(F.lit(1)).alias("requests"))
    return joined_visits(seconds.withColumn("visit_end", F.col("visit_start")), gap_seconds)


def joined_visits(spans: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits made of spans ``host, visit_start, visit_end, requests``, such as the visits of parts of a log.

    Spans may overlap.  Two of them belong to one visit if less than the gap lies between them, so
    it doesn't matter how a log was cut into parts.  Spans are chained within each host and day, so
    a proxy with a large share of the log is ordered day by day; the few visits per host and day
    are chained again across midnight.
    """
    ends = [F.col("visit_start").alias("first"), F.col("visit_end").alias("last")]
    by_day = _chained(spans.select("host", F.to_date("visit_start").alias("day"), *ends, "requests"), ["host", "day"], gap_seconds)
    return _chained(by_day, ["host"], gap_seconds).select(
        "host",
        F.col("first").alias("visit_start"),
        F.col("last").alias("visit_end"),
        _seconds_between("first", "last").alias("length_s"),
        "requests",
    )


def _seconds_between(start: str, end: str) -> Column:
    """Whole seconds of wall-clock time, whatever the session's time zone."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("bigint")


def _chained(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Merge spans ``first, last, requests`` that overlap or follow each other in less than the gap."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.withColumn("_before", F.max("last").over(earlier))
    starts = F.coalesce(_seconds_between("_before", "first") >= gap_seconds, F.lit(True))
    numbered = gaps.withColumn("_visit", F.sum(starts.cast("int")).over(in_order))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests")
    )


def concurrent_visits(spans: DataFrame) -> DataFrame:
    """``date, peak_visits, peak_time``: the most visits open in one second of each date, and the first such second.

    A visit is open from its start to its end, both included.  It is cut at midnight, so every date
    is swept on its own: starts add one, the seconds after ends take one away, and a running sum over
    the at most 86,400 seconds of the date counts the open visits.
    """
    dates = F.explode(F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))).alias("date")
    midnight = F.col("date").cast("timestamp_ntz")
    cut = spans.select("visit_start", "visit_end", dates).select(
        "date",
        F.greatest("visit_start", midnight).alias("start"),
        F.least(F.col("visit_end") + F.expr("interval 1 second"), midnight + F.expr("interval 1 day")).alias("after"),
    )
    steps = F.array(*[F.struct(F.col(c).alias("moment"), F.lit(step).alias("step")) for c, step in (("start", 1), ("after", -1))])
    changes = cut.select("date", F.inline(steps)).groupBy("date", "moment").agg(F.sum("step").alias("step"))
    open_visits = changes.withColumn("n", F.sum("step").over(Window.partitionBy("date").orderBy("moment")))
    first_peak = F.min_by("moment", F.struct(-F.col("n"), "moment"))
    return open_visits.groupBy("date").agg(F.max("n").alias("peak_visits"), first_peak.alias("peak_time"))


USUAL_SPREADS = 3


def unusual_hours(logs: DataFrame, spreads: float = USUAL_SPREADS) -> DataFrame:
    """``hour_start, requests, expected, spread``: hours with far more or fewer requests than their like.

    Every hour from the first to the last line is compared with all hours of its weekday and time of
    day, by median and median distance, which bursts and outages hardly move.  Hours without lines count 0.
    """
    hour = F.to_date("time").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("time"))
    counts = logs.filter(F.col("time").isNotNull()).groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("requests"))
    span = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).filter("first is not null")
    hours = span.select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    hours = hours.join(counts, "hour_start", "left").withColumn("requests", F.coalesce("requests", F.lit(0).cast("bigint")))

    alike = Window.partitionBy(F.dayofweek("hour_start"), F.hour("hour_start"))
    judged = hours.withColumn("expected", F.median("requests").over(alike))
    judged = judged.withColumn("_distance", F.abs(F.col("requests") - F.col("expected")))
    # 1.4826 median distances are one standard deviation of normally distributed counts.
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), 1.4826 * F.median("_distance").over(alike))
    judged = judged.withColumn("spread", spread).filter(F.col("_distance") > spreads * F.col("spread"))
    return judged.select("hour_start", "requests", "expected", "spread")


def visitor_retention(logs: DataFrame) -> DataFrame:
    """``first_date, days_later, hosts, share``: how many hosts return so many days after their first date."""
    timed = logs.filter(F.col("host").isNotNull() & F.col("time").isNotNull())
    dates = timed.select("host", F.to_date("time").alias("date")).distinct()
    first = F.min("date").over(Window.partitionBy("host"))
    counts = (
        dates.select(first.alias("first_date"), "date")
        .groupBy("first_date", F.date_diff("date", "first_date").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
    # Every host of a cohort is present on day 0, which is also the cohort's largest count.
    cohort = F.max("hosts").over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("hosts") / cohort)


def top_resources(logs: DataFrame, n: int = 20, status: int | None = None) -> DataFrame:
    """``rank, path, requests``: the n most requested paths, optionally for one reply code."""
    rows = logs if status is None else logs.filter(F.col("status") == F.lit(status))
    counts = (
        rows.select(request_path(F.col("request")).alias("path"))
        .filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    top = counts.orderBy(F.col("requests").desc(), F.col("path").asc()).limit(n)
    w = Window.orderBy(F.col("requests").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).alias("rank"), "path", "requests")
