"""Jobs over the web-server access log (table ``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.operators import access as ops
from weblens.operators.parsing import access_line_is_valid, parse_access_log as parse
from weblens.session import fresh_path
from weblens.sources.catalog import materialize, query_view, sql_view
from weblens.sources.tables import read_table


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw access log lines with their ``source`` file."""
    return read_table(spark, root, "access_lines")


def access_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed request rows: ``source`` and the nine log fields."""
    return parse(access_lines(spark, root))


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows of every line that fits the log grammar; other lines are dropped."""
    return access_log(spark, root)


def valid_access_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines (with ``source``) that parse; every other line is dropped."""
    return access_lines(spark, root).where(access_line_is_valid("line"))


def content_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total, count, truncated average, minimum and maximum content size over parsed requests."""
    return ops.content_size_stats(access_log(spark, root))


def response_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per response status code."""
    return ops.response_code_counts(access_log(spark, root))


def frequent_ips(spark: SparkSession, root: str, min_hits: int = 20) -> DataFrame:
    """Clients with at least ``min_hits`` requests, with their request counts."""
    return ops.frequent_ips(access_log(spark, root), min_hits)


def top_endpoints(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested endpoints, ties broken by endpoint ascending."""
    return ops.top_endpoints(access_log(spark, root), k)


def endpoint_bytes_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten endpoints that served the most bytes, with their request counts."""
    return ops.endpoint_bytes_top(access_log(spark, root), 10)


def daily_access_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and distinct clients per calendar day of the log's date-time."""
    return ops.daily_access_volume(access_log(spark, root))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per calendar day and status code."""
    return ops.daily_status_counts(access_log(spark, root))


def client_top3_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Every client's request count and its three most requested endpoints."""
    return ops.client_top_endpoints(access_log(spark, root), 3)


def endpoint_error_rate(spark: SparkSession, root: str, min_requests: int = 1) -> DataFrame:
    """Requests, server errors and error share per endpoint, to spot failing pages."""
    return ops.endpoint_error_rate(access_log(spark, root), min_requests)


def hourly_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour of day and status class, to see when errors and redirects happen."""
    return ops.hourly_status_mix(access_log(spark, root))


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct clients (HyperLogLog++, about 1% error)."""
    return ops.approx_distinct_clients(access_log(spark, root))


def approx_content_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of content size."""
    return ops.approx_content_size_quantiles(access_log(spark, root))


def access_reject_summary(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Lines, parsed lines and rejected lines per log file.

    The rejected lines themselves are written with their source to
    ``rejects_path`` (a new folder under the shared folder by default) for
    inspection.
    """
    lines = access_lines(spark, root)
    path = rejects_path or fresh_path(spark, "access-rejects")
    lines.where(~access_line_is_valid("line")).select("source", "line") \
        .write.mode("errorifexists").parquet(path)
    rejects = spark.read.schema("source STRING, line STRING").parquet(path)
    return ops.reject_summary(lines.select("source"), rejects.select("source"), "source")


def crawler_share(spark: SparkSession, root: str, suffix: str = ".bots.example") -> DataFrame:
    """Per day, the share of requests and bytes from clients whose host name marks them as crawlers."""
    return ops.crawler_share(access_log(spark, root), suffix)


# ------------------------------------------------------------------ reports

def access_report(spark: SparkSession, root: str, codes: int = 5, min_hits: int = 20,
                  clients: int = 10, endpoints: int = 5) -> DataFrame:
    """The access report as ``(section, item, value)`` rows, from one parse.

    Sections: the parsed line count; the content size average (truncated),
    minimum and maximum; the ``codes`` smallest status codes with their
    counts; up to ``clients`` clients, smallest first, among those with at
    least ``min_hits`` requests; and the ``endpoints`` most requested
    endpoints.

    The plan is one pipeline: the log is scanned and parsed once, a single
    grouping-sets aggregation counts requests overall, per code, per client
    and per endpoint (partially, before its shuffle), and a window ranks the
    rows of each section.  The window keeps only the first rows of every
    section on each partition before it shuffles, so a section never sends
    more than its limit per partition to one task.
    """
    log = access_log(spark, root)
    agg = spark.sql("""
        SELECT grouping_id(response_code, ip, endpoint) AS gid, response_code, ip, endpoint,
               count(*) AS cnt, sum(CAST(content_size AS DECIMAL(20,0))) AS total, min(content_size) AS lo,
               max(content_size) AS hi
        FROM {log}
        GROUP BY GROUPING SETS ((), (response_code), (ip), (endpoint))
        UNION ALL  -- grouping sets give no overall row when nothing parses; this one ranks behind it
        SELECT 7, NULL, NULL, NULL, 0, NULL, NULL, NULL
    """, log=log)
    # grouping_id bits are (response_code, ip, endpoint), 1 = rolled up.
    overall, by_code, by_ip, by_endpoint = 7, 3, 5, 6
    gid = F.col("gid")
    limit = (F.when(gid == by_code, codes).when(gid == by_ip, clients)
             .when(gid == by_endpoint, endpoints).otherwise(1))
    # One ordering serves every section: endpoints by count descending, then
    # codes (three digits, zero-padded so text order is numeric order),
    # clients and endpoints by their text.
    first_key = F.when(gid.isin(by_endpoint, overall), -F.col("cnt")).otherwise(F.lit(0))
    second_key = F.coalesce(F.lpad(F.col("response_code").cast("string"), 3, "0"), F.col("ip"), F.col("endpoint"))
    window = Window.partitionBy("gid").orderBy(first_key, second_key)
    ranked = (
        agg.where((gid != by_ip) | (F.col("cnt") >= min_hits))
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= max(codes, clients, endpoints, 1))
        .where(F.col("rank") <= limit)
    )

    def item(section: str, name, value):
        return F.struct(F.lit(section).alias("section"), F.lit(name).cast("string").alias("item")
                        if isinstance(name, str) else name.cast("string").alias("item"),
                        value.cast("bigint").alias("value"))

    rows = (
        F.when(gid == overall, F.array(
            item("count", "parsed", F.col("cnt")),
            item("content_size", "avg", F.when(F.col("cnt") > 0, F.expr("total div cnt"))),
            item("content_size", "min", F.col("lo")),
            item("content_size", "max", F.col("hi")),
        ))
        .when(gid == by_code, F.array(item("response_code", F.col("response_code"), F.col("cnt"))))
        .when(gid == by_ip, F.array(item("ip", F.col("ip"), F.col("cnt"))))
        .otherwise(F.array(item("endpoint", F.col("endpoint"), F.col("cnt"))))
    )
    return ranked.select(F.inline(rows))


ACCESS_REPORT_SQL_STATEMENTS = {
    "content_size": """
        SELECT 'content_size' AS section, item, value FROM (
          SELECT CASE WHEN count(*) > 0 THEN sum(CAST(content_size AS DECIMAL(20,0))) div count(*) END AS avg,
                 min(content_size) AS min, max(content_size) AS max FROM access_log)
        LATERAL VIEW stack(3, 'avg', avg, 'min', min, 'max', max) s AS item, value""",
    "response_code": """
        SELECT 'response_code' AS section, CAST(response_code AS STRING) AS item, count(*) AS value
        FROM access_log GROUP BY response_code ORDER BY response_code LIMIT 10""",
    "ip": """
        SELECT 'ip' AS section, ip AS item, count(*) AS value
        FROM access_log GROUP BY ip HAVING count(*) > 10 ORDER BY ip LIMIT 10""",
    "endpoint": """
        SELECT 'endpoint' AS section, endpoint AS item, count(*) AS value
        FROM access_log GROUP BY endpoint ORDER BY value DESC, endpoint LIMIT 10""",
}


def access_report_sql(spark: SparkSession, root: str) -> DataFrame:
    """The SQL form of the access report, over cached view ``access_log``.

    Sections: content size average (truncated), minimum and maximum; the ten
    smallest status codes; up to ten clients with more than ten requests,
    smallest first; the ten most requested endpoints.  Each section is one SQL
    statement; the small result is materialized before the cache is released.
    """
    columns = ["ip", "response_code", "endpoint", "content_size"]
    with sql_view(access_log(spark, root).select(columns), "access_log", cache=True) as session:
        sections = [session.sql(sql) for sql in ACCESS_REPORT_SQL_STATEMENTS.values()]
        report = sections[0]
        for section in sections[1:]:
            report = report.unionByName(section)
        return materialize(report.select("section", "item", F.col("value").cast("bigint")))


def access_sql_view(spark: SparkSession, root: str,
                    sql: str = "SELECT response_code, count(*) AS cnt FROM access_log "
                               "GROUP BY response_code",
                    name: str = "access_log", cache: bool = False) -> DataFrame:
    """Answer caller-supplied SQL over the parsed access log registered as view ``name``.

    Without ``cache`` the answer stays lazy.  With ``cache`` the parsed rows
    are cached while the answer is computed, and the answer is materialized
    before the cache is released.
    """
    return query_view(access_log(spark, root), name, sql, cache)


# ----------------------------------------------------------------- check SQL
# Each job's result stated in portable SQL over the raw tables (DuckDB
# dialect, RE2 regular expressions); the test suite compares the jobs with
# them.  Java's \s is spelled out because RE2's \s lacks the vertical tab.

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_ACCESS_RE2 = (
    f'^({_NWS}+) ({_NWS}+) ({_NWS}+) \\[([\\w:/]+{_WS}[+-]\\d{{4}})\\] '
    f'"({_NWS}+) ({_NWS}+) ({_NWS}+)" (\\d{{3}}) (\\d+)'
)

PARSED_ACCESS_LOG_SQL = f"""
SELECT source, g.ip, g.client_ident, g.user_id, g.date_time, g.method, g.endpoint, g.protocol,
       CAST(g.response_code AS INTEGER) AS response_code,
       TRY_CAST(g.content_size AS BIGINT) AS content_size
FROM (SELECT source, regexp_extract(line, '{_ACCESS_RE2}',
        ['ip', 'client_ident', 'user_id', 'date_time', 'method', 'endpoint', 'protocol',
         'response_code', 'content_size']) AS g
      FROM access_lines WHERE regexp_matches(line, '{_ACCESS_RE2}'))
WHERE TRY_CAST(g.content_size AS BIGINT) IS NOT NULL
"""

VALID_ACCESS_LINES_SQL = f"""
SELECT source, line FROM access_lines
WHERE regexp_matches(line, '{_ACCESS_RE2}')
  AND TRY_CAST(regexp_extract(line, '{_ACCESS_RE2}', 9) AS BIGINT) IS NOT NULL
"""

_WITH_LOG = f"WITH access_log AS ({PARSED_ACCESS_LOG_SQL})\n"
_ACCESS_DAY = "strftime(try_strptime(split_part(date_time, ':', 1), '%d/%b/%Y'), '%Y-%m-%d')"

CONTENT_SIZE_STATS_SQL = _WITH_LOG + """
SELECT CAST(sum(content_size) AS BIGINT) AS total_size, count(*) AS cnt,
       CASE WHEN count(*) > 0 THEN CAST(sum(content_size) AS BIGINT) // count(*) END AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size
FROM access_log
"""

RESPONSE_CODE_COUNTS_SQL = _WITH_LOG + """
SELECT response_code, count(*) AS cnt FROM access_log GROUP BY response_code
"""

FREQUENT_IPS_SQL = _WITH_LOG + """
SELECT ip, count(*) AS cnt FROM access_log GROUP BY ip HAVING count(*) >= 20
"""

TOP_ENDPOINTS_SQL = _WITH_LOG + """
SELECT endpoint, count(*) AS cnt FROM access_log GROUP BY endpoint
ORDER BY cnt DESC, endpoint LIMIT 5
"""

ENDPOINT_BYTES_TOP10_SQL = _WITH_LOG + """
SELECT endpoint, CAST(sum(content_size) AS BIGINT) AS total_size, count(*) AS requests
FROM access_log GROUP BY endpoint ORDER BY total_size DESC, endpoint LIMIT 10
"""

ACCESS_REJECT_SUMMARY_SQL = f"""
WITH flagged AS (
  SELECT source, regexp_matches(line, '{_ACCESS_RE2}')
     AND TRY_CAST(regexp_extract(line, '{_ACCESS_RE2}', 9) AS BIGINT) IS NOT NULL AS ok
  FROM access_lines)
SELECT source, count(*) AS total, count(*) FILTER (WHERE ok) AS parsed,
       count(*) FILTER (WHERE NOT ok) AS rejected
FROM flagged GROUP BY source
"""

DAILY_ACCESS_VOLUME_SQL = _WITH_LOG + f"""
SELECT {_ACCESS_DAY} AS day, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes,
       count(DISTINCT ip) AS clients
FROM access_log GROUP BY day
"""

DAILY_STATUS_COUNTS_SQL = _WITH_LOG + f"""
SELECT {_ACCESS_DAY} AS day, response_code, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS bytes
FROM access_log GROUP BY day, response_code
"""

CLIENT_TOP3_ENDPOINTS_SQL = _WITH_LOG + """
, pairs AS (SELECT ip, endpoint, count(*) AS cnt FROM access_log GROUP BY ip, endpoint)
SELECT ip, CAST(sum(cnt) AS BIGINT) AS requests,
       list_slice(list(endpoint ORDER BY cnt DESC, endpoint), 1, 3) AS top_endpoints
FROM pairs GROUP BY ip
"""

ACCESS_REPORT_SQL = _WITH_LOG + """
, overall AS (SELECT count(*) AS cnt, CAST(sum(content_size) AS BIGINT) AS total,
                     min(content_size) AS lo, max(content_size) AS hi FROM access_log)
SELECT 'count' AS section, 'parsed' AS item, cnt AS value FROM overall
UNION ALL SELECT 'content_size', 'avg', CASE WHEN cnt > 0 THEN total // cnt END FROM overall
UNION ALL SELECT 'content_size', 'min', lo FROM overall
UNION ALL SELECT 'content_size', 'max', hi FROM overall
UNION ALL (SELECT 'response_code', CAST(response_code AS VARCHAR), count(*) FROM access_log
           GROUP BY response_code ORDER BY response_code LIMIT 5)
UNION ALL (SELECT 'ip', ip, count(*) FROM access_log GROUP BY ip HAVING count(*) >= 20
           ORDER BY ip LIMIT 10)
UNION ALL (SELECT 'endpoint', endpoint, count(*) AS n FROM access_log GROUP BY endpoint
           ORDER BY n DESC, endpoint LIMIT 5)
"""

ACCESS_REPORT_SQL_SQL = _WITH_LOG + """
, overall AS (SELECT count(*) AS cnt, CAST(sum(content_size) AS BIGINT) AS total,
                     min(content_size) AS lo, max(content_size) AS hi FROM access_log)
SELECT 'content_size' AS section, 'avg' AS item, CASE WHEN cnt > 0 THEN total // cnt END AS value
FROM overall
UNION ALL SELECT 'content_size', 'min', lo FROM overall
UNION ALL SELECT 'content_size', 'max', hi FROM overall
UNION ALL (SELECT 'response_code', CAST(response_code AS VARCHAR), count(*) FROM access_log
           GROUP BY response_code ORDER BY response_code LIMIT 10)
UNION ALL (SELECT 'ip', ip, count(*) FROM access_log GROUP BY ip HAVING count(*) > 10
           ORDER BY ip LIMIT 10)
UNION ALL (SELECT 'endpoint', endpoint, count(*) AS n FROM access_log GROUP BY endpoint
           ORDER BY n DESC, endpoint LIMIT 10)
"""

ENDPOINT_ERROR_RATE_SQL = _WITH_LOG + """
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS errors,
       (count(*) FILTER (WHERE response_code BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM access_log GROUP BY endpoint
"""

HOURLY_STATUS_MIX_SQL = _WITH_LOG + """
SELECT nullif(regexp_extract(date_time, '^[^:]*:([0-9]{2}):', 1), '') AS hour,
       CAST(response_code // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS requests
FROM access_log GROUP BY ALL
"""
