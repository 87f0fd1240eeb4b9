"""Jobs on visits, returning visitors, searches, bursts of requests, and the click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import visits as ops
from weblens.operators.access import endpoint_outages as outages
from weblens.operators.parsing import parse_track_log
from weblens.plans.access import PARSED_ACCESS_LOG_SQL, access_log
from weblens.plans.traffic import PARSED_TRACK_LOG_SQL, track_log, track_store
from weblens.session import fresh_path
from weblens.sinks.clicks import load_clicks, read_clicks


def landing_page_report(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Where visits begin, and how many of them see no other page."""
    return ops.landing_pages(track_log(spark, root, keep_time=True), gap_minutes)


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the visitors who first came on a day came back on each later day."""
    return ops.visitor_retention(track_log(spark, root))


def search_term_report(spark: SparkSession, root: str) -> DataFrame:
    """What visitors search for, and how often a search leads on to another page."""
    return ops.search_terms(parse_track_log(track_store(spark, root), keep_referer=True))


def client_peak_load(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """The most requests that each client sent within a minute, to find floods and set rate limits."""
    return ops.client_peak_load(access_log(spark, root), seconds)


def load_click_table(spark: SparkSession, root: str, path: str | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Load the click log into a table stored by visit day, and return the table.

    Both folders are new ones under the shared folder by default; name existing
    tables to add to them.
    """
    path = path or fresh_path(spark, "clicks")
    load_clicks(track_store(spark, root), path, rejects_path or fresh_path(spark, "click-rejects"))
    return read_clicks(spark, path)


# ----------------------------------------------------------------- check SQL

TIME_FORM = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def endpoint_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each endpoint did nothing but fail, how many requests that cost, and when it answered again."""
    return outages(access_log(spark, root))


LANDING_PAGE_REPORT_SQL = f"""
WITH views AS (
  SELECT DISTINCT guid, url, TRY_CAST(track_time AS TIMESTAMP) AS ts FROM ({PARSED_TRACK_LOG_SQL})
  WHERE regexp_matches(url, '[^\\x00-\\x20]') AND regexp_full_match(track_time, {TIME_FORM})),
starts AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY guid ORDER BY ts, url) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS begins
  FROM views WHERE ts IS NOT NULL),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY guid ORDER BY ts, url) AS visit FROM starts),
visits AS (SELECT first(url ORDER BY ts, url) AS url, count(DISTINCT url) AS pages FROM numbered GROUP BY guid, visit)
SELECT url, count(*) AS visits, count(*) FILTER (WHERE pages = 1) AS single_page_visits,
       count(*) FILTER (WHERE pages = 1) / count(*) AS bounce_rate
FROM visits GROUP BY url
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (
  SELECT DISTINCT guid, TRY_CAST(day AS DATE) AS day FROM ({PARSED_TRACK_LOG_SQL})
  WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
firsts AS (SELECT guid, min(day) AS first FROM days GROUP BY guid),
sizes AS (SELECT first, count(*) AS size FROM firsts WHERE first IS NOT NULL GROUP BY first)
SELECT CAST(first AS VARCHAR) AS cohort_day, CAST(day - first AS INTEGER) AS days_later, count(*) AS visitors,
       count(*) / any_value(size) AS rate
FROM days JOIN firsts USING (guid) JOIN sizes USING (first) WHERE day IS NOT NULL GROUP BY first, day
"""

TERM_SQL = ("nullif(trim(url_decode(replace(regexp_extract('&' || regexp_extract({0}, '^[^#?]*\\?([^#]*)', 1), "
         "'&kw(=([^&]*))?(&|$)', 2), '+', ' '))), '')")

SEARCH_TERM_REPORT_SQL = f"""
WITH track AS (
  SELECT string_split(line, chr(9)) AS fields FROM track_lines
  WHERE regexp_matches(line, '[^\\x00-\\x20]') AND len(string_split(rtrim(line, chr(9)), chr(9))) >= 21),
terms AS (
  SELECT fields[2] AS url, fields[6] AS guid, {TERM_SQL.format('fields[2]')} AS searched,
         {TERM_SQL.format('fields[3]')} AS referred
  FROM track WHERE length(fields[18]) >= 10),
events AS (
  SELECT searched AS term, 1 AS search, guid, 0 AS click FROM terms
  UNION ALL
  SELECT referred, 0, NULL, CAST(searched IS NULL AND regexp_matches(url, '[^\\x00-\\x20]') AS INTEGER) FROM terms)
SELECT term, CAST(sum(search) AS BIGINT) AS searches, count(DISTINCT guid) AS visitors,
       CAST(sum(click) AS BIGINT) AS clicks
FROM events WHERE term IS NOT NULL GROUP BY term
"""

CLIENT_PEAK_LOAD_SQL = f"""
WITH requests AS (
  SELECT ip, CAST(epoch(try_strptime(substring(date_time, 1, 20), '%d/%b/%Y:%H:%M:%S')) AS BIGINT)
             - CAST(substring(date_time, 22, 1) || '1' AS BIGINT)
             * (3600 * CAST(substring(date_time, 23, 2) AS BIGINT) + 60 * CAST(substring(date_time, 25, 2) AS BIGINT))
             AS second
  FROM ({PARSED_ACCESS_LOG_SQL})
  WHERE regexp_full_match(date_time, '[0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}(:[0-9]{{2}}){{3}} [+-][0-9]{{4}}')),
spans AS (
  SELECT ip, second, count(*) OVER (PARTITION BY ip ORDER BY second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
  FROM requests WHERE second IS NOT NULL)
SELECT ip, max(n) AS peak_requests,
       strftime(make_timestamp(first(second ORDER BY n DESC, second) * 1000000), '%Y-%m-%d %H:%M:%S') AS peak_start
FROM spans GROUP BY ip
"""

LOAD_CLICK_TABLE_SQL = f"""
WITH lines AS (
  SELECT DISTINCT line, string_split(line, chr(9)) AS f FROM track_lines
  WHERE regexp_matches(line, '[^\\x00-\\x20]') AND len(string_split(rtrim(line, chr(9)), chr(9))) >= 21)
SELECT CAST(TRY_CAST(f[18] AS TIMESTAMP) AS DATE) AS day, TRY_CAST(f[18] AS TIMESTAMP) AS track_time,
       f[1] AS record_id, f[2] AS url, f[3] AS referer, f[6] AS guid, f[11] AS session_id, f[14] AS ip,
       f[19] AS end_user_id, coalesce(f[24], '') AS province_id, coalesce(f[25], '') AS city_id
FROM lines WHERE regexp_full_match(f[18], {TIME_FORM}) AND TRY_CAST(f[18] AS TIMESTAMP) IS NOT NULL
"""
