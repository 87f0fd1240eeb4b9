"""Jobs on the ways visitors take through the site: related items, steps, searches, important pages, unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import items, links, timeline
from weblens.operators.parsing import parse_track_log
from weblens.plans.traffic import PARSED_TRACK_LOG_SQL, track_log, track_store
from weblens.plans.visits import TERM_SQL, TIME_FORM
from weblens.session import fresh_path
from weblens.sinks import visitors


def related_items(spark: SparkSession, root: str) -> DataFrame:
    """For every item page, the ten others that most of its visitors viewed too, to recommend items."""
    return items.related_items(track_log(spark, root))


def visitors_in_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Add the click log to stored daily summaries, and estimate the visitors of every span of days from them alone.

    The summaries go to a new folder under the shared one by default; name an existing one to add to it.
    """
    path = path or fresh_path(spark, "daily-visitors")
    visitors.add_visitors(track_log(spark, root), path)
    return visitors.visitors_in_range(spark, path)


def item_search_context(spark: SparkSession, root: str) -> DataFrame:
    """Which search, if any, led a visitor to each item within a day."""
    return timeline.item_search_context(track_log(spark, root, keep_time=True))


def funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors go on from searching to a category list and then to an item page."""
    return timeline.funnel(track_log(spark, root, keep_time=True))


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    """Rank the pages by how much the ways visitors take lead to them."""
    return items.page_importance(parse_track_log(track_store(spark, root), keep_referer=True))


def traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Find hours with far more or fewer views than that hour of the day usually brings."""
    return timeline.traffic_anomalies(track_log(spark, root, keep_time=True))


# ----------------------------------------------------------------- check SQL


def visitor_identities(spark: SparkSession, root: str) -> DataFrame:
    """Which browsers belong to one person, by the accounts they share, to count people instead of browsers."""
    return links.visitor_identities(parse_track_log(track_store(spark, root), keep_account=True))


RELATED_ITEMS_SQL = f"""
WITH views AS (
  SELECT DISTINCT guid, url FROM ({PARSED_TRACK_LOG_SQL})
  WHERE contains(url, '/item/') AND regexp_matches(guid, '[^\\x00-\\x20]')),
pairs AS (
  SELECT a.url, b.url AS related_url, count(*) AS common_visitors
  FROM views a JOIN views b ON a.guid = b.guid AND a.url <> b.url GROUP BY ALL HAVING count(*) >= 2)
SELECT *, CAST(row_number() OVER (PARTITION BY url ORDER BY common_visitors DESC, related_url) AS INTEGER) AS position
FROM pairs QUALIFY position <= 10
"""

EXACT_VISITORS_IN_RANGE_SQL = f"""
WITH days AS (
  SELECT DISTINCT day, guid FROM ({PARSED_TRACK_LOG_SQL})
  WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(day AS DATE) IS NOT NULL),
spans AS (
  SELECT a.day AS first_day, b.day AS last_day
  FROM (SELECT DISTINCT day FROM days) a JOIN (SELECT DISTINCT day FROM days) b ON a.day <= b.day)
SELECT first_day, last_day, count(DISTINCT guid) AS visitors
FROM spans JOIN days ON day BETWEEN first_day AND last_day GROUP BY ALL
"""

_TIMED_VIEWS = f"""
  SELECT guid, url, TRY_CAST(track_time AS TIMESTAMP) AS ts FROM ({PARSED_TRACK_LOG_SQL})
  WHERE regexp_matches(url, '[^\\x00-\\x20]') AND regexp_full_match(track_time, {TIME_FORM})
    AND TRY_CAST(track_time AS TIMESTAMP) IS NOT NULL"""

ITEM_SEARCH_CONTEXT_SQL = f"""
WITH views AS (
  SELECT DISTINCT guid, url, ts, {TERM_SQL.format('url')} AS term
  FROM ({_TIMED_VIEWS}) WHERE regexp_matches(guid, '[^\\x00-\\x20]')),
searches AS (SELECT guid, ts, max(term) AS term FROM views WHERE term IS NOT NULL GROUP BY ALL),
found AS (
  SELECT v.guid, v.ts, v.url, s.term, date_diff('second', s.ts, v.ts) AS since
  FROM (SELECT * FROM views WHERE term IS NULL AND contains(url, '/item/')) v
  ASOF LEFT JOIN searches s ON v.guid = s.guid AND v.ts > s.ts)
SELECT guid, ts AS viewed_at, url, CASE WHEN since <= 86400 THEN term END AS term,
       CASE WHEN since <= 86400 THEN since END AS seconds_since
FROM found
"""

FUNNEL_REPORT_SQL = f"""
WITH views AS (SELECT DISTINCT guid, url, ts FROM ({_TIMED_VIEWS}) WHERE regexp_matches(guid, '[^\\x00-\\x20]')),
one AS (SELECT DISTINCT guid, ts AS begun, ts FROM views WHERE contains(url, '/s?')),
two AS (
  SELECT DISTINCT o.guid, begun, v.ts FROM one o JOIN views v ON o.guid = v.guid AND v.ts > o.ts AND contains(v.url, '/c/')
  WHERE v.ts <= begun + INTERVAL 7 DAY),
three AS (
  SELECT DISTINCT o.guid FROM two o JOIN views v ON o.guid = v.guid AND v.ts > o.ts AND contains(v.url, '/item/')
  WHERE v.ts <= begun + INTERVAL 7 DAY),
steps AS (
  SELECT 1 AS step, '/s?' AS page, count(DISTINCT guid) AS visitors FROM one
  UNION ALL SELECT 2, '/c/', count(DISTINCT guid) FROM two UNION ALL SELECT 3, '/item/', count(*) FROM three)
SELECT *, visitors / nullif(first_value(visitors) OVER (ORDER BY step), 0) AS rate FROM steps
"""

TRAFFIC_ANOMALIES_SQL = f"""
WITH hours AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS views FROM ({_TIMED_VIEWS}) GROUP BY ALL),
calendar AS (
  SELECT unnest(generate_series((SELECT min(hour) FROM hours), (SELECT max(hour) FROM hours), INTERVAL 1 HOUR)) AS hour),
filled AS (SELECT hour, coalesce(views, 0) AS views FROM calendar LEFT JOIN hours USING (hour)),
compared AS (
  SELECT a.hour, any_value(a.views) AS views, CASE WHEN count(b.hour) = 7 THEN median(b.views) END AS expected
  FROM filled a LEFT JOIN filled b ON b.hour IN (SELECT a.hour - to_days(i) FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS i))
  GROUP BY a.hour)
SELECT *, views > 2 * expected OR views * 2 < expected AS anomaly FROM compared WHERE views > 0 OR expected > 0
"""
