"""Jobs over the page-view table (table ``page_view_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.functions.sql import register_sql_functions
from weblens.operators import parsing
from weblens.operators import traffic as ops
from weblens.sources.tables import read_table


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page-view rows with the seven-column all-string schema."""
    return parsing.parse_page_views(read_table(spark, root, "page_view_lines"))


def parse_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page-view rows with the seven-column all-string schema; short lines are dropped."""
    return page_views(spark, root)


def top_sessions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most page views, ties broken by session id."""
    return ops.top_sessions(page_views(spark, root), k)


def city_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views and distinct sessions per city."""
    return ops.city_page_views(page_views(spark, root))


def top_referers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` referers that sent the most page views; empty referers are skipped."""
    return ops.top_referers(page_views(spark, root), k)


def daily_navigation_paths(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent referer -> url steps of each day, to map how visitors move."""
    return ops.daily_navigation_paths(page_views(spark, root), 10)


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per session: views, first and last readable track time and the seconds between them."""
    return ops.session_durations(page_views(spark, root))


_TOP_SESSIONS_STATEMENT = """
SELECT session_id, cnt, concat(session_id, ' -> ', CAST(cnt AS STRING)) AS line
FROM (SELECT session_id, count(*) AS cnt FROM tmp_page_view GROUP BY session_id)
ORDER BY cnt DESC, session_id
LIMIT {k}
"""


def top_sessions_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest sessions as formatted lines ``session -> n``, ranked in SQL.

    Parsed page views are registered as view ``tmp_page_view``, and the SQL
    functions (``toUpper`` among them) are registered for the statement.
    """
    register_sql_functions(spark)
    page_views(spark, root).createOrReplaceTempView("tmp_page_view")
    return spark.sql(_TOP_SESSIONS_STATEMENT.format(k=int(k)))


# ----------------------------------------------------------------- check SQL
# Results in portable SQL over the raw tables (DuckDB dialect), compared with
# the jobs by the test suite.

PARSED_PAGE_VIEWS_SQL = """
SELECT f[1] AS track_time, f[2] AS url, f[3] AS session_id, f[4] AS referer, f[5] AS ip,
       f[6] AS end_user_id, f[7] AS city_id
FROM (SELECT CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM page_view_lines)
WHERE len(f) >= 7
"""

_WITH_VIEWS = f"WITH views AS ({PARSED_PAGE_VIEWS_SQL})\n"

PARSE_PAGE_VIEWS_SQL = _WITH_VIEWS + "SELECT * FROM views"

TOP_SESSIONS_SQL = _WITH_VIEWS + """
SELECT session_id, count(*) AS cnt FROM views GROUP BY session_id
ORDER BY cnt DESC, session_id LIMIT 10
"""

CITY_PAGE_VIEWS_SQL = _WITH_VIEWS + """
SELECT city_id, count(*) AS views, count(DISTINCT session_id) AS sessions FROM views GROUP BY city_id
"""

TOP_REFERERS_SQL = _WITH_VIEWS + """
SELECT referer, count(*) AS cnt FROM views WHERE referer <> '' GROUP BY referer
ORDER BY cnt DESC, referer LIMIT 10
"""

DAILY_NAVIGATION_PATHS_SQL = _WITH_VIEWS + """
, steps AS (SELECT substring(track_time, 1, 10) AS day, referer, url, count(*) AS views FROM views
            WHERE referer <> '' AND length(track_time) >= 10 GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, referer, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, referer, url) AS rank FROM steps)
WHERE rank <= 10
"""

SESSION_DURATIONS_SQL = _WITH_VIEWS + """
SELECT session_id, count(*) AS views,
       strftime(min(try_strptime(track_time, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d %H:%M:%S') AS first_time,
       strftime(max(try_strptime(track_time, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d %H:%M:%S') AS last_time,
       CAST(epoch(max(try_strptime(track_time, '%Y-%m-%d %H:%M:%S')))
          - epoch(min(try_strptime(track_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS duration_sec
FROM views GROUP BY session_id
"""

TOP_SESSIONS_REPORT_SQL = _WITH_VIEWS + """
SELECT session_id, count(*) AS cnt, session_id || ' -> ' || CAST(count(*) AS VARCHAR) AS line
FROM views GROUP BY session_id ORDER BY cnt DESC, session_id LIMIT 10
"""
