"""Jobs over the click log (table ``track_lines``, the ``ds``/``hour`` store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.columns import format_tuple
from weblens.operators import parsing
from weblens.operators import traffic as ops
from weblens.operators.ranking import count_and_any
from weblens.session import fresh_path
from weblens.sources.catalog import materialize
from weblens.sinks.text import write_text
from weblens.sources.tables import table_path
from weblens.sources.text import scan_text, scan_track_store


def track_store(spark: SparkSession, root: str, **partitions) -> DataFrame:
    """Raw click lines with their ``ds`` and ``hour`` partitions, optionally restricted."""
    return scan_track_store(spark, table_path(root, "track_lines"), **partitions)


def track_log(spark: SparkSession, root: str, keep_time: bool = False) -> DataFrame:
    """Parsed click rows: ``ds, hour, day, url, guid``."""
    return parsing.parse_track_log(track_store(spark, root), keep_time=keep_time)


def non_blank_track_lines(spark: SparkSession, root: str) -> DataFrame:
    """Click lines that are not blank, with their partitions."""
    return parsing.non_blank_lines(track_store(spark, root)).select("ds", "hour", "line")


def complete_track_lines(spark: SparkSession, root: str, n: int = parsing.TRACK_MIN_FIELDS) -> DataFrame:
    """Non-blank click lines with at least ``n`` fields once trailing empty fields go."""
    return parsing.complete_track_lines(track_store(spark, root), n).select("ds", "hour", "line")


def track_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every click line with its tab-separated fields (trailing empty fields dropped) and their number."""
    return parsing.track_fields(track_store(spark, root)).select("ds", "hour", "line", "fields", "n_fields")


def parse_track_log(spark: SparkSession, root: str) -> DataFrame:
    """Day, url and visitor of every usable click record, with its partitions."""
    return track_log(spark, root)


def daily_pv(spark: SparkSession, root: str) -> DataFrame:
    """Page views per day (records with a non-blank url)."""
    return ops.daily_pv(track_log(spark, root))


def daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Exact unique visitors per day, the empty guid counting as one visitor."""
    return ops.daily_uv(track_log(spark, root))


def distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The distinct day and visitor pairs of the click log."""
    return ops.distinct_visitors(track_log(spark, root))


def pv_uv_join(spark: SparkSession, root: str) -> DataFrame:
    """Daily PV joined to daily UV on the day, from one scan and one aggregation."""
    return ops.pv_uv_join_daily(ops.daily_pv_uv(track_log(spark, root)))


def pv_uv_union(spark: SparkSession, root: str) -> DataFrame:
    """Daily PV rows labelled 'pv' and daily UV rows labelled 'uv', from one scan and one aggregation."""
    return ops.pv_uv_union_daily(ops.daily_pv_uv(track_log(spark, root)))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique visitors per day and hour of the track time."""
    return ops.hourly_traffic(track_log(spark, root, keep_time=True))


def second_hop_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day, visitors with a page view, those with two or more, and their ratio."""
    return ops.second_hop_rate(track_log(spark, root))


def daily_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed urls of each day, ranked."""
    return ops.daily_top_urls(track_log(spark, root), 10)


def approx_daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Approximate unique visitors per day, for days too large to count exactly."""
    return ops.approx_daily_uv(track_log(spark, root))


def track_reject_summary(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Per arrival day ``ds``: records that arrived, were blank, short, undated or parsed.

    Rejected records are written with their partition and reason to
    ``rejects_path`` (a new folder under the shared folder by default).
    """
    store = track_store(spark, root)
    path = rejects_path or fresh_path(spark, "track-rejects")
    store.withColumn("status", parsing.track_status("line")).where(F.col("status") != "parsed") \
        .select("ds", "hour", "status", "line").write.mode("errorifexists").parquet(path)
    rejects = spark.read.schema("ds STRING, hour STRING, status STRING, line STRING").parquet(path)
    # The record checks ran once, for the rejects; the totals read only ds.
    totals = store.groupBy("ds").agg(F.count("*").alias("total"))
    reasons = ("blank", "short", "undated")
    rejected = rejects.groupBy("ds").agg(*[F.count_if(F.col("status") == r).alias(r) for r in reasons])
    joined = totals.join(rejected, "ds", "left").fillna(0, subset=list(reasons))
    return joined.select("ds", "total", *reasons,
                         (F.col("total") - sum(F.col(r) for r in reasons)).alias("parsed"))


TRAFFIC_LINE = ("day", ("pv", "uv"))


def _export(df: DataFrame, path: str) -> DataFrame:
    """Materialize a small result, then save it as tuple text ``(day,(pv,uv))``."""
    result = materialize(df)
    write_text(result, path, format_tuple(*TRAFFIC_LINE))
    return result


def daily_traffic(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Daily PV and UV from the raw click store, saved as text lines ``(day,(pv,uv))``.

    The day comes from the record's track time, never from ``ds``.  Only days
    with page views are kept.  The text goes to ``out_path``, a new folder
    (by default under the shared folder); an existing folder fails the job.
    """
    return _export(ops.daily_traffic(track_log(spark, root)), out_path or fresh_path(spark, "daily-traffic"))


def tuple_text_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save the daily traffic rows as tuple text in a new folder and read the lines back."""
    path = out_path or fresh_path(spark, "tuple-text")
    write_text(ops.daily_traffic(track_log(spark, root)), path, format_tuple(*TRAFFIC_LINE))
    return scan_text(spark, path)


def partition_summary(spark: SparkSession, root: str, ds: str = "20240315", hour: str = "18") -> DataFrame:
    """Line count and one line of a single ``ds``/``hour`` partition.

    Only that partition is read: partition filters prune folders of a
    partitioned store, and are pushed to the Parquet reader otherwise.
    """
    part = count_and_any(track_store(spark, root, ds=ds, hour=hour), "line")
    return part.select(F.lit(ds).alias("ds"), F.lit(hour).alias("hour"), "cnt", "line")


def track_partition_scan(spark: SparkSession, root: str, ds_from: str = "20240301",
                         ds_to: str = "20240307", hour_from: str = "08",
                         hour_to: str = "17") -> DataFrame:
    """Raw lines of the partitions in an inclusive ``ds`` and ``hour`` range."""
    return track_store(spark, root, ds_range=(ds_from, ds_to), hour_range=(hour_from, hour_to)) \
        .select("line", "ds", "hour")


# ----------------------------------------------------------------- check SQL
# Each job's result in portable SQL over the raw tables (DuckDB dialect);
# the test suite compares the jobs with them.  Lists are 1-based there, so
# field 17 is fields[18].

_TRACK_FIELDS = (
    "CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END"
)
_NOT_BLANK = "regexp_matches({0}, '[^\\x00-\\x20]')"

TRACK_FIELDS_SQL = f"""
SELECT ds, hour, line, {_TRACK_FIELDS} AS fields, CAST(len({_TRACK_FIELDS}) AS INTEGER) AS n_fields
FROM track_lines
"""

NON_BLANK_TRACK_LINES_SQL = f"""
SELECT ds, hour, line FROM track_lines WHERE {_NOT_BLANK.format('line')}
"""

COMPLETE_TRACK_LINES_SQL = f"""
SELECT ds, hour, line FROM track_lines
WHERE {_NOT_BLANK.format('line')} AND len({_TRACK_FIELDS}) >= 21
"""

PARSED_TRACK_LOG_SQL = f"""
SELECT ds, hour, substring(fields[18], 1, 10) AS day, fields[2] AS url, fields[6] AS guid,
       fields[18] AS track_time
FROM (SELECT ds, hour, line, {_TRACK_FIELDS} AS fields FROM track_lines)
WHERE {_NOT_BLANK.format('line')} AND len(fields) >= 21 AND length(fields[18]) >= 10
"""

_WITH_TRACK = f"WITH track AS ({PARSED_TRACK_LOG_SQL})\n"
_VIEW = _NOT_BLANK.format("url")

PARSE_TRACK_LOG_SQL = _WITH_TRACK + "SELECT ds, hour, day, url, guid FROM track"

DAILY_PV_SQL = _WITH_TRACK + f"SELECT day, count(*) AS pv FROM track WHERE {_VIEW} GROUP BY day"

DISTINCT_VISITORS_SQL = _WITH_TRACK + "SELECT DISTINCT day, guid FROM track"

DAILY_UV_SQL = _WITH_TRACK + "SELECT day, count(DISTINCT guid) AS uv FROM track GROUP BY day"

DAILY_TRAFFIC_SQL = _WITH_TRACK + f"""
SELECT day, count(*) FILTER (WHERE {_VIEW}) AS pv, count(DISTINCT guid) AS uv
FROM track GROUP BY day HAVING count(*) FILTER (WHERE {_VIEW}) > 0
"""

PV_UV_JOIN_SQL = DAILY_TRAFFIC_SQL

PV_UV_UNION_SQL = _WITH_TRACK + f"""
SELECT day, 'pv' AS metric, count(*) AS cnt FROM track WHERE {_VIEW} GROUP BY day
UNION ALL
SELECT day, 'uv' AS metric, count(DISTINCT guid) AS cnt FROM track GROUP BY day
"""

TUPLE_TEXT_EXPORT_SQL = f"""
SELECT '(' || day || ',(' || CAST(pv AS VARCHAR) || ',' || CAST(uv AS VARCHAR) || '))' AS line
FROM ({DAILY_TRAFFIC_SQL})
"""

TRACK_REJECT_SUMMARY_SQL = f"""
WITH f AS (SELECT ds, line, {_TRACK_FIELDS} AS fields FROM track_lines),
s AS (SELECT ds, CASE WHEN line IS NULL OR NOT {_NOT_BLANK.format('line')} THEN 'blank'
                      WHEN len(fields) < 21 THEN 'short'
                      WHEN length(fields[18]) < 10 THEN 'undated' ELSE 'parsed' END AS status
      FROM f)
SELECT ds, count(*) AS total, count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'short') AS short,
       count(*) FILTER (WHERE status = 'undated') AS undated,
       count(*) FILTER (WHERE status = 'parsed') AS parsed
FROM s GROUP BY ds
"""

HOURLY_TRAFFIC_SQL = _WITH_TRACK + f"""
SELECT day, CASE WHEN length(track_time) >= 13 THEN substring(track_time, 12, 2) END AS hour,
       count(*) FILTER (WHERE {_VIEW}) AS pv, count(DISTINCT guid) AS uv
FROM track GROUP BY ALL
"""

SECOND_HOP_RATE_SQL = _WITH_TRACK + f"""
, views AS (SELECT day, guid, count(*) AS views FROM track WHERE {_VIEW} GROUP BY day, guid)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE views >= 2) AS multi_visitors,
       (count(*) FILTER (WHERE views >= 2)) / count(*) AS rate
FROM views GROUP BY day
"""

DAILY_TOP_URLS_SQL = _WITH_TRACK + f"""
, counts AS (SELECT day, url, count(*) AS pv FROM track WHERE {_VIEW} GROUP BY day, url)
SELECT day, CAST(rank AS INTEGER) AS rank, url, pv FROM (
  SELECT day, url, pv, row_number() OVER (PARTITION BY day ORDER BY pv DESC, url) AS rank
  FROM counts)
WHERE rank <= 10
"""

TRACK_PARTITION_SCAN_SQL = """
SELECT line, ds, hour FROM track_lines
WHERE ds BETWEEN '20240301' AND '20240307' AND hour BETWEEN '08' AND '17'
"""
