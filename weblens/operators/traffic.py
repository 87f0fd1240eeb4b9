"""Click-stream metrics: page views (PV), unique visitors (UV) and their breakdowns.

Rows come from :func:`weblens.operators.parsing.parse_track_log`.  A page view
is a row whose url is not blank; a visitor is a distinct ``guid`` among all
rows of the day, blank url or not, the empty guid included.  Distinct counts
are exact: Spark first deduplicates ``(day, guid)`` pairs with partial
aggregation, then counts per day, so the per-day work is spread over
``(day, guid)`` hash partitions even when one visitor is a busy bot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.columns import is_blank
from weblens.operators.parsing import local_time
from weblens.operators.ranking import top_k


def _is_view():
    """A page view is a row whose url is not blank."""
    return ~is_blank("url")


def daily_pv(track: DataFrame) -> DataFrame:
    """Page views per day; days without a page view are absent."""
    return track.where(_is_view()).groupBy("day").agg(F.count("*").alias("pv"))


def distinct_visitors(track: DataFrame) -> DataFrame:
    """Distinct ``(day, guid)`` pairs."""
    return track.select("day", "guid").distinct()


def daily_uv(track: DataFrame) -> DataFrame:
    """Exact distinct visitors per day."""
    return track.groupBy("day").agg(F.count_distinct("guid").alias("uv"))


def daily_pv_uv(track: DataFrame) -> DataFrame:
    """PV (possibly 0) and UV of every day with a visitor, in one aggregation."""
    return track.groupBy("day").agg(F.count_if(_is_view()).alias("pv"), F.count_distinct("guid").alias("uv"))


def pv_uv_join_daily(daily: DataFrame) -> DataFrame:
    """The inner join of daily PV and UV, from :func:`daily_pv_uv` rows.

    Every day of ``daily`` has visitors, and it has a PV row exactly when
    ``pv > 0``, so the join keeps those days.  Reading both sides from one
    aggregation scans the click log once instead of twice.
    """
    return daily.where(F.col("pv") > 0).select("day", "pv", "uv")


def pv_uv_union_daily(daily: DataFrame) -> DataFrame:
    """The labelled union of daily PV and UV, from :func:`daily_pv_uv` rows.

    Each day gives its 'uv' row and, when it has page views, its 'pv' row.
    """
    rows = F.filter(
        F.array(
            F.struct(F.lit("pv").alias("metric"), F.when(F.col("pv") > 0, F.col("pv")).alias("cnt")),
            F.struct(F.lit("uv").alias("metric"), F.col("uv").alias("cnt")),
        ),
        lambda r: r["cnt"].isNotNull(),
    )
    return daily.select("day", F.inline(rows))


def pv_uv_join(pv: DataFrame, uv: DataFrame) -> DataFrame:
    """Inner join of daily PV and UV on the day; days without page views drop out."""
    return pv.join(uv, "day", "inner").select("day", "pv", "uv")


def pv_uv_union(pv: DataFrame, uv: DataFrame) -> DataFrame:
    """Daily PV rows labelled 'pv' stacked on daily UV rows labelled 'uv'."""
    return (
        pv.select("day", F.lit("pv").alias("metric"), F.col("pv").alias("cnt"))
        .unionByName(uv.select("day", F.lit("uv").alias("metric"), F.col("uv").alias("cnt")))
    )


def daily_traffic(track: DataFrame) -> DataFrame:
    """PV and UV per day in one aggregation, for days with at least one page view.

    Equal to :func:`pv_uv_join` of :func:`daily_pv` and :func:`daily_uv`, with
    one scan and one shuffle instead of two aggregations and a join.
    """
    return pv_uv_join_daily(daily_pv_uv(track))


def hourly_traffic(track: DataFrame) -> DataFrame:
    """PV (possibly 0) and UV per day and hour of the track time.

    ``track`` needs ``track_time``; the hour is its characters 12-13 when it
    has at least 13 characters, else NULL.
    """
    hour = F.when(F.length("track_time") >= 13, F.substring("track_time", 12, 2))
    return track.groupBy("day", hour.alias("hour")).agg(
        F.count_if(_is_view()).alias("pv"), F.count_distinct("guid").alias("uv"))


def second_hop_rate(track: DataFrame) -> DataFrame:
    """Per day, visitors with a page view, those with at least two, and their ratio."""
    views = track.where(_is_view()).groupBy("day", "guid").agg(F.count("*").alias("views"))
    return views.groupBy("day").agg(
        F.count("*").alias("visitors"),
        F.count_if(F.col("views") >= 2).alias("multi_visitors"),
    ).withColumn("rate", F.col("multi_visitors") / F.col("visitors"))


def daily_top_urls(track: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed urls of each day, ranked 1..n, ties by url ascending."""
    counts = track.where(_is_view()).groupBy("day", "url").agg(F.count("*").alias("pv"))
    window = Window.partitionBy("day").orderBy(F.col("pv").desc(), F.col("url").asc())
    return (
        counts.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= n)
        .select("day", "rank", "url", "pv")
    )


def approx_daily_uv(track: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day, for days too large to count exactly."""
    return track.groupBy("day").agg(F.approx_count_distinct("guid", rsd).alias("uv_approx"))


# ------------------------------------------------------------ page-view table

def daily_navigation_paths(views: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent referer -> url steps of each day, ranked 1..n.

    The day is the first ten characters of the track time; views without a
    referer or with a track time shorter than ten characters are left out.
    Steps are counted with partial aggregation, and each day keeps its best
    ``n`` through a per-partition group limit, so a popular day or page never
    sends more than ``n`` candidates per partition to one task.  Ties go to the
    smaller referer, then the smaller url.
    """
    day = F.when(F.length("track_time") >= 10, F.substring("track_time", 1, 10))
    steps = (
        views.where(F.col("referer") != "")
        .select(day.alias("day"), "referer", "url")
        .where(F.col("day").isNotNull())
        .groupBy("day", "referer", "url").agg(F.count("*").alias("views"))
    )
    window = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("referer"), F.col("url"))
    return (
        steps.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= n)
        .select("day", "rank", "referer", "url", "views")
    )


def top_sessions(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most page views; '' is a session."""
    counts = views.groupBy("session_id").agg(F.count("*").alias("cnt"))
    return top_k(counts, "session_id", "cnt", k)


def city_page_views(views: DataFrame) -> DataFrame:
    """Page views and distinct sessions per city."""
    return views.groupBy("city_id").agg(
        F.count("*").alias("views"), F.count_distinct("session_id").alias("sessions"))


def top_referers(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` referers that sent the most page views; empty referers are skipped."""
    counts = views.where(F.col("referer") != "").groupBy("referer").agg(F.count("*").alias("cnt"))
    return top_k(counts, "referer", "cnt", k)


def session_durations(views: DataFrame) -> DataFrame:
    """Per session: page views, first and last readable track time, and seconds between them.

    Track times are ``yyyy-MM-dd HH:mm:ss`` text; unreadable or empty times are
    left out of first/last, and a session without a readable time has NULL
    times and duration.  The empty session id is a session.
    """
    # Wall-clock times without a zone, so no session time zone or daylight
    # saving change can move them.
    return (
        views.select("session_id", local_time("track_time").alias("ts"))
        .groupBy("session_id")
        .agg(F.count("*").alias("views"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select(
            "session_id", "views", F.col("first_ts").cast("string").alias("first_time"),
            F.col("last_ts").cast("string").alias("last_time"),
            F.expr("CAST(CAST(last_ts - first_ts AS INTERVAL SECOND) AS BIGINT)").alias("duration_sec"),
        )
    )
