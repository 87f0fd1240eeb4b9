"""Questions on the order of events: what came before, step by step, and how an hour compares with earlier days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.columns import is_blank
from weblens.operators.parsing import local_time
from weblens.operators.visits import search_term

DAY = 86_400


def second_of(time: str) -> Column:
    """Seconds since 1970 of a local time, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def latest_before(events: DataFrame, key: str, value: str, name: str, block: int = DAY) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the events of the same ``key`` in earlier seconds.

    ``events`` needs ``second``; NULL values are passed over.  A key's events are
    dealt into blocks of time, and each block is told the greatest value of all
    blocks before it, so the events of a busy key are spread over many tasks.
    """
    blocks = events.withColumn("block", F.floor(F.col("second") / block))
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy(key, "block").agg(F.max(value).alias("carried"))
               .select(key, "block", F.max("carried").over(before).alias("carried")))
    inside = Window.partitionBy(key, "block").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn(name, F.max(value).over(inside)).join(carried, [key, "block"])
            .withColumn(name, F.greatest(name, "carried")).drop("carried", "block"))


def funnel(track: DataFrame, pages: Sequence[str] = ("/s?", "/c/", "/item/"), within_days: int = 7) -> DataFrame:
    """How many visitors take each step after the ones before it: ``step, page, visitors, rate``.

    ``track`` needs ``track_time``.  A view takes a step if its url contains the
    step's text.  For every view, the latest begin of a walk that it completes
    is known, which decides whether the walk was short enough.
    """
    fits = [F.bool_or(F.contains("url", F.lit(text))).alias(f"fits{n}") for n, text in enumerate(pages)]
    events = (track.where(~is_blank("url") & ~is_blank("guid")).select("guid", "url", local_time("track_time").alias("time"))
              .where("time IS NOT NULL").groupBy("guid", second_of("time").alias("second")).agg(*fits)
              .where(" OR ".join(f"fits{n}" for n in range(len(pages)))))
    events = events.withColumn("begun0", F.when(F.col("fits0"), F.col("second")))
    for n in range(1, len(pages)):
        events = latest_before(events, "guid", f"begun{n - 1}", f"begun{n}").withColumn(
            f"begun{n}", F.when(F.col(f"fits{n}"), F.col(f"begun{n}")))
    reached = events.groupBy("guid").agg(*[
        F.bool_or(F.col("second") - F.col(f"begun{n}") <= within_days * DAY).alias(f"reached{n}") for n in range(len(pages))])
    totals = reached.agg(*[F.count_if(F.col(f"reached{n}")).alias(f"visitors{n}") for n in range(len(pages))])
    rows = F.inline(F.array(*[F.struct(
        F.lit(n + 1).alias("step"), F.lit(text).alias("page"), F.col(f"visitors{n}").alias("visitors"),
        F.try_divide(f"visitors{n}", "visitors0").alias("rate")) for n, text in enumerate(pages)]))
    return totals.select(rows)


def item_search_context(track: DataFrame, part: str = "/item/", within: int = DAY) -> DataFrame:
    """Every item view with the visitor's last search before it: ``guid, viewed_at, url, term, seconds_since``.

    ``track`` needs ``track_time``.  Views without a search in the ``within``
    seconds before them have no term; of several terms in one second the
    greatest counts.  Repeated views are one.
    """
    views = (track.where(~is_blank("guid")).select("guid", "url", local_time("track_time").alias("viewed_at"),
                                                   search_term("url").alias("term"))
             .where("viewed_at IS NOT NULL").withColumn("item", F.contains("url", F.lit(part)) & F.col("term").isNull())
             .where("item OR term IS NOT NULL").distinct().withColumn("second", second_of("viewed_at")))
    searched = F.when(F.col("term").isNotNull(), F.struct("second", "term"))
    found = latest_before(views.withColumn("search", searched), "guid", "search", "last").where("item")
    since = F.col("second") - F.col("last.second")
    recent = since <= within
    return found.select("guid", "viewed_at", "url", F.when(recent, F.col("last.term")).alias("term"),
                        F.when(recent, since).alias("seconds_since"))


def traffic_anomalies(track: DataFrame, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Compare the views of each hour with the median of that hour on the ``days`` before: ``hour, views, expected, anomaly``.

    ``track`` needs ``track_time``.  Hours without views count as 0 and appear
    if views were expected.  Each hour's count is handed on to the following
    days, so silent hours need no calendar of their own.
    """
    hours = (track.where(~is_blank("url")).select(F.date_trunc("HOUR", local_time("track_time")).cast("timestamp_ntz").alias("hour"))
             .where("hour IS NOT NULL").groupBy("hour").agg(F.count("*").alias("views")))
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later")
    seen = hours.select("hour", "views", later).select(
        (F.col("hour") + F.make_dt_interval(F.col("later"))).alias("hour"), "views", "later")
    past = F.array_sort(F.collect_list(F.when(F.col("later") > 0, F.col("views"))))
    whole = seen.groupBy("hour").agg(F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("views"))), F.lit(0)).alias("views"),
                                     past.alias("past"))
    filled = F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(days) - F.size("past")), "past")
    median = (F.get(filled, F.lit((days - 1) // 2)) + F.get(filled, F.lit(days // 2))) / 2
    known = F.col("hour") >= hours.agg(F.min("hour") + F.make_dt_interval(F.lit(days))).scalar()
    compared = whole.where(F.col("hour") <= hours.agg(F.max("hour")).scalar()).select(
        "hour", "views", F.when(known, median).alias("expected"))
    odd = (F.col("views") > factor * F.col("expected")) | (F.col("views") * factor < F.col("expected"))
    return compared.where("views > 0 OR expected > 0").withColumn("anomaly", odd)
