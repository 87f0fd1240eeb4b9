"""What visitors do over time: visits, returns, searches, and bursts of requests.

One visitor or client may hold a large share of a log.  Its rows are first
merged by second, or by day, over all tasks; only then is a visitor looked at
as a whole, so its share of the traffic no longer matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.columns import is_blank
from weblens.operators.parsing import access_second, local_time


def landing_pages(track: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per landing page: visits that began there, those that saw no other page, and their ratio.

    ``track`` needs ``track_time``.  A view more than ``gap_minutes`` after the
    visitor's last one begins a new visit.  Of several views in the first
    second of a visit, the smallest url is the landing page.  Views without a
    url or a real time are left out.
    """
    seconds = (
        track.where(~is_blank("url")).select("guid", "url", local_time("track_time").alias("ts"))
        .where("ts IS NOT NULL")
        .groupBy("guid", "ts").agg(F.min("url").alias("low"), F.max("url").alias("high"))
    )
    # Times are whole seconds, so half a second more keeps a view after exactly the gap in its visit.
    visit = F.session_window("ts", f"{gap_minutes} minutes 500 milliseconds")
    visits = seconds.groupBy("guid", visit).agg(
        F.min(F.struct("ts", "low")).alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
    return visits.groupBy(F.col("first.low").alias("url")).agg(
        F.count("*").alias("visits"), F.count_if(F.col("low") == F.col("high")).alias("single_page_visits"),
    ).withColumn("bounce_rate", F.col("single_page_visits") / F.col("visits"))


def visitor_retention(track: DataFrame) -> DataFrame:
    """Per first day and days after it: visitors who came on that later day, and their share of the group.

    The empty guid is a visitor.  Rows whose day is not a real date are left out.
    """
    day = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day").try_cast("date"))
    days = track.select("guid", day.alias("day")).where("day IS NOT NULL").distinct()
    first = F.min("day").over(Window.partitionBy("guid"))
    groups = days.select(first.alias("first"), "day").groupBy(
        F.col("first").cast("string").alias("cohort_day"), F.date_diff("day", "first").alias("days_later"),
    ).agg(F.count("*").alias("visitors"))
    all_visitors = F.first("visitors").over(Window.partitionBy("cohort_day").orderBy("days_later"))
    return groups.withColumn("rate", F.col("visitors") / all_visitors)


def search_term(address, parameter: str = "kw") -> Column:
    """The decoded value of an address's first parameter of that name; NULL if it has none or an empty one.

    ``+`` is a space and ``%XX`` a byte of UTF-8.  A value that can't be decoded
    is taken as written.  ``parameter`` must consist of letters, digits and ``_``.
    """
    address = F.col(address) if isinstance(address, str) else address
    query = F.concat(F.lit("&"), F.regexp_extract(address, r"^[^#?]*\?([^#]*)", 1))
    value = F.regexp_extract(query, rf"&{parameter}(?:=([^&]*))?(?:&|\z)", 1)
    decoded = F.try_url_decode(value)
    # Bytes that are no UTF-8 turn into the replacement character, which a value may also hold itself.
    replaced = F.regexp_count(decoded, F.lit("�")) > F.regexp_count(value, F.lit("(?i)�|%EF%BF%BD"))
    broken = value.rlike("%(?![0-9A-Fa-f]{2})") | decoded.isNull() | replaced
    return F.nullif(F.trim(F.when(broken, value).otherwise(decoded)), F.lit(""))


def search_terms(track: DataFrame) -> DataFrame:
    """Per search term: searches, visitors who searched, and clicks from the results to other pages.

    ``track`` needs ``referer``.  A click is a row that was referred by a search
    and whose own url is neither a search nor blank.
    """
    terms = track.select("guid", "url", search_term("url").alias("searched"), search_term("referer").alias("referred"))
    click = F.col("searched").isNull() & ~is_blank("url")
    events = F.array(
        F.struct(F.col("searched").alias("term"), F.lit(1).alias("search"), F.col("guid").alias("visitor"),
                 F.lit(0).alias("click")),
        F.struct(F.col("referred").alias("term"), F.lit(0).alias("search"), F.lit(None).cast("string").alias("visitor"),
                 click.cast("int").alias("click")),
    )
    return (
        terms.where("searched IS NOT NULL OR referred IS NOT NULL").select(F.inline(events)).where("term IS NOT NULL")
        .groupBy("term").agg(F.sum("search").alias("searches"), F.count_distinct("visitor").alias("visitors"),
                             F.sum("click").alias("clicks"))
    )


def client_peak_load(log: DataFrame, seconds: int = 60) -> DataFrame:
    """Per client: the most requests within any ``seconds``, and when the first such span began (UTC).

    Requests are counted per second first.  A client's seconds are then dealt
    into blocks of sixty spans, each with the start of the next block, so a
    busy client is spread over many tasks.  Requests without a real time are
    left out.
    """
    length = 60 * seconds
    per_second = (log.select("ip", access_second().alias("second")).where("second IS NOT NULL")
                  .groupBy("ip", "second").agg(F.count("*").alias("requests")))
    block = F.floor(F.col("second") / length)
    blocks = F.when(F.pmod("second", F.lit(length)) < seconds, F.array(block, block - 1)).otherwise(F.array(block))
    dealt = per_second.select("*", block.alias("own"), F.explode(blocks).alias("block"))
    span = Window.partitionBy("ip", "block").orderBy("second").rangeBetween(0, seconds - 1)
    peak = F.max(F.struct("in_span", (-F.col("second")).alias("before")))
    start = F.expr("CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, -peak.before) AS STRING)")
    return (
        dealt.withColumn("in_span", F.sum("requests").over(span)).where("own = block")
        .groupBy("ip").agg(peak.alias("peak"))
        .select("ip", F.col("peak.in_span").alias("peak_requests"), start.alias("peak_start"))
    )
