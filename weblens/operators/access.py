"""Aggregations over the parsed access log.

All of them start from :func:`weblens.operators.parsing.parse_access_log`
rows and are single grouped aggregations, partially aggregated on every
partition before the shuffle, so a client holding a large share of the
requests does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.operators.parsing import access_day, access_second
from weblens.operators.ranking import count_top_k, top_k


def total_size() -> Column:
    """Sum of the content sizes, wide enough for any number of 64-bit sizes."""
    return F.sum(F.col("content_size").cast("decimal(20,0)"))


def content_size_stats(log: DataFrame) -> DataFrame:
    """Total, count, truncated average, minimum and maximum content size, in one pass.

    The average is the integer division of the total by the count.  With no
    rows, ``cnt`` is 0 and the other columns are NULL; a total beyond 64 bits
    is NULL too.
    """
    return log.agg(
        total_size().alias("total"),
        F.count("*").alias("cnt"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    ).select(
        F.col("total").try_cast("bigint").alias("total_size"), "cnt",
        F.when(F.col("cnt") > 0, F.expr("total div cnt")).alias("avg_size"),
        "min_size", "max_size",
    )


def response_code_counts(log: DataFrame) -> DataFrame:
    """Requests per response status code."""
    return log.groupBy("response_code").agg(F.count("*").alias("cnt"))


def frequent_ips(log: DataFrame, min_hits: int = 20) -> DataFrame:
    """Clients with at least ``min_hits`` requests (inclusive), with their counts."""
    return log.groupBy("ip").agg(F.count("*").alias("cnt")).where(F.col("cnt") >= min_hits)


def top_endpoints(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most requested endpoints, ties broken by endpoint ascending."""
    return count_top_k(log, "endpoint", k)


def endpoint_bytes_top(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints that served the most bytes, with their request counts."""
    per_endpoint = log.groupBy("endpoint").agg(
        total_size().try_cast("bigint").alias("total_size"), F.count("*").alias("requests"))
    return top_k(per_endpoint, "endpoint", "total_size", k)


def daily_access_volume(log: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients per calendar day (NULL day for unreadable dates)."""
    return log.groupBy(access_day("date_time").alias("day")).agg(
        F.count("*").alias("requests"),
        total_size().try_cast("bigint").alias("bytes"),
        F.count_distinct("ip").alias("clients"),
    )


def daily_status_counts(log: DataFrame) -> DataFrame:
    """Requests and bytes per calendar day and response status code."""
    return log.groupBy(access_day("date_time").alias("day"), "response_code").agg(
        F.count("*").alias("requests"),
        total_size().try_cast("bigint").alias("bytes"),
    )


def crawler_share(log: DataFrame, suffix: str = ".bots.example") -> DataFrame:
    """Per day, the share of requests and bytes that went to clients whose host name ends with ``suffix``.

    Letters A-Z match in either case.  Days without crawlers are listed, and
    unreadable dates count as a NULL day.  ``byte_share`` is NULL on a day
    without any bytes.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    crawler = F.translate("ip", upper, lower).endswith(suffix.translate(str.maketrans(upper, lower)))
    size = F.col("content_size").cast("decimal(20,0)")
    return log.groupBy(access_day("date_time").alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(crawler).alias("crawler_requests"),
        F.sum(F.when(crawler, size).otherwise(0)).cast("double").alias("crawler_size"),
        total_size().cast("double").alias("size"),
    ).select("day", "requests", "crawler_requests", (F.col("crawler_requests") / F.col("requests")).alias("request_share"),
             F.when(F.col("size") > 0, F.col("crawler_size") / F.col("size")).alias("byte_share"))


def client_top_endpoints(log: DataFrame, n: int = 3) -> DataFrame:
    """Every client's request count and its ``n`` most requested endpoints.

    Requests are counted per ``(ip, endpoint)`` first; each client keeps its
    ``n`` best endpoints through a per-partition group limit, so a crawler
    requesting many distinct endpoints sends only ``n`` candidates per
    partition.  Ties go to the smaller endpoint.
    """
    pairs = log.groupBy("ip", "endpoint").agg(F.count("*").alias("cnt"))
    window = Window.partitionBy("ip").orderBy(F.col("cnt").desc(), F.col("endpoint").asc())
    best = (
        pairs.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
        .groupBy("ip")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "endpoint"))).alias("ranked"))
        .select("ip", F.transform("ranked", lambda r: r["endpoint"]).alias("top_endpoints"))
    )
    # Totals come from the same pair counts, so the log is scanned and parsed
    # once and both branches read one shuffle.
    requests = pairs.groupBy("ip").agg(F.sum("cnt").alias("requests"))
    return requests.join(best, "ip").select("ip", "requests", "top_endpoints")


def endpoint_error_rate(log: DataFrame, min_requests: int = 1) -> DataFrame:
    """Per endpoint: requests, server errors (5xx) and their share, for endpoints with enough requests."""
    errors = F.count_if(F.col("response_code").between(500, 599))
    return (
        log.groupBy("endpoint").agg(F.count("*").alias("requests"), errors.alias("errors"))
        .where(F.col("requests") >= min_requests)
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def access_hour(date_time="date_time") -> Column:
    """Hour of day ``HH`` of a log date-time ``dd/Mon/yyyy:HH:mm:ss ±hhmm``, NULL when absent.

    The hour is the two digits after the first ':', as written (server local time).
    """
    text = F.col(date_time) if isinstance(date_time, str) else date_time
    hour = F.regexp_extract(text, r"^[^:]*:([0-9]{2}):", 1)
    return F.when(hour != "", hour)


def hourly_status_mix(log: DataFrame) -> DataFrame:
    """Requests per hour of day and status class ('1xx' … '5xx')."""
    status_class = F.concat(F.floor(F.col("response_code") / 100).cast("string"), F.lit("xx"))
    return log.groupBy(access_hour("date_time").alias("hour"), status_class.alias("status_class")) \
        .agg(F.count("*").alias("requests"))


def approx_distinct_clients(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct clients."""
    return log.agg(F.approx_count_distinct("ip", rsd).alias("clients_approx"))


def approx_content_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of content size.

    Each is a size present in the data whose rank is within ``1/accuracy`` of
    the exact rank; the sketch is merged from per-partition summaries.
    """
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return log.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def reject_summary(totals: DataFrame, rejects: DataFrame, key: str) -> DataFrame:
    """Per ``key``: all rows, parsed rows and rejected rows.

    ``totals`` holds the ``key`` column of every input row and ``rejects`` the
    ``key`` of every rejected row, so the expensive parse that finds the
    rejects runs once, and the totals read only the ``key`` column.
    """
    all_rows = totals.groupBy(key).agg(F.count("*").alias("total"))
    rejected = rejects.groupBy(key).agg(F.count("*").alias("rejected"))
    return all_rows.join(rejected, key, "left").select(
        key, "total",
        (F.col("total") - F.coalesce(F.col("rejected"), F.lit(0))).alias("parsed"),
        F.coalesce(F.col("rejected"), F.lit(0)).alias("rejected"),
    )


def endpoint_outages(access: DataFrame) -> DataFrame:
    """Spans in which an endpoint did nothing but fail, and when it answered again.

    An endpoint fails in a second if all its requests then have a status of 500
    to 599.  Requests are first merged by second over all tasks, so a busy
    endpoint has a row a second at most.  Requests without a real time are left out.
    """
    failed = F.count_if(F.col("response_code").between(500, 599))
    seconds = (access.select("endpoint", "response_code", access_second().alias("second")).where("second IS NOT NULL")
               .groupBy("endpoint", "second").agg(F.count("*").alias("requests"), (failed == F.count("*")).alias("fails")))
    in_order = Window.partitionBy("endpoint").orderBy("second")
    # Each span begins with a second in which the endpoint answered, but for the first one.
    spans = (seconds.withColumn("span", F.count_if(~F.col("fails")).over(in_order)).groupBy("endpoint", "span").agg(
        F.min(F.when(F.col("fails"), F.col("second"))).alias("first_failure"),
        F.max(F.when(F.col("fails"), F.col("second"))).alias("last_failure"),
        F.sum(F.when(F.col("fails"), F.col("requests"))).alias("failed_requests"),
        F.min(F.when(~F.col("fails"), F.col("second"))).alias("answered")))
    spans = spans.withColumn("recovered_at", F.lead("answered").over(Window.partitionBy("endpoint").orderBy("span")))

    def utc(name: str) -> Column:
        return F.expr(f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {name}) AS STRING)").alias(name)

    return spans.where("failed_requests IS NOT NULL").select(
        "endpoint", utc("first_failure"), utc("last_failure"), "failed_requests", utc("recovered_at"))
