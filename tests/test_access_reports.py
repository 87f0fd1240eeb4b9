"""Access reports and crawler shares on hand-written log lines, made up for the test."""

from __future__ import annotations

import pytest

from weblens.plans import access

HUGE = 9223372036854775807


def line(client="10.0.0.1", day="05", size="10", endpoint="/a", code=200):
    return f'{client} - - [{day}/Mar/2024:10:00:00 +0000] "GET {endpoint} HTTP/1.1" {code} {size}'


def folder(spark, scratch, lines):
    spark.createDataFrame([("web01/access.log", text) for text in lines], "source string, line string").write.parquet(
        f"{scratch}/access_lines.parquet")
    return scratch


@pytest.mark.parametrize("report", [access.access_report, access.access_report_sql])
def test_reports_without_valid_lines(spark, scratch, report):
    rows = {(r.section, r["item"]): r.value for r in report(spark, folder(spark, scratch, ["", "# note"])).collect()}
    want = {("content_size", i): None for i in ("avg", "min", "max")}
    assert rows == want | ({("count", "parsed"): 0} if report is access.access_report else {})


@pytest.mark.parametrize("report", [access.access_report, access.access_report_sql])
def test_reports_with_very_large_sizes(spark, scratch, report):
    root = folder(spark, scratch, [line(size=HUGE), line(size=HUGE - 2), line(size=101, code=404)])
    rows = {(r.section, r["item"]): r.value for r in report(spark, root).collect()}
    assert rows[("content_size", "avg")] == (2 * HUGE - 2 + 101) // 3
    assert (rows[("content_size", "min")], rows[("content_size", "max")]) == (101, HUGE)
    assert (rows[("response_code", "200")], rows[("endpoint", "/a")]) == (2, 3)
    assert access.content_size_stats(spark, root).first().total_size is None


def test_crawler_share(spark, scratch):
    root = folder(spark, scratch, [
        line("a.bots.example", size=HUGE), line("B.BOTS.EXAMPLE", size=HUGE), line(size=HUGE), line(size=HUGE),
        line("bots.example", day="06", size=0), "broken"])
    assert sorted(tuple(r) for r in access.crawler_share(spark, root).collect()) == [
        ("2024-03-05", 4, 2, 0.5, 0.5), ("2024-03-06", 1, 0, 0.0, None)]


@pytest.mark.parametrize("cache", [False, True])
def test_sql_over_the_access_log_view(spark, scratch, cache):
    line = '10.0.0.{0} - - [05/Mar/2024:10:00:00 +0000] "GET /{1} HTTP/1.1" {2} {3}'
    lines = [line.format(1, "a", 200, 5), line.format(2, "a", 404, 7), line.format(1, "b", 200, 9), "no request"]
    spark.createDataFrame([("s", text) for text in lines], "source string, line string").write.parquet(
        f"{scratch}/access_lines.parquet")
    counts = access.access_sql_view(spark, scratch, cache=cache)
    assert sorted(map(tuple, counts.collect())) == [(200, 2), (404, 1)]
    asked = access.access_sql_view(
        spark, scratch, "SELECT endpoint, sum(content_size) FROM hits WHERE ip = '10.0.0.1' GROUP BY endpoint", "hits", cache)
    assert sorted(map(tuple, asked.collect())) == [("/a", 5), ("/b", 9)]
    assert not spark.catalog.listTables() and spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
