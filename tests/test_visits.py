"""Visits, retention, searches, peaks and the click table on hand-written rows, made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from weblens.operators import visits
from weblens.sinks.clicks import load_clicks, read_clicks


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_visit_ends_after_more_than_the_gap(spark):
    track = spark.createDataFrame([
        ("a", "/x", "2024-03-05 23:50:00"), ("a", "/x", "2024-03-06 00:20:00"),  # exactly the gap, over midnight
        ("a", "/y", "2024-03-06 00:50:01"), ("a", "/b", "2024-03-06 00:50:01"),  # one second more; a tie
        ("", "/x", "2024-03-05 10:00:00"), ("", "/y", "2024-03-05 10:00:01"), ("", " ", "2024-03-05 09:59:00"),
        ("b", "/x", "2024-02-30 10:00:00"), ("b", "/x", "2024-03-05"),
    ], "guid string, url string, track_time string")
    assert rows(visits.landing_pages(track.union(track))) == [("/b", 1, 0, 0.0), ("/x", 2, 1, 0.5)]


def test_retention_counts_visitors_by_first_day(spark):
    track = spark.createDataFrame([
        ("a", "2024-02-28"), ("a", "2024-03-01"), ("a", "2024-03-01"), ("", "2024-02-28"), ("b", "2024-03-01"),
        ("b", "01/03/2024"), ("c", "2024-02-30")], "guid string, day string")
    assert rows(visits.visitor_retention(track)) == [
        ("2024-02-28", 0, 2, 1.0), ("2024-02-28", 2, 1, 0.5), ("2024-03-01", 0, 1, 1.0)]


def test_search_terms_are_decoded(spark):
    addresses = {
        "/s?kw=red+shoe": "red shoe", "/s?a=1&kw=%C3%A9t%c3%a9&kw=no": "été", "/s?kwx=1&xkw=2": None,
        "/s?kw&kw=late": None, "/s?kw=+%20": None, "/s#?kw=a": None, "/s?kw=a#b": "a", "/s?x=?&kw=1%": "1%",
        "/s?kw=a+%+1": "a+%+1", "/s?kw=a+%FF": "a+%FF", "/s?kw=%EF%BF%BD": "�", "/s?KW=a": None, "": None,
        "/s?kw=a?b=c": "a?b=c",
    }
    df = spark.createDataFrame([(a,) for a in addresses], "url string")
    assert dict(df.select("url", visits.search_term("url")).collect()) == addresses


def test_clicks_follow_searches(spark):
    track = spark.createDataFrame([
        ("a", "/s?kw=tea", ""), ("a", "/s?kw=tea", ""), ("", "/s?kw=tea", "/s?kw=cup"), ("a", "/item/1", "/s?kw=tea"),
        ("a", " ", "/s?kw=pot"), ("b", "/", "/")], "guid string, url string, referer string")
    assert rows(visits.search_terms(track)) == [("cup", 0, 0, 0), ("pot", 0, 0, 0), ("tea", 3, 2, 1)]


def test_peak_load_spans_minutes_blocks_and_zones(spark):
    log = spark.createDataFrame([
        ("a", "05/Mar/2024:23:59:30 +0000"), ("a", "06/Mar/2024:01:00:29 +0100"), ("a", "06/Mar/2024:00:00:30 +0000"),
        ("b", "05/Mar/2024:10:00:00 +0000"), ("b", "05/Mar/2024:10:01:00 +0000"),
        ("b", "05/Mar/2024:10:01:00 +1900"), ("c", "30/Feb/2024:10:00:00 +0000"), ("c", "05/mar/2024:10:00:00 +0000"),
    ], "ip string, date_time string")
    assert rows(visits.client_peak_load(log)) == [("a", 2, "2024-03-05 23:59:30"), ("b", 1, "2024-03-05 10:00:00")]


def test_loading_clicks_again_adds_nothing(spark, scratch):
    def line(time, number="1", city="7"):
        fields = [""] * 25
        fields[0], fields[1], fields[5], fields[17], fields[20], fields[24] = number, "/x", "g", time, "c", city
        return "\t".join(fields)

    good, short = line("2024-03-05 10:00:00"), line("2024-03-31 02:30:00", "2", "").rstrip("\t")
    first = [("20240305", "10", good), ("20240306", "11", good), ("20240305", "10", " "), ("20240305", "10", line("soon"))]
    second = [("20240331", "02", short), ("20240331", "02", line("2024-02-30 10:00:00"))]
    table, rejects = f"{scratch}/clicks", f"{scratch}/rejects"
    for part in (first, second, first + second):
        load_clicks(spark.createDataFrame(part, "ds string, hour string, line string"), table, rejects)
    assert rows(read_clicks(spark, table)) == [
        (date(2024, 3, 5), datetime(2024, 3, 5, 10), "1", "/x", "", "g", "", "", "", "", "7"),
        (date(2024, 3, 31), datetime(2024, 3, 31, 2, 30), "2", "/x", "", "g", "", "", "", "", "")]
    assert sorted(r.reason for r in spark.read.parquet(rejects).collect()) == ["bad time", "blank", "undated"]
