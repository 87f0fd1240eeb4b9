"""Small operators: counts, ordered limits, literal tables and row rendering."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblens.functions.columns import day_prefix, decode_utf8, encode_utf8, format_rows
from weblens.operators import ranking
from weblens.sources.text import scan_values


def test_literal_rows_counts_and_ordered_limits(spark):
    df = scan_values(spark, [("maple", 71), ("birch", 58), ("cedar", 43)], "word string, cnt int")
    assert ranking.row_count(df).first().cnt == 3
    assert [r.word for r in ranking.limit_rows(df, 2, ["word"]).collect()] == ["birch", "cedar"]
    assert ranking.first_row(df, [F.col("cnt").desc()]).first().word == "maple"
    assert ranking.first_row(df).count() == 1
    assert ranking.row_count(df.where("false")).first().cnt == 0


def test_row_rendering_and_codecs(spark):
    df = spark.createDataFrame([("s1", 3, "2024-03-01 10:00:00"), ("", 1, "2024")],
                               "session string, cnt bigint, t string")
    rows = df.select(format_rows("%s -> %d", "session", "cnt").alias("a"),
                     format_rows("%s : %d", "session", "cnt").alias("b"),
                     day_prefix("t").alias("day"),
                     decode_utf8(encode_utf8("cnt")).alias("text")).collect()
    assert [tuple(r) for r in rows] == [("s1 -> 3", "s1 : 3", "2024-03-01", "3"), (" -> 1", " : 1", None, "1")]


def test_session_durations_ignore_the_session_time_zone(spark):
    from weblens.operators.traffic import session_durations
    rows = [("2024-03-10 01:59:00", "s1"), ("2024-03-10 02:30:00", "s1"), ("2024-03-10 03:30:00", "s1"),
            ("", "s2"), ("2024-02-31 10:00:00", "s2"), ("bad", "")]
    views = spark.createDataFrame(rows, "track_time string, session_id string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.session_id: tuple(r)[1:] for r in session_durations(views).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"s1": (3, "2024-03-10 01:59:00", "2024-03-10 03:30:00", 5460),
                   "s2": (2, None, None, None), "": (1, None, None, None)}


def test_session_durations_inside_a_skipped_hour(spark):
    from weblens.operators.traffic import session_durations
    views = spark.createDataFrame([("2024-03-31 02:10:00", "s"), ("2024-03-31 03:05:00", "s")],
                                  "track_time string, session_id string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        row = session_durations(views).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("s", 2, "2024-03-31 02:10:00", "2024-03-31 03:05:00", 3300)
