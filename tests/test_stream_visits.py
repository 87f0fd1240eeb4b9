"""Visits published from a stream, on clicks made up for the test."""

from __future__ import annotations

import os
from datetime import datetime
from weblens.streaming.visits import read_visits, visit_writer

CLICKS = "ds string, hour string, line string"


def click(ds, hour, guid, time, url="/x", number="1"):
    fields = [""] * 21
    fields[0], fields[1], fields[5], fields[17], fields[20] = number, url, guid, f"2024-03-{time}", "c"
    return ds, hour, "\t".join(fields)


def at(day, hour, minute=0):
    return datetime(2024, 3, day, hour, minute)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


BATCHES = [
    [click("20240301", "10", "a", "01 10:05:00", "/b"), click("20240301", "10", "a", "01 10:05:00", "/a"),
     click("20240301", "10", "a", "01 10:05:00", "/a"), click("20240301", "10", "b", "01 10:50:00")],
    # The first visit goes on, by a click that arrives just in time; another one comes too late.
    [click("20240302", "10", "a", "01 10:35:00", "/c"), click("20240302", "10", "b", "01 10:50:00"),
     click("20240302", "11", "a", "01 10:59:59", "/late"), click("nowhere", "11", "a", "01 10:06:00", "/lost")],
    [click("20240302", "13", "", "02 12:30:00")],
]


def test_visits_are_published_once_they_are_over(spark, scratch):
    write = visit_writer(scratch)
    first = ("a", at(1, 10, 5), at(1, 10, 35), "/a", 3)
    other, last = ("b", at(1, 10, 50), at(1, 10, 50), "/x", 1), ("", at(2, 12, 30), at(2, 12, 30), "/x", 1)
    for number, (clicks, over) in enumerate(zip(BATCHES, ([], [], [first, other]))):
        for _ in range(2):  # as after a failure
            write(spark.createDataFrame(clicks, CLICKS), number)
        assert rows(read_visits(spark, scratch)) == over
    assert rows(read_visits(spark, scratch, close=True)) == [last, first, other]
    assert sorted(r.line.split("\t")[1] for r in spark.read.parquet(f"{scratch}/late").collect()) == ["/late", "/lost"]
    assert sorted(os.listdir(f"{scratch}/open")) == ["batch_id=1", "batch_id=2"]


def test_a_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    write = visit_writer(scratch)
    for number, clicks in enumerate(BATCHES):
        write(spark.createDataFrame(clicks, CLICKS).mapInArrow(counted, CLICKS), number)
    assert read.value == sum(map(len, BATCHES))


def test_odd_and_repeated_clicks(spark, scratch):
    write = visit_writer(scratch)
    late = click("20240303", "10", "a", "01 10:00:00", "/late")
    odd = [("20240303", "10", None), ("20240303", "10", " "), ("20240303", "10", "short\tline"),
           click("20240303", "10", "a", "no time at all"), click("20240303", "10", "a", "03 10:00:00", " ")]
    kept = [click("20240303", "10", "", "03 10:00:00", "/1"), click("20240303", "10", "", "03 11:00:00", "/2")]
    write(spark.createDataFrame(odd + kept * 2 + [late] * 2, CLICKS), 0)
    write(spark.createDataFrame([], CLICKS), 1)
    # Unreadable clicks count as arrivals too: this one ends the first visit, but not yet the second one.
    write(spark.createDataFrame([("20240304", "11", " "), kept[1]], CLICKS), 2)
    first, second = ("", at(3, 10), at(3, 10), "/1", 1), ("", at(3, 11), at(3, 11), "/2", 1)
    assert rows(read_visits(spark, scratch)) == [first]
    assert rows(read_visits(spark, scratch, close=True)) == [first, second]
    assert [r.url for r in spark.read.parquet(f"{scratch}/open/batch_id=2").collect()] == ["/2"]
    assert [r.line for r in spark.read.parquet(f"{scratch}/late").collect()] == [late[2]] * 2
