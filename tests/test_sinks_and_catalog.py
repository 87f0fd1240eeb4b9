"""Exports, catalog tables and the partitioned click store."""

from __future__ import annotations

import glob
import os

import pytest

from weblens.plans import tables, text, traffic
from weblens.sinks.text import write_compacted, write_text
from weblens.functions.columns import format_tuple
from weblens.sources.catalog import read_catalog_table, register_partitioned_table
from weblens.sources.text import scan_track_store, write_track_store


def test_text_export_format_and_refusal(spark, scratch):
    df = spark.createDataFrame([("2024-03-01", 12, 7), ("a,(b", 1, 1)], "day string, pv bigint, uv bigint")
    path = os.path.join(scratch, "out")
    write_text(df, path, format_tuple("day", ("pv", "uv")))
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["(2024-03-01,(12,7))", "(a,(b,(1,1))"]
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_text(df, path, format_tuple("day", ("pv", "uv")))
    assert sorted(os.listdir(path)) == before


def test_daily_traffic_writes_tuple_lines(spark, sf001, scratch):
    path = os.path.join(scratch, "traffic")
    result = {tuple(r) for r in traffic.daily_traffic(spark, sf001, out_path=path).collect()}
    lines = {r.value for r in spark.read.text(path).collect()}
    assert lines == {f"({d},({p},{u}))" for d, p, u in result}
    with pytest.raises(Exception):
        traffic.daily_traffic(spark, sf001, out_path=path)


def test_word_count_export_and_compacted(spark, sf001, scratch):
    path = os.path.join(scratch, "words")
    result = text.word_count_export(spark, sf001, out_path=path).collect()
    assert sorted(r.top_rank for r in result if r.top_rank is not None) == [1, 2, 3]
    lines = spark.read.text(path).count()
    assert lines == len(result)
    compact = os.path.join(scratch, "compact")
    counts = text.word_count(spark, sf001)
    write_compacted(counts, compact, 2)
    assert len(glob.glob(os.path.join(compact, "part-*"))) <= 2
    assert spark.read.parquet(compact).count() == counts.count()


def test_catalog_table_keeps_text_partitions(spark, scratch):
    df = spark.createDataFrame([("x", "20240301", "08"), ("y", "20240301", "18"), ("z", "20240302", "08")],
                               "line string, ds string, hour string")
    register_partitioned_table(df, "clicks_test", os.path.join(scratch, "clicks"))
    back = read_catalog_table(spark, "clicks_test")
    assert dict(back.schema.simpleString() and [(f.name, f.dataType.simpleString()) for f in back.schema.fields]) == {
        "line": "string", "ds": "string", "hour": "string"}
    assert sorted(tuple(r) for r in back.select("line", "ds", "hour").collect()) == sorted(tuple(r) for r in df.collect())


def test_catalog_summary_over_click_log(spark, sf001):
    summary = tables.catalog_table_summary(spark, sf001).first()
    assert summary.cnt == spark.read.parquet(f"{sf001}/track_lines.parquet").count()
    assert summary.line is not None and len(summary.hour) == 2


def test_partitioned_store_prunes_folders(spark, sf001, scratch):
    store = os.path.join(scratch, "store")
    write_track_store(spark.read.parquet(f"{sf001}/track_lines.parquet"), store)
    part = scan_track_store(spark, store, ds="20240315", hour="08")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan and "(hour#" in plan
    flat = scan_track_store(spark, f"{sf001}/track_lines.parquet", ds="20240315", hour="08")
    assert sorted(r.line for r in part.collect()) == sorted(r.line for r in flat.collect())
    assert {r.hour for r in part.collect()} <= {"08"}
    summary = traffic.partition_summary(spark, sf001, "20240315", "08").first()
    assert summary.cnt == flat.count()
    missing = traffic.partition_summary(spark, sf001, "19990101", "00").first()
    assert (missing.ds, missing.hour, missing.cnt, missing.line) == ("19990101", "00", 0, None)


def _click_folder(spark, folder, rows):
    spark.createDataFrame(rows, "line string, ds string, hour string").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/track_lines.parquet")
    return folder


def test_each_folder_keeps_its_own_catalog_rows(spark, scratch):
    first = _click_folder(spark, f"{scratch}/ds=1/a", [("x", "20240301", "08")])
    second = _click_folder(spark, f"{scratch}/b", [("y", "20240302", "18"), ("z", "20240302", "19")])
    one, other = tables.catalog_table_scan(spark, first), tables.catalog_table_scan(spark, second)
    assert [tuple(r) for r in one.collect()] == [("x", "20240301", "08")]
    assert sorted(tuple(r) for r in other.collect()) == [("y", "20240302", "18"), ("z", "20240302", "19")]


def test_a_file_replaced_in_place_is_read_again(spark, scratch):
    source, target = (_click_folder(spark, f"{scratch}/{name}", rows) for name, rows in (
        ("new", [("p", "20240301", "08"), ("q", "20240301", "09")]), ("old", [("x", "20240301", "08")])))
    assert tables.catalog_table_summary(spark, target).first().cnt == 1
    old, new = (glob.glob(f"{f}/track_lines.parquet/part-*")[0] for f in (target, source))
    with open(new, "rb") as file:
        content = file.read()
    with open(old, "wb") as file:
        file.write(content)
    for check in glob.glob(f"{target}/track_lines.parquet/.part-*.crc"):
        os.remove(check)
    spark.catalog.refreshByPath(target)
    assert sorted(r.line for r in tables.catalog_table_scan(spark, target).collect()) == ["p", "q"]


def test_a_partitioned_store_is_registered_in_place(spark, scratch):
    write_track_store(spark.createDataFrame([("x", "20240301", "08"), ("y", "20240302", "18")],
                                            "line string, ds string, hour string"), f"{scratch}/track_lines.parquet")
    back = tables.catalog_table_scan(spark, scratch)
    assert sorted(tuple(r) for r in back.collect()) == [("x", "20240301", "08"), ("y", "20240302", "18")]
    assert all(scratch in f for f in back.inputFiles())
