"""Wide-column put semantics over put logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblens.operators import cells

SCHEMA = "row_key binary, family string, qualifier string, value binary, version bigint"


def _puts(spark, rows):
    return spark.createDataFrame([(k.encode(), f, q, None if v is None else v.encode(), ver)
                                  for k, f, q, v, ver in rows], SCHEMA)


def _current(df):
    return {(r.row_key.decode(), r.family, r.qualifier): r.value.decode() for r in cells.cell_latest(df).collect()}


def test_latest_version_wins_and_null_writes_nothing(spark):
    puts = _puts(spark, [
        ("maple", "info", "count", "71", 1), ("birch", "info", "count", "58", 1),
        ("cedar", "info", "count", "43", 1), ("cedar", "info", "count", "44", 5),
        ("cedar", "info", "count", None, 9), ("cedar", "info", "Count", "", 2),
        ("birch", "info", "count", "57", 0), ("birch", "info", "count", "58", 1),
    ])
    assert _current(puts) == {
        ("maple", "info", "count"): "71", ("birch", "info", "count"): "58",
        ("cedar", "info", "count"): "44", ("cedar", "info", "Count"): "",
    }
    rows = {r.row_key.decode(): (dict(r.cells), r.n_cells) for r in cells.cell_rows(cells.cell_latest(puts)).collect()}
    assert rows["cedar"] == ({"info:count": b"44", "info:Count": b""}, 2)
    assert sorted(rows) == ["birch", "cedar", "maple"]
    summary = cells.cell_table_summary(cells.cell_latest(puts)).first()
    assert summary.cnt == 3 and summary.row_key.decode() in rows


def test_puts_from_columns_skip_nulls_and_encode_text(spark):
    df = spark.createDataFrame([("maple", 71, None), ("cedar", None, "x")], "word string, count bigint, note string")
    puts = cells.puts_from_columns(df, "word", ["count", "note"], F.lit(7), key_prefix="word#")
    got = {(r.row_key, r.qualifier, r.value, r.version) for r in puts.collect()}
    assert got == {(b"word#maple", "count", b"71", 7), (b"word#cedar", "note", b"x", 7)}


def test_next_version_is_above_all(spark):
    puts = _puts(spark, [("a", "info", "count", "1", 10), ("b", "info", "count", "2", 42)])
    assert puts.select(cells.next_version(puts)).first()[0] == 43
