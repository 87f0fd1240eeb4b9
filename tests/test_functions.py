"""SQL functions toUpper, double_scala and sal_avg, and column helpers."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from weblens.functions.columns import array_top_n, format_tuple, is_blank
from weblens.functions.sql import register_sql_functions, round_half_up, sal_avg, sal_avg_buffer


def exact_half_up(x: float, k: int) -> float:
    """BigDecimal(x).setScale(k, HALF_UP).doubleValue(), with Python's exact decimal."""
    return float(Decimal(x).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP))


def _cases():
    rng = random.Random(7)
    values = [2.675, 1.005, 0.125, -2.5, 1250.0, 0.375, -0.125, 2.5, 0.0, -0.0, 1e15 + 0.5,
              123456.785, 9078.2, 3366.4, 1e-7, 5e-3, 0.015, 1.0000000000000002]
    for _ in range(3000):
        scale = rng.choice([1, 10, 100, 1000, 1e6, 1e9])
        values.append(round(rng.uniform(-scale, scale), rng.randint(0, 4)))
        values.append(rng.randint(-10 ** 6, 10 ** 6) / 8)
        values.append(rng.uniform(-1e9, 1e9))
    return [(v, k) for v in values for k in (0, 1, 2, 3)] + \
        [(v, k) for v in (1250.0, 1249.9999999999998, 1350.0, -1250.0, 15.0, 149.0, 99950.0) for k in (-1, -2, -3)]


def test_double_scala_matches_exact_decimal(spark):
    cases = _cases()
    register_sql_functions(spark)
    df = spark.createDataFrame(cases, "x double, k int")
    got = df.selectExpr("x", "k", "double_scala(x, k) AS r").collect()
    mismatches = [(r.x, r.k, r.r, exact_half_up(r.x, r.k)) for r in got if r.r != exact_half_up(r.x, r.k)]
    assert not mismatches[:5]


def test_double_scala_examples_and_specials(spark):
    register_sql_functions(spark)
    row = spark.sql("""SELECT double_scala(2.675, 2) a, double_scala(1.005, 2) b, double_scala(0.125, 2) c,
        double_scala(-2.5, 0) d, double_scala(1250.0, -2) e, double_scala(NULL, 2) f,
        double_scala(double('NaN'), 2) g, double_scala(double('-Infinity'), 2) h""").first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == (2.67, 1.0, 0.13, -3.0, 1300.0, None)
    assert row.g != row.g and row.h == float("-inf")


def test_round_half_up_column_form(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [2.67, 0.13, None]


def test_to_upper_full_case_mapping(spark):
    register_sql_functions(spark)
    # Made-up names with characters whose upper case differs by locale or length.
    names = ["straße", "ﬁle", "istanbul", "Ærøskøbing", "čaj", "  padded ", "ǆ", "ŉ", None, "ПРИВЕТ", "ß"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.selectExpr("toUpper(name)").collect()]
    assert got == [None if n is None else n.upper() for n in names]
    again = df.selectExpr("toUpper(toUpper(name)) = toUpper(name) AS same").collect()
    assert all(r.same in (True, None) for r in again)


def test_sal_avg_merges_buffers_not_means(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (2, 10.0), (3, None)], "part int, sal double")
    buffers = df.groupBy("part").agg(sal_avg_buffer("sal").alias("buf"))
    assert buffers.agg(sal_avg("buf")).first()[0] == 4.0
    assert df.agg(sal_avg("sal")).first()[0] == 4.0
    empty = df.where("sal IS NULL")
    assert empty.groupBy().agg(sal_avg_buffer("sal").alias("buf")).agg(sal_avg("buf")).first()[0] is None


def test_salary_avg_independent_of_partitioning(spark):
    from weblens.operators.staff import salary_avg
    rows = [(i, float(i % 17) * 1.5 if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "empno bigint, sal double")
    expected = sum(r[1] for r in rows if r[1] is not None) / sum(1 for r in rows if r[1] is not None)
    for parts in (1, 3, 16):
        assert salary_avg(df.repartition(parts)).first()[0] == pytest.approx(expected, rel=1e-12)


def test_is_blank_and_top_n_and_tuple_text(spark):
    df = spark.createDataFrame([("\t \x01", [3, 1, 3, 2], "d", 1, 2), ("a", [5], None, 0, 0)],
                               "s string, xs array<int>, day string, pv bigint, uv bigint")
    rows = df.select(is_blank("s"), array_top_n("xs", 3), format_tuple("day", ("pv", "uv"))).collect()
    assert [tuple(r) for r in rows] == [(True, [3, 3, 2], "(d,(1,2))"), (False, [5], "(null,(0,0))")]
    assert df.select(F.lit(None).cast("string").alias("s")).select(is_blank("s")).first()[0] is None


def test_has_fields_and_field_at_agree_with_split_fields(spark):
    from weblens.functions.columns import field_at, has_fields, split_fields
    texts = ["", "\t", "\t\t ", "a", "a\t", "a\t\tb\t\t", " \t", "\ta", "a\tb\tc", "x\t\t\t\t", "é\t😀\t", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cols = [split_fields("t", "\t").alias("parts")]
    cols += [has_fields("t", n).alias(f"h{n}") for n in range(0, 5)]
    cols += [field_at("t", i).alias(f"f{i}") for i in range(0, 3)]
    for row in df.select("t", *cols).collect():
        if row.t is None:
            continue
        for n in range(0, 5):
            assert row[f"h{n}"] == (len(row.parts) >= n), (row.t, n)
        for i in range(0, 3):
            if len(row.t.split("\t")) > i:
                assert row[f"f{i}"] == row.t.split("\t")[i], (row.t, i)


def test_large_ties_round_away_from_zero(spark):
    rows = spark.sql("SELECT double_scala(x, 2) r FROM VALUES (53169399150242.625D), (-53169399150242.625D), (2.125D), "
                     "(999999999999.375D) AS t(x)").collect()
    assert [r.r for r in rows] == [53169399150242.63, -53169399150242.63, 2.13, 999999999999.38]


def test_upper_case_ignores_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    try:
        locale.setDefault(locale.forLanguageTag("tr"))
        row = spark.createDataFrame([("çiğdem straße",)], "s string").selectExpr("toUpper(s) AS u").first()
    finally:
        locale.setDefault(before)
    assert row.u == "ÇIĞDEM STRASSE"
