"""Per-group rankings, salted rankings and value lists."""

from __future__ import annotations

import random

from weblens.operators import ranking


def _skewed_scores(spark, n=4000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "grp_hot" if rng.random() < 0.4 else rng.choice(["a", "a_x", "grp_1", "grp_1_x", "b"])
        rows.append((key, rng.randint(-50, 50)))
    rows += [("solo", 7), ("dup", 5), ("dup", 5), ("dup", 5), ("dup", 5)]
    return rows, spark.createDataFrame(rows, "key string, score int")


def _expected_top(rows, n=3):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    return {k: sorted(v, reverse=True)[:n] for k, v in groups.items()}


def test_top_n_per_group_keeps_duplicates(spark):
    rows, df = _skewed_scores(spark)
    got = {r.key: r.top_values for r in ranking.top_n_per_group(df, "key", "score").collect()}
    assert got == _expected_top(rows)
    assert got["dup"] == [5, 5, 5]


def test_salted_equals_plain_for_any_salt_count(spark):
    rows, df = _skewed_scores(spark)
    expected = _expected_top(rows)
    for salts in (1, 2, 10, 37):
        got = {r.key: r.top_values for r in ranking.top_n_per_group_salted(df, "key", "score", 3, salts).collect()}
        assert got == expected
    again = {r.key: r.top_values for r in ranking.top_n_per_group_salted(df.repartition(5), "key", "score").collect()}
    assert again == expected


def test_group_values_complete_and_sorted(spark):
    rows, df = _skewed_scores(spark)
    got = {r.key: r.all_values for r in ranking.group_values(df, "key", "score").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert got == {k: sorted(v) for k, v in groups.items()}


def test_top_k_ties_by_key_and_count_and_any(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "k string, cnt bigint")
    assert [tuple(r) for r in ranking.top_k(df, "k", "cnt", 3).collect()] == [("c", 3), ("a", 2), ("b", 2)]
    summary = ranking.count_and_any(df, "k", "cnt").first()
    assert summary.cnt == 4 and (summary.k, summary.cnt) in {tuple(r) for r in df.collect()} | {(summary.k, 4)}
    empty = ranking.count_and_any(df.where("false"), "k").first()
    assert (empty.cnt, empty.k) == (0, None)
