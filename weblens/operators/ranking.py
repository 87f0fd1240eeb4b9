"""Counting, top-k and per-group ranking.

Global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of ``k`` rows per partition, never a full sort.
Per-group top-n uses ``row_number() <= n``; Spark inserts a group limit on
each partition before the shuffle, so a key holding a third of all rows
sends only ``n`` rows per partition across the network.  Ties are always
broken by the key so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as one row ``cnt``."""
    return df.agg(F.count("*").alias("cnt"))


def top_k(counts: DataFrame, key: str, value: str = "cnt", k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties broken by ``key`` ascending."""
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def count_top_k(df: DataFrame, key: str, k: int, name: str = "cnt") -> DataFrame:
    """Rows per ``key`` value, then the ``k`` most frequent keys."""
    return top_k(df.groupBy(key).agg(F.count("*").alias(name)), key, name, k)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in the given order; a plain limit is never used unordered."""
    return df.orderBy(*order_by).limit(n)


def first_row(df: DataFrame, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One row of ``df``: the first in ``order_by`` when given, else any row."""
    return df.orderBy(*order_by).limit(1) if order_by else df.limit(1)


def count_and_any(df: DataFrame, *columns: str) -> DataFrame:
    """Row count and the values of one row (all from the same row), in one pass.

    Returns ``cnt`` and the given columns; for an empty input ``cnt`` is 0 and
    the other columns are NULL.
    """
    picked = F.any_value(F.struct(*columns)).alias("row")
    return df.agg(F.count("*").alias("cnt"), picked).select(
        "cnt", *[F.col(f"row.{c}").alias(c) for c in columns]
    )


def _ranked(df: DataFrame, partition: Sequence[str], value: str, n: int) -> DataFrame:
    window = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.where(F.col(value).isNotNull()).withColumn("_rank", F.row_number().over(window)) \
        .where(F.col("_rank") <= n).drop("_rank")


def _gather_desc(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value), asc=False).alias(out))


def top_n_per_group(df: DataFrame, key: str, value: str, n: int = 3,
                    out: str = "top_values") -> DataFrame:
    """The ``n`` largest values of every key, largest first, duplicates kept."""
    return _gather_desc(_ranked(df, [key], value, n), key, value, out)


def top_n_per_group_salted(df: DataFrame, key: str, value: str, n: int = 3, salts: int = 10,
                           out: str = "top_values") -> DataFrame:
    """As :func:`top_n_per_group`, ranked in two stages for keys too large for one task.

    Rows first go to ``salts`` sub-groups per key, and each sub-group keeps its
    ``n`` largest values; then every key ranks the at most ``salts * n``
    survivors.  The salt is a hash of the row's own values, so a retried task
    puts every row in the same sub-group again and reruns agree.  The salt is
    a separate column: keys are never rewritten, cut or merged.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(key, value), F.lit(salts)))
    stage_one = _ranked(salted, [key, "_salt"], value, n).drop("_salt")
    return _gather_desc(_ranked(stage_one, [key], value, n), key, value, out)


def group_values(df: DataFrame, key: str, value: str, out: str = "all_values") -> DataFrame:
    """Every value of each key in one ascending list, duplicates kept.

    Values are first counted per ``(key, value)`` with partial aggregation,
    so repeated values travel once per partition; each key then receives
    ``(value, count)`` pairs and expands them in order.  The list of a key is
    as long as the key has values, so the output row of a hot key is
    inherently large.
    """
    pairs = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    expanded = F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))),
        lambda p: F.array_repeat(p["v"], p["n"].cast("int")),
    ))
    return pairs.groupBy(key).agg(expanded.alias(out))
