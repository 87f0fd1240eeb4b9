"""Wide-column tables kept as put logs: current cells, row records and new puts.

A cell is ``(row_key, family, qualifier)``.  Its current value is the value of
its put with the highest version among puts that carried a value; a put with
a NULL value writes nothing, so the older value stays visible.  Finding the
current cells is one grouped ``max_by``, which Spark aggregates partially on
every partition before the shuffle, so a hot row or a hot cell costs one row
per partition in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.columns import encode_utf8

CELL_KEY = ["row_key", "family", "qualifier"]


def cell_latest(puts: DataFrame) -> DataFrame:
    """The current value and version of every cell that holds a value.

    Rows equal in all four coordinates are retried puts with equal values, so
    the choice among them does not matter.
    """
    latest = F.max_by(F.struct("version", "value"), "version")
    return (
        puts.where(F.col("value").isNotNull())
        .groupBy(*CELL_KEY)
        .agg(latest.alias("cell"))
        .select(*CELL_KEY, "cell.value", "cell.version")
    )


def cell_rows(cells: DataFrame) -> DataFrame:
    """One record per row key: a map from ``family:qualifier`` to current value bytes.

    ``cells`` are current cells (see :func:`cell_latest`).  A row holds one
    entry per column it has ever written, a number bounded by its schema, so
    gathering a row's entries stays small even for a hot row.
    """
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("column"), F.col("value"))
    return (
        cells.groupBy("row_key")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("cells"))
        .select("row_key", "cells", F.size("cells").alias("n_cells"))
    )


def cell_table_summary(cells: DataFrame) -> DataFrame:
    """How many row keys hold at least one cell, and one of them."""
    keys = cells.select("row_key").distinct()
    return keys.agg(F.count("*").alias("cnt"), F.any_value("row_key").alias("row_key"))


def puts_from_columns(df: DataFrame, key: str | Column, columns: Sequence[str], version: Column,
                      family: str = "info", key_prefix: str = "") -> DataFrame:
    """Turn rows into puts: one put per non-NULL column value.

    The row key and every value are stored as UTF-8 text bytes; numbers
    become their decimal text.  A NULL value produces no put, so it never
    hides an older value.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_text = F.concat(F.lit(key_prefix), key_col.cast("string")) if key_prefix else key_col
    stacked = df.select(
        encode_utf8(key_text).alias("row_key"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("qualifier"), encode_utf8(c).alias("value")) for c in columns
        ])).alias("put"),
        version.alias("version"),
    )
    return stacked.select(
        "row_key", F.lit(family).alias("family"), "put.qualifier", "put.value", "version"
    ).where(F.col("value").isNotNull())


def next_version(puts: DataFrame) -> Column:
    """A version above every version in ``puts``.

    It is a scalar subquery: Spark computes the global maximum once, with a
    partial maximum per partition, and uses the value as a constant.
    """
    return puts.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version")).scalar()
