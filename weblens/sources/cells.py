"""Wide-column cell tables stored as append-only put logs.

A put log holds one row per written cell: ``row_key, family, qualifier,
value, version``.  A table is one or more such logs; its current content is
derived by :mod:`weblens.operators.cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.sources.tables import RAW_SCHEMAS

CELL_SCHEMA = RAW_SCHEMAS["cell_puts"]


def read_put_logs(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every put of the given Parquet put logs as one DataFrame."""
    return spark.read.schema(CELL_SCHEMA).parquet(*paths)
