"""Tables that a job writes for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weblens.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that lost executors cost no earlier steps."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
