"""Text sources: plain text files, the click-log store and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACK_STORE_SCHEMA = "line STRING, ds STRING, hour STRING"


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files or folders, one row per line, in column ``line``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def scan_track_store(spark: SparkSession, path: str, ds: str | None = None, hour: str | None = None,
                     ds_range: tuple[str, str] | None = None,
                     hour_range: tuple[str, str] | None = None) -> DataFrame:
    """Read the click-log store, optionally restricted to partitions.

    The store is Parquet with columns ``line, ds, hour``: either a folder laid
    out as ``ds=yyyyMMdd/hour=HH`` (the filters then prune whole folders
    before any file is opened) or flat files carrying the two columns (the
    filters are pushed to the Parquet reader and skip row groups by their
    statistics).  ``ds`` and ``hour`` are declared as text, so ``08`` stays
    ``08``.  Ranges are inclusive and compare as text.
    """
    df = spark.read.schema(TRACK_STORE_SCHEMA).parquet(path)
    if ds is not None:
        df = df.where(F.col("ds") == ds)
    if hour is not None:
        df = df.where(F.col("hour") == hour)
    if ds_range is not None:
        df = df.where(F.col("ds").between(*ds_range))
    if hour_range is not None:
        df = df.where(F.col("hour").between(*hour_range))
    return df


def write_track_store(lines: DataFrame, path: str) -> None:
    """Lay click lines out as a ``ds=…/hour=…`` Parquet store in a new folder.

    Rows are shuffled by partition first so each task writes few files.
    """
    (lines.select("line", "ds", "hour")
     .repartition("ds", "hour")
     .write.mode("errorifexists").partitionBy("ds", "hour").parquet(path))


def scan_values(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small literal table, such as a lookup list or a handful of puts."""
    return spark.createDataFrame(list(rows), schema)
