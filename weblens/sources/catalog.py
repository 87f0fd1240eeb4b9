"""Catalog tables: register data under a name and read it back by name.

Two ways to register:

- :func:`register_external_table` points a table at a folder that is already
  laid out in ``key=value`` partition folders; nothing is copied, and the
  partitions are discovered from the folder names.
- :func:`register_partitioned_table` writes a DataFrame as a partitioned copy
  first, for inputs that are not laid out that way.

:func:`source_fingerprint` tells whether the files behind a DataFrame changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.session import shared_dir

def source_fingerprint(df: DataFrame) -> str:
    """A digest of the plan of ``df`` and the path, size and modification time of the files behind it."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.count("*"), F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{df.semanticHash()} {total[0]} {total[1]}".encode()).hexdigest()[:32]


def register_external_table(spark: SparkSession, name: str, location: str, schema: str,
                            partition_by: Sequence[str], file_format: str = "parquet") -> None:
    """Register an existing ``key=value`` partitioned folder as table ``name``, without copying.

    Column types come from ``schema``, so partition values such as ``08``
    stay text when declared as STRING.
    """
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {file_format} "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def register_partitioned_table(df: DataFrame, name: str, location: str,
                               partition_by: Sequence[str] = ("ds", "hour"), file_format: str = "parquet") -> None:
    """Write ``df`` partitioned to a new folder and register it as external table ``name``.

    Partition columns keep their DataFrame types in the catalog.  A partition
    too large for one task is written by several.  The table must not exist.
    """
    (df.hint("rebalance", *partition_by)
     .write.format(file_format).partitionBy(*partition_by)
     .option("path", location).mode("errorifexists").saveAsTable(name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.read.table(name)


@contextmanager
def sql_view(df: DataFrame, name: str, cache: bool = False) -> Iterator[SparkSession]:
    """Register ``df`` as temporary view ``name`` for the block, optionally cached.

    The cache is released and the view dropped when the block ends, so results
    that must outlive the block have to be materialized inside it (see
    :func:`materialize`).
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
    try:
        yield spark
    finally:
        if cache:
            spark.catalog.uncacheTable(name)
        spark.catalog.dropTempView(name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result now and cut its lineage, so it no longer needs its inputs or caches.

    The rows go to the session's reliable checkpoint folder, which survives
    the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def query_view(df: DataFrame, name: str, sql: str, cache: bool = False) -> DataFrame:
    """Answer ``sql`` over ``df`` registered as view ``name``.

    Without ``cache`` the answer is lazy.  With ``cache`` the view is cached
    while the answer is computed, and the answer is materialized before the
    cache is released.
    """
    with sql_view(df, name, cache=cache) as session:
        answer = session.sql(sql)
        return materialize(answer) if cache else answer
