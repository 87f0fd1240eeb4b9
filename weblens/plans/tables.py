"""Jobs over whole raw tables: row counts and catalog registration."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators.ranking import count_and_any
from weblens.session import fresh_path
from weblens.sources.catalog import (
    read_catalog_table, register_external_table, register_partitioned_table, source_fingerprint)
from weblens.sources.tables import RAW_TABLES, read_table, table_path
from weblens.sources.text import TRACK_STORE_SCHEMA, scan_track_store

CLICK_TABLE = "page_views_txt"


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every raw input table, blank, malformed and repeated rows included."""
    counts = [
        read_table(spark, root, name).agg(F.count("*").alias("cnt"))
        .select(F.lit(name).alias("table_name"), "cnt")
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def register_click_table(spark: SparkSession, root: str, name: str = CLICK_TABLE) -> str:
    """Register the click store in the catalog as ``name``, partitioned by text ``ds`` and ``hour``.

    Each state of the source files has a database of its own, so a table read
    earlier keeps its rows when files change or another folder is registered.
    A store laid out in ``ds=…/hour=…`` folders is registered where it lies;
    flat files are first copied into that layout under the shared folder.
    Returns the full name of the table.
    """
    path = table_path(root, "track_lines")
    lines = scan_track_store(spark, path)
    database = f"weblens_{source_fingerprint(lines)}"
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table):
        return table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    below = rf"/{re.escape(path.rsplit('/', 1)[-1])}/ds=[^/]*/hour=[^/]*/"
    if lines.select(F.max(F.col("_metadata.file_path").rlike(below))).first()[0]:
        register_external_table(spark, table, path, TRACK_STORE_SCHEMA, ("ds", "hour"))
    else:
        register_partitioned_table(lines.select("line", "ds", "hour"), table, fresh_path(spark, name), ("ds", "hour"))
    return table


def catalog_table_scan(spark: SparkSession, root: str, name: str = CLICK_TABLE) -> DataFrame:
    """Register the click log in the catalog and read every row back by name."""
    return read_catalog_table(spark, register_click_table(spark, root, name)).select("line", "ds", "hour")


def catalog_table_summary(spark: SparkSession, root: str, name: str = CLICK_TABLE) -> DataFrame:
    """Row count and one row of the click log read through the catalog by name."""
    return count_and_any(read_catalog_table(spark, register_click_table(spark, root, name)), "line", "ds", "hour")


# ----------------------------------------------------------------- check SQL
# Results in portable SQL over the raw tables (DuckDB dialect), compared with
# the jobs by the test suite.

RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS cnt FROM {name}" for name in RAW_TABLES)

CATALOG_TABLE_SCAN_SQL = "SELECT line, ds, hour FROM track_lines"
