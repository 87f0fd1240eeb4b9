"""Jobs over the wide-column word table, kept as put logs (table ``cell_puts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import cells as ops
from weblens.plans.text import word_count
from weblens.session import fresh_path
from weblens.sources.cells import read_put_logs
from weblens.sources.tables import read_table

WORD_KEY_PREFIX = "word#"


def puts(spark: SparkSession, root: str) -> DataFrame:
    """The put log of the wide-column word table."""
    return read_table(spark, root, "cell_puts")


def cell_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current value and version of every cell of the word table."""
    return ops.cell_latest(puts(spark, root))


def cell_rows(spark: SparkSession, root: str) -> DataFrame:
    """The word table as one record per row key, with a map of its current cells."""
    return ops.cell_rows(ops.cell_latest(puts(spark, root)))


def cell_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many row keys of the word table hold a cell, and one of them."""
    return ops.cell_table_summary(ops.cell_latest(puts(spark, root)))


def write_puts(new_puts: DataFrame, log_path: str) -> None:
    """Append puts to a Parquet put log; the highest version of a cell wins on read."""
    new_puts.select("row_key", "family", "qualifier", "value", "version") \
        .write.mode("append").parquet(log_path)


def word_counts_to_cells(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Put the word counts into the word table and read back its current cells.

    Each distinct token becomes row ``word#<token>`` with ``info:count`` = its
    count as decimal text, at a version above every existing version.  The
    puts go to ``log_path`` (a new put log under the shared folder by
    default); the table is the existing log plus that one.  Other cells of a
    row stay in place, and writing the same counts again gives the same cells.
    """
    existing = puts(spark, root)
    counts = word_count(spark, root).select("word", F.col("cnt").alias("count"))
    new_puts = ops.puts_from_columns(counts, "word", ["count"], ops.next_version(existing),
                                     family="info", key_prefix=WORD_KEY_PREFIX)
    path = log_path or fresh_path(spark, "word-cells")
    write_puts(new_puts, path)
    table = existing.unionByName(read_put_logs(spark, path))
    return ops.cell_latest(table).select("row_key", "family", "qualifier", "value")


# ----------------------------------------------------------------- check SQL
# Results in portable SQL over the raw tables (DuckDB dialect), compared with
# the jobs by the test suite.

CELL_LATEST_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cell_puts WHERE value IS NOT NULL GROUP BY row_key, family, qualifier
"""

WORD_COUNTS_TO_CELLS_SQL = f"""
WITH latest AS ({CELL_LATEST_SQL}),
tokens AS (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines),
fresh AS (SELECT encode('word#' || word) AS row_key, 'info' AS family, 'count' AS qualifier,
                 encode(CAST(count(*) AS VARCHAR)) AS value FROM tokens GROUP BY word)
SELECT * FROM fresh
UNION ALL
SELECT l.row_key, l.family, l.qualifier, l.value FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = l.row_key AND f.family = l.family
                  AND f.qualifier = l.qualifier)
"""
