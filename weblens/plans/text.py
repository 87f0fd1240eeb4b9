"""Word-count jobs over text lines (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.functions.columns import format_tuple
from weblens.operators import parsing
from weblens.operators import text as ops
from weblens.session import fresh_path
from weblens.sources.catalog import materialize
from weblens.sinks.jdbc import write_jdbc
from weblens.sinks.text import write_compacted, write_text
from weblens.sources.tables import read_table


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token: ``file_id, word``."""
    return parsing.tokenize(read_table(spark, root, "text_lines"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of every text line, with its file id."""
    return tokens(spark, root)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token."""
    return ops.word_count(tokens(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by token ascending."""
    return ops.top_words(word_count(spark, root), k)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct tokens (HyperLogLog++, about 1% error)."""
    return ops.approx_distinct_words(tokens(spark, root))


def word_count_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Count every token, save all counts as text ``(word,cnt)``, mark the top three.

    The counts are materialized once, then written to ``out_path`` (a new
    folder, by default under the shared folder; an existing folder fails the
    job) and returned with ``top_rank`` 1-3 for the three most frequent words.
    """
    counts = materialize(word_count(spark, root))
    write_text(counts, out_path or fresh_path(spark, "word-count"), format_tuple("word", "cnt"))
    return ops.mark_top_words(counts, 3)


def word_count_compacted(spark: SparkSession, root: str, files: int = 2,
                         out_path: str | None = None) -> DataFrame:
    """Write the word counts as at most ``files`` Parquet files and read them back."""
    path = out_path or fresh_path(spark, "word-count-compacted")
    write_compacted(word_count(spark, root), path, files)
    return spark.read.parquet(path)


def word_count_jdbc_export(spark: SparkSession, root: str, url: str, table: str = "tb_wordcount",
                           properties: dict[str, str] | None = None,
                           connections: int = 2, word_type: str = "CLOB") -> DataFrame:
    """Append the word counts to a JDBC table through at most ``connections`` connections.

    ``word_type`` is the database's type for text of any length.  Returns the
    counts that were appended.  Connection settings and
    credentials come from the caller.
    """
    counts = materialize(word_count(spark, root))
    write_jdbc(counts, url, table, properties, connections,
               column_types=f"word {word_type}, cnt BIGINT")
    return counts


# ----------------------------------------------------------------- check SQL
# Results in portable SQL over the raw tables (DuckDB dialect), compared with
# the jobs by the test suite.


def file_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that set each text file apart from the others, to label and find texts."""
    return ops.file_keywords(read_table(spark, root, "text_lines"), k)


TOKENS_SQL = """
SELECT file_id, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_lines
"""

TOKENIZE_LINES_SQL = TOKENS_SQL

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"{WORD_COUNT_SQL} ORDER BY cnt DESC, word LIMIT 3"

WORD_COUNT_EXPORT_SQL = f"""
SELECT word, cnt, CASE WHEN r <= 3 THEN CAST(r AS INTEGER) END AS top_rank
FROM (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS r FROM ({WORD_COUNT_SQL}))
"""

WORD_COUNT_COMPACTED_SQL = WORD_COUNT_SQL

FILE_WORD_COUNT_SQL = f"SELECT file_id, word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY file_id, word"

FILE_WORD_PREVIEW_SQL = f"""
SELECT file_id, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY word) AS r FROM ({FILE_WORD_COUNT_SQL}))
WHERE r <= 10
"""
