"""Jobs over ``key value`` score lines (table ``score_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import parsing, ranking
from weblens.sources.tables import read_table


def scores(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ``key, score`` rows."""
    return parsing.parse_scores(read_table(spark, root, "score_lines"))


def parse_scores(spark: SparkSession, root: str) -> DataFrame:
    """Key and 32-bit score of every ``key value`` line that carries a valid score."""
    return scores(spark, root)


def group_top3(spark: SparkSession, root: str) -> DataFrame:
    """Every key's three largest scores, largest first, duplicates kept."""
    return ranking.top_n_per_group(scores(spark, root), "key", "score", 3)


def group_top3_salted(spark: SparkSession, root: str, salts: int = 10) -> DataFrame:
    """As :func:`group_top3`, ranked in salted sub-groups first so a hot key is spread out."""
    return ranking.top_n_per_group_salted(scores(spark, root), "key", "score", 3, salts)


def group_values(spark: SparkSession, root: str) -> DataFrame:
    """Every key's scores in one ascending list, duplicates kept."""
    return ranking.group_values(scores(spark, root), "key", "score")


# ----------------------------------------------------------------- check SQL
# Results in portable SQL over the raw tables (DuckDB dialect), compared with
# the jobs by the test suite.

PARSED_SCORES_SQL = """
SELECT p[1] AS key, CAST(p[2] AS INTEGER) AS score
FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS p FROM score_lines)
WHERE len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
"""

_WITH_SCORES = f"WITH scores AS ({PARSED_SCORES_SQL})\n"

PARSE_SCORES_SQL = _WITH_SCORES + "SELECT key, score FROM scores"

GROUP_TOP3_SQL = _WITH_SCORES + """
SELECT key, list_slice(list(score ORDER BY score DESC), 1, 3) AS top_values FROM scores GROUP BY key
"""

GROUP_TOP3_SALTED_SQL = GROUP_TOP3_SQL

GROUP_VALUES_SQL = _WITH_SCORES + """
SELECT key, list(score ORDER BY score) AS all_values FROM scores GROUP BY key
"""
