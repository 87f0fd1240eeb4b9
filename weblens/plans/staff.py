"""Staff reports over ``emp`` and ``dept``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import staff as ops
from weblens.operators.links import manager_teams as manager_staff
from weblens.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    """The staff extract."""
    return read_table(spark, root, "emp")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    """The department list."""
    return read_table(spark, root, "dept")


def upper_names(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with the name upper-cased by the SQL function ``toUpper``."""
    return ops.upper_names(_emp(spark, root))


def rounded_salaries(spark: SparkSession, root: str, scale: int = 2) -> DataFrame:
    """Every employee's salary rounded by the SQL function ``double_scala``."""
    return ops.rounded_salaries(_emp(spark, root), scale)


def salary_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary of all staff through the SQL aggregate ``sal_avg``."""
    return ops.salary_avg(_emp(spark, root))


def dept_salary_avg(spark: SparkSession, root: str) -> DataFrame:
    """Staff count and mean salary per department, with the department name."""
    return ops.dept_salary_avg(_emp(spark, root), _dept(spark, root))


def salary_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Per department, the upper-cased name, mean salary and the mean rounded to cents, in SQL."""
    return ops.salary_sql_report(_emp(spark, root), _dept(spark, root))


# ----------------------------------------------------------------- check SQL
# Results in portable SQL over the raw tables (DuckDB dialect), compared with
# the jobs by the test suite.  printf('%.2f') rounds the exact binary value
# half to even, so exact ties (x * 8 an odd integer) are sent away from zero
# separately.

_ROUND2 = ("CASE WHEN {0} IS NULL THEN NULL WHEN abs({0}) * 8 % 2 = 1 "
           "THEN sign({0}) * (abs({0}) * 100 + 0.5) / 100 "
           "ELSE CAST(printf('%.2f', {0}) AS DOUBLE) END")


def manager_teams(spark: SparkSession, root: str) -> DataFrame:
    """How many staff work below each manager at any depth, and what these earn together."""
    return manager_staff(_emp(spark, root))


ROUNDED_SALARIES_SQL = f"SELECT empno, sal, {_ROUND2.format('sal')} AS sal_rounded FROM emp"

SALARY_AVG_SQL = "SELECT avg(sal) AS avg_sal FROM emp"

DEPT_SALARY_AVG_SQL = """
SELECT e.deptno, d.dname, count(*) AS staff, avg(e.sal) AS avg_sal
FROM emp e LEFT JOIN dept d ON e.deptno = d.deptno GROUP BY e.deptno, d.dname
"""

SALARY_SQL_REPORT_SQL = f"""
SELECT deptno, upper(dname) AS dname_upper, avg_sal, {_ROUND2.format('avg_sal')} AS avg_sal_2
FROM ({DEPT_SALARY_AVG_SQL})
"""
