"""Staff reports over ``emp`` and ``dept``, through the package's SQL functions.

Salary means use Spark's native ``sum`` and ``count`` as a mergeable buffer:
they are aggregated partially next to the data, and the SQL aggregate
``sal_avg`` only merges the buffers and divides.  ``dept`` is a small lookup
table; Spark broadcasts it when its size statistics allow, else it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.sql import SAL_AVG_BUFFER_SQL, register_sql_functions


def dept_salary_avg(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Staff count and mean salary per department (NULL deptno is a group), with its name."""
    per_dept = emp.groupBy("deptno").agg(F.count("*").alias("staff"), F.avg("sal").alias("avg_sal"))
    return per_dept.join(dept.select("deptno", "dname"), "deptno", "left") \
        .select("deptno", "dname", "staff", "avg_sal")


def upper_names(emp: DataFrame) -> DataFrame:
    """Every employee with ``ename_upper = toUpper(ename)``."""
    spark = emp.sparkSession
    register_sql_functions(spark)
    return spark.sql("SELECT empno, ename, toUpper(ename) AS ename_upper FROM {emp}", emp=emp)


def rounded_salaries(emp: DataFrame, scale: int = 2) -> DataFrame:
    """Every employee's salary rounded with ``double_scala`` (exact value, ties away from zero)."""
    spark = emp.sparkSession
    register_sql_functions(spark)
    return spark.sql(
        "SELECT empno, sal, double_scala(sal, {scale}) AS sal_rounded FROM {emp}",
        emp=emp, scale=int(scale))


def salary_avg(emp: DataFrame) -> DataFrame:
    """Mean of all non-NULL salaries through the SQL aggregate ``sal_avg``."""
    spark = emp.sparkSession
    register_sql_functions(spark)
    buffer = SAL_AVG_BUFFER_SQL.format("sal")
    return spark.sql(
        f"SELECT sal_avg(buf) AS avg_sal FROM (SELECT {buffer} AS buf FROM {{emp}})", emp=emp)


def salary_sql_report(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Per department: ``toUpper`` name, ``sal_avg`` mean and ``double_scala`` of it, in SQL."""
    spark = emp.sparkSession
    register_sql_functions(spark)
    buffer = SAL_AVG_BUFFER_SQL.format("sal")
    return spark.sql(f"""
        WITH buffers AS (SELECT deptno, {buffer} AS buf FROM {{emp}} GROUP BY deptno),
        means AS (SELECT deptno, sal_avg(buf) AS avg_sal FROM buffers GROUP BY deptno)
        SELECT m.deptno, toUpper(d.dname) AS dname_upper, m.avg_sal,
               double_scala(m.avg_sal, 2) AS avg_sal_2
        FROM means m LEFT JOIN {{dept}} d ON m.deptno = d.deptno
    """, emp=emp, dept=dept)
