"""The raw input tables, one Parquet data set each under a root folder.

Schemas are declared rather than inferred, so a reader sees the same types
whatever the files hold, and the partition columns ``ds`` and ``hour`` of the
click store stay text (``08`` keeps its zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "track_lines": "ds STRING, hour STRING, line STRING",
    "access_lines": "source STRING, line STRING",
    "page_view_lines": "line STRING",
    "score_lines": "line STRING",
    "text_lines": "file_id BIGINT, line STRING",
    "cell_puts": "row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT",
    "emp": ("empno BIGINT, ename STRING, job STRING, mgr BIGINT, hiredate DATE, "
            "sal DOUBLE, comm DOUBLE, deptno INT"),
    "dept": "deptno INT, dname STRING, loc STRING",
}

RAW_TABLES = list(RAW_SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; raw tables get their declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))
