"""SQL functions: ``toUpper``, ``double_scala`` and the aggregate ``sal_avg``.

``toUpper`` and ``double_scala`` are SQL-bodied functions, so the optimizer
inlines them and no Python runs per row.  ``sal_avg`` is an Arrow aggregate
that merges ``(sum, count)`` buffers: Spark's native partial aggregation
builds the buffers next to the data, and ``sal_avg`` only merges the few
buffers of each group and divides.  It also accepts plain DOUBLE values, for
ad-hoc SQL over small groups.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

# Upper case with Unicode's full case mapping in the root locale: 'ß' gives
# 'SS', the ligature 'ﬁ' gives 'FI', and 'i' always gives 'I'.  The collation
# keeps the machine's own locale out of it.
TO_UPPER_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION toUpper(s STRING) RETURNS STRING
RETURN upper(s COLLATE UNICODE) COLLATE UTF8_BINARY
"""

# Rounds the exact binary value of x to k decimals, exact ties away from
# zero, as java.math.BigDecimal(x).setScale(k, HALF_UP) does.
#   k >= 0: x*10^k is exactly halfway iff x*2^(k+1) is an odd integer (the
#           scaling by a power of two is exact); such ties go up in
#           magnitude, with the whole part kept apart so that large values
#           don't lose their half.  Every other value is rounded by format_number, which
#           reads the exact binary value and differs from HALF_UP only on ties.
#   k < 0:  the remainder of |x| modulo 10^-k is exact in floating point, so
#           it is compared with the half step directly.
# NULL gives NULL; NaN and infinities pass through.
DOUBLE_SCALA_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION double_scala(x DOUBLE, k INT) RETURNS DOUBLE
RETURN CASE
  WHEN x IS NULL OR k IS NULL THEN CAST(NULL AS DOUBLE)
  WHEN isnan(x) OR abs(x) = double('Infinity') THEN x
  WHEN k >= 0 AND abs(x) * pow(2, k + 1) % 2 = 1
    THEN sign(x) * (floor(abs(x)) + floor((abs(x) - floor(abs(x))) * pow(10, k) + 0.5) / pow(10, k))
  WHEN k >= 0 THEN CAST(replace(format_number(x, k), ',', '') AS DOUBLE)
  ELSE sign(x) * (abs(x) - abs(x) % pow(10, -k)
                  + CASE WHEN abs(x) % pow(10, -k) >= 5 * pow(10, -k - 1)
                         THEN pow(10, -k) ELSE 0 END)
END
"""


@arrow_udf(DoubleType())
def sal_avg(values: pa.Array) -> float:
    """Mean of non-NULL values, or the merge of ``(sum, count)`` buffers.

    Given a struct column with fields ``sum`` and ``count`` (see
    :func:`sal_avg_buffer`), the buffers are merged; given plain numbers, they
    are summed and counted.  NULL when there is nothing to average, never a
    mean of partial means.
    """
    if pa.types.is_struct(values.type):
        total = pc.sum(values.field("sum")).as_py()
        count = pc.sum(values.field("count")).as_py() or 0
    else:
        total = pc.sum(values).as_py()
        count = pc.count(values).as_py()
    if not count:
        return None
    return float(total) / count


def sal_avg_buffer(c) -> Column:
    """Aggregate expression building a mergeable ``(sum, count)`` buffer for :func:`sal_avg`."""
    values = F.col(c) if isinstance(c, str) else c
    return F.struct(F.sum(values).cast("double").alias("sum"), F.count(values).alias("count"))


# SQL text of the same buffer, for use inside SQL statements.
SAL_AVG_BUFFER_SQL = "named_struct('sum', CAST(sum({0}) AS DOUBLE), 'count', count({0}))"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``toUpper``, ``double_scala`` and ``sal_avg`` for SQL in this session."""
    spark.sql(TO_UPPER_SQL)
    spark.sql(DOUBLE_SCALA_SQL)
    spark.udf.register("sal_avg", sal_avg)


def round_half_up(c, scale: int = 2) -> Column:
    """Column form of ``double_scala``: exact binary value, ties away from zero."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("round_half_up needs an active SparkSession")
    spark.sql(DOUBLE_SCALA_SQL)
    values = F.col(c) if isinstance(c, str) else c
    return F.call_function("double_scala", values.cast("double"), F.lit(scale))
