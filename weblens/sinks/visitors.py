"""Small daily summaries of visitors that answer for any span of days.

A summary is a HyperLogLog sketch.  Sketches of several days, or of several
loads of one day, merge into that of all their visitors, so a visitor who came
more than once counts once, and loading the same records again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.sinks.tables import stored

SKETCH_BITS = 13  # 8192 registers, for a standard error of about 1 %
_SCHEMA = "sketch BINARY, day DATE"


def add_visitors(track: DataFrame, path: str) -> None:
    """Add the visitors of click rows (``day``, ``guid``) to the summaries at ``path``, one per day.

    Only the days that occur in ``track`` are read and replaced.  A load that
    failed can be repeated.  Only one load may write to a table at a time.
    Rows whose day is not a real date are left out; the empty guid is a visitor.
    """
    spark = track.sparkSession
    day = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day").try_cast("date"))
    # Sketches pass over empty texts, so every guid gets a letter in front.
    new = (track.select(day.alias("day"), F.concat(F.lit("g"), "guid").alias("visitor")).where("day IS NOT NULL")
           .groupBy("day").agg(F.hll_sketch_agg("visitor", SKETCH_BITS).alias("sketch")).select("sketch", "day"))
    new = stored(new, "visitor-sketches")
    new.limit(0).write.mode("ignore").partitionBy("day").parquet(path)
    old = spark.read.schema(_SCHEMA).parquet(path).join(F.broadcast(new.select("day")), "day", "left_semi").select("sketch", "day")
    merged = stored(old.union(new).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")).select("sketch", "day"),
                    "visitor-sketches")
    (merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def visitors_in_range(spark: SparkSession, path: str) -> DataFrame:
    """Estimated visitors of every span between two stored days: ``first_day, last_day, visitors_approx``.

    For each first day, the summaries of the days after it are merged one by one.
    """
    days = spark.read.schema(_SCHEMA).parquet(path)
    spans = days.select(F.col("day").alias("first_day")).join(days, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(
        F.col("first_day").cast("string").alias("first_day"), F.col("day").cast("string").alias("last_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("visitors_approx"))
