"""Publish visits while the click log keeps arriving, each as soon as it is over.

Partitions arrive in the order of their ``ds`` and ``hour``.  A click that
arrives more than a given lateness after its view is set aside, so a visit is
over once the newest partition lies further than that after its end: no later
click can change it.

Every micro-batch reads the open views that the batch before it left, and
writes to folders of its own: visits that are over, views that are still open,
late clicks, and last a mark that it is complete.  A batch that is repeated
after a failure writes the same again, so nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions.columns import is_blank
from weblens.operators.parsing import local_time, parse_track_log
from weblens.streaming.publish import read_batches

GAP = timedelta(minutes=30)
LATENESS = timedelta(days=1)

_VIEWS = "guid STRING, time TIMESTAMP_NTZ, url STRING, line_key STRING"
_VISITS = "guid STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, landing_page STRING, views BIGINT"


def arrival_hour() -> Column:
    """When the partition named by ``ds`` (yyyyMMdd) and ``hour`` (HH) begins; NULL if they name no real hour."""
    day = F.regexp_replace("ds", r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return local_time(F.concat(day, F.lit(" "), F.col("hour"), F.lit(":00:00")))


def visits_of(views: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """The visits that views (``guid, time, url``) make up; more than ``gap`` without a view begins a new one.

    Of several views in the first second, the smallest url is the landing page.
    """
    # Times are whole seconds, so half a second more keeps a view after exactly the gap in its visit.
    seconds = views.groupBy("guid", "time").agg(F.min("url").alias("url"), F.count("*").alias("views"))
    window = F.session_window("time", f"{int(gap.total_seconds())} seconds 500 milliseconds")
    first = F.min(F.struct("time", "url")).alias("first")
    return seconds.groupBy("guid", window).agg(first, F.max("time").alias("end_time"), F.sum("views").alias("views")).select(
        "guid", F.col("first.time").alias("start_time"), "end_time", F.col("first.url").alias("landing_page"), "views")


def _open_views(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], _VIEWS)
    return spark.read.schema(_VIEWS).parquet(f"{path}/open/batch_id={batch_id}")


def visit_writer(path: str, gap: timedelta = GAP, lateness: timedelta = LATENESS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for click records (``ds``, ``hour``, ``line``) that writes below ``path``."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = Observation()
        arrived = batch.withColumn("arrived", arrival_hour()).observe(arrivals, F.max("arrived").alias("newest"))
        keyed = arrived.withColumn("line_key", F.sha2("line", 256)).withColumn("text", F.col("line"))
        late = F.coalesce(F.col("arrived") > F.col("time") + F.lit(lateness), F.lit(True))
        clicks = (parse_track_log(keyed, keep_time=True).where(~is_blank("url"))
                  .withColumn("time", local_time("track_time")).where("time IS NOT NULL").withColumn("late", late)
                  .select("ds", "hour", F.when(F.col("late"), F.col("text")).alias("line"), "guid", "time", "url", "line_key", "late"))
        # The batch is read and parsed once for all that is written.  Its clicks wait on disk, as they may not fit into memory.
        clicks = clicks.persist(StorageLevel.DISK_ONLY)
        try:
            clicks.where("late").select("ds", "hour", "line").write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}")

            views = (_open_views(spark, path, batch_id - 1)
                     .unionByName(clicks.where("NOT late").select("guid", "time", "url", "line_key")).dropDuplicates(["line_key"]))
            newest = arrivals.get["newest"]
            over = F.lit(False) if newest is None else F.col("end_time") < F.lit(str(newest - lateness - gap)).cast("timestamp_ntz")
            visits_of(views, gap).where(over).write.mode("overwrite").parquet(f"{path}/visits/batch_id={batch_id}")

            # The visits of a visitor follow each other, so the views after those that are over belong to open ones.
            ended = spark.read.schema(_VISITS).parquet(f"{path}/visits/batch_id={batch_id}").select(
                F.col("guid").alias("visitor"), F.col("end_time").alias("ended"))
            inside = (F.col("guid") == F.col("visitor")) & (F.col("time") <= F.col("ended"))
            views.join(ended, inside, "left_anti").write.mode("overwrite").parquet(f"{path}/open/batch_id={batch_id}")
        finally:
            clicks.unpersist()

        spark.range(1).write.mode("overwrite").parquet(f"{path}/complete/batch_id={batch_id}")

        # The views left by the batch before this one serve if it is repeated; those that this run left earlier are not needed.
        written.append(batch_id)
        while written[0] < batch_id - 1:
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/open/batch_id={written.pop(0)}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return write


def start_visits(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, gap: timedelta = GAP,
                 lateness: timedelta = LATENESS) -> StreamingQuery:
    """Publish the visits of a stream of click records (``ds``, ``hour``, ``line``) below ``path``."""
    return (lines.writeStream.foreachBatch(visit_writer(path, gap, lateness)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_visits(spark: SparkSession, path: str, close: bool = False, gap: timedelta = GAP) -> DataFrame:
    """The visits published so far; ``close`` adds the open ones as they stand, once the stream has ended."""
    last = read_batches(spark, f"{path}/complete", "id BIGINT").agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    visits = read_batches(spark, f"{path}/visits", _VISITS).where(F.col("batch_id") <= last).drop("batch_id")
    return visits.unionByName(visits_of(_open_views(spark, path, last), gap)) if close else visits
