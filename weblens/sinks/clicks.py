"""A typed table of clicks, stored by visit day, that can be loaded again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators.parsing import TRACK_TIME, local_time, track_status

# Text columns of the table and their places in a click record.
CLICK_FIELDS = {"record_id": 0, "url": 1, "referer": 2, "guid": 5, "session_id": 10, "ip": 13, "end_user_id": 18,
                "province_id": 23, "city_id": 24}
CLICK_COLUMNS = ["day", "track_time", *CLICK_FIELDS]


def _append_new(rows: DataFrame, path: str, by: str) -> None:
    """Append the rows whose ``by`` and ``line_key`` are not in the table at ``path`` yet."""
    rows.limit(0).write.mode("ignore").partitionBy(by).parquet(path)
    # Only the partitions that occur in the new rows are read; there are as many as days, at most.
    touched = F.broadcast(rows.select(by).distinct())
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path).select(by, "line_key").join(touched, by, "left_semi")
    (rows.join(stored, [by, "line_key"], "left_anti").hint("rebalance", by)
     .write.mode("append").partitionBy(by).parquet(path))


def load_clicks(lines: DataFrame, path: str, rejects_path: str) -> None:
    """Add click records (``ds``, ``hour``, ``line``) to the table at ``path``, equal lines once.

    Records that are blank, short or without a real track time go to
    ``rejects_path`` with their ``ds``, ``hour`` and ``reason``.  What either
    table already holds is not added again, so a load that failed can simply be
    repeated.  Only one load may write to a table at a time.
    """
    fields = F.split("line", "\t", -1)
    ts = local_time(F.get(fields, F.lit(TRACK_TIME)))
    status = track_status("line")
    reason = F.when(status != "parsed", status).when(ts.isNull(), "bad time")
    keyed = lines.select("ds", "hour", "line", reason.alias("reason"))
    texts = [F.coalesce(F.get(fields, F.lit(i)), F.lit("")).alias(name) for name, i in CLICK_FIELDS.items()]
    clicks = keyed.where("reason IS NULL").select(
        ts.cast("date").alias("day"), ts.alias("track_time"), *texts, F.sha2("line", 256).alias("line_key"))
    _append_new(clicks.distinct(), path, "day")
    rejects = keyed.where("reason IS NOT NULL").select(
        "ds", "hour", "reason", "line", F.sha2(F.concat_ws("\t", "hour", "line"), 256).alias("line_key"))
    _append_new(rejects.distinct(), rejects_path, "ds")


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The clicks of a table that :func:`load_clicks` wrote; filters on ``day`` read only those days."""
    texts = ", ".join(f"{name} STRING" for name in CLICK_FIELDS)
    return spark.read.schema(f"track_time TIMESTAMP_NTZ, {texts}, day DATE").parquet(path).select(*CLICK_COLUMNS)
