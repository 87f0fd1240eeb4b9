"""The streaming jobs: word counts, daily traffic and status-code totals.

Each ``start_*`` function takes a streaming DataFrame of raw rows, an output
folder and a checkpoint folder, starts the query and returns it.  Matching
``read_*`` functions give the published result as a batch DataFrame.  The
trigger defaults to a five-second processing-time interval; pass
``{"availableNow": True}`` to process what has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions.columns import is_blank
from weblens.operators import parsing
from weblens.operators import text as text_ops
from weblens.streaming.publish import batch_writer, read_batches, read_latest

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None, mode: str = "append",
           state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with a checkpoint.

    ``state_partitions`` sets how many partitions the streaming state is split
    into.  It is fixed when the checkpoint is created, so size it for the
    largest state the query will hold; without it the session's shuffle
    partition count is used.  A stream runs on a copy of the session taken
    when it starts, so the setting is applied only around ``start``.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(sink) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, previous)


# --------------------------------------------------------------- word counts

def _counts_by_file(batch: DataFrame) -> DataFrame:
    """Tokens of a batch per ``file_id``; a batch of one partition is counted in place, without a shuffle."""
    if batch.rdd.getNumPartitions() == 1:
        batch = batch.coalesce(1)  # tells the planner that the rows are already together
    return text_ops.word_count(parsing.tokenize(batch), by=("file_id",))


def start_batch_word_count(lines: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None,
                           output_files: int | None = None) -> StreamingQuery:
    """Count tokens within each micro-batch, per ``file_id``; nothing carries over.

    The counting runs inside ``foreachBatch``, as a batch aggregation of that
    batch's rows only, so there is no streaming state.  ``output_files``
    caps the files each batch writes (the final aggregation then runs in that
    many tasks), which suits batches of one file each.
    """
    return _start(lines, batch_writer(out_path, _counts_by_file, output_files), checkpoint, trigger)


def read_batch_word_count(spark: SparkSession, out_path: str) -> DataFrame:
    """Every published per-file count: ``file_id, word, cnt``."""
    return read_batches(spark, out_path, "file_id BIGINT, word STRING, cnt BIGINT") \
        .select("file_id", "word", "cnt")


def start_word_preview(lines: DataFrame, out_path: str, checkpoint: str, n: int = 10,
                       trigger: dict | None = None,
                       output_files: int | None = None) -> StreamingQuery:
    """Publish, after every micro-batch, the counts of each file's ``n`` smallest words."""
    def preview(batch: DataFrame) -> DataFrame:
        return text_ops.per_batch_preview(_counts_by_file(batch), n, "file_id")
    return _start(lines, batch_writer(out_path, preview, output_files), checkpoint, trigger)


def start_running_word_count(lines: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Running token totals kept in the state store; each batch publishes the words it changed."""
    counts = text_ops.word_count(parsing.tokenize(lines))
    return _start(counts, batch_writer(out_path), checkpoint, trigger, mode="update",
                  state_partitions=state_partitions)


def read_running_word_count(spark: SparkSession, out_path: str) -> DataFrame:
    """The current total of every word: its newest published count."""
    return read_latest(spark, out_path, ["word"], ["cnt"], "word STRING, cnt BIGINT")


# ------------------------------------------------------------- daily traffic

def daily_traffic_stream(track_lines: DataFrame) -> DataFrame:
    """Streaming daily PV and UV: page views summed, visitors deduplicated in state.

    Page-view rows contribute to ``pv``; the first row of each ``(day, guid)``
    contributes one to ``uv`` (the pairs are kept in the state store, sharded
    by hash across tasks).  No watermark is set, so a record arriving days
    after its track time still counts for its own day.
    """
    track = parsing.parse_track_log(track_lines)
    views = track.select("day", (~is_blank("url")).cast("long").alias("pv"), F.lit(0).cast("long").alias("uv"))
    visitors = track.dropDuplicates(["day", "guid"]) \
        .select("day", F.lit(0).cast("long").alias("pv"), F.lit(1).cast("long").alias("uv"))
    return views.unionByName(visitors).groupBy("day").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))


def start_daily_traffic(track_lines: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep daily PV/UV up to date; each batch publishes the days it changed."""
    return _start(daily_traffic_stream(track_lines), batch_writer(out_path), checkpoint, trigger,
                  mode="update", state_partitions=state_partitions)


def read_daily_traffic(spark: SparkSession, out_path: str) -> DataFrame:
    """Current daily rows; days with visitors but no page view are left out."""
    latest = read_latest(spark, out_path, ["day"], ["pv", "uv"], "day STRING, pv BIGINT, uv BIGINT")
    return latest.where(F.col("pv") > 0)


# ------------------------------------------------------- status-code totals

def start_response_code_counts(access_lines: DataFrame, out_path: str, checkpoint: str,
                               trigger: dict | None = None,
                               state_partitions: int | None = None) -> StreamingQuery:
    """Running request counts per status code over arriving log files."""
    counts = parsing.parse_access_log(access_lines).groupBy("response_code").agg(F.count("*").alias("cnt"))
    return _start(counts, batch_writer(out_path), checkpoint, trigger, mode="update",
                  state_partitions=state_partitions)


def read_response_code_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current request total of every status code."""
    return read_latest(spark, out_path, ["response_code"], ["cnt"], "response_code INT, cnt BIGINT")
