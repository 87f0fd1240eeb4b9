"""Publishing micro-batch results so that retries and restarts are harmless.

Each batch writes to ``<path>/batch_id=<n>``, replacing whatever an earlier
attempt of the same batch left there.  Readers either take every batch's
rows (per-batch results) or the newest row per key (running results in
update mode, where a batch holds the new value of every key it changed).

For long-lived running results, :func:`compact_latest` writes the newest
row of every key as a snapshot under ``<path>/_snapshots/upto=<n>``; readers
then combine the newest snapshot with the batches after it only.  Spark's
file listing skips folders whose names start with ``_``, so the snapshots
never mix into the batch rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
RENAMING_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_local_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams that start and run within this block write checkpoints on local or mounted disks quickly.

    There, Spark's default writer starts dozens of system processes in every
    batch to look at links, which takes longer than counting a small file.  The
    other writer puts the same files in place by a plain rename.  Other stores
    keep the default, and so do sessions that name a writer.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    if not local or spark.conf.get(CHECKPOINT_WRITER, None) is not None:
        yield
        return
    spark.conf.set(CHECKPOINT_WRITER, RENAMING_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_WRITER)


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partitions: int | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        if partitions:
            out = out.coalesce(partitions)
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every published row, with its ``batch_id``.

    Before the first batch has been published the result is empty (given a
    ``schema``).
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id BIGINT")
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if schema is None or "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema + ", batch_id BIGINT")


SNAPSHOTS = "_snapshots"


def _newest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The values of each key from its row with the highest ``batch_id``."""
    newest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _latest_snapshot(spark: SparkSession, path: str, schema: str | None) -> tuple[DataFrame, int] | None:
    """The newest complete snapshot's rows (``batch_id`` = the batch it covers) and that batch id.

    A snapshot counts once its marker under ``done/`` exists; the marker is
    written after the snapshot's rows, so a write that failed half-way is
    never read.
    """
    try:
        upto = spark.read.schema("upto BIGINT").parquet(f"{path}/{SNAPSHOTS}/done") \
            .agg(F.max("upto")).first()[0]
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    if upto is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(f"{path}/{SNAPSHOTS}/rows/upto={upto}").withColumn("batch_id", F.lit(upto))
    return rows, upto


def _current_rows(spark: SparkSession, path: str, schema: str | None,
                  upto: int | None = None) -> tuple[DataFrame, int | None]:
    """Rows that decide the newest values: the newest snapshot plus the batches after it."""
    rows = read_batches(spark, path, schema)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    snapshot = _latest_snapshot(spark, path, schema)
    if snapshot is None:
        return rows, None
    snapshot_rows, done = snapshot
    return snapshot_rows.unionByName(rows.where(F.col("batch_id") > done)), done


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                schema: str | None = None) -> DataFrame:
    """The newest published values of every key (running results in update mode).

    When a snapshot exists, only the batches after it are read.
    """
    rows, _ = _current_rows(spark, path, schema)
    return _newest(rows, keys, values)


def compact_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                   schema: str | None = None) -> int | None:
    """Write the newest row of every key as a snapshot covering every batch published so far.

    Returns the last batch id covered, or None when nothing is published.
    The snapshot goes to new folders; batch folders are left in place, and a
    stream may keep publishing while this runs (later batches are simply not
    covered).
    """
    upto = read_batches(spark, path, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    rows, done = _current_rows(spark, path, schema, upto)
    if done is not None and done >= upto:
        return done
    _newest(rows, keys, values).write.mode("errorifexists").parquet(f"{path}/{SNAPSHOTS}/rows/upto={upto}")
    spark.createDataFrame([(upto,)], "upto BIGINT").coalesce(1).write.mode("errorifexists") \
        .parquet(f"{path}/{SNAPSHOTS}/done/upto={upto}")
    return upto
