"""Session settings and shared working folders.

Jobs that write (text exports, catalog tables, stream state) need a folder
that every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  A
local session without that setting gets a private temporary folder, which is
only acceptable because all of its tasks run on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit the jobs of this package at any scale: adaptive query
# execution re-plans joins and shuffles from runtime sizes, splits skewed
# partitions and merges small ones.
DEFAULT_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "weblens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a private
    temporary folder is created and recorded in the session.  On a cluster the
    setting is required, because a machine-local folder would not be visible
    to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weblens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/weblens/{label}-{uuid.uuid4().hex}"
