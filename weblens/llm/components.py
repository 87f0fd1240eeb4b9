"""Connected components of a graph of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach: ``node, component``.

    In each round a node takes the smallest label among its neighbours, and then
    the label of the node that this label names, so the rounds grow with the
    logarithm of the longest path.  No links give an empty table.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.where("a != b").select(ways.alias("way")).select("way.*").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        heads = lower.select(F.col("node").alias("top"), F.col("next").alias("beyond"))
        moved = stored(lower.join(heads, F.col("next") == F.col("top"))
                       .select("node", "old", F.least("next", "beyond").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
