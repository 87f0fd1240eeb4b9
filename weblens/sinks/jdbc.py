"""Relational export through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               connections: int = 2, batch_size: int = 1000,
               column_types: str | None = None) -> None:
    """Append every row of ``df`` to ``table``.

    At most ``connections`` writers run at once: each output partition opens
    one connection and commits its rows in one transaction.  It is an insert,
    not an upsert, so a second run appends the rows again.  Connection
    settings and credentials (``user``, ``password``, ``driver``) come from
    the caller in ``properties``.  ``column_types`` sets the column types used
    when the table has to be created, such as ``"word VARCHAR(4000)"``.
    """
    options = dict(properties or {})
    options["batchsize"] = str(batch_size)
    options["numPartitions"] = str(connections)
    if column_types:
        options["createTableColumnTypes"] = column_types
    # A shuffle into ``connections`` partitions keeps the stages before the
    # write fully parallel; only the insert itself is narrowed.
    df.repartition(connections).write.mode("append").jdbc(url, table, properties=options)
