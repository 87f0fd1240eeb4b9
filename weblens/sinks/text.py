"""Text and file exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_text(df: DataFrame, path: str, line: Column | None = None) -> None:
    """Save one text line per row to a new folder; fail if the folder exists.

    ``line`` renders a row (see :func:`weblens.functions.format_tuple`); by
    default ``df`` must hold a single string column.  Lines are written as
    they are, with no quoting or escaping.
    """
    out = df.select(line.alias("line")) if line is not None else df
    out.write.mode("errorifexists").text(path)


def write_compacted(df: DataFrame, path: str, files: int = 2, file_format: str = "parquet",
                    keep_parallel: bool = True) -> None:
    """Write ``df`` as at most ``files`` data files for export.

    With ``keep_parallel`` the rows are shuffled into ``files`` partitions, so
    the stages before the write keep all their tasks; otherwise partitions are
    merged without a shuffle, which also narrows the upstream stage.
    """
    narrowed = df.repartition(files) if keep_parallel else df.coalesce(files)
    narrowed.write.mode("errorifexists").format(file_format).save(path)
