"""Arrow batches of documents inside Spark tasks.

Spark hands a task its rows in batches, by default of ten thousand, which
both sides hold several times over.  The operators lower that number, as
documents are long rows, and cut the batches into slices of a megabyte of text, so that the NumPy
arrays they build stay small however long the documents are; only a single
document that is itself longer makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand at most :data:`BATCH_ROWS` rows to Python at a time; a smaller number stays."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most ``size`` bytes, or one document."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice; a null text counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def map_documents(docs: DataFrame, columns: list[str],
                  fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``fn`` to the Arrow slices of ``columns``, whose last one is the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fn(text_slices(batches, columns[-1]))

    limit_batches(docs.sparkSession)
    return docs.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(run, schema)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several ranges, one after another."""
    lengths = np.asarray(lengths, dtype=np.int64)
    shift = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(np.asarray(starts, dtype=np.int64) - shift, lengths)
