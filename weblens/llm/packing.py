"""Pack tokenized documents into training sequences of fixed capacity.

A document longer than the capacity is cut into full pieces, with what is left
over as its first piece.  Full pieces fill a sequence each.  Of the others, at
most two that are longer than a third of the capacity fit into one sequence, so
these are matched first: the longest takes the longest partner that fits.  The
shorter pieces then go, longest first, where they leave the smallest gap.

Pieces of equal length are interchangeable.  The plan is therefore made from
the number of pieces of each length, at most ``capacity`` numbers however large
the corpus is, and each piece finds its place from its rank among the pieces of
its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.batches import map_documents, texts_of
from weblens.llm.chunk_encoder import text_encoder
from weblens.session import fresh_path

CAPACITY = 1024

PIECES = ("doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, task BIGINT, rank_in_task BIGINT")


def cut(length: int, capacity: int) -> list[int]:
    """Piece lengths of a document of ``length`` tokens; only the first may be shorter than the capacity."""
    first = length % capacity
    return [first] * (first > 0) + [capacity] * (length // capacity)


def match_large(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put the pieces longer than a third of the capacity into bins, at most two each.

    Returns (number of bins, lengths in each of them), and takes the pieces out of ``counts``.
    """
    bins = []
    large = sorted((n for n in counts if 3 * n > capacity and counts[n]), reverse=True)
    for length in large:
        for partner in (p for p in large if p <= min(length, capacity - length)):
            number = min(counts[length] // 2 if partner == length else counts[length], counts[partner])
            if number:
                bins.append((number, (length, partner)))
                counts[length] -= number
                counts[partner] -= number
        if counts[length]:
            bins.append((counts[length], (length,)))
            counts[length] = 0
    return bins


def plan_bins(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Bins for ``lengths`` (how many pieces have each length), as (number of bins, lengths in each)."""
    counts = {n: c for n, c in lengths.items() if 0 < n <= capacity}
    by_gap: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for number, held in match_large(counts, capacity):
        by_gap[capacity - sum(held)].append((number, held))
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        left = counts[length]
        while left:
            gap = next((g for g in range(length, capacity) if by_gap[g]), None)
            if gap is None:
                each = min(capacity // length, left)
                by_gap[capacity - each * length].append((left // each, (length,) * each))
                left %= each
                continue
            number, held = by_gap[gap].pop()
            taken = min(number, left)
            if number > taken:
                by_gap[gap].append((number - taken, held))
            by_gap[gap - length].append((taken, (*held, length)))
            left -= taken
    return [b for group in by_gap.values() for b in group]


def places(bins: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): where the pieces from that rank on lie."""
    found, ranks, first = defaultdict(list), defaultdict(int), 0
    for number, held in bins:
        offset = 0
        for length in held:
            found[length].append((ranks[length], first, offset))
            ranks[length] += number
            offset += length
        first += number
    return {length: np.array(rows, dtype=np.int64) for length, rows in found.items()}


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece: where it starts in its document, its length and the crc32 of its ids.

    ``task`` and ``rank_in_task`` number the pieces of each length within a task.
    """
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in slices:
            ids, counts = encoder.encode(texts_of(batch))
            rows, begin = [], 0
            for doc_id, count in zip(batch.column(0).to_pylist(), counts):
                own = np.append(ids[begin:begin + count], np.uint32(end_id)).astype("<u4")
                begin += count
                start = 0
                for piece, length in enumerate(cut(len(own), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(own[start:start + length].tobytes()),
                                 task, seen[length]))
                    seen[length] += 1
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.int64()] * 5)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"])

    return map_documents(docs, ["doc_id", "text"], run, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of every document a sequence and an offset.

    ``docs`` has ``doc_id`` and ``text``; ``end_id`` closes each document, so an
    empty or null text still makes a piece of one token.  Repeated rows are
    packed once each.  Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``; the pieces of a sequence follow each other from
    offset 0 without a gap.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "packing")
    token_pieces(docs, tokenizer_file, end_id, capacity).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)

    in_tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    lengths = {r["length"]: r["number"] for r in
               pieces.groupBy("length").agg(F.count("*").alias("number")).collect()}
    plan = places(plan_bins(lengths, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = in_tasks.select("length", "task", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("first_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            sequence, offset = np.empty(len(rank), dtype=np.int64), np.empty(len(rank), dtype=np.int64)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                steps = plan[int(value)]
                step = steps[np.searchsorted(steps[:, 0], rank[rows], side="right") - 1]
                sequence[rows] = step[:, 1] + rank[rows] - step[:, 0]
                offset[rows] = step[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(first_ranks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("rank_in_task")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
                                    "sequence_id BIGINT, offset BIGINT")
