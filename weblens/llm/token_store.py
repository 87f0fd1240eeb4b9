"""Store token ids compactly and read them back in parallel.

The store is a table of segments in ascending order of document.  A segment
holds whole documents of about two million ids: their numbers and lengths, one
frequency table, and blocks coded independently with that table (see
:mod:`weblens.llm.range_coder`).  Each block has a checksum and a checkpoint,
the position of its first id, so any block can be decoded without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.batches import map_documents, texts_of
from weblens.llm.chunk_encoder import text_encoder
from weblens.llm.range_coder import BLOCK_IDS, FrequencyTable, decode_block, encode_block, slot_symbols

SEGMENT_IDS = 2 << 20

SEGMENTS = ("file BIGINT, start_in_file BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, frequencies BINARY, "
            "blocks ARRAY<STRUCT<first_id: BIGINT, ids: BIGINT, crc32: BIGINT, data: BINARY>>")
_BLOCKS = pa.list_(pa.struct([("first_id", pa.int64()), ("ids", pa.int64()), ("crc32", pa.int64()),
                              ("data", pa.binary())]))


def encode_segment(ids: np.ndarray) -> tuple[bytes, list[dict]]:
    """The frequency table of the ids, and their blocks."""
    table = FrequencyTable.of(ids)
    blocks = []
    for first in range(0, len(ids), BLOCK_IDS):
        part = ids[first:first + BLOCK_IDS]
        data = encode_block(part, table)
        blocks.append({"first_id": first, "ids": len(part), "crc32": zlib.crc32(data), "data": data})
    return table.to_bytes(), blocks


def decode_segment(frequencies: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of a segment; raises ValueError if a block is damaged."""
    table = FrequencyTable.from_bytes(frequencies)
    slots, parts = slot_symbols(table), []
    for block in blocks:
        if zlib.crc32(block["data"]) != block["crc32"]:
            raise ValueError(f"damaged block at id {block['first_id']} of its segment")
        parts.append(decode_block(block["data"], block["ids"], table, slots))
    return np.concatenate(parts)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the texts of ``docs``, close each with ``end_id``, and write them in ascending ``doc_id``.

    ``path`` must not exist yet.  A null or empty text is stored as the end id
    alone; rows that share a ``doc_id`` are stored next to each other, and a
    null ``doc_id`` comes first.  Other columns of ``docs`` are ignored.
    """
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, lengths, parts, held, start = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            frequencies, blocks = encode_segment(np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([file]), pa.array([start]), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([frequencies], pa.binary()),
                 pa.array([blocks], _BLOCKS)],
                names=["file", "start_in_file", "doc_ids", "lengths", "frequencies", "blocks"])

        for batch in slices:
            ids, counts = encoder.encode(texts_of(batch))
            parts.append(np.insert(ids, np.cumsum(counts), end_id))
            doc_ids += batch.column(0).to_pylist()
            lengths += (counts + 1).tolist()
            held += len(parts[-1])
            if held >= SEGMENT_IDS:
                yield segment()
                start += held
                doc_ids, lengths, parts, held = [], [], [], 0
        if parts:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_documents(ordered, ["doc_id", "text"], run, SEGMENTS).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: per document ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its
    own as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_segment(row["frequencies"], row["blocks"]).astype("<u4")
                ends = np.cumsum(np.array(row["lengths"], dtype=np.int64))
                offsets = np.append(0, 4 * ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(ends)), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start_in_file"] + offsets[:-1] // 4),
                     pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                     .cast(pa.binary())],
                    names=["file", "doc_id", "start_in_file", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    decoded = segments.mapInArrow(run, "file BIGINT, doc_id BIGINT, start_in_file BIGINT, ids BINARY")
    sizes = segments.groupBy("file").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    # One row per file of the store, so the table stays small however many documents there are.
    return decoded.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "ids")
