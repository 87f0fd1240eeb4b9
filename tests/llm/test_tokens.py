"""Tokenizing, packing and the token store against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts
from weblens.llm.chunk_encoder import TextEncoder
from weblens.llm.merge_tree import MergeTree, encode_documents
from weblens.llm.packing import cut, pack_documents, plan_bins
from weblens.llm.range_coder import FrequencyTable
from weblens.llm.token_store import decode_segment, encode_segment, read_token_store, write_token_store

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def expected(file: str, text: str | None):
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


def packed(ids) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def test_chunks_give_the_ids_of_whole_texts():
    texts = [t or "" for t in odd_texts()] + ["a b", "a  b", " a", "a ", "a\u3000 b", "a \u200b b", "a<|endoftext|> b"]
    ids, counts = TextEncoder(BYTES).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [expected(BYTES, t) for t in texts]


def test_merges_take_the_leftmost_pair_of_lowest_rank():
    # 4 = (1, 1), 5 = (4, 1): of five ones the first two pairs merge, then the first pair with what is left.
    ids, counts = MergeTree([(1, 1, 4), (4, 1, 5)]).encode(np.array([1] * 5 + [2]), np.array([5, 1]))
    assert (ids.tolist(), counts.tolist()) == ([4, 5, 2], [2, 1])


def test_word_ids_and_decoded_text(spark):
    library = Tokenizer.from_file(WORDS)
    rows = encode_documents(documents(spark), WORDS).collect()
    assert len(rows) == len(odd_texts())
    for row in rows:
        ids = expected(WORDS, odd_texts()[(row.doc_id - 10) // 3])
        assert (bytes(row.ids), row.decoded) == (packed(ids), library.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("count", [1, 1023, 1025, 600_000])
def test_segments_round_trip(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 60_000).astype(np.uint32)
    assert (decode_segment(*encode_segment(ids)) == ids).all()


def test_every_present_id_keeps_a_share():
    ids = np.concatenate([np.arange(50_000), np.zeros(10_000_000, dtype=np.int64)]).astype(np.uint32)
    table = FrequencyTable.of(ids)
    assert table.shares.min() >= 1 and table.shares.astype(int).sum() == 1 << table.bits


def test_damage_is_noticed():
    table, blocks = encode_segment(np.arange(5000, dtype=np.uint32))
    blocks[0]["data"] = b"\x01" + blocks[0]["data"][1:]
    with pytest.raises(ValueError):
        decode_segment(table, blocks)


def test_store_keeps_order_and_ids(spark, scratch):
    write_token_store(documents(spark), f"{scratch}/store", BYTES, end_id=0)
    rows = sorted(read_token_store(spark, f"{scratch}/store").collect())
    start = 0
    for row, text in zip(rows, odd_texts(), strict=True):
        ids = [*expected(BYTES, text), 0]
        assert (row.start, bytes(row.ids)) == (start, packed(ids))
        start += len(ids)


def test_pack_places_every_piece_once(spark):
    rows = pack_documents(documents(spark), BYTES, end_id=2, capacity=64).collect()
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts()):
        ids, start = [*expected(BYTES, text), 2], 0
        own = pieces[10 + 3 * i]
        assert [own[k].length for k in sorted(own)] == cut(len(ids), 64)
        for k in sorted(own):
            assert own[k].start == start
            assert own[k].ids_crc32 == zlib.crc32(packed(ids[start:start + own[k].length]))
            start += own[k].length
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_fills_bins_well():
    # 600 + 424 and 400 + 400 + 224 fill three bins of each kind exactly.
    bins = plan_bins({600: 3, 424: 3, 400: 6, 224: 3}, 1024)
    assert sum(n for n, _ in bins) == 6
    lengths = np.random.default_rng(5).integers(1, 1024, 20_000)
    counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
    bins = plan_bins(counts, 1024)
    assert all(sum(held) <= 1024 for _, held in bins)
    assert sum(n for n, _ in bins) <= 1.02 * lengths.sum() / 1024


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    write_token_store(none, f"{scratch}/store", BYTES, end_id=0)
    assert read_token_store(spark, f"{scratch}/store").count() == 0
    assert pack_documents(none, BYTES, end_id=2).count() == 0
    assert encode_documents(none, WORDS).count() == 0
