"""Byte pair encoding with a segment tree over the ranks of adjacent pairs.

A leaf of the tree holds the merge rank of the pair that starts at its symbol,
an inner node the smallest below it, so the root names the leftmost pair of
lowest rank.  Merging it changes two neighbouring pairs and removes one, which
takes three point updates of logarithmic cost.  The trees of many words are kept
side by side in one array, and each step performs one merge in every word that
still has one.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from weblens.llm.batches import map_documents, ranges, texts_of
from weblens.llm.chunk_encoder import ChunkTable

NONE = np.int64(1) << np.int64(62)
CELLS = 1 << 20  # of trees held at once


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class MergeTree:
    """Merges symbols by rank; ``merges`` lists (left id, right id, merged id) from the first rank on."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        table = np.array(merges, dtype=np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._ranks], NONE)
        self._ranks = np.append(self._ranks, 0)
        self._merged = table[:, 2]

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """Rank and position of pairs in one number, or NONE where they don't merge (a missing symbol is -1)."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        found = np.searchsorted(self._keys, key)
        return np.where(self._keys[found] == key, self._ranks[found] * size + position, NONE)

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word as far as it goes.  Words lie in a row in ``symbols``; so do the results."""
        starts = np.cumsum(lengths) - lengths
        out, counts = symbols.astype(np.int64), np.array(lengths, dtype=np.int64)
        sizes = np.left_shift(1, np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
        for size in np.unique(sizes[lengths > 1]):
            words = np.flatnonzero((sizes == size) & (lengths > 1))
            for begin in range(0, len(words), max(1, CELLS // int(size))):
                chosen = words[begin:begin + max(1, CELLS // int(size))]
                grid = np.full((len(chosen), size), -1, dtype=np.int64)
                inside = np.arange(size) < lengths[chosen, None]
                at = ranges(starts[chosen], lengths[chosen])
                grid[inside] = out[at]
                self._merge(grid, int(size))
                counts[chosen] = (grid >= 0).sum(axis=1)
                out[at] = grid[inside]
        return out[out >= 0], counts

    def _merge(self, grid: np.ndarray, size: int) -> None:
        """Merge the words in the rows of ``grid`` in place; a merged pair leaves -1 at its right symbol."""
        words, span = len(grid), size + 2
        symbols = np.full((words, span), -1, dtype=np.int64)  # positions 1..size, with an empty one at either end
        symbols[:, 1:-1] = grid
        tree = np.full((words, 2 * size), NONE, dtype=np.int64)
        position = np.arange(size)
        tree[:, size:] = self._leaf(symbols[:, 1:-1], symbols[:, 2:], position, size)
        for low in (size >> k for k in range(1, size.bit_length())):
            np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2], out=tree[:, low:2 * low])
        after = np.tile(np.minimum(np.arange(span) + 1, size + 1), (words, 1)).ravel()
        before = np.tile(np.maximum(np.arange(span) - 1, 0), (words, 1)).ravel()
        symbols, nodes = symbols.ravel(), tree.ravel()

        def update(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            base, node = row * (2 * size), at + size
            nodes[base + node] = value
            while size > 1 and node[0] > 1:
                node = node >> 1
                nodes[base + node] = np.minimum(nodes[base + 2 * node], nodes[base + 2 * node + 1])

        active = np.flatnonzero(tree[:, 1] < NONE)
        while len(active):
            rank, at = np.divmod(nodes[active * (2 * size) + 1], size)
            base, left = active * span, at + 1
            right = after[base + left]
            beyond = after[base + right]
            symbols[base + left] = self._merged[rank]
            symbols[base + right] = -1
            after[base + left] = beyond
            before[base + beyond] = left
            update(active, right - 1, NONE)
            update(active, at, self._leaf(symbols[base + left], symbols[base + beyond], at, size))
            earlier = before[base + left]
            some = np.flatnonzero(earlier)
            if len(some):
                row, first = active[some], earlier[some]
                update(row, first - 1, self._leaf(symbols[row * span + first], symbols[base[some] + left[some]],
                                                  first - 1, size))
            active = active[nodes[active * (2 * size) + 1] < NONE]
        grid[:] = symbols.reshape(words, span)[:, 1:-1]


class WordEncoder:
    """Encodes texts with a lower-casing vocabulary whose words end in a suffix.

    Reads the tokenizer's file for its vocabulary, merges, suffix, word pattern
    and special tokens.  Texts are brought to Unicode form NFC and lower case;
    white space separates words and leaves no ids.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._tree = MergeTree([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges])
        self._inner = np.array([vocabulary[s] for s in byte_symbols()])
        self._last = np.array([vocabulary[s + suffix] for s in byte_symbols()])
        self._word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        tokens = {i: t for t, i in (vocabulary | self._special).items()}
        self._tokens = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]
        self._table = ChunkTable(self._encode_chunks)

    def _words(self, chunk: str) -> list[str]:
        """The words of a chunk; special tokens stay whole and as they are written."""
        if "<" in chunk and (parts := self._split.split(chunk))[1:]:
            return [w for p in parts for w in ([p] if p in self._special else self._words(p))]
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk)
        # A capital sigma turns into the same letter everywhere, unlike in str.lower().
        return self._word.findall("σ".join(c.lower() for c in chunk.split("Σ")))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [self._words(c) for c in chunks]
        numbers: dict[str, int] = {}
        chosen = np.array([numbers.setdefault(w, len(numbers)) for ws in words for w in ws], dtype=np.int64)
        data = [w.encode() for w in numbers]
        lengths = np.array([len(d) for d in data], dtype=np.int64)
        raw = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbols = self._inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self._last[raw[ends]]
        ids, counts = self._tree.encode(symbols, lengths)
        starts = np.cumsum(counts) - counts
        for text, special in self._special.items():
            if text in numbers:
                starts[numbers[text]], counts[numbers[text]] = len(ids), 1
                ids = np.append(ids, special)
        per_word = counts[chosen]
        totals = np.add.reduceat(np.append(per_word, 0), np.cumsum([0, *map(len, words)])[:-1])
        totals[[not w for w in words]] = 0
        return ids[ranges(starts[chosen], per_word)].astype(np.uint32), totals

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        return self._table.encode([t.split(" ") for t in texts])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of the ids in UTF-8, with a space between them."""
        return b" ".join(map(self._tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    return WordEncoder(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode the ids again: ``doc_id, ids, decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers.  An empty or null text
    has no ids and decodes to an empty text.  Repeated rows are encoded once
    each; other columns are ignored.
    """
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in slices:
            ids, counts = encoder.encode(texts_of(batch))
            own = [ids[e - n:e].astype("<u4") for e, n in zip(np.cumsum(counts).tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.tobytes() for i in own], pa.binary()),
                 pa.array([encoder.decode(i) for i in own], pa.binary()).cast(pa.string())],
                names=["doc_id", "ids", "decoded"])

    return map_documents(docs, ["doc_id", "text"], run, "doc_id BIGINT, ids BINARY, decoded STRING")
