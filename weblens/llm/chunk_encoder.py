"""Encode whole texts with a public tokenizer, each distinct chunk of text once.

Byte-level tokenizers cut a text into pre-tokens before they merge anything,
and a single space between two other characters always starts a new pre-token.
So the ids of a text are the ids of its space-separated chunks in a row, and a
task looks up most chunks in a table instead of encoding them again.  A text
with other white space around its spaces is encoded as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from weblens.llm.batches import ranges


class _Numbered(dict):
    """Numbers its keys from ``start`` in the order in which they are first asked for."""

    start = 0
    new: list[str]

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = self.start + len(self.new)
        self.new.append(chunk)
        return number


class ChunkTable:
    """Looks up the ids of space-separated chunks, and encodes those not met before.

    ``encode`` gets a list of new chunks and returns their ids in a row and the
    number of ids of each.  The table starts afresh when it holds more than
    ``limit`` chunks, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_200_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbered()
        self._ids = np.empty(0, dtype=np.uint32)
        self._starts = self._lengths = np.empty(0, dtype=np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the chunks of all texts in a row, and the number of ids of each text."""
        if len(self._numbers) > self._limit:
            self._clear()
        numbers = self._numbers
        numbers.start, numbers.new = len(self._starts), []
        chosen = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), dtype=np.int64)
        if numbers.new:
            ids, lengths = self._encode(numbers.new)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
        lengths = self._lengths[chosen]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, texts)])]
        return self._ids[ranges(self._starts[chosen], lengths)], np.diff(ends)


class TextEncoder:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, for many texts.

    The tokenizer must be a byte-level one that doesn't normalize its input.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Every chunk is encoded once, so the tokenizer's own cache of words would only cost time.
        self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._table = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk as it stands after a space; the token that holds the space tells where it starts."""
        parts = [self._encode_text(" " + " ".join(chunks[i:i + 200])) for i in range(0, len(chunks), 200)]
        ids = np.concatenate(parts)
        starts = np.flatnonzero(self._opens[ids])
        return ids, np.diff(starts, append=len(ids))

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        chunks = [t.split(" ") if _single_spaces(t) else [] for t in texts]
        rest, lengths = self._table.encode([c[1:] for c in chunks])
        parts, ends = [], np.cumsum(lengths)
        for text, own, end, length in zip(texts, chunks, ends, lengths):
            parts.append(self._encode_text(own[0] if own else text))
            parts.append(rest[end - length:end])
        total = np.array([len(p) for p in parts], dtype=np.int64)
        return np.concatenate(parts) if parts else rest, total[::2] + total[1::2]


_OTHER_SPACE = "\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def _single_spaces(text: str) -> bool:
    """Whether every space of a text stands alone between two characters that are no white space."""
    if not text or text[0] == " " or text[-1] == " " or "  " in text:
        return False
    return not any(c in text and (f" {c}" in text or f"{c} " in text) for c in _OTHER_SPACE)


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file; its table serves all tasks that run here."""
    return TextEncoder(tokenizer_file)
