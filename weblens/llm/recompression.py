"""Remove passages that an earlier document holds too.

Recompression finds them without comparing all windows.  Each document is
rewritten in rounds: first every run of one word, then pairs of neighbours whose
names fall on different sides of a coin, get a new name made from what they
hold.  Whether a pair merges depends on nothing but the pair, so equal passages
end up with equal names inside, and only near their ends may the names differ.

A window that holds a name which no other document has, and everything that led
to this name, is in no other document either.  Only the other windows are
compared, word for word by their keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weblens.llm.batches import map_documents, ranges, text_slices
from weblens.llm.word_keys import joined, mix, words_of

WINDOW = 50
ROUNDS = 7


@dataclass
class Names:
    """Names of the parts of several documents in a row.

    ``low`` and ``high`` bound the words that a name depends on.
    """

    keys: np.ndarray
    low: np.ndarray
    high: np.ndarray


def rename(words: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> Names:
    """Rewrite documents, given by the keys of their words and their numbers of words."""
    if not len(words):
        return Names(words, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
    ends = np.cumsum(counts)
    last = np.zeros(len(words) + 1, dtype=bool)  # whether a document ends with this word
    last[ends[counts > 0] - 1] = True
    position = np.arange(len(words))

    starts_run = np.ones(len(words), dtype=bool)
    starts_run[1:] = (words[1:] != words[:-1]) | last[:-2]
    first = np.flatnonzero(starts_run)
    after = np.append(first[1:], len(words))
    keys = mix(words[first] + (after - first).astype(np.uint64))
    # A run depends on the words beside it; beyond the end of a document no window reaches.
    low, high = position[first] - 1, after + 1
    closes = last[after - 1]

    for turn in range(rounds):
        side = (mix(keys + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        merge = np.append(side[:-1] & ~side[1:] & ~closes[:-1], False)
        follows = np.append(False, merge[:-1])
        alone = ~merge & ~follows
        # A name stays alone because of its neighbour on the side where it could merge.
        reach = np.where(side, np.append(high[1:], 0), 0)
        back = np.where(side, len(words), np.append(len(words), low[:-1]))
        new_high = np.where(alone, np.maximum(high, np.where(closes, high + side, reach)), high)
        opens = np.append(True, closes[:-1])
        new_low = np.where(alone, np.minimum(low, np.where(opens, low, back)), low)
        left = np.flatnonzero(merge)
        new_keys = keys.copy()
        new_keys[left] = mix(keys[left] * np.uint64(3) + mix(keys[left + 1]))
        new_low[left] = np.minimum(low[left], low[left + 1])
        new_high[left] = np.maximum(high[left], high[left + 1])
        closes[left] = closes[left + 1]
        kept = ~follows
        keys, low, high, closes = new_keys[kept], new_low[kept], new_high[kept], closes[kept]
    return Names(keys, low, high)


def open_windows(names: Names, own: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """First words of the windows that may be in another document.

    ``own`` tells for each name whether no other document has it.
    """
    total = int(counts.sum())
    first = np.arange(total)
    ends = np.repeat(np.cumsum(counts), counts)
    nearest = np.full(total + 2, total + window + 1, dtype=np.int64)  # least end of an own name by where it starts
    some = own & (names.low >= 0)
    np.minimum.at(nearest, names.low[some], names.high[some])
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]
    return first[(first + window <= ends) & (nearest[:total] > first + window)]


def _covered(first: np.ndarray, total: int, window: int) -> np.ndarray:
    """Which of ``total`` words lie in a window that starts at one of ``first``."""
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + window, -1)
    return np.cumsum(steps[:-1]) > 0


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _listed(column: pa.Array) -> np.ndarray:
    """All keys in a column of lists."""
    return np.asarray(column.flatten(), dtype=np.int64).view(np.uint64)


def _names_by_document(docs: DataFrame, window: int) -> DataFrame:
    """Each name of each document that a window can hold with all it depends on: ``key, doc_id``."""
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            words = words_of(batch.column(1))
            names = rename(words.keys, words.counts)
            fits = names.high - names.low <= window
            row = np.searchsorted(np.cumsum(words.counts), np.maximum(names.low[fits], 0), side="right")
            pairs = np.unique(np.stack([row.astype(np.uint64), names.keys[fits]]), axis=1)
            yield pa.RecordBatch.from_arrays([_signed(pairs[1]), batch.column(0).take(pa.array(pairs[0]))],
                                             names=["key", "doc_id"])

    return map_documents(docs, ["doc_id", "text"], run, "key BIGINT, doc_id BIGINT")


def _in_several(rows: DataFrame) -> DataFrame:
    """Keys that more than one document has, with the smallest ``doc_id`` of each."""
    return (rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .where("first_id < last_id").select("key", "first_id"))


_OWN_COLUMNS = ("kept", "n_words", "n_removed", "shared", "repeats")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that a document of smaller ``doc_id`` holds too.

    Returns the columns of ``docs`` and ``kept, n_words, n_removed``, which
    replace columns of these names; ``kept`` joins the kept words with single
    spaces.  Windows are judged on the texts as they came.  A null
    or empty text has no words.  Rows with equal ``doc_id`` don't affect each
    other, and rows without one neither lose words nor take any.
    """
    texts = docs.drop(*_OWN_COLUMNS)
    columns = texts.columns
    names = _names_by_document(texts, window)
    shared = (names.join(_in_several(names), "key").groupBy("doc_id").agg(F.collect_list("key").alias("shared")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            names = rename(words.keys, words.counts)
            own = (names.high - names.low <= window) & ~np.isin(names.keys, _listed(batch.column("shared")))
            first = open_windows(names, own, words.counts, window)
            row = np.searchsorted(np.cumsum(words.counts), first, side="right")
            pairs = np.unique(np.stack([row.astype(np.uint64), joined(words.keys, window)[first]]), axis=1)
            yield pa.RecordBatch.from_arrays([_signed(pairs[1]), batch.column("doc_id").take(pa.array(pairs[0]))],
                                             names=["key", "doc_id"])

    found = texts.join(shared, "doc_id", "left").mapInArrow(windows, "key BIGINT, doc_id BIGINT")
    repeats = (found.join(_in_several(found), "key").where("doc_id > first_id")
               .groupBy("doc_id").agg(F.collect_list("key").alias("repeats")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            owner = np.repeat(np.arange(len(words.counts)), words.counts)
            listed = batch.column("repeats")
            first = np.flatnonzero(np.isin(joined(words.keys, window), _listed(listed)))
            first = first[owner[first] == owner[first + window - 1]]
            # A window counts only in a document for which it was listed.
            rows = np.repeat(np.arange(len(listed)), np.asarray(listed.value_lengths().fill_null(0)))
            known = mix(_listed(listed)) + rows.astype(np.uint64)
            first = first[np.isin(mix(joined(words.keys, window)[first]) + owner[first].astype(np.uint64), known)]
            kept = ~_covered(first, len(words.keys), window)
            lengths = words.ends[kept] - words.starts[kept] + 1
            data = np.append(words.data, np.uint8(32))[ranges(words.starts[kept], lengths)]
            data[np.cumsum(lengths) - 1] = 32
            sizes = np.bincount(owner[kept], lengths, len(words.counts)).astype(np.int64)
            ends, data = np.cumsum(sizes), data.tobytes()
            left = np.bincount(owner[kept], minlength=len(words.counts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array([data[e - n:max(e - 1, e - n)] for e, n in zip(ends.tolist(), sizes.tolist())],
                          pa.binary()).cast(pa.string()),
                 pa.array(words.counts), pa.array(words.counts - left)],
                names=[*columns, "kept", "n_words", "n_removed"])

    schema = StructType([*texts.schema.fields]).add("kept", "string").add("n_words", "long").add("n_removed", "long")
    return texts.join(repeats, "doc_id", "left").mapInArrow(keep, schema)
