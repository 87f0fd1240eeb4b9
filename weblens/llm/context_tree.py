"""Score texts by context-tree weighting over their bytes.

Every byte is coded as eight binary decisions.  For each decision, the bytes
before it lead down a tree of contexts, and every context has counted what
followed it in the texts learned from.  A context's own estimate
(Krichevsky-Trofimov) and those of its longer contexts are weighted by how well
they explain these counts, so all depths take part in each prediction.

The counts grow with the corpus and are never held in one place.  Texts are cut
into slices of some megabytes.  A slice lists its different strings of context
and next byte once, these strings are counted and scored in buckets over all
slices, and every slice gets the scores of its own strings back.  Words are
counted in the same way, for a plain unigram score to compare with.  What
travels between tasks is compressed here, as it is about as long as the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.batches import limit_batches, texts_of
from weblens.llm.components import stored
from weblens.llm.word_keys import mix, words_of

DEPTH = 5  # bytes of context; with the next byte they fit in 48 bits
TOP = 2  # contexts up to this length are few enough for one task
SLICE_BYTES = 8 << 20
PIECE_BYTES = 1 << 20  # NumPy arrays are built for this much text at a time
SLICES_A_BUCKET = 16

_LOG2 = np.log(2)
_WORDS, _STRINGS = 0, 1
_END_OF_TEXT = np.uint64(0)  # stands for the end among the keys of words

_SLICE = "slice BIGINT, doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, texts BINARY"
_REQUEST = "slice BIGINT, kind INT, bucket BIGINT, keys BINARY, counts BINARY"
_ANSWER = "slice BIGINT, kind INT, bucket BIGINT, answers BINARY"
_COUNTED = _ANSWER + ", tokens BIGINT, different BIGINT"
_SCORES = ("doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
           "base_score DOUBLE, score DOUBLE, bits_per_byte DOUBLE")


# ------------------------------------------------------------ the context tree

def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    low = np.zeros_like(x)
    for i in range(8):
        low += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - low


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _shorter(nodes: np.ndarray) -> np.ndarray:
    """Nodes of the contexts without their farthest byte; the last byte of a node is its decision."""
    return nodes >> np.uint64(16) << np.uint64(8) | nodes & np.uint64(255)


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, inner: np.ndarray | None, depth: int, top: int):
    """Weight contexts from ``depth`` bytes up to ``top``.

    ``inner`` holds the weighted log probabilities of longer contexts, if there
    are any.  Returns the levels, longest first, each with its nodes, the place
    of every longer node among them, the estimate that a one follows and the
    weight of that estimate; and the counts and log probabilities at ``top``.
    """
    levels = []
    for level in range(depth, top - 1, -1):
        nodes, place = np.unique(nodes, return_inverse=True)
        zeros, ones = (np.bincount(place, c, len(nodes)) for c in (zeros, ones))
        own = log_estimate(zeros, ones)
        if inner is None:
            inner, weight = own, np.ones(len(nodes))
        else:
            inner = np.logaddexp(own, np.bincount(place, inner, len(nodes))) - _LOG2
            weight = np.exp(own - inner - _LOG2)
        levels.append((nodes, place, (ones + 0.5) / (zeros + ones + 1), weight))
        if level > top:
            nodes = _shorter(nodes)
    return levels, (nodes, zeros, ones, inner)


def descend(levels: list, chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the estimates of all levels, shortest contexts first.

    ``chance`` is the part of the probability of a one that shorter contexts
    gave to each top node, ``left`` the weight they left to longer ones.
    """
    above = None
    for _, place, one, weight in reversed(levels):
        if above is not None:
            chance, left = chance[above], left[above]
        chance, left, above = chance + left * weight * one, left * (1 - weight), place
    return chance, left


def _decisions(strings: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The node of the given decision for each string of context and byte, and its outcome."""
    byte = strings & np.uint64(255)
    known = byte >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return strings >> np.uint64(8) << np.uint64(8) | known, (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(np.float64)


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    table = pa.Table.from_batches(list(batches))
    return [np.asarray(c) for c in table.columns]


def _long_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh the contexts of a task's strings up to :data:`TOP` bytes."""
    batches = list(batches)
    if batches:
        strings, counts = _columns(batches)
        for bit in range(8):
            nodes, outcome = _decisions(strings.view(np.uint64), bit)
            _, top = climb(nodes, counts * (1 - outcome), counts * outcome, None, DEPTH, TOP)
            yield pa.RecordBatch.from_arrays([pa.array(top[0].view(np.int64)), *map(pa.array, top[1:])],
                                             names=["node", "zeros", "ones", "inner"])


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh the shortest contexts, and give what they say of each context of one byte less than :data:`TOP`."""
    batches = list(batches)
    if batches:
        nodes, zeros, ones, inner = _columns(batches)
        levels, top = climb(_shorter(nodes.view(np.uint64)), zeros, ones, inner, TOP - 1, 0)
        chance, left = descend(levels, np.zeros(len(top[0])), np.ones(len(top[0])))
        yield pa.RecordBatch.from_arrays([pa.array(levels[0][0].view(np.int64)), pa.array(chance), pa.array(left)],
                                         names=["node", "chance", "left"])


def log_probabilities(strings: DataFrame) -> DataFrame:
    """Add ``value`` to ``bucket, key, n``: the log10 probability of each string's last byte after the others.

    ``key`` packs the bytes before, nearest first, and the byte itself; ``n`` is
    how often this was seen.
    """
    pair = F.shiftright("key", 8 * (DEPTH + 1 - TOP))
    dealt = strings.repartition(pair)
    tops = dealt.select("key", F.col("n").cast("double")).mapInArrow(
        _long_contexts, "node BIGINT, zeros DOUBLE, ones DOUBLE, inner DOUBLE")
    # At most 256 ** 2 contexts of 255 decisions reach this task, and 256 contexts leave it.
    short = tops.coalesce(1).mapInArrow(_short_contexts, "node BIGINT, chance DOUBLE, left DOUBLE").toArrow()
    known, chance, left = (np.asarray(c.combine_chunks()) for c in short.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        buckets, keys, counts = _columns(batches)
        total = np.zeros(len(keys))
        for bit in range(8):
            nodes, outcome = _decisions(keys.view(np.uint64), bit)
            levels, top = climb(nodes, counts * (1 - outcome), counts * outcome, None, DEPTH, TOP)
            above = np.searchsorted(known, _shorter(top[0]).view(np.int64))
            one = descend(levels, chance[above], left[above])[0][levels[0][1]]
            total += np.log10(np.where(outcome == 1, one, 1 - one))
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(keys), pa.array(total)], names=["bucket", "key", "value"])

    return dealt.select("bucket", "key", F.col("n").cast("double")).mapInArrow(run, "bucket BIGINT, key BIGINT, value DOUBLE")


# ---------------------------------------------------------- slices of documents

def _pack(values: np.ndarray) -> bytes:
    """Compress numbers; those of like size and order take little room."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), 1)


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Compress ascending keys by their distances."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts with A-Z in lower case and single spaces between words, each closed by a line feed."""
    number = TaskContext.get().partitionId() << 32
    ids, held, texts, size = [], [], [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
             pa.array([zstandard.compress(b"".join(texts))], pa.binary())], names=["slice", "doc_ids", "held_out", "texts"])

    for batch in batches:
        for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch)):
            ids.append(doc_id)
            held.append(out)
            texts.append(b" ".join(text.encode().lower().split()) + b"\n")
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield row()
                ids, held, texts, size = [], [], [], 0
                number += 1
    if ids:
        yield row()


def strings_of(texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the bytes before it, nearest first, and where the texts start; a text starts after line feeds."""
    padded = b"".join(b"\n" * DEPTH + t + b"\n" for t in texts.split(b"\n")[:-1])
    data = np.frombuffer(padded, dtype=np.uint8)
    keys = np.zeros(len(data) - DEPTH, dtype=np.uint64)
    for back in (*range(1, DEPTH + 1), 0):
        keys <<= np.uint64(8)
        keys |= data[DEPTH - back:len(data) - back]
    ends = np.flatnonzero(np.frombuffer(texts, dtype=np.uint8) == 10) + 1
    starts = np.append(0, ends[:-1])
    inside = np.ones(len(keys), dtype=bool)
    for pad in range(DEPTH):
        inside[starts[1:] + DEPTH * np.arange(len(starts) - 1) + pad] = False
    return keys[inside], starts


def words_and_ends(texts: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and then of the end of each text, and the number of the text that each stands in."""
    words = words_of(pa.array([texts], pa.large_binary()))
    text = np.searchsorted(starts, words.starts, side="right") - 1
    return (np.append(words.keys, np.full(len(starts), _END_OF_TEXT)), np.append(text, np.arange(len(starts))))


class _Piece(NamedTuple):
    """Some texts of a slice: their strings and words, each listed once, and where they stand."""

    first: int  # number of the first text
    starts: np.ndarray
    strings: np.ndarray
    string_at: np.ndarray
    words: np.ndarray
    word_at: np.ndarray
    text_of_word: np.ndarray


def _pieces(packed: bytes) -> Iterator[_Piece]:
    texts, start, first = zstandard.decompress(packed), 0, 0
    while start < len(texts):
        stop = texts.find(b"\n", start + PIECE_BYTES) + 1 or len(texts)
        strings, starts = strings_of(texts[start:stop])
        words, text = words_and_ends(texts[start:stop], starts)
        yield _Piece(first, starts, *np.unique(strings, return_inverse=True), *np.unique(words, return_inverse=True), text)
        start, first = stop, first + len(starts)


def _bucket_order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts keys by bucket, the buckets that occur, and where each begins."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return order, found, starts


def _requests(slices: DataFrame, buckets: int) -> DataFrame:
    """The different words and strings of every slice, by bucket, with their counts in the texts learned from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, held, texts in (row.values() for batch in batches for row in batch.to_pylist()):
            learned, parts = ~np.array(held, dtype=bool), {_WORDS: [], _STRINGS: []}
            for piece in _pieces(texts):
                here = learned[piece.first:piece.first + len(piece.starts)]
                lengths = np.diff(piece.starts, append=len(piece.string_at))
                parts[_WORDS].append((piece.words, np.bincount(piece.word_at, here[piece.text_of_word], len(piece.words))))
                parts[_STRINGS].append((piece.strings, np.bincount(piece.string_at, np.repeat(here, lengths), len(piece.strings))))
            for kind, found in parts.items():
                keys, counts = _added(*map(np.concatenate, zip(*found)))
                order, names, begin = _bucket_order(keys, buckets)
                keys, counts = (np.split(a[order], begin[1:]) for a in (keys, counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(names)), pa.array([kind] * len(names), pa.int32()), pa.array(names),
                     pa.array(map(_pack_keys, keys), pa.binary()), pa.array(map(_pack, counts), pa.binary())],
                    names=["slice", "kind", "bucket", "keys", "counts"])

    return slices.select("slice", "held_out", "texts").mapInArrow(run, _REQUEST)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, with the sum of its counts."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def _totals(requests: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys that each slice asks a bucket for, all its keys, and their counts over all slices."""
    asked = [_unpack_keys(k) for k in requests.column("keys").to_pylist()]
    counts = [_unpack(c, np.int64) for c in requests.column("counts").to_pylist()]
    return asked, *_added(np.concatenate(asked), np.concatenate(counts))


def _count_strings(requests: pa.Table) -> pa.Table:
    _, keys, counts = _totals(requests)
    bucket = np.full(len(keys), requests.column("bucket")[0].as_py())
    return pa.table([pa.array(bucket), pa.array(keys.view(np.int64)), pa.array(counts)], names=["bucket", "key", "n"])


def _count_words(requests: pa.Table) -> pa.Table:
    """Tell every slice the counts of its words; the first row also tells how many there are in the bucket."""
    asked, keys, counts = _totals(requests)
    answers = pa.array([_pack(counts[np.searchsorted(keys, a)]) for a in asked], pa.binary())
    others = [0] * (len(asked) - 1)
    return (requests.select(["slice", "kind", "bucket"]).append_column("answers", answers)
            .append_column("tokens", pa.array([int(counts.sum()), *others]))
            .append_column("different", pa.array([int((counts > 0).sum()), *others])))


def _answer_strings(requests: pa.Table, values: pa.Table) -> pa.Table:
    """Tell every slice the log probabilities of its strings."""
    keys, known = np.asarray(values.column("key")).view(np.uint64), np.asarray(values.column("value"), dtype=np.float32)
    order = np.argsort(keys)
    keys, known = keys[order], known[order]
    answers = [_pack(known[np.searchsorted(keys, _unpack_keys(k))]) for k in requests.column("keys").to_pylist()]
    return requests.select(["slice", "kind", "bucket"]).append_column("answers", pa.array(answers, pa.binary()))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score the texts of ``docs`` (``doc_id``, ``text``) by what the ones not ``held_out`` teach.

    A-Z count as lower case and blanks between words as one space.  Returns one
    row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score, bits_per_byte``.  Tokens are the words and
    the end of the text; known ones occur in the texts learned from, which have
    ``train_tokens``.  ``base_score`` is the log10 probability of the tokens by
    their counts plus one, ``score`` that of the text by the context tree, and
    ``bits_per_byte`` the code length that it gives.

    A null text counts as empty, a null ``held_out`` as false, and a null
    ``doc_id`` is kept.  Repeated rows count as often as they occur.  If nothing
    is learned from, every bit has an even chance.  Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    slices = stored(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
                    .mapInArrow(_slices, _SLICE), "slices")
    buckets = 8 + slices.count() // SLICES_A_BUCKET

    requests = stored(_requests(slices, buckets), "requests")
    of_words, of_strings = (requests.where(F.col("kind") == kind) for kind in (_WORDS, _STRINGS))
    words = stored(of_words.groupBy("bucket").applyInArrow(_count_words, _COUNTED), "words")
    tokens, different = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "different")]).first()
    strings = stored(of_strings.groupBy("bucket").applyInArrow(_count_strings, "bucket BIGINT, key BIGINT, n BIGINT"), "strings")
    answers = words.drop("tokens", "different").unionByName(
        of_strings.drop("counts").groupBy("bucket").cogroup(log_probabilities(strings).groupBy("bucket"))
        .applyInArrow(_answer_strings, _ANSWER))

    def score(slices: pa.Table, answers: pa.Table) -> pa.Table:
        row, known = slices.to_pylist()[0], {}
        pieces = list(_pieces(row["texts"]))
        for kind, dtype, asked in ((_WORDS, np.int64, [p.words for p in pieces]), (_STRINGS, np.float32, [p.strings for p in pieces])):
            keys = np.unique(np.concatenate(asked))
            parts = answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("bucket").column("answers").to_pylist()
            values = np.empty(len(keys))
            values[_bucket_order(keys, buckets)[0]] = np.concatenate([_unpack(p, dtype) for p in parts])
            known[kind] = keys, values

        def look_up(kind: int, keys: np.ndarray) -> np.ndarray:
            return known[kind][1][np.searchsorted(known[kind][0], keys)]

        columns = []
        for piece in pieces:
            counts, text, size = look_up(_WORDS, piece.words)[piece.word_at], piece.text_of_word, len(piece.starts)
            scores = np.add.reduceat(look_up(_STRINGS, piece.strings)[piece.string_at], piece.starts)
            lengths = np.diff(piece.starts, append=len(piece.string_at))
            columns.append((
                np.bincount(text, minlength=size), np.bincount(text, counts > 0, size).astype(np.int64), np.full(size, tokens),
                np.bincount(text, np.log10((counts + 1) / (tokens + different + 1)), size), scores, -scores / lengths * np.log2(10)))
        return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), *map(np.concatenate, zip(*columns))],
                        names=[f.split()[0] for f in _SCORES.split(", ")])

    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, _SCORES)
