"""Count what conversations share, as a tree of their beginnings.

A node of depth ``d`` stands for all conversations whose first ``d`` turns are
the same.  The tree is peeled from its deepest level: the conversations that
end there merge with what is left of deeper nodes, every node is counted and
finished, and its last turn is stripped, which adds it to the node one turn
shorter.  So each node is met once, and no conversation meets another one.

Conversations are sorted by their turns and dealt out in ranges, so a beginning
shared by many of them is spread over tasks.  Only the nodes on the first and
the last path of a range can go on in another range; they stay unfinished and
are peeled once more, together.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.batches import limit_batches
from weblens.llm.components import stored

PEEL_NODES = 50_000  # nodes that a task holds before it peels them
MANY_CHILDREN = 10_000
ENDS_BLOCK = 4096

_FIELDS = [("node", pa.string()), ("parent", pa.string()), ("depth", pa.int64()), ("words", pa.int64()),
           ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
           ("saved_tokens", pa.int64()), ("finished", pa.bool_())]
_NODES = ("node STRING, parent STRING, depth BIGINT, words BIGINT, conv_id BIGINT, n_convs BIGINT, n_children BIGINT, "
          "n_leaves BIGINT, saved_tokens BIGINT, finished BOOLEAN")


class Trie(NamedTuple):
    """``nodes`` has one row per shared or single beginning, ``ends`` the node of each whole conversation."""

    nodes: DataFrame
    ends: DataFrame


class _Node:
    __slots__ = ("parent", "depth", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    def __init__(self, parent: str | None, depth: int, words: int):
        self.parent, self.depth, self.words = parent, depth, words
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens = None, 0, 0, 0, 0

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved_tokens: int) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens

    def row(self, name: str, finished: bool) -> tuple:
        return (name, self.parent, self.depth, self.words, self.conv_id, self.n_convs, self.n_children,
                self.n_leaves, self.saved_tokens, finished)


def peel(nodes: dict[str, _Node], keep: set[str]) -> list[tuple]:
    """Finish and remove all nodes but those in ``keep``, deepest first, and return their rows.

    ``keep`` must hold the parents of what it holds.
    """
    levels, finished = defaultdict(list), []
    for name, node in nodes.items():
        if name not in keep:
            levels[node.depth].append(name)
    for depth in sorted(levels, reverse=True):
        for name in levels[depth]:
            node = nodes.pop(name)
            node.n_leaves += node.n_children == 0
            node.saved_tokens += (node.n_convs - 1) * node.words
            finished.append(node.row(name, True))
            if node.parent is not None:
                nodes[node.parent].add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens)
    return finished


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)], names=[n for n, _ in _FIELDS])


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel the sorted conversations of a range; unfinished nodes come last."""
    nodes, first, path = {}, None, []
    for batch in batches:
        for row in batch.to_pylist():
            text, name = hashlib.md5(), hashlib.md5().hexdigest()
            path = [name]
            nodes.setdefault(name, _Node(None, 0, 0))
            for depth, turn in enumerate(row["path"], 1):
                text.update(turn["said"].encode())
                parent, name = name, text.hexdigest()
                path.append(name)
                if name not in nodes:
                    nodes[name] = _Node(parent, depth, turn["words"])
            nodes[name].add(row["conv_id"], row["n_convs"], 0, 0, 0)
            first = first or set(path)
            if len(nodes) > PEEL_NODES + len(first) + len(path):
                yield _batch(peel(nodes, first.union(path)))
    if nodes:
        yield _batch(peel(nodes, first.union(path)))
        yield _batch([node.row(name, False) for name, node in nodes.items()])


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the unfinished nodes of all ranges, and peel them."""
    nodes = {}
    for batch in batches:
        for r in batch.to_pylist():
            node = nodes.setdefault(r["node"], _Node(r["parent"], r["depth"], r["words"]))
            node.add(r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
    yield _batch(peel(nodes, set()))


def count_shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of all beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are equal if role and text are; they are read in ascending ``turn``,
    null first.  ``conversations`` may name conversations (``conv_id``) that
    have no turns; they end at the root, the node without turns.

    ``nodes`` has ``node, parent, depth, conv_id, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens``: ``conv_id`` is the smallest of the
    conversations that begin so, ``n_leaves`` counts the childless nodes from
    this one down, and ``saved_tokens`` the words that needn't be read again
    there when shared turns are read once.  ``ends`` has ``conv_id, node``.

    A null role or text counts as empty, and rows without ``conv_id`` are left
    out.  Turns of one conversation with the same number are read in a fixed
    order.  Other columns are ignored, and no rows give empty tables.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The length parts role from text, so that no two different pairs look alike.
    said = F.md5(F.concat_ws(":", F.char_length(role), role, text)).alias("said")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words")
    each = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", said, words).alias("said"))
    if conversations is not None:
        none = F.lit(None).cast(each.schema["said"].dataType).alias("said")
        each = each.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", none))
    path = F.transform(F.array_sort(F.collect_list("said")), lambda t: F.struct(t.said.alias("said"), t.words.alias("words")))
    whole = stored(each.groupBy("conv_id").agg(path.alias("path")), "paths")

    limit_batches(turns.sparkSession)
    distinct = whole.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    # The first turns are enough to deal out conversations, and keep the sampled borders small.
    ranges = distinct.repartitionByRange(F.slice("path", 1, 64)).sortWithinPartitions("path")
    peeled = stored(ranges.mapInArrow(_peel_range, _NODES), "peeled")
    # A few nodes for each range, however many conversations it holds.
    rest = peeled.where("NOT finished").coalesce(1).mapInArrow(_peel_rest, _NODES)
    nodes = stored(peeled.where("finished").unionByName(rest).drop("words", "finished"), "nodes")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # There is at most one such parent for every ten thousand nodes, so this side stays small.
    large = parents.where(F.col("n_children") >= MANY_CHILDREN).drop("n_children")
    small = parents.where(F.col("n_children") < MANY_CHILDREN).drop("n_children")
    named = nodes.join(F.broadcast(large), "parent").unionByName(
        nodes.join(F.broadcast(large), "parent", "left_anti").join(small, "parent", "left"))
    ends = whole.select("conv_id", F.md5(F.array_join("path.said", "")).alias("node"))
    return Trie(named.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                             "n_leaves", "saved_tokens"), ends)


def beginnings_with_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`count_shared_beginnings`, each with a SHA-256 of the conversations that end there.

    The digest covers their ids, ascending and joined by commas.
    """
    trie = count_shared_beginnings(turns, conversations)

    def in_order(key, text):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, text))), lambda r: r[text]), ",")

    block = F.floor(F.col("conv_id") / ENDS_BLOCK).alias("block")
    blocks = (trie.ends.withColumn("text", F.col("conv_id").cast("string")).groupBy("node", block)
              .agg(in_order("conv_id", "text").alias("text")))
    listed = blocks.groupBy("node").agg(in_order("block", "text").alias("text"))
    return trie.nodes.join(listed, "node", "left").select(
        *trie.nodes.columns, F.sha2(F.coalesce("text", F.lit("")), 256).alias("ends_sha256"))
