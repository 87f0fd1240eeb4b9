"""Repair conversations whose turns are lost, empty, repeated, cut off or out of order.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn.  It is found by weighted deduction: an
item states that the first ``i`` rows can be repaired so that the result ends
with a given role, and a rule takes such an item and the next row, or an
inserted turn, to a longer one.  Items are taken from an agenda in order of
(cost, edits), and as no rule makes either smaller, the first derivation of an
item is its lightest one; the search ends when the goal item is taken.

Only two letters for each turn are gathered for a conversation, never its
texts, and the agenda works through them in blocks, so conversations of any
length can be repaired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.components import stored

KEEP, REROLE, INSERT, DELETE, CLOSE = 0, 3, 3, 4, 3  # CLOSE: for a turn that is kept though it is cut off
BLOCK_BITS = 9  # a block holds up to 512 turns

_BLANKS = r"[\x20\x09-\x0D]"
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow the one a conversation ends with
_COMPLETE = ("", "a")
_NAMES = {"u": "user", "a": "assistant"}

_PLAN = ("conv_id BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
         "audit STRING, blocks ARRAY<STRUCT<block: BIGINT, first: BIGINT, edits: ARRAY<STRING>>>")
_BLOCKS = pa.list_(pa.struct([("block", pa.int64()), ("first", pa.int64()), ("edits", pa.list_(pa.string()))]))


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` one per turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _lightest(marks: str, starts: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """The lightest (cost, edits) of each role that a repair of these rows can end with.

    ``marks`` holds two letters a row, its role's initial and its fault.  After
    the last row of all, only the lightest complete conversation is returned.
    """
    count, agenda, known, ends = len(marks) // 2, [(*item, 0, role) for role, item in starts.items()], set(), {}
    heapify(agenda)
    while agenda:
        cost, edits, i, role = heappop(agenda)
        if (i, role) in known:
            continue
        known.add((i, role))
        if i == count:
            if last and role in _COMPLETE:
                return {role: (cost, edits)}
            if not last:
                ends[role] = cost, edits
                continue
        followers = _FOLLOWERS[role]
        for other in followers:
            if other in _NAMES:
                heappush(agenda, (cost + INSERT, edits + "I", i, other))
        if i == count:
            continue
        heappush(agenda, (cost + DELETE, edits + "D", i + 1, role))
        initial, fault = marks[2 * i:2 * i + 2]
        if fault in "bd":
            continue
        closing = CLOSE if fault == "t" else 0
        for other in followers:
            if other == initial:
                heappush(agenda, (cost + KEEP + closing, edits + "K", i + 1, other))
            if other in _NAMES:
                heappush(agenda, (cost + REROLE + closing, edits + "R", i + 1, other))
    return ends


@lru_cache(maxsize=50_000)
def cheapest_edits(marks: str, block: int = 1 << BLOCK_BITS) -> tuple[int, str]:
    """The least cost of a repair, and the initials of its edits; of equal costs the smallest initials.

    Every edit string that reaches the end of a block starts with the rank of
    the string that it continues, so strings of one block compare as the whole
    ones do, and the whole one is put together at the end.
    """
    parts = [marks[i:i + 2 * block] for i in range(0, len(marks), 2 * block)] or [""]
    ends, history = {"": (0, "0")}, []
    for number, part in enumerate(parts, 1):
        ends = _lightest(part, ends, number == len(parts))
        ranked = sorted(ends, key=lambda role: ends[role][1])
        history.append([ends[role][1] for role in ranked])
        cost = ends[ranked[0]][0]
        ends = {role: (ends[role][0], str(rank)) for rank, role in enumerate(ranked)}
    rank, pieces = 0, []
    for ranked in reversed(history):
        pieces.append(ranked[rank][1:])
        rank = int(ranked[rank][0])
    return cost, "".join(reversed(pieces))


def edits_of_rows(marks: str, audit: str) -> list[str]:
    """The edits of each row with the roles they give, such as ``IuK`` or ``Ra``.

    Insertions stand before the row that follows them, those at the end after the last row.
    """
    rows, pending, role = [], "", ""
    for edit in audit:
        if edit in "RI":
            role = "a" if role == "u" else "u"
            edit += role
        elif edit == "K":
            role = marks[2 * len(rows)]
        pending += edit
        if edit[0] != "I":
            rows.append(pending)
            pending = ""
    if rows:
        rows[-1] += pending
    return rows


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            marks = "".join(b["marks"] for b in row["blocks"])
            initials, faults = marks[::2], marks[1::2]
            cost, audit = cheapest_edits(marks)
            edits, blocks, start = edits_of_rows(marks, audit), [], 0
            for b in row["blocks"]:
                stop = start + len(b["marks"]) // 2
                blocks.append({"block": b["block"], "first": b["first"], "edits": edits[start:stop]})
                start = stop
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            out.append((row["conv_id"], *map(faults.count, "bdt"), illegal, cost, audit, blocks))
        columns = list(zip(*out)) or [[]] * 8
        types = [pa.int64()] * 6 + [pa.string(), _BLOCKS]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "blocks"])


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of all conversations, written so that places stay as they are."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # The beginning of a text is enough to deal out rows, and keeps the sampled borders small.
    return stored(rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
                  .sortWithinPartitions("conv_id", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns")


def _block() -> Column:
    return F.shiftright("place", BLOCK_BITS).alias("block")


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Turns are read in ascending ``turn``, null first, then by role and text.  A
    row's first fault counts: blank, duplicate (its role and text came before)
    or truncated (its last character that isn't blank ends no sentence).  Blank
    and duplicate rows are deleted; a row may also be kept, given the role user
    or assistant, or deleted, and empty turns of these roles may be inserted.

    ``report`` has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: missing turn numbers, rows with each fault, neighbours whose roles
    can't follow each other, the cost, and the initials of the edits (Keep,
    Rerole, Delete, Insert), the smallest of equally cheap ones.  ``turns`` has
    ``conv_id, place, step, role, text, edit`` in the order of ``place, step``.

    A null role or text counts as empty, and rows without ``conv_id`` are left
    out.  Other columns are ignored, and no rows give empty tables.
    """
    rows = _in_order(turns)
    # The length parts role from text, so that no two different pairs look alike.
    said = F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)
    first = rows.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.substring(F.regexp_replace("text", rf"{_BLANKS}+\z", ""), -1, 1)
    fault = (F.when(end == "", "b").when(F.col("new").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("."))
    initial = F.substring("role", 1, 1)
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault)
    marks = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", mark.alias("mark")))),
                                     lambda r: r.mark), "")
    blocks = (rows.join(first, "place", "left").groupBy("conv_id", _block())
              .agg(F.min("place").alias("first"), marks.alias("marks")))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "first", "marks"))).alias("blocks"))
    plan = stored(whole.mapInArrow(_plan, _PLAN), "repairs")
    gaps = rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    report = plan.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = plan.select("conv_id", F.inline("blocks"))
    steps = F.posexplode(F.regexp_extract_all(F.get("edits", (F.col("place") - F.col("first")).cast("int")),
                                              F.lit("[KRID][ua]?"), 0)).alias("step", "edit")
    given = F.when(F.col("edit").endswith("u"), _NAMES["u"]).when(F.col("edit").endswith("a"), _NAMES["a"])
    repaired = (rows.withColumn("block", _block()).join(edits, ["conv_id", "block"]).select("conv_id", "place", "role", "text", steps)
                .where("edit != 'D'").select(
                    "conv_id", "place", "step", F.coalesce(given, "role").alias("role"),
                    F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"),
                    F.substring("edit", 1, 1).alias("edit")))
    return Repair(report, repaired)


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations`, with a SHA-256 of each repaired conversation.

    The digest covers ``role:text`` of all turns, one after another with line
    feeds between, so here a conversation's repaired text does come together.
    """
    repair = repair_conversations(turns)
    line = F.concat_ws(":", "role", "text").alias("line")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("place", "step", line))), lambda r: r.line)
    digests = repair.turns.groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    return repair.report.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
