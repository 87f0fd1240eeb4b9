"""Repaired conversations and shared beginnings against brute force, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pyarrow as pa

from weblens.llm import prefix_trie
from weblens.llm.conversation_repair import cheapest_edits, repair_conversations, repair_digests

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING, audit STRING"


def turns_of(spark, rows):
    return spark.createDataFrame([(*r, "extra", None) for r in rows], TURNS)


def repairs_by_trial(marks, spare=3):
    """The cheapest edits by trying all of them, with at most ``spare`` insertions."""
    best = None
    for inserts in range(spare + 1):
        for places in itertools.combinations_with_replacement(range(len(marks) // 2 + 1), inserts):
            options = []
            for i in range(len(marks) // 2 + 1):
                options += [[("I", 3, "u"), ("I", 3, "a")]] * places.count(i)
                if i < len(marks) // 2:
                    initial, fault = marks[2 * i:2 * i + 2]
                    more = 3 * (fault == "t")
                    options.append([("D", 4, "")] + ([] if fault in "bd" else [
                        ("K", more, initial), ("R", 3 + more, "u"), ("R", 3 + more, "a")]))
            for edits in itertools.product(*options):
                if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
                    found = sum(e[1] for e in edits), "".join(e[0] for e in edits)
                    best = min(best or found, found)
    return best


def test_cheapest_edits_equal_all_trials():
    draw = random.Random(5)
    for _ in range(60):
        marks = "".join(draw.choice("suax") + draw.choice("....tbd") for _ in range(draw.randint(0, 4)))
        assert cheapest_edits(marks) == repairs_by_trial(marks), marks


def test_blocks_change_nothing():
    draw = random.Random(6)
    for size in (1, 7, 40, 300):
        marks = "".join(draw.choice("suuaaax") + draw.choice("....tbd") for _ in range(size))
        assert len({cheapest_edits(marks, block) for block in (1, 2, 3, 16, 1000)}) == 1


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Yes\t. "), (1, 3, "assistant", "Yes\t. "),
        (1, 4, "user", " \n"), (1, 5, "user", "and then"), (1, 6, "assistant", "Done!"),
        (2, None, "user", "One?"), (2, None, None, None), (3, 2, "tool", None), (None, 1, "user", "Nobody."),
        (4, 0, "user", "No reply."),
    ]
    report, turns = repair_conversations(turns_of(spark, rows))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (1, 1, 1, 1, 2, 11, "KKKDDKK"),
        2: (0, 1, 0, 0, 1, 7, "DKI"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 3, "KI")}
    said = [(r.conv_id, r.role, r.text, r.edit) for r in turns.orderBy("place", "step").collect()]
    assert said == [
        (1, "system", "Be brief.", "K"), (1, "user", "Hi.", "K"), (1, "assistant", "Yes\t. ", "K"), (1, "user", "and then", "K"),
        (1, "assistant", "Done!", "K"), (2, "user", "One?", "K"), (2, "assistant", "", "I"), (4, "user", "No reply.", "K"),
        (4, "assistant", "", "I")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns_of(spark, rows)).collect()}
    assert digests[4] == hashlib.sha256(b"user:No reply.\nassistant:").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()


def test_long_and_missing_conversations(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    report = repair_conversations(turns_of(spark, rows)).report.collect()
    assert [tuple(r) for r in report] == [(7, 0, 0, 0, 0, 0, 0, "K" * 3000)]
    empty = repair_conversations(turns_of(spark, []))
    assert empty.report.collect() == [] and empty.turns.collect() == []


def nodes_by_brute_force(conversations):
    """Rows of all beginnings, each counted over all conversations."""
    found = []
    beginnings = {tuple(c[:d]) for c in conversations.values() for d in range(len(c) + 1)}
    for top in beginnings:
        under = {b for b in beginnings if b[:len(top)] == top}
        members = {b: [i for i, c in conversations.items() if tuple(c[:len(b)]) == b] for b in under | {top[:-1]}}
        ends = ",".join(str(i) for i in sorted(members[top]) if len(conversations[i]) == len(top))
        leaves = [b for b in under if not any(len(o) == len(b) + 1 and o[:len(b)] == b for o in under)]
        found.append((min(members[top]), len(top), min(members[top[:-1]]) if top else None, len(members[top]),
                      sum(len(b) == len(top) + 1 for b in under), len(leaves),
                      sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in under if b),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def test_shared_beginnings(spark, monkeypatch):
    draw = random.Random(8)
    conversations = {i: [("user", draw.choice(["a b", "", "c"])) for _ in range(draw.randint(0, 4))] for i in range(1, 150)}
    conversations[500] = conversations[501] = [("user", "a b")] * 30 + [("assistant", "end")]
    conversations[502] = [("user", "a b")] * 29
    rows = [(i, None if t == 0 else t, *said) for i, c in conversations.items() for t, said in enumerate(c)]
    rows = [(i, t, role, text or None) for i, t, role, text in rows] + [(None, 1, "user", "nobody")]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id BIGINT")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    got = prefix_trie.beginnings_with_digests(turns_of(spark, rows), ids).select(columns).collect()
    assert sorted(map(tuple, got), key=str) == nodes_by_brute_force(conversations)
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", 3)
    again = prefix_trie.beginnings_with_digests(turns_of(spark, rows), ids).select(columns).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_ranges_are_peeled_in_parts(monkeypatch):
    monkeypatch.setattr(prefix_trie, "PEEL_NODES", 5)
    draw = random.Random(9)
    paths = sorted({tuple(draw.choice("xyz") for _ in range(draw.randint(0, 5))) for _ in range(200)})
    rows = [{"path": [{"said": s, "words": 2} for s in p], "conv_id": 1000 - i, "n_convs": 1 + i % 3} for i, p in enumerate(paths)]

    def peeled(*cuts):
        parts = [rows[a:b] for a, b in zip((0, *cuts), (*cuts, len(rows)))]
        out = [b for part in parts for b in prefix_trie._peel_range([pa.RecordBatch.from_pylist(part)])]
        table = [r for b in out for r in b.to_pylist()]
        rest = prefix_trie._peel_rest([pa.RecordBatch.from_pylist([r for r in table if not r["finished"]])])
        return sorted(map(str, [r for r in table if r["finished"]] + [r for b in rest for r in b.to_pylist()]))

    assert peeled() == peeled(1, 40, 41, 99)


def test_no_conversations_share_nothing(spark):
    trie = prefix_trie.count_shared_beginnings(turns_of(spark, []))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []
