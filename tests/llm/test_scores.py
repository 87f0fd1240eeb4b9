"""Text scores against plain Python over small documents."""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts
from weblens.llm import context_tree
from weblens.llm.context_tree import DEPTH, score_documents


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def tree_scores(learned, texts):
    """Log10 probabilities by context-tree weighting, node by node."""
    counts = Counter()

    def decisions(text):
        data = b"\n" * DEPTH + b" ".join((text or "").encode().lower().split()) + b"\n"
        for i in range(DEPTH, len(data)):
            for bit in range(8):
                yield data[i - DEPTH:i], (data[i] | 256) >> (8 - bit), data[i] >> (7 - bit) & 1

    longer = {}
    for text in learned:
        for context, node, outcome in decisions(text):
            for size in range(DEPTH + 1):
                near = context[DEPTH - size:]
                counts[near, node, outcome] += 1
                if size:
                    longer.setdefault((near[1:], node), set()).add(near)

    def own(context, node):
        zeros, ones = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @lru_cache(None)
    def weighted(context, node):
        if len(context) == DEPTH:
            return own(context, node)
        a, b = own(context, node), sum(weighted(c, node) for c in longer.get((context, node), ()))
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    def chance(context, node, outcome, size=0):
        near = context[DEPTH - size:]
        estimate = (counts[near, node, outcome] + .5) / (counts[near, node, 0] + counts[near, node, 1] + 1)
        if size == DEPTH:
            return estimate
        weight = math.exp(own(near, node) - weighted(near, node)) / 2
        return weight * estimate + (1 - weight) * chance(context, node, outcome, size + 1)

    return [sum(math.log10(chance(*d)) for d in decisions(t)) for t in texts]


@pytest.mark.parametrize("size", [8 << 20, 3000])
def test_scores_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(context_tree, "SLICE_BYTES", size)
    monkeypatch.setattr(context_tree, "PIECE_BYTES", size // 3)
    texts = [t if t is None else t[:1500] for t in odd_texts()]
    docs = documents(spark, texts).withColumn("slice", F.lit(1)).withColumn("keys", F.lit("x"))
    held = {10 + 3 * i: i % 4 == 1 for i in range(len(texts))}
    rows = {r.doc_id: r for r in score_documents(docs, (F.col("doc_id") - 10) / 3 % 4 == 1).collect()}
    learned = [t for (i, out), t in zip(held.items(), texts) if not out]
    counts = Counter(w for t in learned for w in tokens(t))
    total = sum(counts.values())
    for (doc_id, out), text, score in zip(held.items(), texts, tree_scores(learned, texts)):
        row, words = rows.pop(doc_id), tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            out, len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score, rel=1e-5)
    assert not rows


def test_nothing_learned_and_no_documents(spark):
    docs = documents(spark, ["ab  C", None])
    scores = {r.doc_id: (r.n_known, r.train_tokens, r.base_score, round(r.bits_per_byte, 6)) for r in
              score_documents(docs, F.lit(True)).collect()}
    assert scores == {10: (0, 0, 0.0, 8.0), 13: (0, 0, 0.0, 8.0)}
    assert score_documents(documents(spark, []), F.lit(None).cast("boolean")).collect() == []


def test_unseen_texts_are_coded_better_than_by_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).where("held_out")
    row = held.agg(F.sum("score").alias("score"), F.avg("bits_per_byte").alias("bits")).first()
    assert row.bits < 4 and row.score < 0
