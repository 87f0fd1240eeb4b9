"""Near copies, repeated passages, fingerprints and embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, prose
from weblens.llm import edit_fingerprint, lattice_dedup
from weblens.llm.components import connected_components
from weblens.llm.edit_fingerprint import fingerprint, fingerprint_of, likeness, near_copies, spliced, with_next
from weblens.llm.lattice_dedup import group_embeddings, lattice_roots, nearest_lattice_point
from weblens.llm.ngram_join import BANDS, group_near_copies, part_signatures
from weblens.llm.recompression import remove_repeats


def smallest_reachable(ids, links):
    """Components by repeated relabelling."""
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def near_texts():
    """Families of copies with growing numbers of changed words, and strangers that share a passage."""
    texts, passage = odd_texts(), prose(99, 60)
    for family in range(4):
        base = prose(200 + family, 40 + 90 * family).split(" ")
        for copy in range(8):
            words = list(base)
            for k in range(copy):
                words[(k * 37 + 11 * copy) % len(words)] = f"new{copy}x{k}"
            texts.append(" ".join(words))
    return texts + [f"{prose(300 + i, 90)} {passage}" for i in range(12)]


def pairs_of_medium_length():
    """Texts of 97 to 130 shingles, each with one similar text only: two distant words changed, or the end cut off."""
    texts = []
    for size in range(97, 131, 3):
        edited, whole = (prose(seed + size, size + 4).split(" ") for seed in (4000, 5000))
        texts += [" ".join(edited), " ".join(whole), " ".join(whole[:-(-3 * size // 4) + 4])]
        edited[size // 3], edited[2 * size // 3] = "changed", "too"
        texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("texts", [near_texts(), pairs_of_medium_length()], ids=["families", "medium length"])
def test_groups_of_near_copies(spark, texts):
    sets = {10 + 3 * i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    rows = group_near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(rows) == len(texts)


@pytest.mark.parametrize("size", [1, 4, 9, 24, 60, 97, 192, 300, 384, 500, 3000])
def test_similar_sets_share_the_surplus_of_either(size):
    """Pairs at the threshold: some n-grams of a set left out, replaced, or both."""
    draw = np.random.default_rng(size)
    for lost in range(0, size // 4 + 1, max(1, size // 40)):
        new = max(0, int((size - lost) / 0.75 + 1e-9) - size)
        keys = draw.integers(0, 2**64, size + new, dtype=np.uint64)
        pair = [np.unique(keys[:size]), np.unique(keys[lost:])]
        sizes = np.array([len(s) for s in pair])
        top = BANDS[np.searchsorted(BANDS, sizes.max())]
        signatures, owner, surplus = part_signatures(np.concatenate(pair), sizes, np.array([top, top]))
        common = np.intersect1d(signatures[owner == 0], signatures[owner == 1])
        assert len(common) >= surplus.max()


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_windows_are_removed(spark, window):
    texts = [*near_texts(), "a b " * 300, "b a " * 200, "a b " * 100 + "end"]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        own = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, w in enumerate(own) if w in seen for j in range(window)}
        want[10 + 3 * i] = (b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone))
        seen.update(own)
    docs = documents(spark, texts).withColumn("kept", F.lit("a column of the same name"))
    rows = remove_repeats(docs, window).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in rows} == want


def test_fingerprints_follow_edits(spark):
    text = prose(7, 500)
    near = text[:1000] + "X" + text[1001:]
    rows = spark.createDataFrame([(1, text), (2, near), (3, prose(8, 500)), (4, text), (5, None), (6, "")],
                                 "doc_id BIGINT, text STRING").withColumn("fingerprint", fingerprint("text"))
    prints = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert prints[1] == prints[4] == fingerprint_of(text) and prints[5] == prints[6]
    pairs = [(prints[1], prints[2]), (prints[1], prints[3]), (prints[1], prints[4])]
    same, other, equal = (r[0] for r in spark.createDataFrame(pairs, "a STRING, b STRING")
                          .select(likeness("a", "b")).collect())
    assert same > 0.9 and other < 0.2 and equal == 1
    found = {(r.doc_id, r.near_id) for r in near_copies(rows.where("doc_id < 5")).collect()}
    assert found == {(2, 1), (4, 1)}


@pytest.mark.parametrize("block", [1, 1024])
def test_near_copies_that_meet_beside_a_stranger(spark, monkeypatch, block):
    """The stranger has the smallest id and agrees with both copies on their only common band."""
    monkeypatch.setattr(edit_fingerprint, "BLOCK", block)
    draw = np.random.default_rng(6)
    one, stranger = draw.integers(0, 16, (2, 256))
    other = one.copy()
    other[8::8] = (other[8::8] + 1) % 16
    stranger[:8] = one[:8]
    rows = [(i, "".join(f"{d:x}" for d in digits)) for i, digits in enumerate((stranger, one, other))]
    found = near_copies(spark.createDataFrame(rows, "doc_id BIGINT, fingerprint STRING")).collect()
    assert [(r.doc_id, r.near_id) for r in found] == [(2, 1)]


@pytest.mark.parametrize("count", [0, 1, 2, 2500])
def test_next_document(spark, count):
    texts = [f"text {i}" for i in range(count)]
    rows = with_next(documents(spark, texts), ["text"]).collect()
    assert {r.doc_id: r.next_text for r in rows} == {10 + 3 * i: texts[(i + 1) % count] for i in range(count)}
    assert len(rows) == count


def test_splice_counts_code_points(spark):
    row = spark.createDataFrame([("🎉bcde", "xé"), ("abcd", "uvwxyz"), ("", "a")], "a STRING, b STRING")
    assert [r[0] for r in row.select(spliced(F.col("a"), F.col("b"))).collect()] == ["🎉bcxé", "abuv", ""]


def test_lattice_decoding_finds_the_nearest_point():
    points = np.random.default_rng(3).standard_normal((200, 8)) * 3
    near = nearest_lattice_point(points)
    assert len(lattice_roots()) == 240
    around = near[:, None] + np.vstack([np.zeros(8), lattice_roots()])
    assert (((points[:, None] - around) ** 2).sum(axis=2).argmin(axis=1) == 0).all()


def test_embedding_groups(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((60, 16))
    vectors = np.vstack([base, base[:20] + 0.05 * draw.standard_normal((20, 16)),
                         base[0] + 0.12 * draw.standard_normal((300, 16)), base[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(len(vectors) + i, v) for i, v in enumerate(odd)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    label = smallest_reachable(range(len(rows)), np.argwhere(linked).tolist()[::3] + np.argwhere(linked).tolist())
    found = {r.vec_id: r for r in group_embeddings(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")).collect()}
    links = [*linked.sum(axis=1).tolist(), *[0] * len(odd)]
    assert sum(found[i].n_links for i in found) >= 0.99 * sum(links)
    assert [found[i].component_id for i in range(len(rows))] == [label[i] for i in range(len(rows))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


@pytest.mark.parametrize("width", [16, 64, 768])
def test_pairs_just_above_the_threshold_are_found(spark, width):
    """Pairs of cosine 0.951 among strangers, in vectors of any length; each row of a repeated id gets its result."""
    draw = np.random.default_rng(width)
    first, turn = draw.standard_normal((2, 150, width))
    first /= np.linalg.norm(first, axis=1)[:, None]
    turn -= (turn * first).sum(axis=1)[:, None] * first
    second = 0.951 * first + np.sqrt(1 - 0.951 ** 2) * turn / np.linalg.norm(turn, axis=1)[:, None]
    unit = np.vstack([first, second])
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(unit)]
    found = group_embeddings(spark.createDataFrame(rows + rows[:1], "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect()
    assert len(found) == 301 and len({tuple(r) for r in found}) == 300
    assert sum(r.n_links for r in set(found)) >= 0.97 * linked.sum()


def test_linked_pairs_in_a_crowded_cell(spark, monkeypatch):
    """A large topic of vectors that are near each other, but linked in pairs only."""
    monkeypatch.setattr(lattice_dedup, "BLOCK", 64)
    draw = np.random.default_rng(5)
    axes = np.linalg.qr(draw.standard_normal((512, 301)))[0].T
    first = axes[0] + 0.25 * axes[1:]
    vectors = np.vstack([first, first + 0.002 * draw.standard_normal(first.shape)])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(600, dtype=bool)
    assert (linked.sum(axis=1) == 1).all()
    rows = group_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                                  "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {
        i: (1, i % 300, i < 300) for i in range(600)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 9)]
    found = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(100, 141)}, 7: 7, 9: 7}
