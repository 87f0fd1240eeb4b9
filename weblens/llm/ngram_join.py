"""Group documents whose sets of word n-grams are nearly equal.

The n-grams are spread over a domain of 64-bit keys, which is partitioned.  Two
sets of a Jaccard similarity of ``least`` differ in so few n-grams that these
cannot touch all parts: the others hold the same n-grams in both sets, and the
n-grams of one part together are a signature.  How fine the parts are depends on
the size of a set, so sets are signed within a band of sizes, and those that may
have a similar set in the next band are signed there too.

A set fills more parts than it can have differences to any similar set, and the
surplus is the number of signatures that it shares with each.  A document that
holds fewer signatures in common with others is linked with nothing, and of the
rest it is enough to meet on the rarest few.

Where many documents meet on a signature, each is first compared with the one
whose signatures are the most widespread.  Sets that are still in different
components afterwards meet again on their rarest common n-grams, first with the
most widespread set there and then with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.batches import map_documents
from weblens.llm.components import connected_components, stored
from weblens.llm.word_keys import joined, mix, words_of

WORDS = 5
LEAST = 0.75
SIGNATURES = 128  # single n-grams that sign a set whose parts are too few
PARTS = 256  # parts of the domain that are looked at
BANDS = 3 << np.arange(40)  # the largest size of each band
WHOLE = 384  # sets of larger bands are signed on a share of the domain


def fewest_common(size: int, least: float = LEAST, signatures: int = SIGNATURES) -> int:
    """N-grams that two similar sets have in common among their first ``signatures``, if one has ``size``.

    Two similar sets share at least ``least * size`` n-grams, and all of these
    count if both sets are no longer than that.  Of longer sets it is the
    number of common n-grams among ``signatures`` drawn from at most ``size /
    least``, which falls seven standard deviations below its mean in one of
    10**11 pairs.  A set may have similar ones of both kinds, so the smaller
    number holds.
    """
    whole = math.ceil(least * size - 1e-9)
    left_out = max(0.0, 1 - signatures * least / size)
    drawn = math.floor(signatures * least - 7 * math.sqrt(signatures * least * (1 - least) * left_out))
    return max(1, min(whole, drawn))


def ngram_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """The ascending keys of the distinct n-grams of each text, A-Z in lower case.

    A text of fewer words has its whole sequence as its only n-gram, and a text
    without words none.
    """
    words = words_of(texts, lower=True)
    grams, sets, begin = joined(words.keys, size), [], 0
    for count in words.counts.tolist():
        if count >= size:
            sets.append(np.unique(grams[begin:begin + count - size + 1]))
        else:
            sets.append(mix(joined(words.keys[begin:begin + count], count) + np.uint64(count)) if count
                        else grams[:0])
        begin += count
    return sets


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.sum(mix(grams + np.uint64(7)), keepdims=True)).view(np.int64)[0])


def set_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key``; equal sets have equal keys, and an empty set has none."""
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            sets = ngram_sets(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "set_key"])

    return map_documents(docs, ["doc_id", "text"], run, "doc_id BIGINT, n_shingles BIGINT, set_key BIGINT")


def part_signatures(grams: np.ndarray, sizes: np.ndarray, tops: np.ndarray,
                    least: float = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign sets in the bands that end with ``tops``: signatures, the set of each, and the surplus of each set.

    ``grams`` holds the ascending keys of one set after the other.  Up to
    ``WHOLE`` n-grams, a band has a part for every three n-grams of its largest
    sets, and the surplus is exact.  Larger sets have one n-gram a part, of
    which the first ``PARTS`` are looked at; the differences found there exceed
    their mean by seven standard deviations in one of 10**11 pairs.
    """
    parts = np.where(tops > WHOLE, tops, tops // 3)
    share = np.minimum(1, PARTS / parts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = ((grams >> np.uint64(32)) * parts.astype(np.uint64)[owner] >> np.uint64(32)).astype(np.int64)
    inside = place < PARTS
    grams, owner, place = grams[inside], owner[inside], place[inside]
    first = np.flatnonzero(np.diff(owner * PARTS + place, prepend=-1))
    owner = owner[first]
    sums = np.add.reduceat(mix(grams + np.uint64(7)), first) if len(first) else grams
    apart = (1 - least) / (1 + least) * (sizes + np.minimum(sizes / least, tops))
    most = np.floor(share * apart + 7 * np.sqrt(share * (1 - share) * apart) + 1e-9).astype(np.int64)
    surplus = np.bincount(owner, minlength=len(sizes)) - most
    return mix(sums + mix(tops.astype(np.uint64))[owner]), owner, surplus


def _signatures(docs: DataFrame, least: float) -> DataFrame:
    """The signatures of every set, with the number that it shares with each similar one: ``part, set_key, size, needed``.

    A set without a surplus meets similar ones that have one on its parts, and
    the others on single n-grams.
    """
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            sets = [s for s in ngram_sets(batch.column(0)) if len(s)]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            grams = np.concatenate([*sets, np.empty(0, np.uint64)])
            names = np.array([_set_key(s) for s in sets], dtype=np.int64)
            tops = BANDS[np.searchsorted(BANDS, sizes)]
            border = np.flatnonzero(sizes > least * tops)
            found, scarce = [], np.zeros(len(sets), dtype=bool)
            for chosen, ends, held in ((np.arange(len(sets)), tops, grams),
                                       (border, 2 * tops[border], grams[np.repeat(sizes > least * tops, sizes)])):
                keys, owner, surplus = part_signatures(held, sizes[chosen], ends, least)
                scarce[chosen[surplus < 1]] = True
                found.append((keys, chosen[owner], np.maximum(surplus, 1)[owner]))
            for i in np.flatnonzero(scarce).tolist():
                single = sets[i][:SIGNATURES]
                found.append((single, np.full(len(single), i), np.full(len(single), fewest_common(len(sets[i]), least))))
            keys, owner, needed = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(names[owner]), pa.array(sizes[owner].astype(np.int32)),
                 pa.array(needed.astype(np.int32))], names=["part", "set_key", "size", "needed"])

    return map_documents(docs, ["text"], run, "part BIGINT, set_key BIGINT, size INT, needed INT")


def _meeting_points(signed: DataFrame) -> DataFrame:
    """The rarest signatures of each set on which it meets every similar one: ``part, set_key, size, spread``.

    Signatures of one set that need equal numbers are taken together, which only
    keeps more of them.
    """
    spread = (signed.groupBy("part").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"),
                                         F.count("*").alias("times"))
              .where("low < high").select("part", "times"))
    held = (signed.join(spread, "part").groupBy("set_key", "size", "needed")
            .agg(F.array_sort(F.collect_set(F.struct("times", "part"))).alias("held")))
    return held.where(F.size("held") >= F.col("needed")).select(
        "set_key", "size", F.aggregate("held", F.lit(0).cast("bigint"), lambda a, h: a + h.times).alias("spread"),
        F.explode(F.slice("held", F.lit(1), F.size("held") - F.col("needed") + 1)).alias("point")
    ).select("point.part", "set_key", "size", "spread")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets are similar enough."""
    left, right = (sets.select(F.col("set_key").alias(c), F.col("grams").alias(f"grams_{c}")) for c in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for i in range(batch.num_rows):
                one, other = (np.asarray(batch.column(c)[i].values) for c in ("grams_a", "grams_b"))
                common = len(np.intersect1d(one, other, assume_unique=True))
                links.append(common >= least * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")],
                                             names=["a", "b"]).filter(pa.array(links, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a BIGINT, b BIGINT")


def _named(points: DataFrame, components: DataFrame) -> DataFrame:
    """Points with the component of each set, which is the set itself if it has no link yet."""
    return points.drop("component").join(components, points.set_key == components.node, "left").drop("node").withColumn(
        "component", F.coalesce("component", "set_key"))


def _mixed(points: DataFrame) -> DataFrame:
    """The points where several components meet."""
    several = (points.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("part"))
    return points.join(several, "part", "left_semi")


def _across(points: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The n-grams on which a set meets every similar set of another component, with all n-grams looked at.

    A set must share so many n-grams with such a partner that it is enough to
    look at its rarest few.  An edited copy whose edits nobody else has may
    share too few to be similar to anything in another component.
    """
    smallest = points.groupBy("part").agg(F.min("size").alias("smallest"))
    members = points.join(smallest, "part").groupBy("set_key", "size", "component").agg(
        F.min("smallest").alias("smallest"))
    grams = sets.join(members, "set_key").select("set_key", "size", "component", "smallest",
                                                 F.explode("grams").alias("part"))
    shared = (grams.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count("*").alias("times")).where("low < high").select("part", "times"))
    held = (grams.join(shared, "part").groupBy("set_key", "size", "component", "smallest")
            .agg(F.array_sort(F.collect_list(F.struct("times", "part"))).alias("held")))
    needed = F.ceil(least / (1 + least) * (F.col("size") + F.greatest("smallest", least * F.col("size"))) - 1e-6)
    return held.withColumn("needed", needed.cast("int")).where(F.size("held") >= F.col("needed")).select(
        "set_key", "size", "component", (F.size("held") / F.col("size")).alias("spread"),
        F.explode(F.slice("held", F.lit(1), F.size("held") - F.col("needed") + 1)).alias("point")
    ).select("point.part", "set_key", "size", "component", "spread")


def _stars(points: DataFrame) -> DataFrame:
    """For each set, the most widespread set that it meets most often: pairs ``a, b``."""
    heads = points.groupBy("part").agg(F.max_by("set_key", F.struct("spread", "set_key")).alias("head"))
    return (points.join(heads, "part").where("set_key != head").groupBy("set_key", "head").agg(F.count("*").alias("met"))
            .groupBy(F.col("set_key").alias("a")).agg(F.max_by("head", F.struct("met", "head")).alias("b")))


def group_near_copies(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """Group documents that are linked directly or through others: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word n-grams is ``least`` (0.5 to 1) or more; ``component_id`` is the smallest
    ``doc_id`` of the group.  A null or empty text is linked with nothing.
    Repeated rows come out once each.
    """
    points = stored(_meeting_points(_signatures(docs, least)), "meeting-points")
    keys = set_keys(docs)
    wanted = (keys.join(points.select("set_key").distinct(), "set_key", "left_semi")
              .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))

    def with_grams(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            grams = [s.view(np.int64) for s in ngram_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.list_(pa.int64()))],
                                             names=["set_key", "grams"])

    sets = stored(map_documents(docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["set_key"]),
                                ["set_key", "text"], with_grams, "set_key BIGINT, grams ARRAY<BIGINT>"), "sets")

    links = stored(_similar(_stars(points), sets, least), "links")
    components = connected_components(links)
    closer = stored(_across(_mixed(_named(points, components)), sets, least), "closer-points")
    links = stored(links.union(_similar(_stars(closer), sets, least)), "links")
    components = connected_components(links)
    closer = stored(_mixed(_named(closer, components)), "open-points")
    one, other = closer.alias("one"), closer.alias("other")
    # Neither set can share more than its n-grams that occur in other components.
    rest = (one.join(other, F.expr(f"one.part = other.part AND one.component < other.component AND {1 + least} * least("
                                   f"one.spread * one.size, other.spread * other.size) + 1e-6 "
                                   f">= {least} * (one.size + other.size)"))
            .select(F.col("one.set_key").alias("a"), F.col("other.set_key").alias("b")).distinct())
    groups = connected_components(links.union(_similar(rest, sets, least)))

    named = keys.join(groups, keys.set_key == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("group"))
    firsts = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(firsts, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
