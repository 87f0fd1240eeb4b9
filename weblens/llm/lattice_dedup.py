"""Link embeddings that point in nearly the same direction, found by lattice hashing.

Each table turns a vector by a random projection and takes the two nearest points
of the E8 lattice for two groups of eight coordinates as its cell; the cells
across the nearest borders are probed too.  Vectors that meet in a cell are
first compared with a few of its members, and the cosine decides.  Where several
groups still meet in a cell, its other members are compared with each other, so
no two vectors of a cell stay apart that are linked.  Within the groups found in
this way, all links are counted exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.components import connected_components, stored
from weblens.llm.word_keys import mix

LEAST = 0.95
TABLES = 16
SCALE = 0.75  # spread of a unit vector's projections; wider ones hold fewer strangers to a cell and split more pairs
BLOCK = 2048  # vectors compared with as many others at once


def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    whole = [p for p in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, p)) == 2]
    half = [p for p in itertools.product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0]
    return np.array(whole + half, dtype=np.float64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole points whose coordinates have an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    gap = points[odd] - near[odd]
    worst = np.argmax(np.abs(gap), axis=1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight coordinates."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _cell_keys(points: np.ndarray, table: int) -> np.ndarray:
    """One key per row for lattice points, whose doubled coordinates are whole."""
    keys = np.full(len(points), table + 1, dtype=np.uint64)
    for column in np.rint(2 * points).astype(np.int64).T:
        keys = mix(keys * np.uint64(31) + column.view(np.uint64))
    return keys


def cells_of(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Keys of the cells of unit vectors: per table its own cell, and two across the nearest borders."""
    roots, found, width = lattice_roots(), [], vectors.shape[1]
    for table in range(tables):
        turn = np.random.default_rng((table, width)).standard_normal((width, 16))
        first, second = np.split(vectors @ turn * scale, 2, axis=1)
        cells = [(p, nearest_lattice_point(p)) for p in (first, second)]
        (one, across_one), (two, across_two) = [(c, c + roots[np.argmax((p - c) @ roots.T, axis=1)]) for p, c in cells]
        found += [_cell_keys(np.hstack(pair), table) for pair in ((one, two), (across_one, two), (one, across_two))]
    return np.stack(found, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, unit``: the vectors with a direction, at length 1, and each ``vec_id`` once."""
    sane = F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("wide", F.lit(0.0), lambda a, x: a + x * x))
    return (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("wide"))
            .where(F.col("wide").isNotNull() & sane).withColumn("length", length).where("length > 0")
            .select("vec_id", F.transform("wide", lambda x: x / F.col("length")).alias("unit"))
            .groupBy("vec_id").agg(F.min("unit").alias("unit")))


def _cells(units: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("unit").value_lengths())
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                keys = cells_of(_matrix(rows.column("unit")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.asarray(rows.column("vec_id")), keys.shape[1])),
                     pa.array(keys.ravel().view(np.int64))], names=["vec_id", "cell"])

    return units.mapInArrow(run, "vec_id BIGINT, cell BIGINT").distinct()


def _cosine(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _linked_with_heads(cells: DataFrame, heads: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` of vectors with the heads of their cells."""
    pairs = (cells.join(heads.select("cell", F.explode("heads").alias("b")), "cell").where("vec_id != b")
             .select(F.col("vec_id").alias("a"), "b").distinct())
    left, right = (units.select(F.col("vec_id").alias(c), F.col("unit").alias(f"unit_{c}")) for c in "ab")
    return (pairs.join(left, "a").join(right, "b").where(F.size("unit_a") == F.size("unit_b"))
            .where(_cosine("unit_a", "unit_b") >= least).select("a", "b"))


def joining_links(ids: np.ndarray, components: np.ndarray, units: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join all components between which there is one, at most one fewer than components."""
    names, label, sizes = np.unique(components, return_inverse=True, return_counts=True)
    links = []
    # Two vectors of different components are never both in the largest one.
    asking = np.flatnonzero(label != np.argmax(sizes)) if len(names) > 1 else np.empty(0, dtype=np.int64)
    for begin in range(0, len(asking), 256):
        rows = asking[begin:begin + 256]
        near = units[rows] @ units.T >= least
        for i in np.flatnonzero((near & (label[rows][:, None] != label)).any(axis=1)):
            row, others = rows[i], np.flatnonzero(near[i])
            for other in others:
                if label[other] != label[row]:
                    links.append((int(ids[row]), int(ids[other])))
                    label[label == label[other]] = label[row]
    return links


def _linked_across(cells: DataFrame, heads: DataFrame, components: DataFrame, units: DataFrame,
                   least: float) -> DataFrame:
    """Links ``a, b`` that join the components which meet in a cell, apart from those with its heads.

    The members of a cell are dealt into blocks, and every two blocks are
    compared, so a crowded cell is spread over many tasks.
    """
    others = (cells.join(heads.where("number > size(heads) + 1"), "cell").where(~F.array_contains("heads", F.col("vec_id")))
              .join(components, F.col("vec_id") == F.col("node"), "left")
              .select("cell", "vec_id", F.coalesce("component", "vec_id").alias("component")))
    mixed = (others.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.ceil(F.count("*") / BLOCK).alias("salts"))
             .where("low < high").select("cell", "salts"))
    salted = others.join(mixed, "cell").withColumn("salt", F.pmod(F.xxhash64("vec_id"), "salts"))
    dealt = salted.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("salts") - 1))).select(
        "cell", F.least("salt", "with").alias("one"), F.greatest("salt", "with").alias("other"), "vec_id", "component")

    def compare(table: pa.Table) -> pa.Table:
        links = joining_links(np.asarray(table["vec_id"]), np.asarray(table["component"]),
                              _matrix(table["unit"].combine_chunks()), least)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (dealt.join(units, "vec_id").withColumn("width", F.size("unit"))
            .groupBy("cell", "one", "other", "width").applyInArrow(compare, "a BIGINT, b BIGINT"))


def find_components(units: DataFrame, least: float = LEAST) -> DataFrame:
    """The groups of linked vectors that meet in cells: ``node, component``."""
    cells = stored(_cells(units), "cells")
    orders = [F.col("vec_id"), F.xxhash64("vec_id"), F.xxhash64("cell", "vec_id")]
    heads = stored(cells.groupBy("cell").agg(F.count("*").alias("number"), F.array_distinct(F.array(*[
        F.min_by("vec_id", order) for order in orders])).alias("heads")).where("number > 1"), "heads")
    links = stored(_linked_with_heads(cells, heads, units, least), "links")
    across = stored(_linked_across(cells, heads, connected_components(links), units, least), "links")
    return connected_components(links.union(across))


def count_links(members: DataFrame, least: float = LEAST) -> DataFrame:
    """For ``vec_id, component, unit``, the number of vectors of the component linked with each: ``vec_id, n_links``.

    The members are dealt into blocks by their angle to the first vector of
    the component.  Blocks so close to it that all their vectors must be linked
    are counted without comparing them, and blocks too far apart are skipped.
    """
    limit = math.acos(least)
    first = members.where("vec_id = component").select("component", F.col("unit").alias("first"))
    angled = members.join(first, "component").withColumn(
        "angle", F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), _cosine("unit", "first"))))).drop("first")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("salts"))
    dealt = stored(angled.join(sizes, "component").select(
        "vec_id", "component", "unit", "angle",
        F.struct(F.when(F.col("salts") > 1, F.floor(F.col("angle") / limit * 8)).otherwise(0).alias("ring"),
                 F.pmod(F.xxhash64("vec_id"), "salts").alias("salt")).alias("block")), "blocks")
    blocks = dealt.groupBy("component", "block").agg(
        F.count("*").alias("number"), F.min("angle").alias("near"), F.max("angle").alias("far"))
    one, other = blocks.alias("one"), blocks.alias("other")
    pairs = one.join(other, F.expr("one.component = other.component")).where(
        F.expr(f"one.near - other.far <= {limit} AND other.near - one.far <= {limit}")).select(
        "one.component", F.col("one.block").alias("block"), F.col("other.block").alias("with"),
        F.col("other.number").alias("number"), F.expr(f"one.far + other.far <= {limit - 1e-6}").alias("all_linked"))
    sure = (dealt.select("vec_id", "component", "block").join(
        pairs.where("all_linked").groupBy("component", "block").agg(F.sum("number").alias("n_links")),
        ["component", "block"]).select("vec_id", "n_links"))

    unsure = pairs.where("NOT all_linked").select("component", "block", "with")
    asking = dealt.join(unsure, ["component", "block"]).select("component", "block", "with", "vec_id", "unit",
                                                               F.lit(True).alias("asks"))
    asked = (dealt.withColumnRenamed("block", "with").join(unsure, ["component", "with"])
             .select("component", "block", "with", "vec_id", "unit", F.lit(False).alias("asks")))

    def compare(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"])
        units = _matrix(table["unit"].combine_chunks())
        linked = (units[asks] @ units[~asks].T >= least).sum(axis=1)
        return pa.table({"vec_id": table["vec_id"].filter(pa.array(asks)), "n_links": pa.array(linked, pa.int64())})

    compared = asking.union(asked).groupBy("component", "block", "with").applyInArrow(
        compare, "vec_id BIGINT, n_links BIGINT")
    # Every vector was also compared with itself.
    return sure.union(compared).groupBy("vec_id").agg((F.sum("n_links") - 1).alias("n_links"))


def group_embeddings(embeddings: DataFrame, least: float = LEAST) -> DataFrame:
    """Group vectors by cosine: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine is ``least`` or more.  ``n_links``
    counts the vectors linked with this one, ``component_id`` is the smallest
    ``vec_id`` reachable by links, and ``kept`` marks the vector that has it.
    A vector that is null, zero or holds a null or non-finite component is
    linked with nothing, and so are vectors of different lengths.  Rows that
    share a ``vec_id`` stand for one vector, the one with the smallest numbers,
    and each gets its result.
    """
    units = unit_vectors(embeddings)
    components = find_components(units, least)
    members = units.join(components, units.vec_id == components.node).select("vec_id", "component", "unit")
    counts = count_links(members, least).join(
        components.select(F.col("node").alias("vec_id"), "component"), "vec_id")
    return embeddings.select("vec_id").join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))
