"""Fingerprints of texts whose likeness falls with the edit distance.

A text is stretched by a random walk over its characters: at each step the walk
writes the current character and then, by a coin that step and character decide
and all texts share, stays or moves on.  After an insertion or a deletion two
walks soon meet again, so texts a few edits apart write the same characters at
most steps.  The fingerprint samples the written characters at steps that texts
of about the same length share, as one hexadecimal digit each.

Near copies are found by bands: texts whose fingerprints agree on a run of
samples are candidates, and the whole fingerprints decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from weblens.llm.components import stored
from weblens.llm.lattice_dedup import joining_links

SAMPLES = 256
PERIOD = 256  # steps after which the coins repeat, so that a place among them is one byte
PIECE = 1 << 20  # characters walked over at once
BUCKETS = 10_000
BLOCK = 1024  # fingerprints compared with as many others at once


def _coins() -> list[bytes]:
    """For each of 256 classes of characters and each place among the coins, the place after the next move."""
    moves = np.random.default_rng(1).random((256, PERIOD)) < 0.5
    after = []
    for coins in moves:
        move = np.flatnonzero(np.tile(coins, 2))
        after.append(((move[np.searchsorted(move, np.arange(PERIOD))] + 1) % PERIOD).astype(np.uint8).tobytes())
    return after


def _sample_steps() -> np.ndarray:
    """For each sample, ascending steps; a text takes the last one that its walk reaches.

    They are where a running minimum over random numbers would change, so two
    lengths share a sampled step with the probability of their ratio.
    """
    draws = np.random.default_rng(2).random((SAMPLES, 96))
    steps = np.zeros((SAMPLES, 97))
    for k in range(96):
        steps[:, k + 1] = np.minimum(np.floor((steps[:, k] + 1) / (1 - draws[:, k])), 2.0 ** 60)
    return steps.astype(np.int64)


_AFTER, _STEPS = _coins(), _sample_steps()


def fingerprint_of(text: str) -> str:
    """The fingerprint of one text, :data:`SAMPLES` hexadecimal digits; all zeros if it is empty."""
    if not text:
        return "0" * SAMPLES
    which = (_STEPS < 2 * len(text)).sum(axis=1) - 1
    steps = _STEPS[np.arange(SAMPLES), which]
    order = np.argsort(steps)
    wanted, written = steps[order], np.zeros(SAMPLES, dtype=np.uint64)
    step, place, after = 0, 0, _AFTER
    for begin in range(0, len(text), PIECE):
        codes = np.frombuffer(text[begin:begin + PIECE].encode("utf-32-le"), dtype="<u4")
        first, entered = step, place
        places = bytes([place := after[c][place] for c in codes.astype(np.uint8).tobytes()])
        stays = np.diff(np.frombuffer(places, dtype=np.uint8), prepend=np.uint8(entered))
        ends = first + np.cumsum(stays, dtype=np.int64)
        step = int(ends[-1])
        inside = slice(np.searchsorted(wanted, first), np.searchsorted(wanted, step))
        written[inside] = codes[np.searchsorted(ends, wanted[inside], side="right")] + np.uint64(1)
    mixed = (written * np.uint64(0x9E3779B97F4A7C15)) ^ (wanted.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    digits = np.empty(SAMPLES, dtype=np.uint8)
    digits[order] = (mixed >> np.uint64(60)).astype(np.uint8)
    return np.frombuffer(b"0123456789abcdef", dtype=np.uint8)[digits].tobytes().decode()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprints of a column of texts; null counts as empty."""
    return texts.fillna("").map(fingerprint_of)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal samples of two fingerprints, less what chance gives: 0 to 1."""
    a, b = (np.frombuffer("".join(s).encode(), dtype=np.uint8).reshape(-1, SAMPLES) for s in (left, right))
    return pd.Series(np.maximum(0.0, ((a == b).mean(axis=1) * 16 - 1) / 15))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document in ascending ``doc_id``; after the last comes the first.

    ``doc_id`` must be unique and not null.  The documents are dealt into
    buckets of neighbouring ids, and each bucket gets a copy of the first
    document of the bucket after it.
    """
    count = docs.count()
    buckets = max(1, min(BUCKETS, count // 1000))
    cuts = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="id", outputCol="bucket").transform(
        docs.select("doc_id", *columns, F.col("doc_id").cast("double").alias("id"), F.lit(0).alias("turn")))
    firsts = sorted(tuple(r) for r in dealt.groupBy("bucket").agg(F.min("doc_id")).collect())
    if not firsts:
        return docs.select("doc_id", *columns, *[F.col(c).alias(f"next_{c}") for c in columns])
    before = [(firsts[i][1], firsts[i - 1][0], int(i == 0)) for i in range(len(firsts))]
    copies = docs.sparkSession.createDataFrame(before, "doc_id BIGINT, bucket DOUBLE, turn INT")
    # At most BUCKETS rows, one per bucket.
    ahead = docs.select("doc_id", *columns).join(F.broadcast(copies), "doc_id").withColumn("ahead", F.lit(True))
    every = dealt.drop("id").withColumn("ahead", F.lit(False)).unionByName(ahead)
    order = Window.partitionBy("bucket").orderBy("turn", "doc_id", "ahead")
    return (every.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("ahead")).select("doc_id", *columns, *[f"next_{c}" for c in columns]))


def spliced(text: Column, following: Column) -> Column:
    """A text whose second half is replaced by as many first characters of the following one."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half),
                    F.substring(following, F.lit(1), half))


def _alike(pairs: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``doc_id, near_id`` whose fingerprints are similar enough, with their likeness."""
    near_prints = prints.select(F.col("doc_id").alias("near_id"), F.col("fingerprint").alias("near_fingerprint"))
    return (pairs.join(prints.select("doc_id", "fingerprint"), "doc_id").join(near_prints, "near_id")
            .select("doc_id", "near_id", likeness("fingerprint", "near_fingerprint").alias("likeness"))
            .where(F.col("likeness") >= least))


def near_copies(prints: DataFrame, least: float = 0.75, band: int = 8) -> DataFrame:
    """Link documents with similar fingerprints: ``doc_id, near_id, likeness``.

    ``prints`` has ``doc_id`` and ``fingerprint``.  The fingerprint is cut into
    bands of ``band`` samples; of the documents that agree on a band, each is
    first compared with the one of smallest ``doc_id``.  Those that are not
    like it are then compared with all others there, in blocks of bounded size.
    Similar documents that agree on a band are linked directly or through
    others, so a group of copies gives few links for each member.
    """
    bands = prints.select("doc_id", F.posexplode(F.array(*[
        F.substring("fingerprint", i + 1, band) for i in range(0, SAMPLES, band)])).alias("band", "part"))
    met = bands.join(bands.groupBy("band", "part").agg(F.min("doc_id").alias("near_id")), ["band", "part"])
    first = stored(_alike(met.where("near_id < doc_id").select("doc_id", "near_id").distinct(), prints, least), "links")

    linked = first.select("doc_id", "near_id", F.lit(True).alias("linked"))
    members = met.join(linked, ["doc_id", "near_id"], "left").select(
        "band", "part", "doc_id", F.when(F.col("linked"), F.col("near_id")).otherwise(F.col("doc_id")).alias("component"))
    mixed = (members.groupBy("band", "part").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                 F.count("*").alias("number"))
             .where("low < high AND number > 2").select("band", "part", F.ceil(F.col("number") / BLOCK).alias("salts")))
    dealt = (members.join(mixed, ["band", "part"]).withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("salts") - 1)))
             .withColumn("one", F.least("salt", "with")).withColumn("other", F.greatest("salt", "with")))
    equal = SAMPLES * (15 * least + 1) / 16 - 1e-6  # samples that similar fingerprints have in common

    def compare(table: pa.Table) -> pa.Table:
        digits = np.frombuffer("".join(table["fingerprint"].to_pylist()).encode(), dtype=np.uint8).reshape(-1, SAMPLES, 1)
        marks = (digits == np.frombuffer(b"0123456789abcdef", dtype=np.uint8)).reshape(len(digits), -1).astype(np.float32)
        links = joining_links(np.asarray(table["doc_id"]), np.asarray(table["component"]), marks, equal)
        return pa.table({"doc_id": pa.array([max(link) for link in links], pa.int64()),
                         "near_id": pa.array([min(link) for link in links], pa.int64())})

    rest = (dealt.select("band", "part", "one", "other", "doc_id", "component")
            .join(prints.select("doc_id", "fingerprint"), "doc_id").groupBy("band", "part", "one", "other")
            .applyInArrow(compare, "doc_id BIGINT, near_id BIGINT").distinct())
    return first.union(_alike(rest, prints, least)).distinct()
