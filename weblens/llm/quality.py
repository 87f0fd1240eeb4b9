"""Grade texts with an ordinal regression on hashed words.

Every distinct word of a text, the beginnings of its words and a few marks of its
style are hashed to weights that all grades share.  Their sum is compared with ascending thresholds:
the probability that a text reaches a grade is the logistic function of the sum
less the threshold of that grade.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.batches import limit_batches, map_documents, text_slices, texts_of

HASH_BITS = 18
SAMPLE_ROWS = 8_000  # graded texts that a model is fitted on, at most
FEATURES = 4096  # hashed features kept, those most related to the grade
STYLES = 1 << 10  # hash values set apart for marks of style
COMMON = 0.1  # words in a larger share of the texts say nothing about them

RARE = 50  # texts without effect that every feature is thought to have been seen in besides

_WORD = re.compile(r"[^\W_]+")


def features_of(text: str) -> np.ndarray:
    """The hashed features of a text: its words in lower case, and marks of its style."""
    pieces, words = text.split(), _WORD.findall(text)
    count = max(1, len(pieces))
    distinct = set(map(str.lower, words))
    style = {
        "upper": sum(map(str.isupper, words)) / max(1, len(words)),
        "fresh": len(set(pieces)) / count ** 0.9,
        "words": len(words) / count,
        "marks": sum(not p[-1].isalnum() for p in pieces) / count,
        "length": sum(map(len, words)) / count / 20,
    }
    names = distinct.union(*({w[:size] + "-" for w in distinct if len(w) > size} for size in (3, 4, 5)))
    hashed = np.fromiter(map(zlib.crc32, map(str.encode, names)), dtype=np.int64, count=len(names))
    marks = [zlib.crc32(f"{name} {min(9, int(10 * value))}".encode()) % STYLES for name, value in style.items()]
    return np.unique(np.append(hashed % ((1 << HASH_BITS) - STYLES) + STYLES, marks))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Weights by hashed feature, and one threshold for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, text: str) -> np.ndarray:
        """The probability that a text reaches each grade above the lowest."""
        return _logistic(self.weights[features_of(text)].sum() - self.thresholds)


def fit_grades(texts: list[str], grades: list[int], penalty: float = 2e-5, steps: int = 600) -> GradeModel:
    """Fit weights and thresholds to texts with grades 0, 1, ... by gradient steps with momentum.

    With no texts, every text gets the highest grade.
    """
    weights = np.zeros(1 << HASH_BITS)
    if not texts:
        return GradeModel(weights, np.array([-10.0]))
    grades = np.array(grades)
    top = max(1, int(grades.max()))
    held = [features_of(t) for t in texts]
    rows = np.repeat(np.arange(len(held)), [len(h) for h in held])
    columns = np.concatenate(held)

    # Keep the features whose texts reach some grade more or less often than others, in standard errors.
    reached = grades[:, None] >= np.arange(1, top + 1)
    number = np.bincount(columns, minlength=len(weights))
    strength = np.zeros(len(weights))
    for reach in reached.T:
        excess = np.bincount(columns, reach[rows] - reach.mean(), len(weights))
        strength = np.maximum(strength, np.abs(excess) / (max(reach.std(), 1e-9) * np.sqrt(number + RARE)))
    strength[STYLES:][number[STYLES:] > COMMON * len(texts)] = 0
    kept = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    kept = kept[strength[kept] > 4]
    slot = np.full(len(weights), -1)
    slot[kept] = np.arange(len(kept))
    rows, columns = rows[slot[columns] >= 0], slot[columns[slot[columns] >= 0]]

    # Each grade counts alike, however rare it is.
    share = np.bincount(grades, minlength=top + 1)[grades] * len(np.unique(grades))
    value, cuts = np.zeros(len(kept)), np.arange(1, top + 1) - (top + 1) / 2.0
    speed, cut_speed = np.zeros_like(value), np.zeros_like(cuts)
    scale = np.zeros_like(value)
    for _ in range(steps):
        score = np.bincount(rows, value[columns], len(texts))
        error = (_logistic(score[:, None] - cuts) - reached) / share[:, None]
        slope = np.bincount(columns, error.sum(axis=1)[rows], len(kept)) + penalty * value
        scale = np.maximum(0.99 * scale, np.abs(slope))
        speed = 0.9 * speed - 0.02 * slope / (scale + 1e-12)
        cut_speed = 0.9 * cut_speed + 0.02 * error.sum(axis=0)
        value, cuts = value + speed, np.sort(cuts + cut_speed)
    weights[kept] = value
    return GradeModel(weights, cuts)


def fit_on_sample(docs: DataFrame, ratings: DataFrame, rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit a model to the texts of ``docs`` that have a ``grade`` in ``ratings``, by ``doc_id``.

    At most ``rows`` of them are taken, those with the smallest hash of their
    ``doc_id``; null texts and null grades are left out.
    """
    limit_batches(docs.sparkSession)
    rated = ratings.where("grade IS NOT NULL").select("doc_id", "grade")
    chosen = rated.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The sample has a fixed bound, so it can be sent to every executor.
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    pairs = sample.select("text", "grade").toArrow()
    return fit_grades(pairs["text"].to_pylist(), pairs["grade"].to_pylist())


def keep_best(docs: DataFrame, model: GradeModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` deserves the highest grade with a chance of ``least`` or more.

    All columns are kept as they are.  A null text counts as empty, and
    repeated rows are judged alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array([bool(model.reaches(t)[-1] >= least) for t in texts_of(batch)], pa.bool_()))

    limit_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every text: ``doc_id, expected_grade, top_probability``.

    ``top_probability`` is the chance that the text deserves the highest grade.
    A null text counts as empty.  Repeated rows are graded once each; other
    columns are ignored.
    """
    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            reached = np.array([model.reaches(t) for t in texts_of(batch)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reached.sum(axis=1)), pa.array(reached[:, -1])],
                                             names=["doc_id", "expected_grade", "top_probability"])

    return map_documents(docs, ["doc_id", "text"], run,
                         "doc_id BIGINT, expected_grade DOUBLE, top_probability DOUBLE")
