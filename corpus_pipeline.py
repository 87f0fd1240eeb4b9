"""Turn raw documents into packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept.  :func:`run` writes
what a stage returns to the session's shared folder and reads it back for the
next one, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.components import stored
from weblens.llm.ngram_join import group_near_copies
from weblens.llm.packing import pack_documents
from weblens.llm.quality import fit_on_sample, keep_best
from weblens.llm.queries import SURROGATE_KEY, graded_ratings, tokenizer_file
from weblens.llm.recompression import remove_repeats
from weblens.llm.surrogates import replace_personal_data
from weblens.sources.tables import read_table

LEAST_QUALITY = 0.5  # chance of the highest grade that a document needs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality or toxic, by a model fitted to the labelled ones."""
    return keep_best(docs, fit_on_sample(docs, graded_ratings(spark, sf_dir)), LEAST_QUALITY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest ``doc_id`` in each group of near copies."""
    copies = group_near_copies(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds too, and documents of which nothing is left.

    A text that loses nothing keeps its white space.
    """
    # The other columns travel together, so that none clashes with those of the result.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    kept = remove_repeats(docs.select("doc_id", "text", others)).where("n_removed < n_words OR n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")).alias("text")
    return _with_text(kept.select(text, "others.*"), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by made-up data of the same form."""
    return _with_text(replace_personal_data(docs, SURROGATE_KEY), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns asked for, with ``n_chars`` counted again."""
    return docs.select(*[F.char_length("text").cast("bigint").alias(c) if c == "n_chars" else c for c in columns])


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns where each piece of text was packed."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
