"""The corpus operators applied to the tables of a folder.

Each query takes a session and the folder that holds ``documents``, ``labels``
and ``embeddings``, one Parquet data set each.  The tokenizer files are looked
for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import quality
from weblens.llm.context_tree import score_documents
from weblens.llm.edit_fingerprint import fingerprint, likeness, spliced, with_next
from weblens.llm.lattice_dedup import group_embeddings
from weblens.llm.merge_tree import encode_documents
from weblens.llm.ngram_join import group_near_copies
from weblens.llm.packing import pack_documents
from weblens.llm.recompression import remove_repeats
from weblens.llm.secret_scan import scan_secrets
from weblens.llm.surrogates import replace_personal_data
from weblens.llm.token_store import read_token_store, write_token_store
from weblens.session import fresh_path
from weblens.sources.tables import read_table

SURROGATE_KEY = "weblens"  # set one of your own where replacements must not be guessed


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every text and a text made of its first half and the start of the next document."""
    prints = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = with_next(prints.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"])
    edited = prints.withColumn("edited", spliced(F.col("text"), F.col("next_text")))
    return edited.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents that share three quarters of their five-word shingles."""
    return group_near_copies(read_table(spark, root, "documents"))


def word_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text with the word vocabulary, decode it again, and give digests of both."""
    return encode_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", F.expr("octet_length(ids) DIV 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds too."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def graded_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Grades from the labels: 0 for low quality, 1 for good but toxic texts, 2 for good ones."""
    return read_table(spark, root, "labels").select("doc_id", F.when(F.col("quality") == 0, 0).when(
        F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Fit the grades to labelled texts and grade every document; ``selected`` marks what is probably good."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_on_sample(docs, graded_ratings(spark, root))
    return quality.grade_documents(docs, model).withColumn("selected", F.col("top_probability") >= 0.5)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count the secrets of every document by kind, and list where they are."""
    spans = scan_secrets(read_table(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return spans.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Replace personal data in every document by made-up data of the same form."""
    return replace_personal_data(read_table(spark, root, "documents"), SURROGATE_KEY)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents in ascending order, read them back, and give their checksums."""
    path = fresh_path(spark, "token-store")
    write_token_store(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_store(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) DIV 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the embeddings whose cosine is 0.95 or more."""
    return group_embeddings(read_table(spark, root, "embeddings"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every text by what six sevenths of the documents teach."""
    return score_documents(read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
