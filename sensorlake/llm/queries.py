"""The corpus jobs as named queries over a data folder: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (alignment, chat_format, decontaminate, exact_duplicates, fingerprints, language_id, language_model,
                            mixing, near_duplicates, passages, quality, secrets)
from sensorlake.sources.catalog import read_table


def fold(parts: int) -> Column:
    """A document's part among ``parts``, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles with a Jaccard similarity of 0.9 or more."""
    return near_duplicates.jaccard_classes(read_table(spark, data_dir, "documents"), width=3, percent=90)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a subword model that a fifth of the documents is held out from."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_texts(docs, docs.where(F.coalesce(fold(5) != 1, F.lit(True))))
    return scores.withColumn("held_out", F.coalesce(fold(5) == 1, F.lit(False)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where they stood."""
    docs = passages.drop_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", (F.size("repeats") > 0).alias("repeated"), F.size("repeats").alias("n_repeats"), "repeats", "text")


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once for each of its speakers, with that speaker as the assistant."""
    return chat_format.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.where(F.coalesce(fold(4) != 2, F.lit(True))))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten successive words of a benchmark item, and how many of their words those cover."""
    return decontaminate.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from labels of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, white space aside, and the document that stays."""
    return exact_duplicates.exact_groups(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that sources weigh 5, 2 and 1 in turn in a mix of one and a half times the corpus."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles, and its group of fingerprints that differ in two bits or fewer."""
    return fingerprints.simhash_classes(read_table(spark, data_dir, "documents"), width=3, errors=2)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary go together in each document."""
    return alignment.alignment_report(read_table(spark, data_dir, "documents"))
