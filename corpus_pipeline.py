"""From raw documents to a training mix, in stages that each read what the last one kept.

``run`` writes every stage's result as Parquet to the shared folder and reads it back, so
a stage that fails or loses executors never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import decontaminate, exact_duplicates, language_id, mixing, near_duplicates
from sensorlake.llm.keys import stored
from sensorlake.sources.catalog import read_table

#: A text whose likeliest language has a lower probability is in none of them.
MIN_LANGUAGE_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The rows whole in one column, so that no name of theirs meets a stage's own."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("kept"), "text")


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of ``ids``; a null id matches a null id."""
    ids = ids.select(F.col("doc_id").alias("wanted"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    found = language_id.identify_language(_packed(docs), language_id.train_language_model(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("kept.*")


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only(docs, exact_duplicates.exact_groups(docs).where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _only(docs, near_duplicates.jaccard_classes(docs).where("doc_id <=> component_id"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontaminate.find_passages(_packed(docs), read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("kept.*")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``copies``, the number of times it takes each."""
    taken = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("wanted")).agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(taken, F.col("doc_id").eqNullSafe(F.col("wanted"))).drop("wanted")


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the folder's ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
