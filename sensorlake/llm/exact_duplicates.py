"""Exact copies of a text, white space aside, found by combining winners in three stages.

Copies are first combined where they are read, then within a salted part of their
digest's group, then over the salts, so a text that fills a third of the corpus never
meets in one task more than once per part.  Every stage groups by the whole
normalised text beside its digest: equal digests alone never make two texts equal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that one digest's copies are dealt to before they meet.
SALTS = 32


def exact_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text; others are ignored).

    Texts are equal when identical without their ASCII white space; null is empty.
    The longest original text stays, then the smallest doc_id.  Rows that repeat the
    winning doc_id are all marked kept.  A row with a null doc_id counts in its
    group and stays only when the group has no other id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("size"),
                        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("content"))
            .withColumn("digest", F.sha2("content", 256)).withColumn("second", F.xxhash64("content")))
    # One number orders rows by length, then by smallest id: the id's distance from the greatest long fills the low digits.
    low, top = F.lit(Decimal(2 ** 64)), F.lit(2 ** 63 - 1).cast("decimal(20,0)")
    rank = (F.col("size").cast("decimal(10,0)") * low + (top - F.col("doc_id"))).cast("decimal(38,0)")
    best, count = F.max("rank").alias("rank"), F.sum("n").alias("n")
    parts = (rows.withColumn("rank", rank).withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
             .groupBy("digest", "second", "content", "salt").agg(best, F.count("*").alias("n")))
    groups = parts.groupBy("digest", "second", "content").agg(best, count)
    kept = (top - F.pmod("rank", low)).cast("long")
    groups = groups.select("digest", "second", F.col("n").alias("group_size"), kept.alias("keep_id"))
    return (rows.select("doc_id", "digest", "second").join(groups, ["digest", "second"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
