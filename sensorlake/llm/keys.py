"""Finding what keys share: a bounded filter over key values, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import run_dir

#: Bits of a key filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, so that a lost executor costs no recomputation."""
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """A bit set over the low bits of the long column of ``keys``, sent to every executor.

    Its size is fixed.  It only spares work: a key that passes by chance is
    removed by the join that follows, so results are whole however full it is.
    """
    slot = F.pmod(F.col(keys.columns[0]), F.lit(bits)) + 1
    rows = (keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    return gather_bits(rows.withColumn("page", F.col("page") - 1), bits)


def gather_bits(pages: DataFrame, bits: int) -> Broadcast:
    """One filter of ``bits`` bits from (page, bits) rows, each page a run of equal length."""
    found = np.zeros(bits // 8, np.uint8)
    for page, held in pages.toLocalIterator():
        found[page * len(held):(page + 1) * len(held)] = np.frombuffer(held, np.uint8)
    return pages.sparkSession.sparkContext.broadcast(found)


def passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys a filter's bits let through."""
    slot = keys & np.uint64(len(found) * 8 - 1)
    return (found[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every larger node ``a`` of the distinct pairs has one smaller node ``b``, which has none itself."""
    ends = pairs.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(pairs.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if((F.col("up") > 0) & (F.col("up") + F.col("down") > 1))).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the long pairs ``edges``; a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the
    least node in sight (alternating large and small stars), so the number of
    rounds grows with the logarithm of a component's size.  Rounds are joins and
    partial minima: no component is gathered in one task or on the driver.
    """
    def least(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("m"))

    a, b, m = F.col("a"), F.col("b"), F.col("m")
    pairs = edges.toDF("a", "b").where(a != b)
    pairs = stored(pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while not _are_stars(pairs):
        both = pairs.union(pairs.select(b, a))
        large = (both.join(least(both), "a").where(b > a)
                 .select(b.alias("a"), F.least(a, m).alias("b")).distinct())
        low = least(large)
        small = (large.join(low, "a").where(b != m).select(b.alias("a"), m.alias("b"))
                 .union(low.select(a, m.alias("b"))).distinct())
        pairs = stored(small, "links")
    return pairs.select(a.alias("node"), b.alias("component")).union(
        pairs.select(b.alias("node"), b.alias("component")).distinct())
