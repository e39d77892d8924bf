"""Mixing sources to target weights with the cube method of balanced sampling.

Each source gets a share of the mix by its weight, up to ``repeat`` times its size; the
rest of a capped share goes to the others by weight.  All documents of a source are
taken as often as its target holds it whole; the fraction left is the chance of one more
copy.  The cube method draws these copies: chances move together through the null space
of the constraints, which hold the number of documents and of words, until each is 0 or 1.

The flight runs in blocks of bounded size.  Each leaves at most a few documents open;
these meet in fewer blocks, and only the last few of a source need the landing.
"""

from __future__ import annotations

import math
import random
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.keys import stored

#: Documents in one block of the flight.
BLOCK_ROWS = 20_000
#: Documents of a source that only the landing decides, beside the two at most that the flight leaves.
LANDING = 12
OPEN = 1e-9


def _free(p: float) -> bool:
    return OPEN < p < 1 - OPEN


def fly(chances: list[float], sizes: list[int], rng: random.Random) -> list[float]:
    """Move the chances until at most two stay open, keeping their sum and their sum weighted by size."""
    p, hand = list(chances), []
    for i in range(len(p)):
        if not _free(p[i]):
            p[i] = round(p[i])
            continue
        hand.append(i)
        while len(hand) == 3:
            a, b, c = (sizes[j] for j in hand)
            way = (b - c, c - a, a - b)  # keeps both sums
            if not any(way):
                way = (1, -1, 0)
            up = min((1 - p[j]) / w if w > 0 else -p[j] / w for j, w in zip(hand, way) if w)
            down = min(p[j] / w if w > 0 else (p[j] - 1) / w for j, w in zip(hand, way) if w)
            step = up if rng.random() * (up + down) < down else -down
            for j, w in zip(hand, way):
                p[j] += step * w
                if not _free(p[j]):
                    p[j] = round(p[j])
            hand = [j for j in hand if _free(p[j])]
    return [float(x) for x in p]


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Decide the few open documents so that their words, then their number, come nearest to what is expected."""
    still = np.array([i for i, x in enumerate(chances) if _free(x)], np.int64)
    out = np.array(chances)
    if len(still):
        p, size = out[still], np.array(sizes, float)[still]
        choices = np.arange(1 << len(still))[:, None] >> np.arange(len(still)) & 1
        off = np.abs((choices - p) @ size) + np.abs((choices - p).sum(1))
        out[still] = choices[int(np.argmin(off))]
    return out.tolist()


def fly_and_land(chances: list[float], sizes: list[int], rng: random.Random) -> list[float]:
    """Decide a source's last block; sizes in order.  LANDING documents of all sizes are left for the landing."""
    aside = set(np.linspace(0, len(sizes) - 1, LANDING).astype(int).tolist()) if sizes else set()
    rest = [i for i in range(len(sizes)) if i not in aside]
    out = list(chances)
    for i, x in zip(rest, fly([chances[i] for i in rest], [sizes[i] for i in rest], rng)):
        out[i] = x
    return land(out, sizes)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeat: float) -> DataFrame:
    """(source, source_size, docs, target) for ``sizes`` (source, source_size, docs), a row for each source.

    Weights go round over the sources in code point order, null last.  Capped sources
    are those with the least room for their weight, so running sums find the level.
    """
    every, cap = Window.partitionBy(), repeat * F.col("source_size")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = (sizes.withColumn("cap", cap.cast("double")).withColumn("weight", weight)
            .withColumn("level", (share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(room), F.lit(0.0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(room), F.lit(0.0)))))
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "source", "level"))
    level = F.min(free).over(every)["level"]  # of the first source below its cap
    return rows.withColumn("level", level).select(
        "source", "source_size", "docs", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeat: int = 2, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) of every row of ``docs`` (doc_id, text, source).

    size: words of the text (null: 0).  copies: how often the mix takes the document,
    ``repeat`` at most; taken: its words so taken.  A document without words is never
    drawn.  The draw depends on ids, sizes and ``seed`` only, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size")).withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")),
                                    weights, share, repeat).withColumnRenamed("source", "of"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(rate + OPEN)).withColumn("p", rate - F.col("whole")))
    open_rows = rows.where(F.col("p") > OPEN).where("size > 0").select("row", "source", "doc_id", "size", "p", "docs")
    drawn = draw(open_rows, sources.agg(F.max("docs")).first()[0] or 0, seed)
    copies = (F.col("whole") + F.coalesce("more", F.lit(0))).cast("long")
    return (rows.join(drawn, "row", "left").withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def draw(rows: DataFrame, largest: int, seed: int) -> DataFrame:
    """(row, more) with more 0 or 1 for every row (row, source, doc_id, size, p, docs); ``largest``: the greatest docs."""
    def flight(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], kind="stable")
        sizes = block["size"].tolist()
        decide = fly_and_land if key[1] == 1 else fly
        return block.assign(p=decide(block["p"].tolist(), sizes, random.Random(f"{seed} {key}")))[names]

    names, schema, decided, turn = rows.columns, rows.schema, [], 0
    blocks = F.ceil(F.col("docs") / BLOCK_ROWS)
    while True:
        dealt = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(turn)), "blocks"))
        moved = stored(dealt.groupBy("source", "blocks", "block").applyInPandas(flight, schema), "draw")
        decided.append(moved.where("p in (0, 1)"))
        if largest <= BLOCK_ROWS:
            return reduce(DataFrame.union, decided).select("row", F.col("p").cast("long").alias("more"))
        largest = 2 * math.ceil(largest / BLOCK_ROWS)
        rows, turn = moved.where("p not in (0, 1)").withColumn("docs", 2 * blocks), turn + 1
