"""Near copies by SimHash: 64-bit fingerprints that differ in few bits, found by joining a binary trie with itself.

The join walks pairs of trie nodes of equal depth from the root down.  A pair counts the
bits in which its two prefixes differ, and is dropped as soon as they exceed the error
budget, so most of the trie never meets the rest.

Two fingerprints with at most two different bits agree in one third of their bits.  So there
are three tries, each with another third on top, where nodes only meet themselves: dealing
the tops to tasks takes no copies.  A node pair that still holds too much for a task is
replaced by its descendants some levels below.  Fingerprints are distinct there, so every
subtree can be divided.  Tasks walk the rest with numpy.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from sensorlake.llm.keys import components, stored
from sensorlake.llm.text import slices

SEED = 42
#: Fingerprints that one task joins; node pairs with more are divided.
NODE_SIZE = 1 << 16
#: Trie levels below the agreeing bits that Spark walks at once, at most.
LEVELS = 8
#: Node pairs that a task holds at once, and shingles that it hashes at once.
FRONTIER, SHINGLES = 1 << 20, 1 << 16


def simhash(text: str | None, width: int = 3) -> int:
    """The signed 64-bit SimHash of a text: a bit is set when more than half of the shingles' hashes have it.

    Shingles are ``width`` successive words, repeats included, A-Z counting as a-z; a text
    with fewer words is one shingle, and one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    places = list(accumulate((len(w) + 1 for w in words), initial=0))
    count, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES):
        spans = zip(places[at:min(at + SHINGLES, count)], places[at + width:])
        hashes = b"".join([xxh64_digest(joined[a:b - 1], SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big", signed=True)


def _fold(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its least member, after linking ``a`` with ``b``."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group = group[group]


def trie_links(left: np.ndarray, right: np.ndarray | None, depth: int, errors: int, agree: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two subtrees which differ in at most ``errors`` bits, one a fingerprint at most.

    left, right: the sorted distinct fingerprints (unsigned) below two nodes at ``depth``;
    right is None when a subtree is joined with itself.  Only pairs with equal first ``agree``
    bits are looked for.
    """
    keys = left if right is None else np.r_[left, right]
    ones, group = {}, np.arange(len(keys))

    def set_before(bit: int) -> np.ndarray:
        """How many keys before each place have the bit at this level."""
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum(keys >> np.uint64(63 - bit) & np.uint64(1), dtype=np.int64)]
        return ones[bit]

    # A node is its run of keys, so a pair is (first run, second run, bits that differ so far).
    if right is None:
        start = (0, len(keys), 0, len(keys), 0)
    else:
        start = (0, len(left), len(left), len(keys), int(np.bitwise_count((left[0] ^ right[0]) >> np.uint64(64 - depth))) if depth else 0)
    waiting = [(depth, np.array([start]).T)]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a1, b0, b1, wrong = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= errors
            group = _fold(group, a[near], b[near])
            a0, a1, b0, b1, wrong = pairs[:, ~single]
        if not len(a0):
            continue
        before = set_before(bit)
        a, b = a1 - before[a1] + before[a0], b1 - before[b1] + before[b0]  # where the ones begin
        same = a0 == b0
        below = np.concatenate([np.stack(x) for x in (
            (a0, a, b0, b, wrong), (a, a1, b, b1, wrong), (a0, a, b, b1, wrong + 1), (a, a1, np.where(same, b, b0), b, wrong + 1))], axis=1)
        size, other = below[1] - below[0], below[3] - below[2]
        alive = (size > 0) & (other > 0) & (below[4] <= (errors if bit >= agree else 0)) & ((below[0] != below[2]) | (size > 1))
        if alive.any():
            waiting.append((bit + 1, below[:, alive]))
    joined = np.flatnonzero(group != np.arange(len(keys)))
    return keys[joined], keys[group[joined]]


def _turned(prints: np.ndarray, bits: int) -> np.ndarray:
    """Unsigned fingerprints with their last ``bits`` bits first."""
    return prints >> np.uint64(bits) | prints << np.uint64(-bits % 64)


def near_fingerprints(prints: DataFrame, errors: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """(a, b): links that join all fingerprints of the distinct long column ``prints`` with at most ``errors`` different bits."""
    agree = 64 // (errors + 1)
    count = prints.count()

    def levels_for(size: int) -> int:
        """Levels after which a node of this size would be small enough, were its fingerprints spread evenly."""
        return max(0, int(np.ceil(np.log2(max(size, 1) / node_size))) + 1)

    def search(table: pa.Table) -> pa.Table:
        order, low, high, depth = (table.column(c)[0].as_py() for c in ("order", "low", "high", "depth"))
        keys, own = table.column("print").to_numpy().view(np.uint64), table.column("own").to_numpy()
        sides = [np.sort(keys[own == low]), None if low == high else np.sort(keys[own == high])]
        if sides[1] is not None and not (len(sides[0]) and len(sides[1])):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = (_turned(x, order * agree).view(np.int64) for x in trie_links(*sides, depth, errors, agree))
        return pa.table({"a": a, "b": b})

    # A row is a fingerprint below the node ``own``, which meets the node ``other``; ``order`` tells which bits come first.
    print_, depth = F.col(prints.columns[0]), min(agree, levels_for(count))
    turned = F.array(*[F.shiftleft(print_, k * agree).bitwiseOR(F.shiftrightunsigned(print_, 64 - k * agree)) for k in range(errors + 1)])
    rows = prints.select(F.posexplode(turned).alias("order", "print"))
    top = F.shiftrightunsigned("print", 64 - depth) if depth else F.lit(0).cast("long")
    rows = stored(rows.select("order", top.alias("own"), top.alias("other"), "print"), "trie-rows")
    links = []
    while True:
        pair = ["order", "low", "high"]
        keyed = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"), "depth": F.lit(depth)})
        crowded = keyed.groupBy(*pair).agg(F.count("*").alias("size")).where(F.col("size") > node_size)
        crowded = stored(crowded, "crowded-nodes")
        most = crowded.agg(F.max("size")).first()[0]
        small = keyed if most is None else keyed.join(crowded, pair, "left_anti")
        links.append(small.groupBy(*pair, "depth").applyInArrow(search, "a long, b long"))
        if most is None:
            return reduce(DataFrame.union, links)
        step = min(agree - depth, levels_for(most)) if depth < agree else min(LEVELS, levels_for(most))
        flips = F.array(*[F.lit(x).cast("long") for x in (range(1 << step) if depth >= agree else [0]) if x.bit_count() <= errors])
        spent = F.bit_count(F.col("own").bitwiseXOR(F.col("other")))
        digits = F.shiftrightunsigned("print", 64 - depth - step).bitwiseAND(F.lit((1 << step) - 1))
        rows = stored(keyed.join(crowded, pair, "left_semi")
                      .select("order", "own", "other", "print", F.explode(F.filter(flips, lambda x: F.bit_count(x) + spent <= errors)).alias("flip"))
                      .select("order", (F.shiftleft("own", step) + digits).alias("own"),
                              (F.shiftleft("other", step) + digits.bitwiseXOR(F.col("flip"))).alias("other"), "print"), "trie-rows")
        depth += step


def simhash_classes(docs: DataFrame, width: int = 3, errors: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that links lead to.  Null and empty texts have
    fingerprint 0 and link like any other.  Repeated doc_ids each give a row; a null
    doc_id takes part, but names a component only if all its ids are null.
    """
    def describe(batches):
        for batch in slices(batches):
            prints = [simhash(t, width) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.mapInArrow(describe, "doc_id long, print long"), "fingerprints")
    # From here on copies count once, so a fingerprint that many texts share weighs no more than another.
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    linked = components(near_fingerprints(prints.select("print"), errors, node_size)).toDF("print", "root")
    named = prints.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "root").select("print", "component_id")
    return rows.join(classes, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
