"""Near-duplicate documents: an exact Jaccard join over sets of word shingles.

A document's set holds its distinct shingles of ``width`` successive words; a text
with fewer words is one shingle, a text without words (or null) has an empty set and
links with nothing.  Two documents link when 100 * |intersection| >= percent * |union|.

1. Documents with equal sets fall together, so copies cost one comparison.
2. All sets are put in one order, shingles of a single text first.  Two sets that link share
   a shingle among the first few of each, so a text with enough words of its own is no
   candidate.  The others are cut into more parts than two linked sets have differences, so
   these agree in a whole part, which texts that only share passages hardly ever do.  Sets
   with an equal part form blocks, and every possible link lies in one block.
3. In a block, an inverted index answers a T-occurrence search for each set: its
   short lists are merged, its long ones only probed by binary search for the sets that
   can still reach the required overlap, and those that do reach it link.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.keys import components, gather_bits, key_filter, passes, stored
from sensorlake.llm.text import as_long, mix, slices, split_words, text_bytes

#: Shingles that one search task holds; a larger block is searched in pairs of parts.
BLOCK_SHINGLES = 2_000_000
#: What probing one list costs against merging it; divides a set's lists into short and long.
PROBE_COST = 0.1
#: Shingles are counted by 36 bits of their hash, in PAGES parts of 2^24 places, so that chance hardly makes one look shared.
PAGES, PLACES = 1 << 12, 1 << 24
#: Most bits that tell shared shingles from those of one text on every executor (128 MB).  Only shared ones set a bit, about a
#: tenth of all.  With far more of them than bits most shingles count as shared, which makes more candidates but the same links.
MOST_SLOTS = 1 << 30


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row's text."""
    words = split_words(*text_bytes(batch.column("text")))
    h = words.hashes
    joined = h[:max(0, len(h) - width + 1)].copy()
    for k in range(1, width):
        joined = mix(joined) + h[k:k + len(joined)]
    joined = mix(joined)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield np.unique(joined[a:b - width + 1])
        elif b > a:
            yield np.frombuffer(hashlib.blake2b(h[a:b].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            yield h[:0]


def _node(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def shared_shingles(texts: DataFrame, width: int, slots: int) -> Broadcast:
    """A filter of ``slots`` bits (a power of two, 2^15 to 2^36) that lets through every shingle that more than one of ``texts`` holds, and few others."""
    return _repeated(texts, lambda batch: shingle_sets(batch, width), slots)


def _repeated(texts: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], slots: int) -> Broadcast:
    """The same filter for the distinct ``keys`` of each text."""
    size = slots // PAGES  # bits of the filter that a page fills; its other places only tell shingles apart

    def hits(batches):
        for batch in slices(batches):
            h = np.concatenate(list(keys(batch)))
            slot, rest = h & np.uint64(slots - 1), h // np.uint64(slots) % np.uint64(PLACES // size)
            place = np.sort(slot // np.uint64(size) * np.uint64(PLACES) + rest * np.uint64(size) + slot % np.uint64(size))
            place = place[np.r_[True, True, place[2:] != place[:-2]][:len(place)]]  # two hits tell as much as more
            page = place // np.uint64(PLACES)
            begin = np.flatnonzero(np.r_[True, page[1:] != page[:-1]][:len(page)])
            short = np.ascontiguousarray(place.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])  # three bytes each
            ends = np.r_[begin, len(page)].astype(np.int32) * 3
            held = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(short)])
            yield pa.RecordBatch.from_arrays([as_long(page[begin]), held], ["page", "places"])

    def twice(batches):
        found = defaultdict(list)
        for batch in batches:
            for page, places in zip(batch.column("page").to_pylist(), batch.column("places").to_pylist()):
                found[page].append(places)
        for page, parts in found.items():
            short = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 3)
            place = np.zeros((len(short), 4), np.uint8)
            place[:, :3] = short
            place = np.sort(place.view("<u4").ravel())
            bits = np.zeros(size, bool)
            bits[place[1:][place[1:] == place[:-1]] % size] = True
            yield pa.RecordBatch.from_pydict({"page": [page], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    pages = texts.mapInArrow(hits, "page long, places binary").repartition("page").mapInArrow(twice, "page long, bits binary")
    return gather_bits(pages, slots)


def first_shared(shingles: np.ndarray, percent: int, shared: np.ndarray) -> np.ndarray:
    """The shared ones among the set's first shingles; any two sets that link have one of these in common."""
    count = len(shingles) + 1 + -percent * len(shingles) // 100
    return shingles[shared][:max(0, count - int(np.count_nonzero(~shared)))]


def link_keys(shingles: np.ndarray, percent: int, first: np.ndarray) -> np.ndarray:
    """Keys of a set with the given :func:`first_shared` ones; any two different sets that link have a key in common.

    A key stands for all shingles of the set in one part of the range of hashes.  The number of
    parts goes by a band of sizes, that of the smaller of two linked sets, and exceeds their
    differences.  A set that leaves too many parts empty for that adds its first shared shingles.
    """
    if not len(first) or len(shingles) * (100 - percent) < percent:
        return shingles[:0]
    ratio, mixed, keys, short = (100 / percent) ** 2, mix(shingles), [], False
    for band in {int(math.log(n) / math.log(ratio)) for n in (len(shingles), -(-len(shingles) * percent // 100))}:
        top = math.ceil(ratio ** (band + 1)) + 1
        most = top * (100 - percent) // percent
        parts = most + most // 8 + 2
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        keys.append(mix(np.add.reduceat(mixed, begin) + mix(part[begin] + np.uint64(band << 32))))
        short |= len(begin) <= min(top, len(shingles)) * (100 - percent) // percent
    return np.concatenate([*keys, first] if short else keys)


def _links(nodes: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets linked within one block, one fewer than the sets they join.

    sets: the shared shingles of each; sizes: how many it has with those of its own.
    side: 0 for all, or 0 and 1 when only links between the two sides are wanted.
    """
    order = np.argsort(sizes, kind="stable")
    nodes, sets, sizes, side = nodes[order], [sets[i] for i in order], sizes[order], side[order]
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    by = np.argsort(flat, kind="stable")
    flat, owner = flat[by], owner[by]
    begin = np.r_[np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]]), len(flat)]
    values, lengths = flat[begin[:-1]], np.diff(begin)
    places = np.repeat(np.arange(len(values)), lengths) * len(sets) + owner  # every (list, set), in order
    group, two = np.arange(len(sets)), bool(side.any())
    for q in range(1, len(sets)):
        need = -(-percent * int(sizes[q]) // 100)
        lists = np.searchsorted(values, sets[q])
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        longest = int(lengths[lists[-1]])
        if longest == 1:
            continue
        cut = max(1, len(lists) - int(need / (PROBE_COST * np.log2(longest) + 1)))
        seen = np.bincount(np.concatenate([owner[begin[x]:begin[x + 1]] for x in lists[:cut].tolist()]), minlength=q)[:q]
        # The overlap that each smaller set must reach, and what the long lists can still add.
        target, left = -(-percent * (sizes[:q] + sizes[q]) // (100 + percent)), len(lists) - cut
        open_ = np.flatnonzero((seen + left >= target) & (sizes[:q] >= need) & (group[:q] != group[q]) & ((side[:q] != side[q]) | (not two)))
        seen, target = seen[open_], target[open_]
        for x in lists[cut:].tolist():
            if not len(open_):
                break
            at = np.searchsorted(places, x * len(sets) + open_)
            seen = seen + (places[np.minimum(at, len(places) - 1)] == x * len(sets) + open_)
            left -= 1
            can = seen + left >= target
            if not can.all():
                open_, seen, target = open_[can], seen[can], target[can]
        for c in open_.tolist():
            if group[c] != group[q]:
                group[group == group[c]] = group[q]
                yield int(nodes[q]), int(nodes[c])


def jaccard_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that links lead to.  Repeated doc_ids each
    give a row; a null doc_id takes part, but names a component only if all are null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spread = F.xxhash64("doc_id")

    def describe(batches):
        for batch in slices(batches):
            sets = [(len(s), _digest(s) if len(s) else None) for s in shingle_sets(batch, width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([d for _, d in sets], pa.binary()),
                 pa.array([d and _node(d) for _, d in sets], pa.int64())], ["doc_id", "n_shingles", "digest", "node"])

    def one_of_each(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(named_bits.value, batch.column("id").to_numpy().view(np.uint64)))).select(["text"])

    def set_keys(s):
        return link_keys(s, percent, first_shared(s, percent, passes(shared_bits.value, s)))

    def agreeing(batches):
        for batch in slices(batches):
            keys, nodes = [], []
            for s in shingle_sets(batch, width):
                found = set_keys(s)
                if len(found := found[passes(key_bits.value, found)]):
                    keys.append(found)
                    nodes.append(_node(_digest(s)))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [as_long(np.concatenate(keys)), pa.array(np.repeat(np.array(nodes, np.int64), [len(k) for k in keys]))], ["key", "node"])

    def candidates(batches):
        done = set()
        for batch in slices(batches):
            out = {}
            for s in shingle_sets(batch, width):
                if len(s) and (node := _node(_digest(s))) not in done and passes(block_bits.value, np.array([node]).view(np.uint64))[0]:
                    done.add(node)
                    out[node] = len(s), s[passes(shared_bits.value, s)].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(out), pa.int64()), pa.array([n for n, _ in out.values()], pa.int64()), pa.array([s for _, s in out.values()], pa.binary())],
                ["node", "size", "shingles"])

    def search(table: pa.Table) -> pa.Table:
        nodes, which = table.column("node").to_numpy(), table.column("part").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        two = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        found = list(_links(nodes, sets, table.column("size").to_numpy(), (which == table.column("second")[0].as_py()) & two, percent))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    rows = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, node long"), "shingles")
    # Of equal sets one goes on (few more pass by chance), so copies don't make their shingles shared.
    named = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    named_bits = key_filter(named.select(spread))
    texts = texts.select(spread.alias("id"), "text").mapInArrow(one_of_each, "text string")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    slots = min(MOST_SLOTS, 1 << max(20, total.bit_length()))
    shared_bits = shared_shingles(texts, width, slots)
    key_bits = _repeated(texts, lambda batch: map(set_keys, shingle_sets(batch, width)), max(1 << 20, slots // 4))
    keys = stored(texts.mapInArrow(agreeing, "key long, node long"), "keys")
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top")
    blocks = components(keys.join(hubs, "key").select("node", "hub"))
    blocks = stored(blocks.withColumnRenamed("component", "block"), "blocks")
    block_bits = key_filter(blocks.select("node"))

    sets = (texts.mapInArrow(candidates, "node long, size long, shingles binary").dropDuplicates(["node"]).join(blocks, "node"))
    def bands(size):
        """Sets that can link share a band of sizes: their own, or the one in which the smaller may be."""
        band = [F.floor(F.log(n.cast("double")) / float(np.log(1.5))) for n in (size, F.ceil(size * percent / 100))]
        return F.explode(F.array_distinct(F.array(*band)))

    sets = sets.withColumn("band", bands(F.col("size")))
    sizes = (rows.dropDuplicates(["node"]).join(blocks, "node").withColumn("band", bands(F.col("n_shingles"))).groupBy("block", "band")
             .agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).alias("parts")))
    part, other = F.col("part"), F.col("other")
    dealt = (sets.join(sizes, ["block", "band"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("block", "band", "node", "size", "shingles", "part", F.least(part, other).alias("first"), F.greatest(part, other).alias("second")))
    links = dealt.groupBy("block", "band", "first", "second").applyInArrow(search, "a long, b long")

    linked = components(links).toDF("node", "root")
    named = rows.join(linked, "node", "left").withColumn(
        "class", F.coalesce(F.col("root").cast("string"), F.hex("digest")))
    least = named.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return named.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
