"""The trie of conversations that begin alike: what a shared prefix of turns would save.

Conversations are put in one order by their turns, in which those that begin alike are
neighbours.  In each range of that order, neighbours are joined by union-find, those that
share most turns first, and every merge makes the node where they branch.  That gives one
forest a range.  Nodes that reach over a range's edge are parts of the same node in the next
ranges: only these few are contracted to sums and merged, by a digest of their turns.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.keys import stored

KEY = 16  # bytes that stand for a turn
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("part int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _paths(batches):
    """Each conversation's turn keys in one string of bytes, so that order by bytes is order by turns."""
    for batch in batches:
        turns = batch.column("turns")
        items = turns.flatten()
        size = turns.value_lengths().to_numpy(zero_copy_only=False)
        places = np.r_[0, np.cumsum(size, dtype=np.int64)]
        keys = b"".join(items.field("key").to_pylist())
        paths = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(turns), [None, pa.py_buffer(places * KEY), pa.py_buffer(keys)])
        words = pa.ListArray.from_arrays(pa.array(places, pa.int32()), items.field("words"))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), paths.cast(pa.binary()), words], ["conv_id", "path", "words"])


def _distinct(batches):
    """Equal conversations, which come one after the other by rising id, as one row each; only their digest's state is held."""
    schema = pa.schema([("part", pa.int32()), ("path", pa.binary()), ("words", pa.list_(pa.int64())), ("least", pa.int64()),
                        ("members", pa.int64()), ("ends_sha256", pa.string())])
    now = digest = None
    for batch in batches:
        paths, ids, done = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), []
        starts = [k for k, path in enumerate(paths) if not k or path != paths[k - 1]]
        for a, b in zip(starts, [*starts[1:], len(paths)]):
            text = ",".join(map(str, ids[a:b])).encode()
            if now is not None and now["path"] == paths[a]:
                now["members"] += b - a
                digest.update(b"," + text)
                continue
            if now is not None:
                done.append({**now, "ends_sha256": digest.hexdigest()})
            now = {"part": batch.column("part")[a].as_py(), "path": paths[a], "words": batch.column("words")[a].as_py(), "least": ids[a], "members": b - a}
            digest = hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if now is not None:
        yield pa.RecordBatch.from_pylist([{**now, "ends_sha256": digest.hexdigest()}], schema)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // KEY
    x, y = (np.frombuffer(p, f"V{KEY}", size // KEY) for p in (a, b))
    return int(np.argmax(x != y))


def branch(lengths: list[int], shared: list[int]) -> tuple[list[int], list[int]]:
    """Depth and parent of each node where neighbours branch or end; ``shared`` has each sequence's common turns with the next.

    Node i is the end of sequence i.  Further ones follow, the root last among them if no
    sequence ends there; the root's parent is -1.
    """
    depth, parent = list(lengths), [-1] * len(lengths)
    group, top = list(range(len(lengths))), list(range(len(lengths)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def hang(nodes, at: int) -> int:
        """Put the nodes below one at depth ``at``, which may be one of them."""
        node = next((x for x in nodes if depth[x] == at), len(depth))
        if node == len(depth):
            depth.append(at)
            parent.append(-1)
        for x in nodes:
            if x != node:
                parent[x] = node
        return node

    for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
        a, b = find(i), find(i + 1)
        group[b] = a
        top[a] = hang((top[a], top[b]), shared[i])
    hang((top[find(0)],), 0)
    return depth, parent


def _prefix_ids(path: bytes, depth: int) -> list[bytes]:
    """Digests of the path's first 0, 1, ... ``depth`` turns."""
    digest = hashlib.md5()
    ids = [digest.digest()]
    for k in range(depth):
        digest.update(path[k * KEY:(k + 1) * KEY])
        ids.append(digest.copy().digest())
    return ids


def _forest(rows: pa.Table, edge: pa.Table) -> pa.Table:
    """The nodes of one range of conversations; ``edge`` has the paths next to it.

    A node that reaches over the range's edge has an id (node) and the sums of its part
    here; counts of nodes below it go to the range where these begin.
    """
    rows = rows.sort_by("path")
    paths, size = rows.column("path").to_pylist(), rows.num_rows
    lengths = np.array([len(p) // KEY for p in paths])
    before, after = (edge.column(c)[0].as_py() for c in ("before", "after"))
    left = -1 if before is None else shared_turns(before, paths[0])
    right = -1 if after is None else shared_turns(paths[-1], after)
    shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
    depth, parent = (np.array(x) for x in branch(lengths.tolist(), shared))

    # Words of each sequence before each of its depths.
    words = rows.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    total, begin = np.r_[0, np.cumsum(words)], np.r_[0, np.cumsum(lengths)]

    # Sums from the deepest nodes up; a node is its first and last sequence.
    count = len(depth)
    first, last = np.r_[np.arange(size), np.full(count - size, size)], np.r_[np.arange(size), np.full(count - size, -1)]
    members, least = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    members[:size], least[:size] = rows.column("members").to_numpy(), rows.column("least").to_numpy()
    leaves, children, saved = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
    leaves[:size] = np.r_[shared, right].astype(int) < lengths
    for x in np.argsort(-depth, kind="stable").tolist():
        p = parent[x]
        if p < 0:
            continue
        low, high, at = depth[p], depth[x], begin[first[x]]
        new = min(high, max(low, left)) if first[x] == 0 else low  # the nodes below this depth begin here
        saved[p] += saved[x] + members[x] * (total[at + high] - total[at + low]) - (total[at + high] - total[at + new])
        first[p], last[p], least[p] = min(first[p], first[x]), max(last[p], last[x]), min(least[p], least[x])
        members[p] += members[x]
        leaves[p] += leaves[x]
        children[p] += new == low

    # Each branching node stands for itself and for those above it that have no other child.
    above = np.where(parent < 0, -1, depth[parent])
    run = depth - above
    of = np.repeat(np.arange(count), run)
    level = np.arange(len(of)) - np.repeat(np.cumsum(run) - run, run) + above[of] + 1
    holder = np.where(level - 1 > above[of], of, parent[of])  # the branching node that stands for the parent
    ids = _prefix_ids(paths[0], max(left, 0)), _prefix_ids(paths[-1], max(right, 0))

    def id_over_edge(node: np.ndarray, level: np.ndarray) -> list[bytes | None]:
        over = (first[node] == 0) & (level <= left), (last[node] == size - 1) & (level <= right)
        return [None if k < 0 else ids[0][k] if a else ids[1][k] if b else None for a, b, k in zip(over[0].tolist(), over[1].tolist(), level.tolist())]

    at, start, inner = begin[first[of]], np.maximum(level, 1), first[of] > 0
    stop = total[at + depth[of]]
    new = np.where(inner, start, np.minimum(np.maximum(start, left + 1), depth[of] + 1))
    end = level == depth[of]
    ends = rows.column("ends_sha256").to_pylist() + [None] * (count - size)
    parents = id_over_edge(holder, level - 1)
    known = np.array([p is None for p in parents]) & (level > 0)
    columns = [
        pa.array(np.full(len(of), rows.column("part")[0].as_py()), pa.int32()), pa.array(id_over_edge(of, level), pa.binary()),
        pa.array(parents, pa.binary()), pa.array(least[of]), pa.array(level), pa.array(least[holder], mask=~known), pa.array(members[of]),
        pa.array(np.where(end, children[of], inner | (level >= left)).astype(np.int64)), pa.array(leaves[of]),
        pa.array(saved[of] + members[of] * (stop - total[at + start - 1]) - (stop - total[at + new - 1])),
        pa.array([ends[x] if e else None for x, e in zip(of.tolist(), end.tolist())], pa.string())]
    return pa.table(columns, names=[c.split()[0] for c in NODE.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for its first ``depth`` turns (role and text; null is empty), and its members
    are the conversations that begin so.  conv_id and parent_conv_id: the smallest member, and
    that of the node one turn above (null for the root).  n_convs, n_children, n_leaves:
    members, nodes one turn below, and nodes below or here that nothing follows.
    saved_tokens: the words that a cache of shared beginnings saves here and below, which are
    those of each node's last turn for every member but one.  ends_sha256: the SHA-256 of the ids
    of members that end here, ascending with commas.

    Turns are ordered by number, null first, and those of equal number in a fixed order that their
    role and text decide.  Rows without a conv_id belong to no conversation.  ``conversations`` (conv_id) may name ones without turns, which end at the
    root.  Without any conversation there is no node.  A conversation's turns are sorted
    in one task, without their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    id_ = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.where("conv_id is not null").select(id_, turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(id_), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ordered = (whole.mapInArrow(_paths, "conv_id long, path binary, words array<long>")
               .repartitionByRange("path").sortWithinPartitions("path", "conv_id").withColumn("part", F.spark_partition_id()))
    distinct = stored(ordered.mapInArrow(_distinct, "part int, path binary, words array<long>, least long, members long, ends_sha256 string"), "paths")

    # One row for each range, so their number is that of the shuffle's partitions.
    near = Window.orderBy("part")
    edges = distinct.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", F.lag("high").over(near).alias("before"), F.lead("low").over(near).alias("after"))
    nodes = stored(distinct.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(_forest, NODE), "trie")

    # Parts of one node in several ranges become one; its parent reaches over the same edge.
    parts = nodes.where("node is not null")
    merged = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    merged = stored(merged, "merged-nodes")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    here = parts.select("part", F.col("node").alias("parent")).join(names, "parent")
    inner = nodes.where("node is null").join(here, ["part", "parent"], "left")
    outer = merged.withColumn("parent_conv_id", F.lit(None).cast("long")).join(names, "parent", "left")
    return inner.unionByName(outer, allowMissingColumns=True).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
