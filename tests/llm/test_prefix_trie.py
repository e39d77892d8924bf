"""The conversation trie against a plain one built from all beginnings, on small dialogues made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from sensorlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations):
    """Every node's expected row; ``conversations`` has the (role, text) turns of each id."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if not children[node]:
            return 1, own
        leaves, saved = zip(*map(below, children[node]))
        return sum(leaves), own + sum(saved)

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below(node),
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in list(members.items()))


def dialogues(seed, count):
    """Conversations that often begin alike, some equal, some the beginning of others, some empty."""
    rng = random.Random(seed)
    out = {}
    for c in rng.sample(range(10_000), count):
        start = rng.choice([*out.values(), ()])
        more = tuple((rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "a b\tc", ""])) for _ in range(rng.randrange(4)))
        out[c] = start[:rng.randrange(len(start) + 2)] + more
    return out


def rows_of(conversations):
    return [(c, k * 10 if k else None, *turn, 7) for c, turns in conversations.items() for k, turn in enumerate(turns)]


def found(result):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ends_sha256) for r in result.collect())


@pytest.mark.parametrize("seed, count, parts", [(1, 60, 1), (2, 60, 4), (3, 200, 9), (4, 25, 12), (5, 2, 3), (6, 1, 2)])
def test_trie_equals_the_plain_one_however_it_is_divided(spark, seed, count, parts):
    conversations = dialogues(seed, count)
    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        assert found(prefix_trie.prefix_trie(turns, ids)) == plain_trie(conversations)
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)


def test_odd_rows(spark):
    long = tuple(("user", f"turn {k}") for k in range(700))
    conversations = {1: long, 2: long[:650] + (("user", "x" * 50_000),), 3: (("", ""),), 4: (("", ""), ("", "")), 5: (("", ""),)}
    rows = rows_of({c: t for c, t in conversations.items() if c < 3})
    rows += [(3, None, None, None, 1), (4, 0, "", None, 1), (4, 0, None, "", 1), (5, 9, "", "", 1), (None, 0, "user", "nobody's", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie.prefix_trie(turns)) == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
