"""Fingerprints and their trie join against plain comparisons, on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from sensorlake.llm import fingerprints

WORDS = [a + b for a in "ka lo mi nu pe ro sa tu".split() for b in "ban dor fel gin hum jat".split()]


def plain_simhash(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    spans = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in spans]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, errors=2):
    """The least member of each one's component, by comparing all pairs."""
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= errors and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def crowded(seed, count=500):
    """Prints near each other and far away, with equal and with different first bits."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2 ** 64 - 1]
    out = {rng.getrandbits(64) for _ in range(count // 3)}
    while len(out) < count:
        out.add(rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    return sorted(out)


@pytest.mark.parametrize("text", ["", None, " \n", "One", "one TWO", "a b c", "É ß 中文 Z z", "a\x0bb\x0cc\td\xa0e f", "x y " * 90])
def test_simhash_equals_its_definition(text, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHINGLES", 7)  # so that texts are hashed in parts
    assert fingerprints.simhash(text) % 2 ** 64 == plain_simhash(text)


@pytest.mark.parametrize("frontier", [16, 1 << 20])
def test_trie_join_finds_the_plain_components(monkeypatch, frontier):
    monkeypatch.setattr(fingerprints, "FRONTIER", frontier)
    for seed in range(6):
        prints = crowded(seed, 200)
        a, b = fingerprints.trie_links(np.array(prints, np.uint64), None, 0, 2)
        assert len(a) < len(prints)
        root = {p: p for p in prints}
        for x, y in zip(a.tolist(), b.tolist()):
            low, high = sorted((root[x], root[y]))
            root = {k: low if v == high else v for k, v in root.items()}
        assert root == plain_groups(prints)


@pytest.mark.parametrize("node_size", [5, 40, 1 << 16])
def test_components_do_not_depend_on_how_the_trie_is_dealt(spark, node_size):
    prints = crowded(7)
    table = spark.createDataFrame([(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints], "print long")
    found = fingerprints.near_fingerprints(table, node_size=node_size).collect()
    root = {p: p for p in prints}
    for r in found:
        low, high = sorted((root[r.a % 2 ** 64], root[r.b % 2 ** 64]))
        root = {k: low if v == high else v for k, v in root.items()}
    assert root == plain_groups(prints)


def test_classes_of_documents_with_odd_rows(spark):
    rng = random.Random(3)
    base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(400)]
    texts = [(k, " ".join([*base[:k], "new", *base[k + 1:]])) for k in range(0, 200, 9)]
    texts += [(500, None), (501, ""), (502, "one"), (502, "one"), (None, "one"), (None, "alone here"), (503, "x" * 70_000)]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in texts], "doc_id long, text string, print string, root int")
    found = fingerprints.simhash_classes(docs).collect()
    prints = {t: plain_simhash(t) for _, t in texts}
    root = plain_groups(sorted(set(prints.values())))
    least = {}
    for i, t in texts:
        if i is not None:
            least[root[prints[t]]] = min(i, least.get(root[prints[t]], i))
    expected = sorted(((i, f"{prints[t]:016x}", least.get(root[prints[t]])) for i, t in texts), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=str) == expected
    assert fingerprints.simhash_classes(docs.limit(0)).count() == 0
