"""Token alignment against plain comparisons of byte ranges, on small texts made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from sensorlake.llm import alignment

TEXTS = ["The quick brown fox doesn't jump.", "the the the the the the the theatre", "Überraschung  für 中文 readers\n\n\tok", " ", "x",
         "<|endoftext|> and <s> are plain here", "naïve café 12345678 --- ___", "word " * 300, "a\x00b", "the quick", "the quick"]
WITHOUT = [None, "", "a ▁ b"]  # the last has the mark that pieces write for a space


def byte_ranges(ids, pieces):
    at = 0
    for i in ids:
        yield i, at, at + len(pieces[i])
        at += len(pieces[i])


def plain_alignment(aligner, text):
    """Links and groups by comparing every byte range with every other."""
    a, b = (list(byte_ranges(s.encode(t), s.bytes)) for s, t in zip(aligner.sides, (" " + text, text)))
    links = [(x, y) for x, s, e in a for y, s2, e2 in b if max(s, s2) < min(e, e2)]
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups = [([x for x, _, e in a if low < e <= high], [y for y, _, e in b if low < e <= high]) for low, high in zip([0, *cuts], cuts)]
    return links, ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups), len(a), len(b), len(groups)


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(*alignment.read_vocabularies())


def test_random_token_ends_align_like_the_plain_comparison():
    rng = random.Random(5)
    for _ in range(300):
        size = rng.randrange(1, 60)
        ends = [sorted({size, *rng.sample(range(1, size + 1), rng.randrange(size))}) for _ in "ab"]
        if rng.random() < 0.5:  # long equal stretches
            ends = [sorted({*x, *range(1, size // 2)}) for x in ends]
        a, b = (list(range(len(x))) for x in ends)
        found = alignment.align_ends(a, b, *ends)
        starts = [[0, *x[:-1]] for x in ends]
        expected = [(i, j) for i in a for j in b if max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j])]
        assert sorted(zip(found.linked_a, found.linked_b)) == expected
        groups = sum(i2 - i if paired else 1 for (i, i2, _, _), paired in zip(found.stretches, found.paired))
        assert groups == len(set(ends[0]) & set(ends[1])) == len(a) + len(b) - len(expected)


def test_both_byte_encoders_agree_and_long_white_space_works(aligner):
    first = aligner.sides[0]
    for text in filter(None, TEXTS):
        assert first.encode(text) == first.patient.encode(text, add_special_tokens=False).ids
    assert b"".join(first.bytes[i] for i in first.encode("a" + " " * 2_000_000)) == b"a" + b" " * 2_000_000


@pytest.mark.parametrize("frequent", [3, 1 << 20])  # with 3, most counts are joined
def test_report_equals_plain_counts(spark, aligner, frequent):
    texts = TEXTS + WITHOUT
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    plain = {i: plain_alignment(aligner, t) for i, t in enumerate(TEXTS)}
    held = Counter(pair for links, *_ in plain.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(docs, frequent=frequent).collect()}
    assert len(found) == len(texts)
    for i, (links, groups, n_a, n_b, n_groups) in plain.items():
        assert found[i if i != 3 else None] == (
            n_a, n_b, n_groups, len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), hashlib.sha256(groups.encode()).hexdigest())
    for i in range(len(TEXTS), len(texts)):
        assert found[i] == (0, 0, 0, 0, 0, 0, "")
    groups = {r.doc_id: r.groups for r in alignment.token_groups(docs).collect()}
    assert groups[0] == plain[0][1] and groups[len(TEXTS)] == ""


def test_empty_table(spark):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
