"""How two tokenizers cut the same text, token by token, and which of their tokens go together.

A text is encoded by a byte-level BPE vocabulary and by a sentencepiece one, which puts a
space before it; the first one gets that space too.  Both token lists then cover the same
bytes.  Bytes where tokens of both end divide them into groups, and two tokens are linked
when they share a byte.

Aligning walks both lists of token ends along a diagonal: as long as the ends at the present
shift agree, it compares ever longer stretches at once, so runs of equal tokens cost little.
Where they part, it steps from token to token until they meet again at another shift.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.keys import stored
from sensorlake.llm.text import slices

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level BPE cuts text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster encoder can't take longer runs of white space.
LONG_SPACE = 100_000
SPACE = "▁"
#: At most so many pairs of ids are sent to every executor with their counts; the others' counts are joined.
FREQUENT = 1 << 20


def read_vocabularies(byte_path: str | None = None, piece_path: str | None = None) -> tuple[bytes, bytes]:
    """The two vocabulary files; by default those in the folder that TOKENIZER_DIR names."""
    found = []
    for path, name in ((byte_path, BYTE_VOCABULARY), (piece_path, PIECE_VOCABULARY)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


class ByteTokens:
    """Byte-level BPE; strings of special tokens are ordinary text."""

    def __init__(self, vocabulary: bytes):
        self.source = vocabulary.decode()
        model = json.loads(self.source)
        special = {t["id"] for t in model["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.bytes[i] = piece
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_str(self.source)
        encoder.encode_special_tokens = True
        return encoder

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A sentencepiece vocabulary; ``bytes`` holds what each piece stands for."""

    def __init__(self, vocabulary: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        self.bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
                      pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(pieces))]
        self.encode = pieces.encode


class Alignment(NamedTuple):
    """Ids of both tokenizers, the linked ids, and the groups.

    A stretch (start in a, end in a, start in b, end in b) is one group, or as many groups
    of one token each as it is long if ``paired`` tells so.
    """

    a: list[int]
    b: list[int]
    linked_a: list[int]
    linked_b: list[int]
    stretches: list[tuple[int, int, int, int]]
    paired: list[bool]


def align_ends(a: list[int], b: list[int], ends_a: list[int], ends_b: list[int]) -> Alignment:
    """Align two token lists by the bytes where their tokens end; both cover the same bytes."""
    i = j = 0
    total, linked_a, linked_b, stretches, paired = len(a), [], [], [], []
    while i < total:
        from_a, from_b = i, j
        x, y = ends_a[i], ends_b[j]
        if x == y:
            i, j, step = i + 1, j + 1, 2
            while i < total and ends_a[i:i + step] == ends_b[j:j + step]:
                i, j, step = i + step, j + step, 2 * step
            if i < total:
                while step > 1:
                    step //= 2
                    if ends_a[i:i + step] == ends_b[j:j + step]:
                        i, j = i + step, j + step
            else:
                i, j = total, len(b)
            linked_a += a[from_a:i]
            linked_b += b[from_b:j]
            paired.append(True)
        else:
            linked_a.append(a[i])
            linked_b.append(b[j])
            while x != y:
                if x < y:
                    i += 1
                    x = ends_a[i]
                else:
                    j += 1
                    y = ends_b[j]
                linked_a.append(a[i])
                linked_b.append(b[j])
            i, j = i + 1, j + 1
            paired.append(False)
        stretches.append((from_a, i, from_b, j))
    return Alignment(a, b, linked_a, linked_b, stretches, paired)


class Aligner:
    """Encodes texts with both vocabularies and aligns their tokens."""

    def __init__(self, byte_vocabulary: bytes, piece_vocabulary: bytes):
        self.sides = ByteTokens(byte_vocabulary), PieceTokens(piece_vocabulary)
        self.names = [[str(i) for i in range(len(side.bytes))] for side in self.sides]

    def align(self, text: str | None) -> Alignment:
        """The text's alignment; without tokens when it is empty or a vocabulary doesn't give its bytes back."""
        if text:
            whole, found = " " + text, []
            for side, given in zip(self.sides, (whole, text)):
                ids = side.encode(given)
                pieces = [*map(side.bytes.__getitem__, ids)]
                if b"".join(pieces) != whole.encode():
                    break
                found.append((ids, [*accumulate(map(len, pieces))]))
            else:
                (a, ends_a), (b, ends_b) = found
                return align_ends(a, b, ends_a, ends_b)
        return Alignment([], [], [], [], [], [])

    def describe(self, found: Alignment) -> str:
        """The groups as text: ids of one tokenizer with commas, a bar, those of the other; groups with semicolons."""
        a, b = ([*map(names.__getitem__, ids)] for names, ids in zip(self.names, (found.a, found.b)))
        return ";".join([";".join(map("|".join, zip(a[i:i2], b[j:j2]))) if paired else f"{','.join(a[i:i2])}|{','.join(b[j:j2])}"
                         for (i, i2, j, j2), paired in zip(found.stretches, found.paired)])


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: bytes, piece_vocabulary: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_vocabulary)
def token_groups(docs: DataFrame, vocabularies: tuple[bytes, bytes] | None = None) -> DataFrame:
    """(doc_id, groups) of every row of ``docs`` (doc_id, text): each text's groups as :meth:`Aligner.describe` writes them."""
    files = docs.sparkSession.sparkContext.broadcast(vocabularies or read_vocabularies())

    def describe(batches):
        aligner = _aligner(*files.value)
        for batch in slices(batches):
            groups = [aligner.describe(aligner.align(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        describe, "doc_id long, groups string")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the n + 1 places where its rows begin and end."""
    return column.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)]


def _lists(values: np.ndarray, sizes, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values, kind))


def alignment_report(docs: DataFrame, vocabularies: tuple[bytes, bytes] | None = None, frequent: int = FREQUENT) -> DataFrame:
    """How well the tokens of every text of ``docs`` (doc_id, text; other columns are ignored) go together, by the whole corpus.

    n_a, n_b: tokens of the two vocabularies; n_groups, n_links: groups and linked pairs of
    tokens.  A pair of ids counts as many times as there are documents with such a link.
    count_sum adds up the counts of a text's links, and n_best tells how many of them have
    the highest count that their first id has with any other.  groups_sha256 is the
    SHA-256 of the groups as text, '' without tokens.

    Null and empty texts, and those that a vocabulary doesn't give back byte for byte, have
    no tokens and count nowhere.  Repeated rows count each.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(vocabularies or read_vocabularies())

    def align(batches):
        aligner = _aligner(*files.value)
        width = len(aligner.sides[1].bytes)
        for batch in slices(batches):
            rows, pairs, times = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column("text").to_pylist():
                found = aligner.align(text)
                pair, n = np.unique(np.array(found.linked_a, np.int64) * width + np.array(found.linked_b, np.int64), return_counts=True)
                digest = hashlib.sha256(aligner.describe(found).encode()).hexdigest() if found.a else ""
                links = len(found.linked_a)
                rows.append((len(found.a), len(found.b), len(found.a) + len(found.b) - links, links, digest, len(pair)))
                pairs.append(pair)
                times.append(n)
            *numbers, digests, sizes = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in numbers), pa.array(digests),
                 _lists(np.concatenate(pairs), sizes, pa.int64()), _lists(np.concatenate(times), sizes, pa.int64())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    def count(batches):
        for batch in batches:
            pair, n = np.unique(batch.column("pairs").flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    def look_up(batches):
        known, counts, best = common.value
        for batch in batches:
            (pairs, places), (times, _) = _flat(batch.column("pairs")), _flat(batch.column("times"))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

            def total(values: np.ndarray) -> pa.Array:
                """Sums over each row's known pairs."""
                held = np.zeros(len(pairs) + 1, np.int64)
                held[1:][hit] = values[at[hit]] * times[hit]
                held = np.cumsum(held)
                return pa.array(held[places[1:]] - held[places[:-1]])

            missed = np.r_[0, np.cumsum(~hit)]
            sizes = missed[places[1:]] - missed[places[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*kept, "row")), total(counts), total(best),
                 _lists(pairs[~hit], sizes, pa.int64()), _lists(times[~hit], sizes, pa.int64())],
                [*kept, "row", "count_sum", "n_best", "pairs", "times"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(align, f"{columns}, pairs array<long>, times array<long>"), "alignment")

    counts = stored(aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.floor(F.col("pair") / len(PieceTokens(files.value[1]).bytes)).alias("first")
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))  # no more rows than the vocabulary has ids
    counts = stored(counts.withColumn("first", first).join(F.broadcast(highest), "first")
                    .select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "pair-ranks")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Fewer than ``frequent`` pairs can each have more than that part of the total.
    table = counts.where(F.col("n") * frequent > total).orderBy("pair").toArrow()
    common = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))

    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, f"{columns}, row long, count_sum long, n_best long, pairs array<long>, times array<long>"), "alignment-counts")
    rare = (rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times").join(counts, "pair")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("more_sum"), F.sum(F.col("best") * F.col("times")).alias("more_best")))

    def both(x: str, y: str):
        return (F.col(x) + F.coalesce(y, F.lit(0))).alias(x)

    return rows.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", both("n_best", "more_best"), both("count_sum", "more_sum"), "groups_sha256")
