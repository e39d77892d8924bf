"""Benchmark passages in documents: one Aho-Corasick automaton over the benchmark, one scan of each text.

Words are runs of digits, a-z (A-Z in small letters) and characters beyond ASCII.  A
benchmark item's windows are its runs of ``width`` words, or all its words when it has
fewer.  Texts are scanned as words with one space around each; hits are traced back to
the places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.keys import stored
from sensorlake.llm.text import FOLD, slices, split_words, text_bytes

WORD = np.array([48 <= c < 58 or 97 <= c < 123 or c > 127 for c in FOLD.tolist()])
PLAIN = bytes(c if WORD[i] else 32 for i, c in enumerate(FOLD.tolist()))
#: Bytes of benchmark text in one automaton.  A larger benchmark is searched in several scans.
BLOCK_BYTES = 4_000_000


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in runs of at most ``limit`` bytes of text (or one longer item)."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        more = len((text or "").encode())
        if block and size + more > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += more
    yield block


def build_automaton(items: list[tuple[str | None, str]], width: int) -> ahocorasick.Automaton | None:
    """Windows of the items; each leads to its number of words and the items that hold it."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            own = words[k:k + width]
            windows.setdefault(f" {b' '.join(own).decode()} ", (len(own), set()))[1].add(item)
    if not windows:
        return None
    found = ahocorasick.Automaton()
    for window, value in windows.items():
        found.add_word(window, value)
    found.make_automaton()
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (any columns, with text) and, per row, what it shares with ``benchmark`` (item_id, text).

    n_words, hits (array of word numbers and characters: first, last, start, end; one
    for each run of hit words, end exclusive) and items (sorted ids of the items found;
    an item with a null id hits words but is not listed).  Null text has no words.
    """
    columns = [f"`{c}`" for c in docs.columns]
    spans = "array<struct<first:long,last:long,start:long,end:long>>"
    found = docs.select(F.struct(*columns).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(spans).alias("hits"), F.array().cast("array<string>").alias("items"))
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in _blocks(benchmark, block_bytes)]
    for k, block in enumerate(blocks):
        found = found.mapInArrow(_scanner(block, width), found.schema)
        if k + 1 < len(blocks):
            found = stored(found, "passages")
    return found.select("row.*", "n_words", "hits", "items")


def _scanner(block, width: int):
    def scan(batches):
        automaton = build_automaton(block.value, width)
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            raw, sizes, hits, items = data.tobytes(), [], batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                words = raw[a:b].translate(PLAIN).split()
                sizes.append(len(words))
                if words and automaton is not None:
                    text = f" {b' '.join(words).decode()} "
                    if found := list(automaton.iter(text)):
                        hits[i] = _runs(text, found, hits[i], data[a:b])
                        items[i] = sorted(set(items[i]).union(*(x[1] for _, x in found)) - {None})
            schema = batch.schema
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(sizes, pa.int64()),
                 pa.array(hits, schema.field("hits").type), pa.array(items, schema.field("items").type)], schema=schema)
    return scan


def _runs(text: str, found: list, before: list[dict], data: np.ndarray) -> list[dict]:
    """Runs of words that windows cover, with their characters in the original text."""
    words = split_words(data, np.array([0, len(data)]), WORD)
    gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    last = np.searchsorted(gaps, [end for end, _ in found]) - 1
    first = last + 1 - np.array([n for _, (n, _) in found])
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, np.r_[first, [h["first"] for h in before]].astype(np.int64), 1)
    np.add.at(change, np.r_[last + 1, [h["last"] + 1 for h in before]].astype(np.int64), -1)
    hit = np.r_[0, np.cumsum(change)[:-1] > 0, 0]
    edge = np.diff(hit)
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return [{"first": a, "last": b - 1, "start": int(characters[words.starts[a]]), "end": int(characters[words.ends[b - 1]])}
            for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())]


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: its words, how many of them lie in benchmark windows, and the items found."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return find_passages(docs.select("doc_id", "text"), benchmark, width).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
