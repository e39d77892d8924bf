"""Passages that repeat across documents, found exactly.

A passage is a run of ``min_words`` successive words with the white space between them.
One digest for every word of a corpus would be much to shuffle, so texts are first cut into
chunks by their content.  A gear hash rolls over the words, and a text may be cut wherever
the hash is the least of a few neighbours.  Words put in or left out move such places along
with the text, so every copy of a passage is cut alike.  Chunks are counted by digest, and
only passages with a chunk that several texts hold are then compared themselves.  The
document with the smallest id keeps a passage; others lose it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.keys import key_filter, passes, stored
from sensorlake.llm.text import BLOCK, SPACED, as_long, mix, powers, slices, text_bytes

_STEP = np.uint64(0xD1342543DE82EF95)
#: Words that the gear hash remembers.
GEAR_WORDS = 2


def _runs(inner: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """A digest of every n successive words: ``inner`` has each word's with the white space after it, ``last`` without."""
    size = len(last) - n + 1
    h = np.zeros(size, np.uint64)
    for k in range(n - 1):
        h = h * _STEP + inner[k:k + size]
    return mix(h * _STEP + last[n - 1:])


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = pick(x[:-step], x[step:]), done + step
    return x


def gear_cuts(words: np.ndarray, width: int) -> np.ndarray:
    """The words after which a text may be cut: where the gear hash is the least of some ``width`` successive ones.

    So there is one in every ``width`` words, and words further away than
    ``width`` + GEAR_WORDS never decide it.
    """
    gear, h = mix(words.copy()), np.zeros(len(words), np.uint64)
    for k in range(GEAR_WORDS):  # each step shifts older words out of the hash
        h[k:] += gear[:len(gear) - k] << np.uint64(64 // GEAR_WORDS * k)
    edge = np.zeros(width - 1, np.uint64)
    least = np.r_[edge, _slide(h, width, np.minimum), edge]
    return np.flatnonzero(_slide(least, width, np.maximum) == h)


def name_chunks(words: np.ndarray, min_words: int) -> np.ndarray:
    """The least digest of the chunks in every ``min_words`` successive words; equal words give equal ones.

    A chunk runs from a cut to the first one at least a third of a passage further
    on.  Cuts near a passage's ends may depend on words outside it, so chunks that
    reach there don't count; the widths leave at least one that does.
    """
    width, size = max(1, min_words // 8), min_words // 3
    cuts = gear_cuts(words, width)
    ends = cuts[np.minimum(np.searchsorted(cuts, cuts + size), len(cuts) - 1)]
    up, down = powers(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    chunks = np.full(len(words), np.iinfo(np.uint64).max)
    chunks[cuts] = mix((total[ends + 1] - total[cuts + 1]) * down[cuts + 1])
    first, last = GEAR_WORDS + width - 2, min_words - 2 * width - size + 1
    return _slide(chunks, last - first + 1, np.minimum)[first:first + len(words) - min_words + 1]


def find_passages(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, start, end, digest and named chunk of every passage of the rows data[offsets[i]:offsets[i + 1]]."""
    inside = SPACED[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(starts) < min_words:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    # A word's digest sums its bytes and the white space after it, each mixed with its place.
    after = np.r_[starts[1:], len(data)]
    place = np.arange(starts[0], len(data)) - np.repeat(starts, after - starts)
    total = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(mix(data[starts[0]:] + (place.astype(np.uint64) + np.uint64(1) << np.uint64(8))), out=total[1:])
    origin = total[starts - starts[0]]
    inner, last = mix(total[after - starts[0]] - origin), mix(total[ends - starts[0]] - origin)

    named = name_chunks(last, min_words)
    row = np.searchsorted(offsets, starts, "right") - 1
    whole = np.flatnonzero(row[:len(row) - min_words + 1] == row[min_words - 1:])
    return row[whole], starts[whole], ends[whole + min_words - 1], _runs(inner, last, min_words)[whole], named[whole]


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones as one."""
    joined: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined


def drop_repeats(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` (any columns, with doc_id and text) without passages of ``min_words`` words (3 at least) or more that a document with a smaller id holds.

    Adds repeats: the (start, end) of every passage taken out, in characters of the
    original text; it takes the place of a column of that name.  Texts without repeats, null texts and rows with a null doc_id
    stay as they are.  Rows that share a doc_id count as one document.
    """
    if min_words < 3:
        raise ValueError("a passage has at least 3 words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")

    def found(batches):
        for batch in slices(batches, size=BLOCK):
            data, offsets = text_bytes(batch.column("text"))
            row, *more = find_passages(data, offsets, min_words)
            yield batch.column("doc_id").to_numpy()[row], offsets[row], *more

    def chunks(batches):
        for batch in slices(batches, size=BLOCK):
            data, offsets = text_bytes(batch.column("text"))
            row, _, _, _, named = find_passages(data, offsets, min_words)
            order = np.lexsort((row, named))
            row, named = row[order], named[order]
            new = np.ones(len(row), bool)
            new[1:] = (named[1:] != named[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays([as_long(named[new])], ["key"])

    def digests(batches):
        for ids, _, _, _, keys, named in found(batches):
            held = passes(common.value, named)
            yield pa.RecordBatch.from_arrays([as_long(keys[held]), pa.array(ids[held])], ["key", "doc_id"])

    def places(batches):
        for ids, origin, starts, ends, keys, _ in found(batches):
            held = passes(bits.value, keys)
            yield pa.RecordBatch.from_arrays([as_long(keys[held]), *(pa.array(x[held]) for x in (ids, starts - origin, ends - origin))],
                                             ["key", "doc_id", "start", "end"])

    common = key_filter(texts.mapInArrow(chunks, "key long").groupBy("key").count().where("count > 1").select("key"))
    shared = stored(texts.mapInArrow(digests, "key long, doc_id long").groupBy("key")
                    .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("key", "owner"), "passages")
    bits = key_filter(shared.select("key"))
    spans = (texts.mapInArrow(places, "key long, doc_id long, start long, end long")
             .join(shared, "key").where("doc_id > owner").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_id", "of"))

    def cut(batches):
        for batch in batches:
            texts, repeats = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                out = []
                if spans and text:
                    raw, kept, at = text.encode(), [], 0
                    for a, b in join_spans([(s["start"], s["end"]) for s in spans]):
                        kept.append(raw[at:a])
                        begin = len(raw[:a].decode())
                        out.append({"start": begin, "end": begin + len(raw[a:b].decode())})
                        at = b
                    text = b"".join([*kept, raw[at:]]).decode()
                texts.append(text)
                repeats.append(out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["row", "text", "repeats"])

    others = [c for c in docs.columns if c != "text"]
    rows = (docs.select(F.struct(*[f"`{c}`" for c in others]).alias("row"), "text", F.col("doc_id").cast("long").alias("doc_id"))
            .join(spans, F.col("doc_id") == F.col("of"), "left").select("row", "text", "spans"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, repeats array<struct<start:long,end:long>>"
    return rows.mapInArrow(cut, schema).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "repeats"], "repeats")
