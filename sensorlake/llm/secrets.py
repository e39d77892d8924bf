"""Secrets left in texts: keyword hits, then anchored patterns there, then embedded checksums.

One Aho-Corasick automaton finds the words that a secret begins with; patterns run
only from those places.  Bare hexadecimal keys have no such word: a run of hexadecimal
digits is looked for in the bytes, and texts without a long one are not searched.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import slices, text_bytes

#: Kinds in the order that decides between secrets with one start.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens of 30 random characters and 6 that hold their CRC-32 in base 62.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_BYTES = np.isin(np.arange(256), list(b"0123456789abcdef"))
WORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
         "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "npm": ("npm_",)}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in WORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def crc_matches(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body``, written in base 62."""
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def find_secrets(text: str, may_hold_hex: bool = True) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in code points, in order; ``kind`` is a place in KINDS."""
    found, past = [], dict.fromkeys(KINDS, 0)
    lower = text.replace("İ", "I").lower()  # the one letter whose small form is longer
    for last, (kind, size) in _automaton().iter(lower):
        start = last + 1 - size
        if start < past[kind]:
            continue
        pattern = {"assign": ASSIGN, "access": ACCESS}.get(kind, CHECKED)
        if m := pattern.match(text, start):
            past[kind] = m.end()
            if (kind == "assign" and len(m[2]) >= 6 or kind == "access" and m.end() - start >= 20
                    or kind in ("github", "npm") and crc_matches(m[1], m[2])):
                found.append((start, KINDS.index(kind), m.end()))
    if may_hold_hex:
        found += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _hex_rows(batch: pa.RecordBatch) -> np.ndarray:
    """Which rows may hold 24 hexadecimal digits in a row: those cover 12 that begin at a multiple of 12."""
    data, offsets = text_bytes(batch.column("text"))
    whole = HEX_BYTES[data[:len(data) // 12 * 12]].reshape(-1, 12).all(axis=1)
    at = np.flatnonzero(whole) * 12
    rows = np.zeros(batch.num_rows, bool)
    rows[np.searchsorted(offsets, at, "right") - 1] = True
    return rows


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every row of ``docs`` (doc_id, text; others are ignored).

    secrets is an array of (start, end, kind) in code points, end exclusive, in order
    of start; it is empty for a text that is null, empty or clean.
    """
    def scan(batches):
        for batch in slices(batches):
            found = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in find_secrets(t or "", h)]
                     for t, h in zip(batch.column("text").to_pylist(), _hex_rows(batch).tolist())]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<start:long,end:long,kind:string>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each general kind, and all spans as text ``kind:start:end,...``."""
    def written(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    found = F.col("secrets")

    def of(*kinds):
        return F.filter(found, lambda s: s.kind.isin(*kinds))

    counts, base = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]], of(*KINDS[:3])
    return scan_secrets(docs).select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(found).alias("spans"))
