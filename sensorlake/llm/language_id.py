"""The language of a text: multinomial naive Bayes over hashed character n-grams.

Runs of characters that are not letters count as one space.  Counts are gathered from
all labelled texts; the table of log-probabilities has a fixed number of hash buckets
per language and is sent to every executor.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import slices

BUCKETS = 1 << 16
#: Lengths of the n-grams.
ORDERS = (1, 2, 3)
GAPS = re.compile(r"[\W\d_]+")


def ngram_buckets(text: str) -> np.ndarray:
    """The hash bucket of every n-gram of the text."""
    c = np.frombuffer(f" {GAPS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), np.uint32)
    out, h = [], np.zeros(len(c), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        h = (h[:len(c) - n + 1] + c[n - 1:]) * np.uint32(0x9E3779B1)
        h = h ^ (h >> np.uint32(15))
        if n in ORDERS:
            out.append((h * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.int32))
    return np.concatenate(out)


def _lists(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


class LanguageModel:
    """Names of the languages and, per bucket, the log-probability of each."""

    def __init__(self, names: list[str], scores: np.ndarray, priors: np.ndarray):
        self.names, self.scores, self.priors = names, scores, priors

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 for a text without letters."""
        if not self.names or not any(map(str.isalpha, text)):
            return "und", 0.0
        found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
        used = np.flatnonzero(found)
        sums = found[used] @ self.scores[used] + self.priors
        best = int(np.argmax(sums))
        return self.names[best], float(1 / np.exp(sums - sums[best]).sum())


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) with a language; its table grows with the languages only."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(_lists(batch), batch.column("lang").to_pylist()):
                own = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                own[:BUCKETS] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
                own[BUCKETS] += 1
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["lang", "bucket", "n"])

    rows = (labelled.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator())
    totals: dict[str, np.ndarray] = {}
    for lang, bucket, n in rows:
        totals.setdefault(lang, np.zeros(BUCKETS + 1))[bucket] = n
    names = sorted(totals)
    counts = np.array([totals[x] for x in names]).reshape(len(names), BUCKETS + 1)
    grams = counts[:, :BUCKETS] + 0.5
    return LanguageModel(names, np.log(grams / grams.sum(1, keepdims=True)).T.copy(), np.log(counts[:, BUCKETS] / max(1, counts[:, BUCKETS].sum())))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (any columns, with text) with lang_pred and score, the probability of that language."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text")

    def score(batches):
        for batch in slices(batches):
            found = [sent.value.predict(t) for t in _lists(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["row", "lang_pred", "score"])

    schema = f"row {out.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    return out.mapInArrow(score, schema).select("row.*", "lang_pred", "score")
