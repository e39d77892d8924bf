"""A quality classifier: n-gram indicators scaled by naive Bayes, then a linear support vector machine.

Each n-gram indicator is multiplied by its class log-count ratio.  A hinge-loss model
over these features is fitted by dual coordinate descent, and its margins are turned
into probabilities by a logistic curve fitted on rows that the model did not see.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import mix, slices, split_words, text_bytes

BUCKETS = 1 << 18
#: Labelled rows that the model is fitted on, at most: those whose ids hash lowest.
SAMPLE_ROWS = 6_000


def indicators(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Each text's distinct hash buckets: runs of 1 to 4 bytes, and whether a word follows itself."""
    data, offsets = text_bytes(batch.column("text"))
    words = split_words(data, offsets)
    twice = words.hashes[1:] == words.hashes[:-1]
    grams, h = [], np.zeros(len(data), np.uint32)
    for n in range(1, 5):
        h = (h[:max(0, len(data) - n + 1)] + data[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        h = h ^ (h >> np.uint32(15))
        grams.append((h * np.uint32(0x85EBCA6B) >> np.uint32(14)).astype(np.int32))
    out = []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        seen = np.zeros(BUCKETS, bool)
        for n, g in enumerate(grams):
            seen[g[a:max(a, b - n)]] = True
        own = np.flatnonzero(seen).astype(np.int32)
        first, last = words.first[i], words.first[i + 1]
        share = twice[first:max(first, last - 1)].mean() if last - first > 1 else 0.0
        # the last places stand for how often a word follows itself: never, seldom, often
        mark = BUCKETS + (0 if share < 0.05 else 1 if share < 0.3 else 2)
        out.append(np.r_[own, np.int32(mark)])
    return out


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, used: np.ndarray) -> float:
        return float(self.weights[used].sum() / np.sqrt(len(used)) + self.bias)

    def score(self, used: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(used) + self.offset, -40, 40))))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model, by dual coordinate descent."""
    rng = np.random.default_rng(0)
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    caps = cost * np.where(signs > 0, len(signs) / (2 * max(1, (signs > 0).sum())), len(signs) / (2 * max(1, (signs < 0).sum())))
    alpha, w, bias = np.zeros(len(rows)), np.zeros(len(scale)), 0.0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), caps[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                w[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return w, bias


def fit_quality(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """The model for rows of buckets and labels 0 and 1; with one class only, that class's share is every score."""
    size = BUCKETS + 3
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(size), 0.0, 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))))
    learn = np.arange(len(rows)) % 4 != 0
    if len(set(labels[learn].tolist())) < 2:
        learn[:] = True
    counts = np.ones((2, size))
    for r, y in zip(rows, labels):
        counts[y, r] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    w, bias = fit_hinge([r for r, k in zip(rows, learn) if k], np.where(labels[learn] == 1, 1, -1), ratio)
    model = QualityModel(w * ratio, bias, 1.0, 0.0)
    seen = learn if learn.all() else ~learn
    margins, y = np.array([model.margin(r) for r, k in zip(rows, seen) if k]), labels[seen]
    slope, offset = 1.0, 0.0
    # Smoothed targets keep the curve finite when the margins part the classes.
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -40, 40)))
        g, h = p - goal, np.maximum(p * (1 - p), 1e-6)
        m = np.array([[h @ margins ** 2 + 1e-3, h @ margins], [h @ margins, h.sum() + 1e-3]])
        step = np.linalg.solve(m, [g @ margins, g.sum()])
        slope, offset = slope - step[0], offset - step[1]
    return QualityModel(w * ratio, bias, float(slope), float(offset))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on texts of ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, quality); null labels are skipped."""
    def features(batches):
        for batch in slices(batches, size=1 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([x.tobytes() for x in indicators(batch)], pa.binary())],
                ["doc_id", "quality", "used"])

    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(features, "doc_id long, quality int, used binary").toLocalIterator())
    found = sorted((r.doc_id, r.quality, bytes(r.used)) for r in rows)
    return fit_quality([np.frombuffer(u, np.int32) for _, _, u in found], np.array([q for _, q, _ in found], np.int64))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (doc_id, text; others are ignored); null text is empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches, size=1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([sent.value.score(x) for x in indicators(batch)], pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
