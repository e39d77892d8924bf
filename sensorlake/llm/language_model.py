"""The probability of a text, summed over all ways to cut its words into vocabulary pieces.

The model draws a text's words one by one, and after each may end the text.  A word is
spelled from the pieces of an existing subword vocabulary, and its probability sums over
all segmentations, by a forward recursion in log space.  Pieces are weighted by their use
in the training texts.  A plainer score by whole-word counts stands beside it, to compare.

Word counts cover all training texts and stay distributed.  Only words frequent enough
that there can be no more than FREQUENT of them are sent to every executor; the others'
counts are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.keys import stored
from sensorlake.llm.text import FOLD, _BYTE, as_long, mix, powers, slices, split_words, text_bytes

FREQUENT = 1 << 20
#: Words longer than this are spelled in runs of so many bytes, each of which goes on from the last.
LONG = 128
SPACE = "▁"
VOCABULARY = "piece_bpe_32k.model"


def read_vocabulary(path: str | None = None) -> bytes:
    """A sentencepiece vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


class Speller:
    """Log10 probabilities of words spelled from pieces; ``counts`` holds the use of each piece."""

    def __init__(self, vocabulary: bytes, counts: np.ndarray):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        scores = np.log10((counts + 0.5) / (counts.sum() + 0.5 * len(counts)))
        first, inner = {}, {}
        for i in range(len(counts)):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                piece = bytes([int(piece[3:5], 16)])
            elif pieces.is_control(i) or pieces.is_unknown(i):
                continue
            else:
                piece = piece.encode()
            into = inner
            if piece.startswith(SPACE.encode()):
                into, piece = first, piece[len(SPACE.encode()):]
            into[piece] = float(np.logaddexp(into.get(piece, -np.inf) * np.log(10), scores[i] * np.log(10)) / np.log(10))
        self.alone = first.pop(b"", -9.0)
        self.first, self.inner = self._table(first), self._table(inner)
        self.longest = max(1, *self.first[2], *self.inner[2])

    @staticmethod
    def _table(scores: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Open slots by hash: keys and scores, two tries each; and the pieces' lengths."""
        keys, values = np.zeros((2, 1 << 18), np.uint64), np.full((2, 1 << 18), -np.inf, np.float32)
        for piece, score in sorted(scores.items(), key=lambda x: -x[1]):
            b = np.frombuffer(piece, np.uint8)
            h = int(mix(np.array([(_BYTE[b] * powers(len(b))[0][:len(b)]).sum()]))[0])
            if bytes(FOLD[b]) != piece:
                continue  # holds a capital letter, which no folded text does
            for turn, slot in enumerate((h >> 46, h & (1 << 18) - 1)):
                if not keys[turn, slot]:
                    keys[turn, slot], values[turn, slot] = h, score
                    break
            else:
                raise ValueError(f"no slot left for the vocabulary's piece {piece!r}")
        return keys, values, sorted({len(p) for p in scores})

    @staticmethod
    def _look(table, h: np.ndarray) -> np.ndarray:
        keys, values, _ = table
        a, b = (h >> np.uint64(46)).astype(np.int64), (h & np.uint64((1 << 18) - 1)).astype(np.int64)
        return np.where(keys[0, a] == h, values[0, a], np.where(keys[1, b] == h, values[1, b], np.float32(-np.inf)))

    def _forward(self, text: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        """The recursion for words of one length, a row each: the values at the last ``longest`` places.

        ``before`` holds these values from an earlier run of the same words; ``text``
        then begins with the bytes between their places.
        """
        n, size = text.shape
        up, down = powers(size + 1)
        total = np.zeros((n, size + 1), np.uint64)
        np.cumsum(_BYTE[text] * up[:size], axis=1, out=total[:, 1:])
        begins = before is None
        known = np.full((n, 1), self.alone) if begins else before
        reach = np.full((n, size + 1), -np.inf)
        reach[:, :known.shape[1]] = known
        for j in range(known.shape[1], size + 1):
            ways = [reach[:, j - k] + self._look(self.inner, mix((total[:, j] - total[:, j - k]) * down[j - k]))
                    for k in self.inner[2] if k <= j]
            if begins and j in self.first[2]:
                ways.append(self._look(self.first, mix(total[:, j].copy())))
            ways = np.array(ways)
            top = np.maximum(ways.max(0), -1e30)
            reach[:, j] = top + np.log10((10.0 ** (ways - top)).sum(0))
        return reach[:, -self.longest:]

    def spell(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log10 probability of each word data[start:end]."""
        out = np.zeros(len(starts))
        word, at, before, run = np.arange(len(starts)), starts, None, max(LONG, self.longest)
        while len(word):
            sizes, longer = np.minimum(ends[word] - at, run), []
            order = np.argsort(sizes, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
                places = np.arange(0 if before is None else 1 - self.longest, sizes[rows[0]])
                for part in np.array_split(rows, -(-len(rows) // 8192)):
                    reach = self._forward(data[at[part][:, None] + places], None if before is None else before[part])
                    out[word[part]] = reach[:, -1]
                    more = at[part] + sizes[part] < ends[word[part]]
                    if more.any():
                        longer.append((part[more], reach[more]))
            if not longer:
                break
            rows, before = (np.concatenate(x) for x in zip(*longer))
            word, at = word[rows], at[rows] + run
        return out


def count_words(texts: DataFrame, vocabulary) -> DataFrame:
    """(kind, key, n): uses of each word (kind 0, by hash) and each piece (kind 1, by number), and texts (kind 2)."""
    def count(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value)
        used, rows, known = np.zeros(pieces.vocab_size(), np.int64), 0, {}
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = split_words(data, offsets)
            keys, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            rows += batch.num_rows
            raw = FOLD[data].tobytes()
            own = [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            cut = pieces.encode(own, num_threads=1)
            np.add.at(used, np.fromiter((p for c in cut for p in c), np.int64), np.repeat(n, [len(c) for c in cut]))
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(keys), np.int32)), as_long(keys), pa.array(n)], ["kind", "key", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[np.ones(len(used)), 2].astype(np.int32)), pa.array(np.r_[np.arange(len(used)), 0]), pa.array(np.r_[used, rows])], ["kind", "key", "n"])

    return texts.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs`` (doc_id, text).

    Tokens are a text's words and one end; null is an empty text.  n_known counts
    those seen in ``training`` (text).  base_score: log10 of the product of (c + 0.5) /
    (N + 0.5 (V + 1)), with c a token's uses in training, N all tokens there and V the
    distinct ones.  score: log10 of the text's probability under the model, over all ways
    to cut its words into pieces.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(read_vocabulary(vocabulary_path))
    counts = stored(count_words(training, vocabulary), "words")
    ends = counts.where("kind = 2").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words, distinct = counts.where("kind = 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = words + ends, distinct + (ends > 0)
    used = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value).vocab_size())
    for _, piece, n in counts.where("kind = 1").toLocalIterator():
        used[piece] = n
    speller = context.broadcast(Speller(vocabulary.value, used))
    words_only = counts.where("kind = 0").select("key", "n")
    often = words_only.where(F.col("n") * FREQUENT >= tokens)  # so there are FREQUENT at most
    often = np.array([tuple(r) for r in often.toLocalIterator()], np.int64).reshape(-1, 2)
    often = context.broadcast(often[np.argsort(often[:, 0].view(np.uint64))])
    floor = tokens + 0.5 * (types + 1)
    end = (ends + 0.5) / (tokens + 1)  # the chance that a text ends here
    goes_on, stops, base_end = np.log10(1 - end), np.log10(end), np.log10((ends + 0.5) / floor)

    def score(batches: Iterator[pa.RecordBatch]):
        spelled_keys, spelled = np.empty(0, np.uint64), np.empty(0)
        keys, n = often.value[:, 0].copy().view(np.uint64), often.value[:, 1]
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = split_words(data, offsets)
            own, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(spelled_keys, own), max(0, len(spelled_keys) - 1))
            fresh = spelled_keys[at] != own if len(spelled_keys) else np.ones(len(own), bool)
            more = speller.value.spell(data, words.starts[first[fresh]], words.ends[first[fresh]])
            place = np.searchsorted(spelled_keys, own[fresh])
            spelled_keys, spelled = np.insert(spelled_keys, place, own[fresh]), np.insert(spelled, place, more)
            spell = spelled[np.searchsorted(spelled_keys, own)]
            at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
            held = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            count = np.where(held, n[at], 0) if len(keys) else np.zeros(len(own))
            base = np.log10((count + 0.5) / floor)
            rest = ~held[which]
            rows = []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                w = which[a:b]
                open_, times = np.unique(w[rest[a:b]], return_counts=True)
                k = w[~rest[a:b]]
                rows.append((b - a + 1, len(k) + (ends > 0), base[k].sum() + base_end, (spell[w] + goes_on).sum() + stops,
                             own[open_].view(np.int64), times.astype(np.int32)))
            sizes, known, low, high, *lists = zip(*rows)
            places = pa.array(np.r_[0, np.cumsum([len(x) for x in lists[0]])].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(low, pa.float64()), pa.array(high, pa.float64()),
                 *(pa.ListArray.from_arrays(places, pa.array(np.concatenate(x))) for x in lists)],
                ["doc_id", "n_tokens", "known", "base", "score", "keys", "times"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, base double, score double, "
              "keys array<long>, times array<int>")
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.inline(F.arrays_zip("keys", "times"))).toDF("row", "key", "times")
    n = F.coalesce("n", F.lit(0))
    times = F.col("times")
    sums = (rare.join(words_only, "key", "left").groupBy("row")
            .agg(F.sum(F.when(n > 0, times).otherwise(0)).alias("more"), F.sum(times * F.log10((n + 0.5) / floor)).alias("low")))
    zero = F.lit(0)
    return scored.join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", zero)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("low", zero)).alias("base_score"), "score")
