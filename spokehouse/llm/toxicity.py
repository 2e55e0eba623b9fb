"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelling
that the training texts lack still shares most of its vectors with the word.  A
document is the mean over its words, where repeats count by their logarithm,
and a linear softmax turns that into a probability.  Vectors and softmax are
trained together, in numpy, on a bounded sample of labelled rows.

Since all of this is linear up to the softmax, a trained model comes down to one
number for each n-gram, and scoring is a sum over remembered words.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.workers import batch, map_batches, share_library

BUCKETS = 1 << 17
# the largest training sample; with fewer labelled rows all are used
TOXIC_ROWS = 1_500
CLEAN_ROWS = 4_500
_NEUTRAL_WORDS = 8  # join every document, so that a few words alone decide nothing
_MIN_DOCUMENTS = 5  # rarer n-grams are left out
_DIMENSIONS, _EPOCHS, _BATCH, _RATE, _SCALE = 8, 8, 64, 0.3, 100.0
_LEAST_STEPS = 500  # small samples are gone through more often
_EDGES = ".,;:!?*$%&#|\"'()[]"
_REMEMBERED_WORDS = 700_000

_FEATURES = "toxic int, buckets binary, weights binary"
_ARROW_FEATURES = pa.schema([("toxic", pa.int32()), ("buckets", pa.binary()), ("weights", pa.binary())])


def word_grams(word: str) -> list[int]:
    """Buckets of a word and of its character 3- to 5-grams."""
    padded: str | bytes = f"<{word}>"
    size, hashed = len(padded), zlib.crc32
    if padded.isascii():  # bytes are characters
        padded = padded.encode()
        grams = [padded, *(padded[i:i + n] for n in (3, 4, 5) for i in range(size - n + 1))]
    else:
        grams = [g.encode("utf-8", "surrogatepass")
                 for g in (padded, *(padded[i:i + n] for n in (3, 4, 5) for i in range(size - n + 1)))]
    return [hashed(g) & (BUCKETS - 1) for g in grams]


def word_shares(text: str | None) -> dict[str, float]:
    """Each distinct word's share of the document; shares sum to less than one."""
    counts: Counter[str] = Counter()
    for word, n in Counter((text or "").lower().split()).items():
        counts[word.strip(_EDGES)] += n
    counts.pop("", None)
    weights = {w: 1.0 if n == 1 else 1 + math.log(n) for w, n in counts.items()}
    total = sum(weights.values()) + _NEUTRAL_WORDS
    return {w: x / total for w, x in weights.items()}


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, weights) of a document's bag of n-grams."""
    shares = word_shares(text)
    grams = [word_grams(w) for w in shares]
    sizes = [len(g) for g in grams]
    weights = np.repeat([s / n for s, n in zip(shares.values(), sizes, strict=True)], sizes)
    buckets, at = np.unique(np.array([b for g in grams for b in g], np.int32), return_inverse=True)
    return buckets, np.bincount(at, weights, len(buckets)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """What training comes down to: a number for each n-gram bucket, and an offset."""

    grams: array[float]
    offset: float

    def word(self, word: str) -> float:
        grams = word_grams(word)
        return sum(map(self.grams.__getitem__, grams)) / len(grams)

    def score(self, text: str | None, words: dict[str, float]) -> float:
        """The probability of the toxic class; ``words`` remembers what words add."""
        total = self.offset
        for word, share in word_shares(text).items():
            value = words.get(word)
            if value is None:
                if len(words) >= _REMEMBERED_WORDS:
                    words.clear()
                value = words[word] = self.word(word)
            total += share * value
        return 1 / (1 + math.exp(-min(max(total, -50.0), 50.0)))


@lru_cache(maxsize=1)
def _remembered_words(model_checksum: int) -> dict[str, float]:
    """What words add by one model; a Python worker keeps it for its next tasks."""
    return {}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, odds: float, seed: int = 0) -> ToxicityModel:
    """Train on bags of n-grams with labels 0 or 1.

    ``odds`` corrects the offset for drawing the classes at different rates.
    Without both labels there is nothing to tell apart, and every score is 0 or 1.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(array("f", bytes(4 * BUCKETS)), 50.0 if toxic.any() else -50.0)
    documents = np.zeros(BUCKETS, np.int64)
    for buckets, _ in bags:
        documents[buckets] += 1
    used = documents >= min(_MIN_DOCUMENTS, max(1, len(bags) // 50))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, _DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, _DIMENSIONS).astype(np.float32)
    offset = float(np.log(toxic.mean() / (1 - toxic.mean())))
    seen_vectors, seen_softmax, seen_offset = np.full(BUCKETS, 1e-8, np.float32), 1e-8, 1e-8
    for _ in range(max(_EPOCHS, -(-_LEAST_STEPS * _BATCH // len(bags)))):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), _BATCH):
            chosen = order[start:start + _BATCH]
            parts = [(b[used[b]], w[used[b]]) for b, w in (bags[i] for i in chosen)]
            rows = np.repeat(np.arange(len(chosen)), [len(b) for b, _ in parts])
            if not len(rows):
                continue
            buckets = np.concatenate([b for b, _ in parts])
            weights = np.concatenate([w for _, w in parts]) * np.float32(_SCALE)
            hidden = np.zeros((len(chosen), _DIMENSIONS), np.float32)
            present, starts = np.unique(rows, return_index=True)
            hidden[present] = np.add.reduceat(vectors[buckets] * weights[:, None], starts)
            error = ((_sigmoid(hidden @ softmax + offset) - toxic[chosen]) / len(chosen)).astype(np.float32)
            by_bucket = np.argsort(buckets, kind="stable")
            touched, starts = np.unique(buckets[by_bucket], return_index=True)
            pull = np.add.reduceat((weights * error[rows])[by_bucket], starts)[:, None] * softmax
            turn = hidden.T @ error
            seen_vectors[touched] += (pull ** 2).mean(axis=1)
            vectors[touched] -= _RATE * pull / np.sqrt(seen_vectors[touched])[:, None]
            seen_softmax += float((turn ** 2).mean())
            softmax -= (_RATE * turn / np.sqrt(seen_softmax)).astype(np.float32)
            seen_offset += float(error.sum() ** 2)
            offset -= _RATE * float(error.sum()) / np.sqrt(seen_offset)
    grams = ((vectors @ softmax) * _SCALE * used).astype(np.float32)
    return ToxicityModel(array("f", grams.tobytes()), offset + odds)


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``toxic_rows`` and ``clean_rows`` labelled ids are drawn, by a hash of
    the id.  An id labelled both ways counts as toxic; null labels, null ids and
    labels without a document are ignored.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("_labelled")).agg(F.max(label_col).cast("int").alias("_toxic"))
    drawn = marked.where("_toxic = 1").orderBy(F.xxhash64("_labelled"), "_labelled").limit(toxic_rows) \
        .unionByName(marked.where("_toxic = 0").orderBy(F.xxhash64("_labelled"), "_labelled").limit(clean_rows))
    totals = dict(marked.groupBy("_toxic").count().collect())

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [features(t.as_py()) for t in rows.column(1)]
            yield batch(_ARROW_FEATURES, toxic=rows.column(0), buckets=[b.tobytes() for b, _ in found],
                        weights=[w.tobytes() for _, w in found])

    rows = docs.select(F.col(id_col), F.col(text_col)) \
        .join(F.broadcast(drawn), F.col(id_col) == F.col("_labelled"), "inner").select("_toxic", text_col)
    # sorted, so that the model doesn't depend on how the rows are partitioned
    table = map_batches(rows, bags, _FEATURES).toArrow().sort_by([("toxic", "ascending"), ("weights", "ascending")])
    toxic = np.array(table["toxic"].to_pylist(), np.int32)
    found = [(np.frombuffer(b.as_buffer(), np.int32), np.frombuffer(w.as_buffer(), np.float32))
             for b, w in zip(table["buckets"], table["weights"], strict=True)]
    ones = int(toxic.sum())
    odds = np.log(max(totals.get(1, 0), 1) / max(ones, 1)) - np.log(max(totals.get(0, 0), 1) / max(len(toxic) - ones, 1))
    return fit(found, toxic, float(odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: list[Column | str] | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` (by default all) and ``score``, 0 to 1, higher for toxic texts.

    Null texts and texts without a word get the score of an empty document.
    """
    share_library(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _remembered_words(zlib.crc32(model.grams.tobytes()))
        for texts in batches:
            yield pd.Series([model.score(t, words) for t in texts], dtype=float)

    columns = [F.col(f"`{c}`") for c in docs.columns] if keep is None else keep
    return docs.select(*columns, score(F.col(text_col)).alias("score"))
