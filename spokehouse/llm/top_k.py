"""The exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, and each is summed up by its mean and its standard
deviation.  The squared distance of two vectors is at least the squared distance
of these summaries, at every number of segments.  Since
2 q·x = |q|² + |x|² - distance², the least distance gives the highest possible
score.  Few segments are compared first, then more; only vectors that could still
enter a query's best ones are compared in full.

Queries are searched in blocks of a fixed size.  A block goes to every task, each
task keeps the best candidates of its own vectors, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.workers import batch, map_batches
from spokehouse.session import scratch_root

SEGMENTS = (4, 16, 32)
QUERY_BLOCK = 8_192
_QUERIES_TOGETHER, _VECTORS_TOGETHER = 1_024, 2_048
_EXACT = 2.0 ** 53  # doubles hold every whole number up to here
_LONG = 2 ** 63 - 1
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def summarize(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a vector's segments, scaled so that distances of summaries bound those of vectors."""
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    sizes = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    spread = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1) / sizes
    return np.hstack([means, np.sqrt(spread)]) * np.sqrt(np.tile(sizes, 2))


def _whole_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as longs; those beyond the range of a long take its nearest end."""
    scores = queries @ vectors.T
    most = np.outer(np.abs(queries).max(1, initial=0), np.abs(vectors).max(1, initial=0)) * queries.shape[1]
    large = np.argwhere(most >= _EXACT)
    scores[large[:, 0], large[:, 1]] = 0
    scores = scores.astype(np.int64)
    for i, j in large:
        exact = sum(int(a) * int(b) for a, b in zip(queries[i], vectors[j], strict=True))
        scores[i, j] = min(max(exact, -_LONG), _LONG)
    return scores


class Search:
    """The best vectors seen so far for a few queries; vectors and queries are rows of whole numbers."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, segments: Sequence[int] = SEGMENTS):
        self.ids, self.queries, self.k = ids, queries, k
        self.segments = [s for s in segments if s < queries.shape[1]]
        self._summaries = [summarize(queries, s) for s in self.segments]
        self._length = np.linalg.norm(queries, axis=1)
        self.row = self.vec = self.score = np.zeros(0, np.int64)
        self.least = np.full(len(queries), -_LONG)  # the k-th best score of each query

    def _keep_best(self, row: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        row, vec, score = (np.concatenate(x) for x in ((self.row, row), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, row))
        row, vec, score = row[order], vec[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.k
        self.row, self.vec, self.score = row[best], vec[best], score[best]
        full = place == self.k - 1
        self.least[row[full]] = score[full]

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare more vectors; a vector with the query's own id isn't a candidate."""
        q, v = np.arange(len(self.queries)), np.arange(len(vectors))
        slack = 1e-9 * self._length[:, None] * np.linalg.norm(vectors, axis=1) + 1e-6  # rounding of the bounds
        possible = self.ids[:, None] != vec_ids
        for segments, summary in zip(self.segments, self._summaries, strict=True):
            bound = summary[q] @ summarize(vectors[v], segments).T + slack[np.ix_(q, v)]
            alive = possible[np.ix_(q, v)] & ~(bound < self.least[q, None])
            possible[np.ix_(q, v)] = alive
            q, v = q[alive.any(1)], v[alive.any(0)]
        if len(q) and len(v):
            scores = _whole_scores(self.queries[q], vectors[v])
            row, col = np.nonzero(possible[np.ix_(q, v)] & (scores >= self.least[q, None]))
            self._keep_best(q[row], vec_ids[v[col]], scores[row, col])


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; shorter ones are filled up with zeros, longer ones cut."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix, column = np.zeros((len(sizes), width)), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    matrix[np.repeat(np.arange(len(sizes)), sizes)[inside], column[inside]] = values[inside]
    return matrix


def _searcher(ids: np.ndarray, queries: np.ndarray, k: int,
              segments: Sequence[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [Search(ids[i:i + _QUERIES_TOGETHER], queries[i:i + _QUERIES_TOGETHER], k, segments)
                 for i in range(0, len(ids), _QUERIES_TOGETHER)]
        for rows in batches:
            for start in range(0, rows.num_rows, _VECTORS_TOGETHER):
                some = rows.slice(start, _VECTORS_TOGETHER)
                vec_ids, vectors = some.column(0).to_numpy(), _matrix(some.column(1), queries.shape[1])
                for part in parts:
                    part.add(vec_ids, vectors)
        for part in parts:
            yield batch(_FOUND, query_id=pa.array(part.ids[part.row]), vec_id=pa.array(part.vec),
                        score=pa.array(part.score))
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                    segments: Sequence[int] = SEGMENTS, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product: query_id, rank, vec_id, score.

    Components count as floor(scale * x), so scores are whole numbers.  Equal scores go to the smaller id, and a
    query with fewer candidates gets them all.  Vectors that are null or hold a null, NaN or infinite component take
    no part, nor do rows without an id.  Vectors of different lengths are compared as if zeros filled the shorter
    one.  Rows that share an id: of queries the least vector is searched for, candidates each count, and none is a
    candidate of its own id.
    """
    spark = vectors.sparkSession
    # an infinite component minus itself isn't zero
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & ((c - c) == 0))
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.floor(c * F.lit(scale)).cast("double"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = [F.col(id_col).cast("long").alias("vec_id"), x.alias("vector")]
    candidates = usable.select(*columns)
    queries = usable.where(is_query).select(*columns).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    root = scratch_root(spark, "nearest")
    blocks = -(-usable.where(is_query).count() // QUERY_BLOCK)
    queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))) \
        .write.partitionBy("block").parquet(f"{root}/queries")
    stored = spark.read.schema("vec_id long, vector array<double>, block long").parquet(f"{root}/queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for number in range(blocks):
        block = stored.where(F.col("block") == number).toArrow()  # about QUERY_BLOCK rows
        if block.num_rows:
            lists = pa.concat_arrays(block.column("vector").chunks)
            width = int(np.diff(lists.offsets.to_numpy()).max())
            search = _searcher(block.column("vec_id").to_numpy(), _matrix(lists, width), k, segments)
            map_batches(candidates, search, "query_id long, vec_id long, score long") \
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score").write.parquet(f"{root}/found/block={number}")
    schema = "query_id long, rank int, vec_id long, score long"
    if not blocks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/found/*")
