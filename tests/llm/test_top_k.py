"""The nearest vectors against all inner products, one by one."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import top_k

SCHEMA = "vec_id long, embedding array<double>, score string"


def _rows() -> list[tuple[int | None, list | None, str]]:
    """Clusters, copies that tie, and vectors that are missing, odd, empty, short, long or huge."""
    r = random.Random(3)
    centres = [[r.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + r.gauss(0, 0.3) for c in r.choice(centres)]) for i in range(400)]
    rows += [(i, centres[0]) for i in range(400, 460)]
    rows += [(460, None), (470, []), (480, [1.0, None]), (490, [math.nan] * 12), (500, [math.inf] + [0.0] * 11),
             (510, [0.5]), (520, [0.1] * 20), (530, [3e7] * 12), (540, [-4e12] * 12), (None, centres[0])]
    return [(i, v, "made up") for i, v in rows]


def _plain(rows: list, k: int) -> dict[int, list[tuple[int, int]]]:
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    limit = 2 ** 63 - 1

    def score(a: list[int], b: list[int]) -> int:
        return min(max(sum(x * y for x, y in zip(a, b, strict=False)), -limit), limit)

    return {q: sorted(((-score(v, w), i) for i, w in usable if i != q))[:k] for q, v in usable if q % 10 == 0}


@pytest.mark.parametrize("block", [8_192, 7])
def test_nearest_vectors_match_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = top_k.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()
    got: dict[int, list] = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(row["query_id"], []).append((-row["score"], row["vec_id"]))
        assert row["rank"] == len(got[row["query_id"]])
    assert got == _plain(rows, 5)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [0.5, 0.5], ""), (1, [0.5, 0.5], "")], SCHEMA)
    rows = top_k.nearest_vectors(two, F.col("vec_id") == 0).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 1, 256 * 128 + 512 * 128), (0, 2, 1, 256 * 128 + 512 * 128)]
    assert top_k.nearest_vectors(two.limit(0), F.lit(True)).count() == 0


def test_summaries_bound_distances():
    r = np.random.default_rng(1)
    vectors = r.normal(size=(50, 10)) * 100
    products = vectors @ vectors.T
    for segments in (1, 2, 3, 7):
        summary = top_k.summarize(vectors, segments)
        assert (summary @ summary.T >= products - 1e-6).all()
        assert np.allclose((summary ** 2).sum(1), (vectors ** 2).sum(1))
