"""Deduplication, sketches and shards against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import containment, content_sort, sharding, simhash
from spokehouse.llm.components import connected_components


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(odd_docs, no_docs, keep):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    pick = min if keep == "smallest" else max
    rows = content_sort.exact_groups(odd_docs, keep).collect()
    want = Counter((i, pick(j for j in ids if j is not None) if any(j is not None for j in ids) else None, len(ids))
                   for ids in groups.values() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = content_sort.drop_exact_copies(odd_docs, keep)
    assert kept.columns == odd_docs.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter(groups.keys())
    assert content_sort.exact_groups(no_docs, keep).count() == 0 == content_sort.drop_exact_copies(no_docs, keep).count()


def test_group_of_copies_across_many_partitions(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"),
                                     F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    rows = content_sort.exact_groups(docs, "largest").where("group_size > 1").collect()
    assert len(rows) == 2_666 and {(r["keep_id"], r["group_size"]) for r in rows} == {(3_998, 2_666)}
    assert [r["doc_id"] for r in rows if r["kept"]] == [3_998]
    assert content_sort.drop_exact_copies(docs, "smallest").where("text = 'same'").first()["doc_id"] == 1


def test_near_duplicate_groups(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs, max_bits=2).collect()
    prints = np.array([r["fingerprint"] for r in rows]).view(np.uint64)
    ids = np.array([10**9 if r["doc_id"] is None else r["doc_id"] for r in rows])
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    want = ids
    while not np.array_equal(want, new := np.where(near, want[None], 10**9).min(axis=1)):
        want = new
    assert [10**9 if r["component_id"] is None else r["component_id"] for r in rows] == want.tolist()
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(10**9 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) == sorted(set(want.tolist()))
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_repeated_and_missing_ids_lose_no_other_text(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("alpha", "beta", "gamma"))
    docs = spark.createDataFrame([(1, one), (None, one), (None, two), (None, two), (None, three), (5, one), (5, "fifth"),
                                  (7, "seventh"), (7, "seventh")], "doc_id bigint, text string")
    kept = [(r["doc_id"], r["text"]) for r in simhash.drop_near_copies(docs).collect()]
    assert Counter(kept) == Counter([(1, one), (None, two), (None, three), (5, "fifth"), (7, "seventh")])


def test_anchors_bring_close_halves_together():
    r = np.random.default_rng(1)
    halves = r.integers(0, 1 << 31, 400)
    flipped = halves ^ (1 << r.integers(0, 31, 400))
    for other in (halves, flipped):
        sent = [defaultdict(set), defaultdict(set)]
        for s, values in zip(sent, (halves, other), strict=True):
            for place, anchor in zip(*simhash.anchors(values), strict=True):
                s[place].add(anchor)
        assert all(sent[0][i] & sent[1][i] for i in range(400))


@pytest.mark.parametrize("lookup_from", [4_096, 10])
def test_close_pairs_finds_all(monkeypatch, lookup_from):
    monkeypatch.setattr(simhash, "_LOOKUP_FROM", lookup_from)
    r = np.random.default_rng(2)
    groups = np.sort(r.integers(0, 4, 120))
    prints = np.unique(r.integers(0, 1 << 9, 400))[r.permutation(120)].astype(np.uint64)
    want = {frozenset(p) for p in combinations(range(120), 2)
            if groups[p[0]] == groups[p[1]] and int(prints[p[0]] ^ prints[p[1]]).bit_count() <= 2}
    assert {frozenset(p) for p in zip(*(a.tolist() for a in simhash.close_pairs(groups, prints, 2)), strict=True)} == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(5, 3), (3, 3), (None, 4)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 10) for i in range(11, 41)} | {(5, 3)}


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(containment.fingerprint_documents(docs, F.concat("text", F.lit(" "), "next_text"))
                  .withColumn("near", containment.similarity(F.col("hashes"), F.col("edited_hashes")))
                  .withColumn("within", containment.containment(F.col("hashes"), F.col("edited_hashes")))
                  .withColumn("merged", containment.merge(F.col("hashes"), F.col("next_hashes"))).collect(),
                  key=lambda r: r["doc_id"])
    texts = [r["text"] or "" for r in sorted(docs.collect(), key=lambda r: r["doc_id"])]
    for i, row in enumerate(rows):
        following = texts[(i + 1) % len(texts)]
        assert row["edited"] == f"{texts[i]} {following}"
        a, b = _shingles(texts[i]), _shingles(row["edited"])
        assert row["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.2)
        if 5 <= len(texts[i].split()) < 60 and len(b) < containment.LEAST_HASHES:  # sketches of short texts are whole
            assert row["near"] == pytest.approx(len(a & b) / len(a | b)) and row["within"] == 1.0
        assert set(row["merged"]) <= set(row["hashes"]) | set(row["next_hashes"])
    assert len(rows) == len(texts)
    assert containment.fingerprint_documents(no_docs).count() == 0


def test_shards(spark, odd_docs, no_docs):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a common text")
                                     .otherwise(F.concat(F.lit("text "), F.floor(F.col("id") / 5))).alias("text"))
    for table, spread in ((docs, 0.02), (odd_docs, None)):
        rows = sharding.assign_shards(table, 8).collect()
        by_shard, by_text, group_size = defaultdict(list), defaultdict(set), defaultdict(int)
        for r in rows:
            by_shard[r["shard"]].append(r)
            by_text[r["text_crc32"], r["size"]].add(r["shard"])
            group_size[r["text_crc32"], r["size"]] += r["size"]
        assert len(rows) == table.count() and set(by_shard) <= set(range(8))
        assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in by_shard.values())
        mean = sum(group_size.values()) / 8
        assert all(len(s) == 1 or group_size[text] > mean for text, s in by_text.items())
        if spread:
            sizes = [sum(r["size"] for r in s) for s in by_shard.values()]
            assert max(sizes) - min(sizes) < spread * sum(sizes) / 8
    assert sharding.assign_shards(no_docs).count() == 0


def test_shards_of_large_groups_only(spark):
    """Nine groups of 0.89 of a shard can't stay whole if sizes are to be near equal."""
    docs = spark.range(9 * 200).select(F.col("id").alias("doc_id"), F.lpad((F.col("id") % 9).cast("string"), 99, "x").alias("text"))
    rows = sharding.assign_shards(docs, 8).collect()
    sizes, shards = Counter(), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        shards[r["text_crc32"]].add(r["shard"])
    assert len(rows) == 1_800 and len(sizes) == 8
    assert max(sizes.values()) - min(sizes.values()) <= 0.03 * sum(sizes.values()) / 8
    assert sum(len(s) > 1 for s in shards.values()) == 1  # one group fills the gaps beside the others
