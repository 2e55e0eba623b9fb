"""Near duplicates by SimHash fingerprints, found through anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their halves.  31 bits of a half lie within one bit of exactly one
word of the Hamming code, its home anchor, so the code's radius is one.  A
fingerprint whose half has an even number of ones is sent to the home anchor
only; one with an odd number to every anchor within radius plus threshold, two
bits.  Of two halves one bit apart exactly one is even, so they meet at its
home; equal halves meet there too.  Fingerprints are then compared only with
others at the same anchor.

Equal fingerprints are reduced to one before that, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.components import connected_components
from spokehouse.llm.workers import batch, map_batches
from spokehouse.operators import materialize

MAX_BITS = 3
_SEED = 42
_HALF = 0x7FFFFFFF
# anchors with more fingerprints look neighbours up instead of comparing all
_LOOKUP_FROM = 4_096

_FINGERPRINTS = "doc_id bigint, text_hash bigint, fingerprint bigint"
_ARROW_FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("fingerprint", pa.int64())])
_ANCHORS = "anchor bigint, fingerprint bigint, doc_id bigint"
_ARROW_ANCHORS = pa.schema([("anchor", pa.int64()), ("fingerprint", pa.int64()), ("doc_id", pa.int64())])
_LINKS = "a bigint, b bigint"
_ARROW_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 if it has no word.

    Words lie between ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), _SEED) for r in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; fingerprints as signed 64-bit integers."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in rows.column(2)), np.uint64)
            yield batch(_ARROW_FINGERPRINTS, doc_id=rows.column(0), text_hash=rows.column(1),
                        fingerprint=pa.array(found.view(np.int64)))

    return map_batches(docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), F.col(text_col)), compute,
                       _FINGERPRINTS)


def _syndrome(halves: np.ndarray) -> np.ndarray:
    """The bit (from 1) whose flip gives the home anchor; 0 for an anchor."""
    out = np.zeros(len(halves), np.int64)
    for k in range(31):
        out ^= (halves >> k & 1) * (k + 1)
    return out


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``halves``, anchor) for every anchor that each 31-bit half is sent to."""
    wrong = _syndrome(halves)
    home = np.where(wrong > 0, halves ^ (1 << np.maximum(wrong - 1, 0)), halves)
    far = np.flatnonzero((np.bitwise_count(halves) % 2 == 1) & (wrong > 0))
    places, found = [np.arange(len(halves))], [home]
    for bit in range(1, 32):  # two flips at bits whose xor is the syndrome lead to another anchor
        other = wrong[far] ^ bit
        pair = bit < other
        places.append(far[pair])
        found.append(halves[far][pair] ^ (1 << (bit - 1)) ^ (1 << (other[pair] - 1)))
    return np.concatenate(places), np.concatenate(found)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        prints, ids = (c.to_numpy() for c in rows.columns)
        for half in (0, 1):
            places, found = anchors(prints >> (32 * half) & _HALF)
            yield batch(_ARROW_ANCHORS, anchor=pa.array(found | half << 32), fingerprint=pa.array(prints[places]),
                        doc_id=pa.array(ids[places]))


def close_pairs(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the same group (groups are sorted) that differ in at most ``max_bits`` bits."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(groups)])
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    active = np.flatnonzero(np.repeat(sizes <= _LOOKUP_FROM, sizes))
    shift = 1
    while len(active):
        active = active[active + shift < len(groups)]
        active = active[groups[active] == groups[active + shift]]
        near = active[np.bitwise_count(prints[active] ^ prints[active + shift]) <= max_bits]
        left.append(near)
        right.append(near + shift)
        shift += 1
    for start, size in zip(starts[sizes > _LOOKUP_FROM], sizes[sizes > _LOOKUP_FROM], strict=True):
        order = start + np.argsort(prints[start:start + size])
        values = prints[order]
        for bits in range(max_bits + 1):
            for flipped in combinations(range(64), bits):
                wanted = values ^ np.uint64(sum(1 << b for b in flipped))
                at = np.minimum(np.searchsorted(values, wanted), size - 1)
                hit = np.flatnonzero((values[at] == wanted) & (at > np.arange(size)))
                left.append(order[hit])
                right.append(order[at[hit]])
    return np.concatenate(left), np.concatenate(right)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits (0 to 3); ``component_id`` is the smallest id reachable over links.
    Null and empty texts have fingerprint 0, which is linked like any other.
    Repeated rows each get their result.  Rows with a null id join the component
    of their fingerprint; if no row with that fingerprint has an id, it is null.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _ARROW_ANCHORS)
        found, prints, ids = (c.to_numpy() for c in table.columns)
        a, b = close_pairs(found, prints.view(np.uint64), max_bits)
        for i in range(0, len(a), 100_000):
            yield batch(_ARROW_LINKS, a=pa.array(ids[a[i:i + 100_000]]), b=pa.array(ids[b[i:i + 100_000]]))

    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    sent = map_batches(distinct.where("first_id is not null"), _to_anchors, _ANCHORS)
    links = map_batches(sent.repartition("anchor").sortWithinPartitions("anchor"), compare, _LINKS)
    components = connected_components(links)
    named = distinct.join(components, F.col("first_id") == F.col("node"), "left") \
        .select(F.col("fingerprint").alias("_print"), F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("_print"), "left") \
        .select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one row for each component of near copies.

    The row with the component's smallest id stays.  Of several rows with that id
    the one with the smallest text hash stays, and of equal ones any.  Rows
    without an id go if a near copy has one; else one row of each fingerprint stays.
    """
    numbered = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
                           F.col(id_col).cast("long").alias("_id"), F.xxhash64(text_col).alias("_hash"))
    groups = materialize(near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col))
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # ids are usually unique; where they aren't, several rows may come first in their component
    group = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("fingerprint")).alias("_print")]
    tied = groups.where(first).groupBy(*group).agg(F.min("text_hash").alias("_least"), F.count(F.lit(1)).alias("_rows")) \
        .where("_rows > 1").select(F.col("doc_id").alias("_tied_id"), F.col("_print").alias("_tied_print"), "_least")
    all_tied = groups.where(first).select(*group, "text_hash").join(
        tied, F.col("doc_id").eqNullSafe(F.col("_tied_id")) & F.col("_print").eqNullSafe(F.col("_tied_print")), "left_semi")
    # rows that go: few beside those that stay
    leaving = groups.where(~first).select("doc_id", "text_hash").unionByName(all_tied.drop("_print")).distinct()
    alone = numbered.join(leaving, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")),
                          "left_anti").select("_row")
    chosen = numbered.join(tied, F.col("_id").eqNullSafe(F.col("_tied_id")) & (F.col("_hash") == F.col("_least")),
                           "left_semi").groupBy("_id", "_hash").agg(F.any_value("_row").alias("_row")).select("_row")
    return alone.unionByName(chosen).select("_row.*")
