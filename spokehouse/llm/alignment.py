"""Which tokens of two tokenizers cover the same bytes, and how often they do so across a corpus.

Both tokenizers cut one text into byte ranges.  Every token points to the token
of the other side that overlaps it and reaches farthest to the right; a token
that nothing outreaches points to itself.  Following these pointers from any
token ends at the last token of its group: the run of bytes up to the next place
where both tokenizers cut.  All pointers of a batch of texts are followed at once
by doubling: each step replaces a pointer by the pointer of its target.

``align_documents`` finds the groups, ``count_links`` how many documents link each
pair of ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tokens import BYTE_LETTERS, ID_TYPE, text_encoder
from spokehouse.llm.workers import batch, map_batches
from spokehouse.operators import broadcast_if_small, materialize
from spokehouse.session import scratch_root

# An id pair is one number: the first side's id above the second side's.
SECOND_BITS = 15
# Texts are aligned together until they reach this many characters, which bounds the arrays.
TOGETHER_CHARS = 1 << 20
_PLAIN_SPACE = "▁"
_COLUMNS = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups", pa.large_string()), ("pairs", pa.list_(pa.int32())), ("links", pa.list_(pa.int64()))])
_DDL = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, links array<long>"


def terminal_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side, the place on the second side of the token that ends its group.

    Both arrays hold ascending byte offsets where tokens end, and end alike.
    """
    n = len(a_ends)
    # the token that holds another token's last byte reaches farthest to the right
    of_a = n + np.searchsorted(b_ends, a_ends)
    of_b = np.searchsorted(a_ends, b_ends)
    outreached = a_ends[of_b] > b_ends
    pointers = np.concatenate([of_a, np.where(outreached, of_b, n + np.arange(len(b_ends)))])
    while True:
        farther = pointers[pointers]
        if np.array_equal(farther, pointers):
            return pointers[:n] - n, pointers[n:] - n
        pointers = farther


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and the sum of each one's weights."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def _linked_pairs(document: np.ndarray, a_group: np.ndarray, a_ids: np.ndarray, b_group: np.ndarray,
                  b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, first id, second id) as one number each, with their links.

    ``document`` holds each group's document.  Equal ids of a group are taken together
    before they are paired, so a long run of one sign costs little.
    """
    def distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, times = _sums(group << 16 | ids, np.ones(len(ids), np.int64))
        return keys >> 16, keys & 0xFFFF, times

    a_group, a_ids, a_times = distinct(a_group, a_ids)
    b_group, b_ids, b_times = distinct(b_group, b_ids)
    partners = np.bincount(b_group, minlength=len(document))
    first = np.cumsum(partners) - partners
    times = partners[a_group]
    left = np.repeat(np.arange(len(a_ids)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first[a_group[left]]
    pair = a_ids[left] << SECOND_BITS | b_ids[right]
    return _sums(document[a_group[left]] << 31 | pair, a_times[left] * b_times[right])


class Aligner:
    """Aligns texts between a byte-level BPE and a sentencepiece tokenizer."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self._bytes = text_encoder(byte_bpe, special_tokens=False)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        byte_of = {letter: b for b, letter in BYTE_LETTERS.items()}
        vocabulary = self._bytes.tokenizer.get_vocab(with_added_tokens=True)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            a_bytes[i] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode()
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace(_PLAIN_SPACE, " ").encode()
                         for i, p in enumerate(pieces)]
        if len(a_bytes) > 1 << 16 or len(pieces) > 1 << SECOND_BITS:
            raise ValueError("the vocabularies are too large for pairs of 31 bits")
        self._a_sizes = np.array([len(x) for x in a_bytes])
        self._b_sizes = np.array([len(x) for x in self._b_bytes])
        # ids as text with what follows them: a comma within a side, a bar between the sides, a semicolon after a group
        self._words = [f"{i}{sign}" for i in range(len(a_bytes)) for sign in ",|;"]

    def _tokens(self, texts: Sequence[str | None]) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
        """The places of texts that both sides spell in full, with their ids."""
        places, a, b = [], [], []
        filled = [i for i, text in enumerate(texts) if text]
        for i, ids in zip(filled, self._pieces.encode([texts[i] for i in filled], num_threads=1), strict=True):
            spaced = " " + texts[i]
            spelt = spaced.encode()
            if b"".join(map(self._b_bytes.__getitem__, ids)) != spelt:
                continue
            first = np.frombuffer(self._bytes.encode(spaced), ID_TYPE).astype(np.int64)
            if self._a_sizes[first].sum() == len(spelt):
                places.append(i)
                a.append(first)
                b.append(np.array(ids, np.int64))
        return places, a, b

    def align(self, texts: Sequence[str | None]) -> pa.RecordBatch:
        """One row of counts, groups and linked pairs for each text."""
        n = len(texts)
        places, a, b = self._tokens(texts)
        counts = np.zeros((4, n), np.int64)
        groups, pair_sizes = [""] * n, np.zeros(n, np.int64)
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if places:
            a_ids, b_ids = np.concatenate(a), np.concatenate(b)
            a_last, b_last = terminal_tokens(np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids]))
            terminals = np.unique(b_last)
            a_group, b_group = np.searchsorted(terminals, a_last), np.searchsorted(terminals, b_last)
            document = np.repeat(places, [len(x) for x in b])[terminals]
            a_size, b_size = np.bincount(a_group), np.bincount(b_group)
            counts[0, places], counts[1, places] = [len(x) for x in a], [len(x) for x in b]
            counts[2] = np.bincount(document, minlength=n)
            np.add.at(counts[3], document, a_size * b_size)
            for i, text in zip(places, self._spell(a_ids, a_group, b_ids, b_group, document), strict=True):
                groups[i] = text
            keys, links = _linked_pairs(document, a_group, a_ids, b_group, b_ids)
            pairs, pair_sizes = keys & ((1 << 31) - 1), np.bincount(keys >> 31, minlength=n)
        offsets = pa.array(np.concatenate([[0], np.cumsum(pair_sizes)]), pa.int32())
        return batch(_COLUMNS, n_a=pa.array(counts[0]), n_b=pa.array(counts[1]), n_groups=pa.array(counts[2]),
                     n_links=pa.array(counts[3]), groups=groups,
                     pairs=pa.ListArray.from_arrays(offsets, pa.array(pairs, pa.int32())),
                     links=pa.ListArray.from_arrays(offsets, pa.array(links, pa.int64())))

    def _spell(self, a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray,
               document: np.ndarray) -> Iterator[str]:
        """Each document's groups as text, as in ``1,2|3;4|5,6``."""
        def with_sign(ids: np.ndarray, group: np.ndarray, sign: int) -> np.ndarray:
            ends = np.concatenate([group[1:] != group[:-1], [True]])
            return ids * 3 + np.where(ends, sign, 0)

        # a group's first side comes before its second one
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        words = np.concatenate([with_sign(a_ids, a_group, 1), with_sign(b_ids, b_group, 2)])[order]
        per_group = np.bincount(a_group) + np.bincount(b_group)
        last = np.concatenate([document[1:] != document[:-1], [True]])
        start, codes = 0, words.tolist()
        for end in np.cumsum(per_group)[last].tolist():
            yield "".join(map(self._words.__getitem__, codes[start:end]))[:-1]
            start = end


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    return Aligner(byte_bpe, piece_bpe)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about ``TOGETHER_CHARS`` characters, at least one."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > TOGETHER_CHARS:
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def align_documents(docs: DataFrame, byte_bpe: str, piece_bpe: str, keep: Sequence[str | Column] = ("doc_id",),
                    text_col: str = "text") -> DataFrame:
    """The token groups of every text: the ``keep`` columns, then

    - ``n_a``, ``n_b``: tokens of a space and the text by the two tokenizers;
    - ``n_groups``, and ``groups`` as text: ids of both sides between shared cuts, as in ``1,2|3;4|5,6``;
    - ``n_links``: token pairs that share a group; ``pairs`` holds their distinct ids (the first id times 2^15
      plus the second) and ``links`` how often each occurs.

    Special tokens' names inside a text are plain text.  A text that is null or empty, or that a tokenizer
    doesn't spell in full (it may replace signs), has no tokens: zeros, an empty text and empty lists.  Every row,
    repeated ones and those with null ids too, gives one row; other columns play no part.
    """
    kept = docs.select(*keep, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, piece_bpe)
        for rows in batches:
            texts = rows.column(rows.num_columns - 1).to_pylist()
            for start, end in _slices(texts):
                found = aligner.align(texts[start:end])
                columns = [*rows.slice(start, end - start).columns[:-1], *found.columns]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names[:-1], *_COLUMNS.names])

    schema = kept.drop("_text").schema
    for field in docs.sparkSession.createDataFrame([], _DDL).schema:
        schema = schema.add(field)
    return map_batches(kept, run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its lists, and with what the whole corpus says about each text's links.

    A pair's count is the number of rows that link it.  ``count_sum`` adds the counts of a text's links;
    ``n_best`` is how many of them have the highest count of any pair with the same first id.

    The rows are first stored in the session's shared folder, so every text is tokenized once.
    """
    spark = aligned.sparkSession
    path = scratch_root(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    linked = stored.select("_row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")

    counts = materialize(linked.groupBy("pair").agg(F.count(F.lit(1)).alias("count")))
    first_id = F.shiftright("pair", SECOND_BITS)
    # one row for each id of the first vocabulary
    highest = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("highest"))
    # most pairs occur in one text only: they needn't be looked up
    repeated = counts.where("count > 1").withColumnRenamed("pair", "_pair")
    count = F.coalesce("count", F.lit(1))
    sums = linked.join(broadcast_if_small(repeated), F.col("pair") == F.col("_pair"), "left") \
        .join(F.broadcast(highest), first_id == F.col("first_id")) \
        .groupBy("_row").agg(F.sum(F.col("links") * count).alias("count_sum"),
                             F.sum(F.when(count == F.col("highest"), F.col("links")).otherwise(0)).alias("n_best"))
    none = F.lit(0).cast("long")
    return stored.drop("pairs", "links").join(sums, "_row", "left").drop("_row") \
        .withColumns({"n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)})
