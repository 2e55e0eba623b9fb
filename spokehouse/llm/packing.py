"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing.  Each partition keeps a fixed number of open
windows.  What remains of a document after its full windows goes, whole, into
the open window that it fills best.  When none has room, the fullest window is
topped up with the beginning of that remainder and emitted, and the rest is
placed again.  The windows still open at the end of all partitions are packed
once more, in far fewer tasks.  What is then left over is merged and cut into
sequences whose lengths are powers of two.  No sequence needs padding, only the
rows of open windows move between partitions, and a task holds no more than its
open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tokens import text_encoder
from spokehouse.llm.workers import batch, map_batches
from spokehouse.session import scratch_root

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 32
_PARTITION_SHIFT = 40  # sequence ids: the partition above, a counter below
_SECOND_PASS = 1 << 62  # added to the ids of sequences made from left-over windows
_TASK_TOKENS = 1 << 18  # left-over tokens for each task of the second pass
_PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
           "offset bigint")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Packer:
    """Packs one stream of documents; a piece is (doc_id, start, ids as bytes, tokens of the document)."""

    def __init__(self, size: int, windows: int, first_id: int = 0):
        self.size, self.windows, self.next_id = size, windows, first_id
        self.open: list[list] = []  # [tokens, pieces]
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.done.append((doc_id, start, length, ids, total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes, first: int = 0, total: int | None = None) -> None:
        """Place a document, or the piece of one with ``total`` tokens that begins at token ``first``."""
        length, start = len(ids) // 4, 0
        total = length if total is None else total
        while length - start >= self.size:
            self._emit([(doc_id, first + start, ids[4 * start:4 * (start + self.size)], total)])
            start += self.size
        while start < length:
            need = length - start
            fitting = [w for w in self.open if w[0] + need <= self.size]
            if fitting:
                window = max(fitting, key=lambda w: w[0])
            elif len(self.open) < self.windows:
                window = [0, []]
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w[0])
            taken = min(need, self.size - window[0])
            window[1].append((doc_id, first + start, ids[4 * start:4 * (start + taken)], total))
            window[0] += taken
            start += taken
            if window[0] == self.size:
                self.open.remove(window)
                self._emit(window[1])

    def leave(self) -> None:
        """Hand on the pieces of the open windows, without a sequence."""
        self.done.extend((doc_id, start, len(ids) // 4, ids, total, None, None)
                         for _, pieces in self.open for doc_id, start, ids, total in pieces)
        self.open = []

    def finish(self) -> None:
        """Merge the open windows; the last tokens make sequences of 512, 256, ... as needed."""
        left = sum(w[0] for w in self.open)
        pieces = [p for w in self.open for p in w[1]][::-1]
        self.open = []
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1)) if left < self.size else self.size
            left -= room
            sequence = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                taken = min(room, len(ids) // 4)
                sequence.append((doc_id, start, ids[:4 * taken], total))
                if 4 * taken < len(ids):
                    pieces.append((doc_id, start + taken, ids[4 * taken:], total))
                room -= taken
            self._emit(sequence)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = SEQUENCE_TOKENS,
                   windows: int = OPEN_WINDOWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  Every document is followed by ``end_id``.  Columns: doc_id, start
    (ids of the document before the piece), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset (place in the sequence).  Each id
    lies in exactly one piece; every sequence is full or a smaller power of two
    long, the latter at most ten times for each ``_TASK_TOKENS`` left-over tokens,
    however many partitions ``docs`` has.  The pieces are stored once in the
    session's shared folder, so that no text is encoded twice.

    A null or empty text is just its end id, a null ``id_col`` stays null,
    repeated rows are packed each on its own, an empty table gives no pieces and
    other columns are ignored.  Sequence ids are unique, not gapless.
    """
    def finished(packer: Packer, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(packer.done) >= least:
            columns = zip(*packer.done, strict=True)
            packer.done = []
            yield batch(_ARROW, **dict(zip(_ARROW.names, map(list, columns), strict=True)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        packer = Packer(size, windows, TaskContext.get().partitionId() << _PARTITION_SHIFT)
        for rows in batches:
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                packer.add(doc_id, encoder.encode(text.as_py()) + end)
                yield from finished(packer, 5_000)
        packer.leave()
        yield from finished(packer)

    def pack_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, windows, _SECOND_PASS + (TaskContext.get().partitionId() << _PARTITION_SHIFT))
        for rows in batches:
            for piece in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                packer.add(*piece)
            yield from finished(packer, 5_000)
        packer.finish()
        yield from finished(packer)

    spark = docs.sparkSession
    path = scratch_root(spark, "packing")
    map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), pack, _PIECES) \
        .write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(_PIECES).parquet(path)
    rest = pieces.where("sequence_id is null")
    tasks = 1 + (rest.agg(F.sum("length")).first()[0] or 0) // _TASK_TOKENS
    # sorted, because a task that runs again must place its pieces as before
    dealt = rest.select("doc_id", "ids", "start", "doc_tokens").repartition(tasks).sortWithinPartitions("doc_id", "start", "ids")
    repacked = map_batches(dealt, pack_rest, _PIECES)
    return pieces.where("sequence_id is not null").unionByName(repacked)
