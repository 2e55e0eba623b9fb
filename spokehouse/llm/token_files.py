"""Token ids of a corpus as compact binary blocks, and their reader.

Stream-vbyte coding of frequency-ranked ids.  In every block the ids are
replaced by their rank by frequency, so that common tokens become small
numbers.  A number takes one to four bytes; the lengths of four numbers share
one control byte, and control bytes and data bytes are stored apart.  A decoder
then needs a single table lookup for each control byte and no branches.

A dataset is a Parquet folder whose rows are such blocks, in ascending document
order.  Ranks are local to a block: one pass over the texts is enough, and any
block can be read by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.tokens import ID_TYPE, text_encoder
from spokehouse.llm.workers import batch, map_batches

BLOCK_TOKENS = 2_000_000
# Control byte -> which of the 16 bytes of four 32-bit numbers are stored.
_STORED = np.arange(4) < 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
_STORED = _STORED.reshape(256, 16)

_BLOCKS = ("part int, tokens_before bigint, n_tokens bigint, doc_ids array<bigint>, lengths binary, "
           "ranked binary, control binary, data binary")
_ARROW = pa.schema([("part", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("ranked", pa.binary()),
                    ("control", pa.binary()), ("data", pa.binary())])
_DOCUMENTS = "doc_id bigint, start bigint, ids binary"
_ARROW_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def encode_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(values) // 4) * 4, ID_TYPE)
    padded[:len(values)] = values
    sizes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return control.tobytes(), padded.view(np.uint8)[_STORED[control].ravel()].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers of such bytes."""
    stored = _STORED[np.frombuffer(control, np.uint8)].ravel()
    out = np.zeros(len(stored), np.uint8)
    out[stored] = np.frombuffer(data, np.uint8)
    return out.view(ID_TYPE)[:count]


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes); ties go to the smaller id."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype(ID_TYPE)
    rank = np.zeros(len(counts), ID_TYPE)
    rank[ranked] = np.arange(len(ranked), dtype=ID_TYPE)
    return ranked.tobytes(), *encode_numbers(rank[ids])


def decode_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(ranked, ID_TYPE)[decode_numbers(control, data, count)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, followed by ``end_id``, and write the blocks to ``path``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  Null ids come first, a null or empty text is just its end id,
    repeated rows are all written and an empty table gives a readable dataset
    without blocks.  An existing ``path`` is an error.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ranked, control, data = encode_ids(np.frombuffer(b"".join(texts), ID_TYPE))
            lengths = np.array([len(t) // 4 for t in texts], ID_TYPE).tobytes()
            return batch(_ARROW, part=[part], tokens_before=[before], n_tokens=[size], doc_ids=[doc_ids],
                         lengths=[lengths], ranked=[ranked], control=[control], data=[data])

        for rows in batches:
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    before += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, _BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a dataset: doc_id, start, ids.

    ``start`` is the number of ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.parquet(path)
    # one row for each partition that was written
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for row in sizes:
        starts[row["part"]] = total
        total += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in range(rows.num_rows):
                part, before, count, doc_ids, lengths, ranked, control, data = (
                    c[row].as_py() for c in rows.columns)
                ids = decode_ids(ranked, control, data, count)
                ends = np.cumsum(np.frombuffer(lengths, ID_TYPE), dtype=np.int64)
                begins = np.concatenate(([0], ends[:-1]))
                for a in range(0, len(doc_ids), 1_000):
                    span = range(a, min(a + 1_000, len(doc_ids)))
                    yield batch(_ARROW_DOCUMENTS, doc_id=doc_ids[span.start:span.stop],
                                start=[starts[part] + before + int(begins[i]) for i in span],
                                ids=[ids[begins[i]:ends[i]].tobytes() for i in span])

    return map_batches(blocks.select(*_ARROW.names), decode, _DOCUMENTS)
