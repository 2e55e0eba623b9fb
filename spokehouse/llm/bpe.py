"""Byte-level BPE as a streaming transducer, and its inverse.

Merges are applied to a window of bytes, not to a whole run of letters or white
space at once.  Text that comes later can only change tokens within a certain
distance, because each step of such a change must use a later merge than the
step before.  ``sufficient_lookahead`` computes that distance from the merge
list.  Tokens that end further from the window's end are final and leave it, so
memory stays constant however long a run is.

Decoding feeds the bytes of the tokens to an incremental UTF-8 decoder, which
carries unfinished characters over from one token to the next.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tokens import BYTE_LETTERS, independent_pieces
from spokehouse.llm.workers import batch, map_batches

# The split before merging: English contractions, letters, numbers, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# pieces and runs that a Python worker remembers, about 75 MB each
MAX_REMEMBERED = 300_000
_TOKEN_BITS = 24
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1
_NO_MERGE = 1 << 62

_ENCODED = "doc_id bigint, ids array<int>"
_ARROW_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
_DECODED = "doc_id bigint, ids array<int>, decoded string"
_ARROW_DECODED = pa.schema([*_ARROW_ENCODED, ("decoded", pa.string())])


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """How many bytes after a token can still change it.

    ``merges`` lists (left, right, merged) in order, ``sizes`` the bytes of each
    token.  A difference in later text moves to the left when a merge happens in
    one case only.  Its right part begins where the difference begins, and is a
    token that an earlier merge of the chain used, made or extended.  The longest
    chain with rising merge order bounds the distance.
    """
    reach: dict[int, int] = {}
    longest = 1
    for left, right, merged in merges:
        here = sizes[left] + max(sizes[right], reach.get(right, 0))
        longest = max(longest, here)
        reach[merged] = max(reach.get(merged, 0), reach.get(left, 0), here)
        reach[left] = max(reach.get(left, 0), here)
    return longest


class _Pieces(dict):
    """Piece -> its ids, filled on first use; ``prefix`` stands in front of each."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str):
        super().__init__()
        self._encode, self._prefix = encode, prefix

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        ids = self._encode(self._prefix + piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class StreamingBpe:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary: dict[str, int] = content["model"]["vocab"]
        to_byte = {letter: b for b, letter in BYTE_LETTERS.items()}
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self._single = [vocabulary[BYTE_LETTERS[b]] for b in range(256)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        # the order above, the merged token below, so that the smallest number is the earliest merge
        self._merges = {(a, b): rank << _TOKEN_BITS | merged for rank, (a, b, merged) in enumerate(merges)}
        sizes = [len(b) for b in self.token_bytes]
        self.lookahead = sufficient_lookahead(merges, sizes)
        self.window = 2 * self.lookahead + max(sizes)
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._runs = _Pieces(self._encode_run, "")
        self._bare, self._spaced = _Pieces(self._encode_piece, ""), _Pieces(self._encode_piece, " ")

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a window of bytes: always the earliest merge that applies, leftmost first."""
        merges, none = self._merges.get, _NO_MERGE
        tokens = [self._single[b] for b in data]
        orders = [merges(p, none) for p in zip(tokens, tokens[1:], strict=False)]  # one for each neighbouring pair
        while orders:
            best = min(orders)
            if best == none:
                break
            i = orders.index(best)
            tokens[i:i + 2] = [best & _TOKEN_MASK]
            del orders[i]
            if i:
                orders[i - 1] = merges((tokens[i - 1], tokens[i]), none)
            if i < len(orders):
                orders[i] = merges((tokens[i], tokens[i + 1]), none)
        return tokens

    def encode_run(self, data: bytes) -> Iterator[int]:
        """Tokens of one unsplit run, each emitted as soon as later bytes can't change it."""
        start = 0
        while start + self.window < len(data):
            stable = self.window - self.lookahead
            end = 0
            for token in self.merge(data[start:start + self.window]):
                if end + len(self.token_bytes[token]) > stable:
                    break
                end += len(self.token_bytes[token])
                yield token
            start += end
        yield from self.merge(data[start:])

    def _encode_run(self, run: str) -> bytes:
        return array("i", self.encode_run(run.encode())).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._runs.__getitem__, SPLIT.findall(piece)))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; tokens added to the vocabulary are found in it as the library does."""
        found = []
        for part in self._split_added.split(text or "") if self._split_added else [text or ""]:
            if part in self.added:
                found.append(self.added[part].to_bytes(4, "little"))
            elif part:
                first, *rest = independent_pieces(part)
                found.append(self._bare[first])
                found.extend(map(self._spaced.__getitem__, rest))
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids, out = list(ids), []
        for start in range(0, len(ids), 4_096):
            out.append(decoder.decode(b"".join(map(self.token_bytes.__getitem__, ids[start:start + 4_096]))))
        return "".join(out) + decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def streaming_bpe(path: str) -> StreamingBpe:
    """The coder of this Python process for a tokenizer file."""
    return StreamingBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row.  Null and empty texts have no ids; repeated rows get equal results."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = streaming_bpe(tokenizer)
        for rows in batches:
            for start in range(0, rows.num_rows, 1_000):
                part = rows.slice(start, 1_000)
                ids = [coder.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield batch(_ARROW_ENCODED, doc_id=part.column(0),
                            ids=pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), encode, _ENCODED)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded text; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = streaming_bpe(tokenizer)
        for rows in batches:
            for start in range(0, rows.num_rows, 1_000):
                part = rows.slice(start, 1_000)
                texts = [coder.decode(i.values.to_numpy().tolist() if i.is_valid else ()) for i in part.column(1)]
                yield batch(_ARROW_DECODED, doc_id=part.column(0), ids=part.column(1), decoded=texts)

    return map_batches(encoded.select("doc_id", F.col("ids").cast("array<int>")), decode, _DECODED)
