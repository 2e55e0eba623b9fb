"""Encoders, token files and packing against the tokenizers library."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from spokehouse.llm import bpe, packing, token_files
from spokehouse.llm.tokens import text_encoder
from tests.llm.conftest import odd_texts


def _ids(tokenizer: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def _random_texts() -> list[str]:
    r = random.Random(2)
    signs = ["".join(r.choice("ab \n'té.1\t") for _ in range(50)) for _ in range(300)]
    runs = ["".join(r.choice("aehtin") for _ in range(3_000)) for _ in range(3)]
    return [*signs, *runs, " " * 2_000, "a" * 3_000, "=-" * 1_500, "it's 5 o'clock", "x  <|endoftext|>  y"]


def test_encoders_match_the_library(tokenizer):
    library, remembered, streaming = Tokenizer.from_file(tokenizer), text_encoder(tokenizer), bpe.StreamingBpe(tokenizer)
    for text in [*odd_texts(), *_random_texts()]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(remembered.encode(text), "<u4").tolist() == want
        assert streaming.encode(text).tolist() == want
        assert streaming.decode(want) == (text or "")


def test_decoding_any_ids_matches_the_library(tokenizer):
    library, streaming, r = Tokenizer.from_file(tokenizer), bpe.StreamingBpe(tokenizer), random.Random(3)
    for _ in range(300):
        ids = [r.randrange(50_257) for _ in range(15)]
        assert streaming.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_is_the_longest_chain():
    # tokens a, b, c, bc, abc: a difference after c can reach back to a
    assert bpe.sufficient_lookahead([(1, 2, 3), (0, 3, 4)], [1, 1, 1, 2, 3]) == 3


def test_bpe_round_trip_in_spark(odd_docs, no_docs, tokenizer):
    rows = bpe.decode_documents(bpe.encode_documents(odd_docs, tokenizer), tokenizer).collect()
    texts = dict(enumerate(odd_texts()))
    assert len(rows) == odd_docs.count()
    assert all(r["decoded"] == (texts[r["doc_id"]] or "") for r in rows if r["doc_id"] is not None)
    assert bpe.encode_documents(no_docs, tokenizer).count() == 0


def test_number_coding_round_trip():
    r = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 5, 1_001):
        values = (r.integers(0, 1 << 32, n) >> r.integers(0, 32, n)).astype(np.uint32)
        assert (token_files.decode_numbers(*token_files.encode_numbers(values), n) == values).all()
    ranked, control, data = token_files.encode_ids(np.array([7, 7, 9, 7, 2, 9]))
    assert np.frombuffer(ranked, "<u4").tolist() == [7, 9, 2]
    assert token_files.decode_ids(ranked, control, data, 6).tolist() == [7, 7, 9, 7, 2, 9]


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizer, tmp_path, monkeypatch):
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    token_files.write_token_files(odd_docs, path, tokenizer, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == odd_docs.count()
    total, texts = 0, dict(enumerate(odd_texts())) | {None: "no id"}
    for row in rows:
        assert row["start"] == total
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*_ids(tokenizer, texts[row["doc_id"]]), 2]
        total += len(row["ids"]) // 4
    token_files.write_token_files(no_docs, f"{path}-none", tokenizer)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_packing_places_every_id_once(odd_docs, no_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, tokenizer, end_id=0, size=64, windows=3).collect()
    texts, by_doc, by_sequence = dict(enumerate(odd_texts())), {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for doc_id, pieces in by_doc.items():
        if doc_id in (None, 12):  # without an id, and repeated
            continue
        pieces.sort(key=lambda r: r["start"])
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces)]).tolist()[:-1]
        found = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert found == [*_ids(tokenizer, texts[doc_id]), 0] and pieces[0]["doc_tokens"] == len(found)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces)]).tolist()[:-1]
        length = sum(p["length"] for p in pieces)
        assert length <= 64 and length & (length - 1) == 0
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_packing_of_many_small_partitions_leaves_few_short_sequences(spark, tokenizer):
    docs = spark.range(0, 120, 1, 30).selectExpr("id AS doc_id", "repeat('some words ', int(id)) AS text")
    rows = packing.pack_documents(docs, tokenizer, size=64, windows=3).collect()
    lengths = Counter()
    for r in rows:
        lengths[r["sequence_id"]] += r["length"]
    short = [n for n in lengths.values() if n < 64]
    assert len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)
    assert sum(lengths.values()) == sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
