"""Token groups of two tokenizers against a plain walk over their byte ranges."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spokehouse.llm import alignment
from spokehouse.llm.tokens import BYTE_LETTERS
from tests.llm.conftest import odd_texts

TEXTS = [*odd_texts(), "x▁y", "ﬁne ½", "日本語のテキスト" * 40, "=-" * 3_000, "🙂🙃" * 50, "áb\x00c\r\n\td", "<s> </s> <unk>",
         "it's  1234567 o'clock …"]


@pytest.fixture(scope="session")
def pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _ranges(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
    """(id, end) of each token."""
    ends, at = [], 0
    for i, spelt in tokens:
        at += len(spelt)
        ends.append((i, at))
    return ends


def _plain(texts: list[str | None], byte_bpe: str, piece_bpe: str) -> list[dict]:
    """Groups by the offsets where both sides end, and every pair of tokens in them one by one."""
    first, second = Tokenizer.from_file(byte_bpe), sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
    first.encode_special_tokens = True
    letters = {letter: b for b, letter in BYTE_LETTERS.items()}
    results = []
    for text in texts:
        spelt = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != spelt or b"".join(x for _, x in b) != spelt:
            a = b = []
        a, b = _ranges(a), _ranges(b)
        cuts = sorted({end for _, end in a} & {end for _, end in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append(([i for i, e in a if start < e <= cut], [i for i, e in b if start < e <= cut]))
            start = cut
        results.append({"n_a": len(a), "n_b": len(b), "groups": groups,
                        "links": Counter((x, y) for xs, ys in groups for x in xs for y in ys)})
    counts = Counter(pair for r in results for pair in r["links"])
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for r in results:
        r["count_sum"] = sum(n * counts[p] for p, n in r["links"].items())
        r["n_best"] = sum(n for p, n in r["links"].items() if counts[p] == highest[p[0]])
    return results


def test_alignment_matches_a_plain_walk(spark, tokenizer, pieces):
    texts = [t for t in TEXTS if len(t or "") < 10_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    found = alignment.count_links(alignment.align_documents(docs.repartition(3), tokenizer, pieces)).collect()
    assert len(found) == len(texts)
    want = _plain(texts, tokenizer, pieces)
    for row in found:
        plain = want[row["doc_id"]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plain["groups"])
        assert row["groups"] == text
        assert [row[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] == [
            plain["n_a"], plain["n_b"], len(plain["groups"]), plain["links"].total(), plain["n_best"], plain["count_sum"]]


def test_rows_without_ids_copies_and_empty_tables(odd_docs, no_docs, tokenizer, pieces):
    aligned = alignment.count_links(alignment.align_documents(odd_docs, tokenizer, pieces))
    rows = aligned.collect()
    assert len(rows) == odd_docs.count()
    assert sum(r["doc_id"] is None for r in rows) == 1
    assert all(r["n_best"] <= r["n_links"] <= r["count_sum"] for r in rows)
    assert alignment.count_links(alignment.align_documents(no_docs, tokenizer, pieces)).count() == 0


def test_texts_are_aligned_in_slices(monkeypatch):
    monkeypatch.setattr(alignment, "TOGETHER_CHARS", 5)
    assert list(alignment._slices(["abc", "de", "f", None, "longer than all", ""])) == [(0, 2), (2, 4), (4, 5), (5, 6)]
