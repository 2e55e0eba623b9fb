"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, ties, odd characters and one very long text."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(300)]
    plain = [" ".join(r.choice(words) for _ in range(r.randint(1, 120))) for _ in range(60)]
    near = [p + " x" for p in plain[:10]]
    return [None, "", " ", "\n", "a", "a  b", "<|endoftext|> x", "日本 語😀", "1 2 3", *plain, *near, *[plain[0]] * 25,
            " ".join(r.choice(words) for _ in range(20_000))]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a null id, a repeated row and a column named like one of the operators' own."""
    rows = [(i, t, "en", "s", None if t is None else len(t), True) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[12], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
