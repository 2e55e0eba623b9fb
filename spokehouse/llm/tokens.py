"""Token ids of whole texts, through the ``tokenizers`` library with a chunk memory.

A byte-level BPE tokenizer splits a text before it merges bytes, and it always
splits in front of a single space that a visible character follows.  So a text
can be cut there and the ids of the pieces joined.  Pieces repeat a lot, hence
each Python worker remembers the ids of the pieces it has seen and asks the
tokenizer only for new ones.  The memory is emptied when it is full.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# about 200 MB of remembered pieces in one Python worker
MAX_REMEMBERED = 1_000_000
_CUT = re.compile(r" (?=\S)")
_UNSAFE = re.compile(r" (?:\s|$)")
_LINE_BREAK = re.compile(r"\S+\n\S+")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the 256 bytes: printable ones as they are, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def independent_pieces(text: str) -> list[str]:
    """Cut a text at the single spaces where the tokenizer always splits.

    Every piece but the first had such a space in front; it belongs to the piece.
    """
    return _CUT.split(text) if _UNSAFE.search(text) else text.split(" ")


class _Remembered(dict):
    """Piece -> ids as little-endian bytes, filled on first use.

    ``prefix`` stands in front of every piece here.  New pieces are taken apart
    further where the tokenizer always splits: before closing punctuation that
    follows a letter, and around a single line break between visible characters.
    """

    def __init__(self, encoder: TextEncoder, prefix: str):
        super().__init__()
        self._encoder, self._prefix = encoder, prefix

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        stem = piece.rstrip(".,;:!?")
        if piece.isalpha():
            ids = self._encoder.encode_word(self._prefix + piece)
        elif stem != piece and stem.isalpha():
            ids = self[stem] + self._encoder.bare[piece[len(stem):]]
        elif _LINE_BREAK.fullmatch(piece):
            before, after = piece.split("\n")
            ids = self[before] + self._encoder.bare["\n"] + self._encoder.bare[after]
        else:
            ids = self._encoder.encode_directly(self._prefix + piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Without ``special_tokens``, their names inside a text are plain text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()
                       if special_tokens or not t.special]
        self.spaced, self.bare = _Remembered(self, " "), _Remembered(self, "")

    def encode_word(self, word: str) -> bytes:
        """The ids of letters that the tokenizer doesn't split before merging."""
        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join(t.id.to_bytes(4, "little") for t in self._model.tokenize(letters))

    def encode_directly(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if any(a in text for a in self._added):  # the library looks for these before it splits
            return self.encode_directly(text)
        first, *rest = independent_pieces(text)
        return (self.bare[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str, special_tokens: bool = True) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return TextEncoder(path, special_tokens)
