"""Token ids of whole texts with a public tokenizer file, encoding each distinct word once.

Byte-pair tokenizers treat the words of a text independently.  A worker
therefore keeps the ids of words it has seen and hands only new ones to the
tokenizers library, plain words straight to its byte-pair model; joining the
pieces gives exactly what encoding the whole text gives.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np

CACHE_WORDS = 1_000_000

_ODD_SPACE = re.compile(r" \s|\x00")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Words of Latin letters, runs of punctuation and single line breaks, which every tokenizer file here takes one by one.
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[.,;:!?\"#$%&()*+/=@~-]+|\n(?=\S)")


def byte_letters() -> dict[int, str]:
    """Byte-level models spell bytes as letters: printable ones as themselves, the others from code point 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(256 + k) for k, b in enumerate(others)}


_LETTERS = byte_letters()
_encoders: dict[str, Encoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spaced_pieces(text: str) -> list[str]:
    """Cut before every blank that starts a word; the blank stays with its word."""
    if _ODD_SPACE.search(text):
        return _BEFORE_WORD.split(text)
    return text.replace(" ", "\x00 ").split("\x00")


def _bare_pieces(text: str) -> list[str]:
    """Cut at blanks and line breaks, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class _Known(dict):
    """Ids of the pieces seen so far, as bytes; a new piece is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self.encode(piece)
        return found


class Encoder:
    """Encodes texts to little-endian ids of type ``dtype``, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.width = self.dtype.itemsize
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            self.lower = json.load(f)["model"].get("end_of_word_suffix") is not None
        self.pieces: Callable[[str], list[str]] = _bare_pieces if self.lower else _spaced_pieces
        self.known = _Known(self._piece)

    def _piece(self, piece: str) -> bytes:
        plain = piece.lower() if self.lower else piece
        parts = _PARTS.findall(plain)
        if sum(map(len, parts)) != len(piece):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        elif len(parts) == 1 and plain == piece:
            ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(_LETTERS))]
        else:
            return b"".join([self.known[part] for part in parts])
        return b"".join([i.to_bytes(self.width, "little") for i in ids])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text counts as empty."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        get = self.known.__getitem__
        return [b"".join(map(get, self.pieces(t or ""))) for t in texts]


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
