"""Token ids of a byte-level BPE tokenizer file, word by word with a cache.

A split before a single space between two non-space characters never cuts a token, so
texts are cut there and every distinct piece is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
ODD_SPACES = re.compile(r"\s\s|^\s|\s$")
_PIECES = re.compile(r"(?<=\S)(?= \S)")


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of every byte in a byte-level vocabulary:
    printable Latin-1 stands for itself, the other bytes follow from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens(dict):
    """Maps a piece (without its leading space) to its ids as little-endian uint32."""

    def __init__(self, definition: str):
        """``definition``: the tokenizer file's JSON text. Its ids must be merge ranks."""
        super().__init__()
        spec = json.loads(definition)
        byte_of = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.special = tuple(special)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = self.encode(" " + piece)
        return ids

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if ODD_SPACES.search(text):
            first, *rest = _PIECES.split(text)
            rest = [p[1:] for p in rest]
        else:
            first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


_LOADED: dict[int, ByteTokens] = {}


def loaded(definition: str) -> ByteTokens:
    """The instance of this worker process. Tasks let go of it with :func:`forget` when they end, as
    workers live on and other work needs the memory."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteTokens(definition)
    return _LOADED[key]


def forget() -> None:
    _LOADED.clear()
