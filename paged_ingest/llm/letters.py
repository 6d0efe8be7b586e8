"""Character n-grams inside words, as 64-bit hashes in flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

START, END = "\x02", "\x03"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letters_only(words: pa.Array) -> pa.Array:
    """Lower-case words reduced to letters and combining marks ('' where none is left)."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")


def marked_letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with a start and an end mark around each; the word
    of every code point, and its position in the word (0 for the start mark)."""
    text = "".join(f"{START}{w}{END}" for w in words.to_pylist())
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(codes == ord(START))
    lengths = np.diff(np.append(starts, len(codes)))
    owner = np.repeat(np.arange(len(starts)), lengths)
    return codes, owner, np.arange(len(codes)) - np.repeat(starts, lengths)


def gram_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1..order, the hash of the n code points that end at each position."""
    out = [(codes + np.uint64(1)) * _BASE]
    for n in range(2, order + 1):
        before = np.zeros_like(codes)
        before[1:] = out[-1][:-1]
        out.append((before ^ (before >> np.uint64(29))) * _BASE + codes + np.uint64(n))
    return out


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of every wanted value in a sorted array; len(keys) where it is absent."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, len(keys))
