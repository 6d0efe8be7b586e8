"""Helpers shared by the corpus jobs: shared storage for intermediates and
Arrow-side splitting of texts into words."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from paged_ingest.session import apply_job_conf, scratch_path, ship_package

# The C library keeps freed memory unless told to give it back (glibc only).
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None

# Texts are worked on in slices of about this many bytes, which bounds what a
# Python worker holds beside the Arrow batch itself.
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with the executors ready to run this package."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors and keep Arrow batches of texts small."""
    apply_job_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))
    ship_package(spark)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared folder and read it back.

    It cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and every use sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system. Python workers live on after a task, and
    what they keep is missing for the next ones."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into consecutive slices of bounded size (a longer
    text is a slice of its own), each with the row it starts at. Nulls become ''.
    Memory that the work on the slices left behind is released at the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
    release_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words (runs without ASCII white space) of every text, in order, with the
    index of the text each one comes from."""
    parts = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(parts)
    rows = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(words, "")
    return words.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]


def row_bounds(rows: np.ndarray, n: int) -> np.ndarray:
    """Where each of n texts starts in an array sorted by text, plus the end."""
    return np.searchsorted(rows, np.arange(n + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0xD1342543DE82EF95, np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string (not null, not empty), computed over the
    whole column at once. Equal strings have equal hashes in every task."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    if not len(strings):
        return np.empty(0, np.uint64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    power = _POWERS[place % len(_POWERS)] + (place // len(_POWERS)).astype(np.uint64) * _BYTE_BASE
    letters = mix((np.arange(256).astype(np.uint64) + np.uint64(1)) * _BYTE_BASE)
    sums = np.add.reduceat(letters[data] * (power | np.uint64(1)), offsets[:-1] - offsets[0])
    return mix(sums + sizes.astype(np.uint64) * _BYTE_BASE)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hashes of a long column of words, each distinct word hashed once."""
    coded = words.dictionary_encode()
    return hash_strings(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
