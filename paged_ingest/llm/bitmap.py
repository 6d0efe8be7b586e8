"""Bit arrays of a fixed size, built by Spark in segments and broadcast to workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BITS = 17
GATHERED = 4_000_000


def _by_segment(parts: list[np.ndarray]) -> pa.RecordBatch:
    """Distinct bit positions, one row for each segment."""
    at = np.unique(np.concatenate(parts))
    segments, starts = np.unique(at >> SEGMENT_BITS, return_index=True)
    inner = (at & ((1 << SEGMENT_BITS) - 1)).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "segment": segments, "at": pa.ListArray.from_arrays(np.append(starts, len(at)).astype(np.int32), inner)})


def build_bitmap(positions: DataFrame, size_bits: int) -> np.ndarray:
    """Set the bits named in the one bigint column of ``positions`` (0 to
    2**size_bits - 1). The driver receives the 2**size_bits / 8 bytes at most."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= GATHERED:
                yield _by_segment(held)
                held = []
        if held:
            yield _by_segment(held)

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SEGMENT_BITS, np.uint8)
        for part in table["at"].chunks:
            bits[part.flatten().to_numpy()] = 1
        return pa.table({"segment": table["segment"].slice(0, 1),
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros(1 << (size_bits - 3), np.uint8)
    wide = (1 << SEGMENT_BITS) >> 3
    segments = (positions.mapInArrow(gather, "segment bigint, at array<int>")
                .groupBy("segment").applyInArrow(fill, "segment bigint, bits binary").toArrow())
    for segment, bits in zip(segments["segment"].to_pylist(), segments["bits"].to_pylist(), strict=True):
        out[segment * wide:(segment + 1) * wide] = np.frombuffer(bits, np.uint8)
    return out


def test_bits(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each bit is set."""
    at = at.astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
