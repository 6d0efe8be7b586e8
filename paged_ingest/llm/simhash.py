"""Near-duplicate documents by SimHash fingerprints and anchor points.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are linked, and linked documents form components.

Linking uses anchor points. The 64 bits are cut into strips; two fingerprints at
distance 4 differ in at most one bit in one of three strips. The anchors of a strip
are the words of the binary Golay code, which covers it with radius 3. A fingerprint
is sent to its home anchor and to every other anchor within radius + 1, so any two
fingerprints that are close in the strip meet at an anchor, where whole fingerprints
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.common import read_table, stored, text_slices
from paged_ingest.llm.components import connected_components

WORDS = 4
MAX_BITS = 4
STRIPS = 3
GOLAY_LENGTH, GOLAY_CHECKS, GOLAY_RADIUS = 23, 11, 3
GOLAY_POLYNOMIAL = 0b110001110101
# With more fingerprints than this, anchors are split further by an exact block.
ONE_LEVEL_FINGERPRINTS = 30_000_000


def shingle_hashes(text: bytes, words: int = WORDS) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` lower-cased words, repeats
    included; a shorter text counts as one run."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(joined, 42)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = [0, *ends[: -words].tolist()]
    stops = (ends[words - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)),
                       np.uint64, len(stops))


def majority(hashes: np.ndarray) -> int:
    """The value whose bits are set where over half the hashes have them set."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = np.ascontiguousarray(hashes[i:i + 65_536]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the 64 bits as a signed long) of every document; a
    null or blank text has fingerprint zero."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                fps = np.fromiter((majority(shingle_hashes(t, words))
                                   for t in texts.cast(pa.large_binary()).to_pylist()),
                                  np.uint64, len(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(start, len(texts)), "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id bigint, fp bigint")


@cache
def golay_leaders() -> np.ndarray:
    """For each remainder of the code, the error pattern (up to 3 bits) to undo."""
    leaders = np.zeros(1 << GOLAY_CHECKS, np.uint32)
    for size in range(1, GOLAY_RADIUS + 1):
        errors = np.array([sum(1 << b for b in bits)
                           for bits in combinations(range(GOLAY_LENGTH), size)], np.uint32)
        leaders[golay_remainder(errors)] = errors
    return leaders


def golay_remainder(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.uint32, copy=True)
    for bit in range(GOLAY_LENGTH - 1, GOLAY_CHECKS - 1, -1):
        rest ^= ((rest >> np.uint32(bit)) & np.uint32(1)) * np.uint32(
            GOLAY_POLYNOMIAL << (bit - GOLAY_CHECKS))
    return rest


def home_anchor(words: np.ndarray) -> np.ndarray:
    """The one code word within distance 3, as its 12 leading bits."""
    words = words.astype(np.uint32)
    return (words ^ golay_leaders()[golay_remainder(words)]) >> np.uint32(GOLAY_CHECKS)


def anchor_visits(fps: np.ndarray, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(rows, anchor keys, whether the anchor is the row's home), for every anchor
    that a fingerprint is sent to.

    With ``blocks`` > MAX_BITS the bits are first cut into that many blocks, one of
    which any two linked fingerprints share exactly; its value becomes part of the key
    and the strips are cut from the other bits.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int) if blocks > 1 else [0, 0]
    everything = np.arange(len(fps))
    for block, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        value = (fps >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        upper = fps >> np.uint64(high) if high < 64 else np.zeros_like(fps)
        rest = (upper << np.uint64(low)) | (fps & np.uint64((1 << int(low)) - 1))
        cuts = np.linspace(0, 64 - (high - low), STRIPS + 1).astype(int)
        for strip, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            part = ((rest >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1)).astype(np.uint32)
            base = ((value * np.uint64(blocks) + np.uint64(block)) * np.uint64(STRIPS)
                    + np.uint64(strip)) << np.uint64(12)
            near = np.stack([home_anchor(part ^ np.uint32(flip))
                             for flip in [0, *(1 << i for i in range(int(b - a)))]])
            yield everything, base + near[0], True
            visits = np.sort(np.where(near == near[0], np.uint32(1 << 12), near)[1:], axis=0)
            fresh = visits < (1 << 12)
            fresh[1:] &= visits[1:] != visits[:-1]
            _, rows = np.nonzero(fresh)
            yield rows, base[rows] + visits[fresh], False


def link_at_anchor(fps: np.ndarray, reps: np.ndarray, home: np.ndarray,
                   max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest member) of the groups that close fingerprints form at
    one anchor; never one row per pair."""
    close = np.zeros(len(fps), bool)
    homes = np.flatnonzero(home)
    step = max(1, 2_000_000 // max(1, len(fps)))
    for i in range(0, len(homes), step):
        rows = homes[i:i + step]
        near = np.bitwise_count(fps[rows, None] ^ fps[None, :]) <= max_bits
        near[np.arange(len(rows)), rows] = False
        close[rows] |= near.any(axis=1)
        close |= near.any(axis=0)
    left = np.flatnonzero(close)
    members, smallest = [], []
    while len(left):
        group, frontier, left = [left[:1]], left[:1], left[1:]
        while len(frontier) and len(left):
            reached = np.zeros(len(left), bool)
            step = max(1, 2_000_000 // len(left))
            for i in range(0, len(frontier), step):
                todo = np.flatnonzero(~reached)
                if not len(todo):
                    break
                some = fps[frontier[i:i + step], None] ^ fps[None, left[todo]]
                reached[todo[(np.bitwise_count(some) <= max_bits).any(axis=0)]] = True
            frontier, left = left[reached], left[~reached]
            group.append(frontier)
        ids = reps[np.concatenate(group)]
        low = ids.min()
        members.append(ids[ids != low])
        smallest.append(np.full(len(ids) - 1, low))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *members]), np.concatenate([none, *smallest])


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS,
                      blocks: int | None = None) -> DataFrame:
    """Links (a, b) between the ``rep`` ids of distinct fingerprints ``fp`` at most
    ``max_bits`` (up to 4) apart; their components are those of all such pairs."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the strips guarantee distances up to {MAX_BITS}")
    if blocks is None:
        blocks = 1 if nodes.count() <= ONE_LEVEL_FINGERPRINTS else MAX_BITS + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint64)
            for rows, keys, home in anchor_visits(fps, blocks):
                yield pa.RecordBatch.from_pydict({
                    "anchor": keys.view(np.int64), "fp": batch["fp"].take(pa.array(rows)),
                    "rep": batch["rep"].take(pa.array(rows)), "home": np.full(len(rows), home)})

    def compare(table: pa.Table) -> pa.Table:
        a, b = link_at_anchor(table["fp"].to_numpy().view(np.uint64), table["rep"].to_numpy(),
                              table["home"].to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    return (nodes.select("fp", "rep")
            .mapInArrow(send, "anchor bigint, fp bigint, rep bigint, home boolean")
            .groupBy("anchor").applyInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id it reaches over links of at most ``max_bits`` differing bits.

    Null and blank texts have fingerprint zero and link like any other. Rows with
    a null id are left out. A repeated row gives a repeated result. Other columns are
    ignored; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs.where(F.col("doc_id").isNotNull()), words), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct_fingerprints")
    joined = connected_components(fingerprint_links(nodes, max_bits))
    named = (nodes.join(joined, nodes["rep"] == joined["node"], "left")
             .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without their near-duplicates: the smallest id of each component stays.
    Rows with a null id can't be told apart and all stay."""
    found = near_duplicates(docs)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
