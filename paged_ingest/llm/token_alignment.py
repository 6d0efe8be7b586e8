"""Align the tokens of two tokenizers over the same texts.

Every document is encoded twice: by a byte-level BPE vocabulary (A) and by a piece model
(B). Tokens of A and B are linked where their byte ranges overlap, and the texts are
cut wherever tokens of both end together.

Documents are merged in lockstep. One state vector holds an A and a B pointer for every
document of a batch; each step links the two tokens under the pointers of all documents at
once, moves the pointer of the token that ends first (or both, at a cut), and drops the
documents that are finished. Long documents enter as several stretches that start at a cut, so a
batch takes few steps however long its texts are.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.byte_tokens import ODD_SPACES, ByteTokens
from paged_ingest.llm.common import read_table, release_memory, stored, text_slices

STRETCH = 512
SPACE_MARK = "▁"


@dataclass
class Merged:
    """Links (positions of A and B tokens) and where groups end, over a whole batch."""
    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray


def stretch_starts(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray,
                   stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """First tokens (of A, of B) of the stretches that documents are merged in: each document's
    start, and about every ``stretch`` A tokens the next place where A and B end together.
    Offsets of bytes run on over the whole batch."""
    sizes = np.diff(bounds_a)
    more = (sizes - 1) // stretch
    document = np.repeat(np.arange(len(sizes)), np.maximum(more, 0))
    nth = np.arange(len(document)) - np.searchsorted(document, document)
    at, last = bounds_a[document] + (nth + 1) * stretch - 1, bounds_a[document + 1] - 1
    found = []
    while len(at):
        shared = ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at]
        found.append(at[shared & (at < last)])
        open_ = ~shared & (at < last)
        at, last = at[open_] + 1, last[open_]
    starts_a = np.unique(np.concatenate([bounds_a[:-1][sizes > 0], *[f + 1 for f in found]])).astype(np.int64)
    before = np.append(0, ends_a)[starts_a]
    return starts_a, np.searchsorted(ends_b, before, side="right")


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray,
                      stretch: int = STRETCH) -> Merged:
    """Merge the tokens of all documents of a batch at once. ``ends_a`` and ``ends_b`` are the byte
    offsets at which tokens end, running on over the batch; both sides of a document cover
    the same bytes. ``bounds_a``: where each document's A tokens start, plus the end."""
    i, j = stretch_starts(ends_a, ends_b, bounds_a, stretch)
    stop = np.append(i[1:], len(ends_a))
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(i):
        links_a.append(i)
        links_b.append(j)
        end_a, end_b = ends_a[i], ends_b[j]
        cut = end_a == end_b
        cuts_a.append(i[cut])
        cuts_b.append(j[cut])
        i = i + (end_a <= end_b)
        j = j + (end_b <= end_a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    none = np.empty(0, np.int64)
    return Merged(*(np.concatenate([none, *x]).astype(np.int64) for x in (links_a, links_b, cuts_a, cuts_b)))


class Strings:
    """A table of byte strings, laid end to end for any sequence of their numbers."""

    def __init__(self, values: list[bytes]):
        self.table = pa.array(values, pa.large_binary())

    def laid_out(self, numbers: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """Offsets of the strings (one more than there are) and their bytes."""
        taken = self.table.take(pa.array(numbers))
        if isinstance(taken, pa.ChunkedArray):
            taken = taken.combine_chunks()
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
        return offsets, memoryview(taken.buffers()[2] or b"").cast("B")


class Aligner:
    """Both tokenizers with what their tokens stand for. Texts that look like special tokens
    are plain text."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a = ByteTokens(byte_definition)
        self.a.special = ()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.size_a, self.size_b = self.a.encoding.n_vocab, self.b.get_piece_size()
        known = set(self.a.encoding.token_byte_values())
        self.bytes_a = Strings([self.a.encoding.decode_single_token_bytes(i) if i < len(known) else b""
                                for i in range(self.size_a)])
        self.bytes_b = Strings([self._piece(i) for i in range(self.size_b)])
        ids = [str(i).encode() for i in range(max(self.size_a, self.size_b))]
        # Each id is written with what follows it: ',' within a side, '|' after A's, ';' after B's.
        self.written = Strings([x + mark for mark in (b",", b"|", b";") for x in ids])

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def encode(self, text: str) -> np.ndarray:
        """A's ids of a space and the text."""
        if ODD_SPACES.search(text):
            return np.frombuffer(self.a.ids(" " + text), np.uint32)
        return np.frombuffer(b"".join(map(self.a.__getitem__, text.split(" "))), np.uint32)

    def align(self, texts: list[str]) -> tuple[dict[str, list | np.ndarray], np.ndarray, np.ndarray]:
        """Columns of counts for the texts, and for every link its text and its pair of ids."""
        n = len(texts)
        a = [self.encode(t) if t else np.empty(0, np.uint32) for t in texts]
        b = [np.asarray(x, np.int32) for x in self.b.encode(texts, num_threads=1)] if n else []
        sides = []
        for ids, strings in ((a, self.bytes_a), (b, self.bytes_b)):
            bounds = np.cumsum([0, *map(len, ids)])
            offsets, data = strings.laid_out(np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int64))
            sides.append((offsets[bounds], data))
        for k, text in enumerate(texts):
            want = b" " + text.encode() if text else b""
            if not text or any(data[at[k]:at[k + 1]] != want for at, data in sides):
                a[k], b[k] = a[k][:0], b[k][:0]
        bounds_a, bounds_b = np.cumsum([0, *map(len, a)]), np.cumsum([0, *map(len, b)])
        a, b = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (a, b))
        ends_a, ends_b = self.bytes_a.laid_out(a)[0][1:], self.bytes_b.laid_out(b)[0][1:]
        merged = merge_in_lockstep(ends_a, ends_b, bounds_a)
        text_of = np.searchsorted(bounds_a, merged.a, side="right") - 1
        digests, groups = self._groups(a, b, bounds_a, bounds_b, merged)
        columns = {"n_a": np.diff(bounds_a), "n_b": np.diff(bounds_b), "n_groups": groups,
                   "n_links": np.bincount(text_of, minlength=n), "groups_sha256": digests}
        return columns, text_of, a[merged.a] * self.size_b + b[merged.b]

    def _groups(self, a, b, bounds_a, bounds_b, merged) -> tuple[list[str], np.ndarray]:
        """Per text the digest of its written groups and their number."""
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[merged.ends_a], last_b[merged.ends_b] = True, True
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        wide = max(self.size_a, self.size_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, stop_b)[group_a]] = a + wide * last_a
        order[np.arange(len(b)) + stop_a[group_b]] = b + 2 * wide * last_b
        offsets, data = self.written.laid_out(order)
        at = offsets[bounds_a + bounds_b]
        digests = [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else ""
                   for x, y in zip(at[:-1], at[1:], strict=True)]
        counts = np.diff(np.searchsorted(stop_a, bounds_a, side="right"))
        return digests, counts


_LOADED: dict[int, Aligner] = {}


def _loaded(definition: str, model: bytes) -> Aligner:
    key = hash((definition, model))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(definition, model)
    return _LOADED[key]


ALIGNED = ("batch bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, linked binary, pairs array<bigint>, times array<bigint>")


def _aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Rows per document with its links as numbers into its batch's list of distinct id pairs, and a row
    per batch with that list."""
    sc = docs.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = sc.broadcast((f.read(), g.read()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _loaded(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                number += 1
                columns, text_of, pair = aligner.align(texts.to_pylist())
                pairs, index, times = np.unique(pair, return_inverse=True, return_counts=True)
                index = index.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
                index = index[np.argsort(text_of, kind="stable")]
                cut = np.cumsum([0, *columns["n_links"]])
                many, wide = len(texts), index.itemsize
                data = index.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "batch": np.full(many, number), "doc_id": batch["doc_id"].slice(first, many), **columns,
                    "linked": pa.array([data[x * wide:y * wide] for x, y in zip(cut[:-1], cut[1:], strict=True)],
                                       pa.binary()),
                    "pairs": pa.nulls(many, pa.list_(pa.int64())), "times": pa.nulls(many, pa.list_(pa.int64()))})
                yield pa.RecordBatch.from_pydict({
                    "batch": [number], "doc_id": pa.nulls(1, pa.int64()),
                    **{c: pa.nulls(1, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")},
                    "groups_sha256": pa.nulls(1, pa.string()), "linked": pa.nulls(1, pa.binary()),
                    "pairs": pa.array([pairs], pa.list_(pa.int64())), "times": pa.array([times], pa.list_(pa.int64()))})
        aligner.a.clear()
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(work, ALIGNED)


def _summed(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up what the documents of one batch link, from the counts of its pairs."""
    pairs = pairs.sort_by("pair")
    count, best = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    wide = np.uint16 if len(count) <= 1 << 16 else np.uint32
    sums, bests = [], []
    for linked in documents["linked"].to_pylist():
        at = np.frombuffer(linked, wide)
        sums.append(int(count[at].sum()))
        bests.append(int(best[at].sum()))
    return documents.drop_columns(["batch", "linked"]).append_column(
        "n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Per document how the tokens of the two vocabularies correspond.

    ``n_a``, ``n_b``: tokens of a space and the text; ``n_groups``: stretches between places where
    both end; ``n_links``: overlapping token pairs; ``n_best``: links whose id pair is the
    commonest of its B id in the whole table (ties included); ``count_sum``: how often the
    linked id pairs are linked in the table, summed over links; ``groups_sha256``: digest of the
    groups' ids.

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged, have no tokens:
    zeros and an empty digest. Repeated rows and rows without ``doc_id`` are aligned each.
    Other columns are ignored; an empty table gives an empty result. The files default to
    those in the folder named by TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    found = stored(_aligned(docs, byte_file or os.path.join(folder, "byte_bpe_50k.json"),
                            piece_file or os.path.join(folder, "piece_bpe_32k.model")), "aligned")
    listed = stored(found.where("pairs is not null")
                    .select(F.col("batch").alias("of_batch"), F.explode(F.arrays_zip("pairs", "times")).alias("p"))
                    .select("of_batch", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")), "batch_pairs")
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        size_b = sentencepiece.SentencePieceProcessor(model_proto=f.read()).get_piece_size()
    counts = stored(listed.groupBy("pair").agg(F.sum("times").alias("count")), "pair_counts")
    piece = F.pmod("pair", F.lit(size_b)).alias("piece")
    most = counts.groupBy(piece).agg(F.max("count").alias("most"))
    rated = (counts.select("pair", "count", piece).join(most, "piece")
             .select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best")))
    told = listed.select("of_batch", "pair").join(rated, "pair").select("of_batch", "pair", "count", "best")
    return (found.where("pairs is null").drop("pairs", "times").groupBy("batch")
            .cogroup(told.groupBy("of_batch"))
            .applyInArrow(_summed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                   "groups_sha256 string, n_best bigint, count_sum bigint")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents of a folder."""
    return align_tokens(read_table(spark, folder, "documents"))
