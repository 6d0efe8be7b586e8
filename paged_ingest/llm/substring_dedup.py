"""Remove word sequences that already occur earlier in the corpus.

A window of 20 words is a repeat if the same words start earlier (in a document with a
smaller id, or earlier in the same one). Words covered by a repeat are removed.

Comparing every window would shuffle the corpus several times over, so recompression comes
first. In each round, runs of two equal symbols and pairs of a left and a right symbol get
one new symbol, named by a hash of what it stands for. The name is the same wherever the
words are, in any task, and so are the cuts between symbols, save near the ends of a
repeat. Each window is represented by the cut with the smallest symbol in its middle, and
consecutive windows with one representative form a unit. Units that are equal as a whole are
settled at once. Single windows are compared (by a 96-bit hash) only in units that share
the words around their cut with a different unit, as at the ends of a repeat.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paged_ingest.llm.bitmap import build_bitmap, test_bits
from paged_ingest.llm.common import mix, read_table, split_words, stored, text_slices, word_hashes

WINDOW = 20
ROUNDS = 2
# A cut after ROUNDS rounds depends on this many words on either side.
REACH = sum(2 ** r for r in range(1, ROUNDS + 1))
ID_BITS = 27
DIGEST = "n_words bigint, n_removed bigint, kept_sha256 string"
_MANY = np.uint64(0xD1342543DE82EF95)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

# The windows of a document that occur earlier.
SPANS = "_repeated_windows"


def compress(symbols: np.ndarray, docs: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: name runs of two and left-right pairs; (new symbols, their old indexes)."""
    n = len(symbols)
    together = np.zeros(n + 1, bool)
    together[1:n] = docs[1:] == docs[:-1]
    equal = np.zeros(n + 2, bool)                      # equal[i + 1]: i and i + 1 are the same
    equal[1:n] = together[1:n] & (symbols[1:] == symbols[:-1])
    run = equal[1:-1] & ~equal[:-2] & ~equal[2:]       # exactly two
    alone = ~equal[1:-1] & ~equal[:-2]
    right = (mix(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
    pair = np.zeros(n, bool)
    pair[:-1] = together[1:n] & alone[:-1] & alone[1:] & ~right[:-1] & right[1:]
    first = np.flatnonzero(run | pair)
    named = symbols.copy()
    named[first] = mix(symbols[first] * _MANY + symbols[first + 1] + np.uint64(turn))
    keep = np.ones(n, bool)
    keep[first + 1] = False
    return named[keep], np.flatnonzero(keep)


def rolling(hashes: np.ndarray, width: int, factor: np.uint64 = _MANY) -> np.ndarray:
    """Hash of the ``width`` words that start at each position (the last ones wrap)."""
    out = np.zeros_like(hashes)
    for i in range(width):
        out = out * factor + np.roll(hashes, -i)
    return mix(out)


def representatives(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of consecutive windows with one representative cut: a key of the words
    around the cut, and the first and last window (as word indexes)."""
    n = len(hashes)
    windows = np.flatnonzero(docs[:n - WINDOW + 1] == docs[WINDOW - 1:]) if n >= WINDOW else np.empty(0, np.int64)
    if not len(windows):
        return np.empty(0, np.uint64), windows, windows
    symbols, place, owner = hashes, np.arange(n), docs
    for turn in range(1, ROUNDS + 1):
        symbols, kept = compress(symbols, owner, turn)
        place, owner = place[kept], owner[kept]
    names = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    names[place] = mix(symbols) >> np.uint64(1)
    low, cut = names, np.arange(n)
    at, span = 1, WINDOW - 2 * REACH
    while at < span:                                   # minimum of the middle, leftmost of equals
        step = min(at, span - at)
        other, where = np.roll(low, -step), np.roll(cut, -step)
        low, cut = np.where(other < low, other, low), np.where(other < low, where, cut)
        at += step
    cut = cut[windows + REACH]
    new = np.flatnonzero(np.append(True, (np.diff(cut) != 0) | (np.diff(windows) != 1)))
    around = rolling(hashes, 2 * REACH)
    return around[cut[new] - REACH], windows[new], windows[np.append(new[1:], len(windows)) - 1]


def later_of_equals(docs: np.ndarray, at: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which rows have a row with equal keys at an earlier (document, position)."""
    order = np.lexsort((at, docs, *keys))
    fresh = np.ones(len(at), bool)
    fresh[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
    later = np.empty(len(at), bool)
    later[order] = (docs[order] != docs[first]) | (at[order] != at[first])
    return later


def _units(docs: DataFrame) -> DataFrame:
    """Units of windows (``low`` to ``high``) that have an equal unit earlier (``later``), or
    that must be compared window by window."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, texts in text_slices(batch["text"]):
                words, rows = split_words(texts)
                hashes = word_hashes(words)
                starts = np.searchsorted(rows, np.arange(len(texts)))
                keys, low, high = representatives(hashes, rows)
                whole = rolling(hashes, WINDOW)
                unit = (mix(whole[low] * _MANY + whole[high]) >> np.uint64(32)).astype(np.uint32)
                doc = ids[first + rows[low]]
                low, high = low - starts[rows[low]], high - starts[rows[low]]
                yield pa.RecordBatch.from_pydict({
                    "key": keys.view(np.int64), "unit": unit.view(np.int32), "doc_id": doc,
                    "low": low.astype(np.int32), "high": high.astype(np.int32),
                    "later": later_of_equals(doc, low, unit, keys)})

    seen = stored(docs.mapInArrow(
        work, "key bigint, unit int, doc_id bigint, low int, high int, later boolean"), "window_units")
    # Later units of a slice are settled; the first of each goes on.
    around, order = Window.partitionBy("key"), Window.partitionBy("key", "unit").orderBy("doc_id", "low")
    judged = (seen.where("not later").drop("later")
              .withColumn("_mixed", F.min("unit").over(around) != F.max("unit").over(around))
              .withColumn("later", F.rank().over(order) > 1).where("_mixed or later"))
    names = ["doc_id", "low", "high", "later"]
    return stored(judged.select(names), "judged_units").union(seen.where("later").select(names))


def _id_bit(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) >> np.uint64(64 - ID_BITS)).astype(np.int64)


def _split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents that may be among ``ids``, the others), without a shuffle of texts: a
    fixed-size bitmap of hashed ids is broadcast. Doubtful ones go to the first part."""
    def spot(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(_id_bit(column.to_numpy(zero_copy_only=False)))

    bits = build_bitmap(ids.select(F.arrow_udf(spot, "bigint")("doc_id")), ID_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def maybe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(test_bits(shared.value, _id_bit(column.to_numpy(zero_copy_only=False))))

    marked = docs.withColumn("_maybe", F.arrow_udf(maybe, "boolean")("doc_id"))
    return marked.where("_maybe").drop("_maybe"), marked.where("not _maybe").drop("_maybe")


def _later_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, at) of the listed windows of documents that also start earlier."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, texts in text_slices(batch["text"]):
                words, rows = split_words(texts)
                hashes = word_hashes(words)
                starts = np.searchsorted(rows, np.arange(len(texts)))
                spans = batch[SPANS].slice(first, len(texts))
                flat = spans.flatten()
                low, high = (pc.struct_field(flat, k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                doc = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy(zero_copy_only=False))
                many = high - low + 1
                at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                doc = np.repeat(doc, many)
                where = starts[doc] + at
                one, two = rolling(hashes, WINDOW)[where], rolling(hashes, WINDOW, np.uint64(0xA0761D6478BD642F))[where]
                doc = ids[first + doc]
                yield pa.RecordBatch.from_pydict({
                    "one": one.view(np.int64), "two": (two >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "doc_id": doc, "at": at.astype(np.int32),
                    "later": later_of_equals(doc, at, two, one)})

    seen = stored(docs.mapInArrow(work, "one bigint, two int, doc_id bigint, at int, later boolean"), "windows")
    order = Window.partitionBy("one", "two").orderBy("doc_id", "at")
    later = seen.where("not later").withColumn("_rank", F.rank().over(order)).where("_rank > 1")
    return later.select("doc_id", "at").union(seen.where("later").select("doc_id", "at"))


def repeated_words(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents that may lose words, with their repeated windows as an array SPANS of
    ``low`` and ``high``; the other documents)."""
    texts, span = docs.select("doc_id", "text"), F.collect_list(F.struct("low", "high")).alias(SPANS)
    units = _units(texts)
    unsure = stored(units.where("not later").groupBy("doc_id").agg(span), "unsure_windows")
    some, _ = _split_by_id(texts, unsure.select("doc_id"))
    single = _later_windows(some.join(unsure, "doc_id")).select("doc_id", F.col("at").alias("low"), F.col("at").alias("high"))
    repeats = stored(units.where("later").select("doc_id", "low", "high").union(single)
                     .groupBy("doc_id").agg(span), "repeated_windows")
    touched, clean = _split_by_id(docs, repeats.select("doc_id"))
    return touched.join(repeats, "doc_id", "left"), clean


def _kept(n: int, spans: pa.Scalar) -> np.ndarray:
    """Which of a text's n words stay."""
    if not spans.is_valid:
        return np.ones(n, bool)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, spans.values.field("low").to_numpy(), 1)
    np.add.at(change, spans.values.field("high").to_numpy() + WINDOW, -1)
    return np.cumsum(change)[:n] == 0


def _digests(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for t, found in zip(text.cast(pa.binary()).to_pylist(), spans, strict=True):
        words = (t or b"").split()
        kept = words if not found.is_valid else [w for w, k in zip(words, _kept(len(words), found), strict=True) if k]
        rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    names = ["n_words", "n_removed", "kept_sha256"]
    return pa.array([dict(zip(names, r, strict=True)) for r in rows], pa.struct(
        [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for t, found in zip(text.to_pylist(), spans, strict=True):
        if t is not None and found.is_valid:
            words = list(_WORD.finditer(t))
            ends = [w.start() for w in words[1:]] + [len(t)]
            keep = _kept(len(words), found)
            t = "".join(t[w.start():e] for w, e, k in zip(words, ends, keep, strict=True) if k)
        out.append(t)
    return pa.array(out, pa.string())


def removal_digest(docs: DataFrame) -> DataFrame:
    """Per document how many words it has and loses, and the SHA-256 of the kept words.

    A null text has no words. Rows with a null id are left out. Rows that share an id
    count as one document. Other columns are ignored; an empty table gives an
    empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    touched, clean = repeated_words(docs)
    both = touched.unionByName(clean, allowMissingColumns=True)
    return both.withColumn("_told", F.arrow_udf(_digests, DIGEST)("text", SPANS)).select("doc_id", "_told.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The same documents with repeated words cut from ``text`` and ``n_chars``, if there, renewed;
    documents that lose all their words are dropped, and white space beside kept words stays.
    Rows with a null id have no place in the order of documents and stay as they are."""
    touched, clean = repeated_words(docs.where("doc_id is not null"))
    cut = touched.withColumn("text", F.arrow_udf(_cut, "string")("text", SPANS))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col(SPANS).isNull() | F.col("text").isNull() | (F.col("text") != "")).select(*docs.columns).union(clean.select(*docs.columns)).union(
        docs.where("doc_id is null"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated word sequences in all documents of a folder."""
    return removal_digest(read_table(spark, folder, "documents"))
