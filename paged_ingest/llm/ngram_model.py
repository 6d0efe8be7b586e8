"""Score texts by a word bigram model held in a log-frequency Bloom filter.

Counts come from all training documents and cover every word and every bigram. Bigrams are
kept in a Bloom filter by the logarithm of their count: a bigram of level q is stored with
1, 2, ... q, and probing until the first miss gives the level back. Absolute discounting passes
the mass that a word's bigrams don't use to the single-word probabilities.

The filter consists of segments, each sized by the bigrams it holds. Segments and word counts
are broadcast in parts of bounded size; a worker that needs several has one in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.common import hash_strings, mix, read_table, split_words, stored, text_slices
from paged_ingest.llm.letters import find

SEGMENT_TOKENS = 1 << 18          # training tokens for each segment of the filter, about
SPREAD = np.uint64(15)            # bigrams of one first word lie in up to SPREAD + 1 segments
ROOM = 14                         # filter bits for each stored level of a bigram
PART_BYTES = 64_000_000
PART_WORDS = 3_000_000
PROBES = 5
LEVELS = 40
DISCOUNT = 0.75
SMOOTHING = 0.1
END = np.uint64(1)                # the hash that stands for the end of a text
_MANY = np.uint64(0xD1342543DE82EF95)


@dataclass
class BigramModel:
    segment_bits: int             # there are 2**segment_bits segments
    part_bits: int                # in 2**part_bits parts
    parts: list[Broadcast]        # of each: filter bytes, and by segment the first bit and the size
    tokens: int
    vocabulary: int

    def single(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.vocabulary + 1))

    def levels(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Stored level of each bigram (0: none), by repeated membership probes."""
        segment, key = segments(before, words, self.segment_bits), bigram_keys(before, words)
        found, part = np.zeros(len(key), np.int64), segment >> (self.segment_bits - self.part_bits)
        for number, (bits, first, size) in enumerate(opened(self.parts)):
            left = np.flatnonzero(part == number)
            inner = segment & ((1 << (self.segment_bits - self.part_bits)) - 1)
            left = left[size[inner[left]] > 0]
            for level in range(1, LEVELS + 1):
                for probe in range(PROBES):
                    at = first[inner[left]] + spots(key[left], level, probe, size[inner[left]])
                    left = left[(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)]
                found[left] = level
                if not len(left):
                    break
        return found


def opened(parts: list[Broadcast]) -> Iterator[tuple[np.ndarray, ...]]:
    """The values of broadcast parts. A single one stays in memory; of several, each is read
    again when its turn comes, so that memory doesn't grow with their number."""
    for part in parts:
        yield part.value if len(parts) == 1 else part.load_from_path(part._path)


def segments(before: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    """The filter segment of each bigram, from the hashes of its words."""
    return (mix(before * _MANY + (words >> np.uint64(32) & SPREAD)) >> np.uint64(64 - bits)).astype(np.int64)


def bigram_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _MANY + (words >> np.uint64(32)))


def spots(keys: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """The bit, in a segment of ``size`` bits, of each bigram at a level for one of the probes."""
    seed = np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    return ((mix(keys ^ seed) >> np.uint64(32)) * np.asarray(size).astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def level_count(level: np.ndarray) -> np.ndarray:
    """Smallest count of a level; each level doubles it."""
    return 2.0 ** (level - 1)


def codes_before(codes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Code of the token before each one; a text starts after the end of another."""
    before = np.roll(codes, 1)
    before[np.append(True, last[:-1])] = codes[-1]
    return before


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of distinct tokens, code of every token, text of every token, whether it is
    the text's end). A-Z are lower-cased."""
    words, rows = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    hashes = np.append(hash_strings(coded.dictionary) | np.uint64(2), END)
    ends = np.searchsorted(rows, np.arange(len(texts)), side="right")
    codes = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, len(hashes) - 1)
    return hashes, codes, np.insert(rows, ends, np.arange(len(texts))), codes == len(hashes) - 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            hashes, codes, _, _ = tokens_of(texts)
            counts = np.bincount(codes, minlength=len(hashes))
            yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "n": counts})


def _segment(table: pa.Table) -> pa.Table:
    """Count the bigrams of one segment and fill its part of the filter; ``used`` is the mass that
    the bigrams take from each first word, in counts."""
    before, word, n = (table[c].combine_chunks().flatten().to_numpy() for c in ("before", "word", "n"))
    before = before.view(np.uint64)
    keys, first, back = np.unique(bigram_keys(before, word.view(np.uint32).astype(np.uint64) << np.uint64(32)),
                                  return_index=True, return_inverse=True)
    level = np.minimum(np.floor(np.log2(np.bincount(back, n)) + 1e-9).astype(np.int64) + 1, LEVELS)
    size = -(-int(level.sum()) * ROOM // 64) * 64
    bits = np.zeros(size, np.uint8)
    for at in range(1, level.max() + 1):
        for probe in range(PROBES):
            bits[spots(keys[level >= at], at, probe, size)] = 1
    words, of = np.unique(before[first], return_inverse=True)
    used = np.bincount(of, level_count(level) - DISCOUNT)
    return pa.table({"segment": table["segment"].slice(0, 1),
                     "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
                     "before": pa.array([words.view(np.int64)], pa.list_(pa.int64())),
                     "used": pa.array([used], pa.list_(pa.float64()))})


def fit(texts: DataFrame) -> tuple[BigramModel, DataFrame]:
    """The model of a table with a ``text`` column, and all its words by hash: ``word``, count
    ``n`` and ``unused``, the share of mass that the word's bigrams leave to single words."""
    spark, texts = texts.sparkSession, texts.select(F.col("text").cast("string"))
    counted = stored(texts.mapInArrow(_word_counts, "word bigint, n bigint")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    tokens, vocabulary = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    segment_bits = max(6, (tokens // SEGMENT_TOKENS).bit_length())

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch["text"]):
                hashes, codes, _, last = tokens_of(part)
                pair, n = np.unique(codes_before(codes, last) * len(hashes) + codes, return_counts=True)
                before, word = hashes[pair // len(hashes)], hashes[pair % len(hashes)]
                segment = segments(before, word, segment_bits)
                order = np.argsort(segment, kind="stable")
                own, starts = np.unique(segment[order], return_index=True)
                cut = np.append(starts, len(order)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "segment": own,
                    "before": pa.ListArray.from_arrays(cut, before[order].view(np.int64)),
                    "word": pa.ListArray.from_arrays(cut, (word[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    "n": pa.ListArray.from_arrays(cut, n[order].astype(np.int32))})

    built = stored(texts.mapInArrow(pairs, "segment bigint, before array<bigint>, word array<int>, n array<int>")
                   .groupBy("segment").applyInArrow(
                       _segment, "segment bigint, bits binary, before array<bigint>, used array<double>"), "bigram_filter")
    size = built.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0]
    part_bits = min(segment_bits, (size // PART_BYTES).bit_length())
    wide = 1 << (segment_bits - part_bits)
    parts = []
    for number in range(1 << part_bits):
        table = built.where(F.col("segment").between(number * wide, (number + 1) * wide - 1)).select("segment", "bits").toArrow()
        sizes, first = np.zeros(wide, np.int64), np.zeros(wide, np.int64)
        at, held = table["segment"].to_numpy() - number * wide, table["bits"].to_pylist()
        sizes[at] = [8 * len(b) for b in held]
        first[at] = np.cumsum(sizes[at]) - sizes[at]
        parts.append(spark.sparkContext.broadcast((np.frombuffer(b"".join(held), np.uint8), first, sizes)))
    used = (built.select(F.explode(F.arrays_zip("before", "used")).alias("of")).groupBy(F.col("of.before").alias("word"))
            .agg(F.sum("of.used").alias("used")))
    words = counted.join(used, "word", "left").select(
        "word", "n", (1 - F.coalesce("used", F.lit(0.0)) / F.col("n")).alias("unused"))
    return BigramModel(segment_bits, part_bits, parts, tokens, vocabulary), stored(words, "word_table")


def _broadcast_words(words: DataFrame, bits: int) -> list[Broadcast]:
    """Sorted hashes, counts and unused shares, in 2**bits parts by the first bits of the hash."""
    parts = []
    for number in range(1 << bits):
        own = words.where(F.shiftrightunsigned("word", 64 - bits) == number) if bits else words
        table = own.toArrow()
        keys = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        parts.append(words.sparkSession.sparkContext.broadcast(
            (keys[order], np.append(table["n"].to_numpy()[order], 0), np.append(table["unused"].to_numpy()[order], 1.0))))
    return parts


def score(docs: DataFrame, model: BigramModel, words: DataFrame) -> DataFrame:
    """Per document ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single
    words) and ``score`` (bigram model), both as log10 probability of the text.

    A null or empty text is its end alone. Rows that share an id each keep their own scores.
    With no training text, every token has the smoothed probability of an unseen one.
    """
    bits = (model.vocabulary // PART_WORDS).bit_length()
    tables = _broadcast_words(words, bits)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                hashes, codes, rows, last = tokens_of(texts)
                count, unused = np.zeros(len(hashes), np.int64), np.ones(len(hashes))
                part = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
                for number, (keys, counts, shares) in enumerate(opened(tables)):
                    own = np.flatnonzero(part == number)
                    at = find(keys, hashes[own])
                    count[own], unused[own] = counts[at], shares[at]
                single = model.single(count)
                pair, back = np.unique(codes_before(codes, last) * len(hashes) + codes, return_inverse=True)
                before, word = pair // len(hashes), pair % len(hashes)
                ratio = unused[before]
                both = np.flatnonzero((count[before] > 0) & (count[word] > 0))
                before, word = before[both], word[both]
                level = model.levels(hashes[before], hashes[word])
                ratio[both] += np.where(level > 0, (level_count(level) - DISCOUNT) / count[before] / single[word], 0)
                base = np.bincount(rows, np.log10(single)[codes], len(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "n_tokens": np.bincount(rows, minlength=len(texts)),
                    "n_known": np.bincount(rows, count[codes] > 0, len(texts)).astype(np.int64),
                    "train_tokens": np.full(len(texts), model.tokens, np.int64),
                    "base_score": base,
                    "score": base + np.bincount(rows, np.log10(ratio)[back], len(texts))})

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        work, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def left_out() -> F.Column:
    """A tenth of the documents, by a checksum of the id, isn't trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of all documents of a folder, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    return score(docs, *fit(docs.where(~left_out()))).withColumn("held_out", left_out()).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
