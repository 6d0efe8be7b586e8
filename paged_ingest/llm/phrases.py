"""Phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted in a burst trie in every task: containers of counted phrases hang under a
shallow trie over word ids, a container that grows too large bursts into one per next part of
the id path, and when the trie fills up its largest subtree leaves as one sorted run. Spark merges the
runs by phrase, so that the phrases of a common first word are spread over tasks.

A phrase is as rare as its rarest part. So words are counted first, then pairs of frequent words, then
longer phrases whose pairs are all frequent. What is frequent reaches the tasks as a bitmap of hashes:
it only saves counting, and every count that matters is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paged_ingest.llm.bitmap import build_bitmap, test_bits
from paged_ingest.llm.common import hash_strings, mix, read_table, release_memory, stored, text_slices, word_hashes

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
# A shorter phrase goes if a longer one around it has at least 4/5 of its count.
COVERED = (4, 5)
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
# Bytes of text that a task works on at once.
SLICE = 1_000_000
# The bitmap has 16 bits for each frequent item, within these sizes (as powers of two).
BITMAP_BITS = (20, 30)

SEPARATORS, BLANKS = b".,;:!?\n\v\f\r", b" \t"


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    kind = np.zeros(256, np.uint8)
    kind[list(BLANKS)] = 1
    kind[list(SEPARATORS)] = 2
    return lower, kind


LOWER, KIND = _byte_kinds()


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words of all texts in order, with the text and the piece (a number that changes
    at every separator and text) each is in."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    kind = KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = (offsets - offsets[0])[:-1]
    edges = edges[edges < len(data)]
    begins[edges] |= inside[edges]
    starts = np.flatnonzero(begins)
    letters = LOWER[data[inside]]
    at = (np.cumsum(inside) - 1)[starts]
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(at, len(letters)).astype(np.int64)), pa.py_buffer(letters))
    text = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
    return words, text, np.cumsum(kind == 2)[starts] + text


def word_ids(words: pa.Array, text: np.ndarray, langs: pa.Array) -> np.ndarray:
    """64-bit ids of words, different for the same word in another language."""
    return mix(word_hashes(words) ^ mix(hash_strings(langs))[text]) if len(words) else np.empty(0, np.uint64)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


class PhraseTrie:
    """Counts rows of LONGEST word ids (0 for no word), within a bounded number of held rows."""

    def __init__(self, held: int = 1_000_000, burst: int = 100_000):
        self.held, self.burst = held, burst
        self.children: dict[int, _Node] = {}
        self.size = 0

    def add(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count phrases; yields the sorted runs that had to leave."""
        for key, part in _by_path(phrases, 0):
            node = self.children.setdefault(key, _Node(1))
            self.size += node.add(part, np.ones(len(part), np.int64), self.burst)
        while self.size > self.held:
            largest = max(self.children, key=lambda k: self.children[k].size)
            node = self.children.pop(largest)
            self.size -= node.size
            yield from node.runs()

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for key in sorted(self.children):
            yield from self.children[key].runs()
        self.children, self.size = {}, 0


def _by_path(phrases: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows by the next step of the trie: six bits of the first word's id, then of the second's, ..."""
    if not len(phrases):
        return
    step = (phrases[:, depth % LONGEST] >> np.uint64(58 - 6 * (depth // LONGEST))) & np.uint64(63)
    order = np.argsort(step.astype(np.uint8), kind="stable")
    keys, starts = np.unique(step[order], return_index=True)
    for key, rows in zip(keys.tolist(), np.split(order, starts[1:]), strict=True):
        yield key, phrases[rows]


class _Node:
    """A container of counted phrases, or the inner node that it burst into."""

    def __init__(self, depth: int):
        self.depth, self.size = depth, 0
        self.loose: list[tuple[np.ndarray, np.ndarray]] = []
        self.children: dict[int, _Node] | None = None

    def add(self, phrases: np.ndarray, times: np.ndarray, burst: int) -> int:
        """Returns by how many rows the subtree grew."""
        before = self.size
        if self.children is not None:
            self._hand_down(phrases, times, burst)
        else:
            self.loose.append((phrases, times))
            self.size += len(phrases)
            if self.size > burst:
                phrases, times = self._counted()
                self.loose, self.size = [(phrases, times)], len(phrases)
                if self.size > burst // 2 and self.depth < 2 * LONGEST:
                    self.loose, self.children = [], {}
                    self._hand_down(phrases, times, burst)
        return self.size - before

    def _hand_down(self, phrases: np.ndarray, times: np.ndarray, burst: int) -> None:
        rows = np.column_stack([phrases, times.astype(np.uint64)])
        for key, part in _by_path(rows, self.depth):
            child = self.children.setdefault(key, _Node(self.depth + 1))
            child.add(part[:, :LONGEST], part[:, LONGEST].astype(np.int64), burst)
        self.size = sum(c.size for c in self.children.values())

    def _counted(self) -> tuple[np.ndarray, np.ndarray]:
        phrases = np.concatenate([p for p, _ in self.loose])
        times = np.concatenate([t for _, t in self.loose])
        key = phrases[:, 0]
        for column in range(1, LONGEST):
            key = pair_ids(key, phrases[:, column])
        _, first, back = np.unique(key, return_index=True, return_inverse=True)
        return phrases[first], np.bincount(back, times).astype(np.int64)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.children is None:
            yield self._counted()
        else:
            for key in sorted(self.children):
                yield from self.children[key].runs()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``id`` and ``n`` of every word of every language."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"]
            for first, texts in text_slices(batch["text"], SLICE):
                words, text, _ = split_pieces(texts)
                if not len(words):
                    continue
                own = langs.slice(first, len(texts))
                counted = pa.table({"lang": own.take(pa.array(text)), "word": words,
                                    "id": word_ids(words, text, _filled(own)).view(np.int64)}).group_by(
                    ["lang", "word", "id"]).aggregate([([], "count_all")])
                yield from (counted.select(["lang", "word", "id", "count_all"])
                            .rename_columns(["lang", "word", "id", "n"])
                            .cast(pa.schema([("lang", pa.string()), ("word", pa.string()), ("id", pa.int64()),
                                             ("n", pa.int64())])).combine_chunks().to_batches())

    return (_texts(docs).mapInArrow(work, "lang string, word string, id bigint, n bigint")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def _filled(langs: pa.Array) -> pa.Array:
    """Language names that can be hashed: hashing wants no empty strings."""
    return pa.array(["=" + x for x in langs.to_pylist()], pa.large_string())


class _Frequent:
    """A bitmap of the hashed ids of frequent items; absent ones are seldom taken for frequent."""

    def __init__(self, ids: DataFrame):
        most = ids.count()
        self.bits = min(max(int(16 * most).bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])
        shift = 64 - self.bits
        self.shared = ids.sparkSession.sparkContext.broadcast(
            build_bitmap(ids.select(F.shiftrightunsigned("id", shift).alias("at")), self.bits))

    def test(self, ids: np.ndarray) -> np.ndarray:
        return test_bits(self.shared.value, ids >> np.uint64(64 - self.bits))


def _runs(docs: DataFrame, words: _Frequent, pairs: _Frequent | None) -> DataFrame:
    """Counted phrases: pairs of frequent words, or the longer phrases made of frequent pairs."""
    def phrases(ids: np.ndarray, piece: np.ndarray) -> Iterator[np.ndarray]:
        known = words.test(ids)
        paired = known[:-1] & known[1:] & (piece[:-1] == piece[1:])
        if pairs is not None:
            at = np.flatnonzero(paired)
            paired[at] = pairs.test(pair_ids(ids[at], ids[at + 1]))
        for size in (2,) if pairs is None else range(3, LONGEST + 1):
            whole = paired[:max(len(ids) - size + 1, 0)].copy()
            for step in range(1, size - 1):
                whole &= paired[step:step + len(whole)]
            at = np.flatnonzero(whole)
            rows = np.zeros((len(at), LONGEST), np.uint64)
            for column in range(size):
                rows[:, column] = ids[at + column]
            yield rows

    def run(counted: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        rows, times = counted
        return pa.RecordBatch.from_pydict(
            {f"w{c + 1}": np.ascontiguousarray(rows[:, c]).view(np.int64) for c in range(LONGEST)} | {"a": times})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for first, texts in text_slices(batch["text"], SLICE):
                found, text, piece = split_pieces(texts)
                if len(found) > 1:
                    ids = word_ids(found, text, _filled(batch["lang"].slice(first, len(texts))))
                    for rows in phrases(ids, piece):
                        yield from map(run, trie.add(rows))
        yield from map(run, trie.drain())
        release_memory()

    columns = [f"w{c + 1}" for c in range(LONGEST)]
    return (_texts(docs).mapInArrow(work, ", ".join(f"{c} bigint" for c in columns) + ", a bigint")
            .groupBy(*columns).agg(F.sum("a").alias("a")))


def _with_pair_id(pairs: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch[c].to_numpy().view(np.uint64) for c in ("w1", "w2"))
            yield pa.RecordBatch.from_pydict({"id": pair_ids(one, two).view(np.int64)})

    return pairs.select("w1", "w2").mapInArrow(work, "id bigint")


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``ids`` (of two to LONGEST words) and ``a``, the count, of all phrases that occur ``least`` times."""
    known = _Frequent(words.where(F.col("n") >= least).select("id"))
    pairs = stored(_runs(docs, known, None).where(F.col("a") >= least), "word_pairs")
    longer = _runs(docs, known, _Frequent(_with_pair_id(pairs))).where(F.col("a") >= least)
    ids = F.filter(F.array(*[f"w{c + 1}" for c in range(LONGEST)]), lambda x: x != 0)
    return pairs.union(longer).select(ids.alias("ids"), "a")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with its worst cut: ``l`` and ``r``, the counts of the two sides, and ``score``."""
    counts = phrases.union(words.select(F.array("id"), "n")).select(F.col("ids").alias("part"), F.col("a").alias("f"))
    size = F.size("ids")
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn(
        "right", F.slice("ids", F.col("k") + 1, size - F.col("k")))
    sided = (cuts.join(counts.select(F.col("part").alias("left"), F.col("f").alias("l")), "left")
             .join(counts.select(F.col("part").alias("right"), F.col("f").alias("r")), "right"))
    # Decimals, because the scaled count can pass 64 bits.
    score = F.expr(f"(cast(a as decimal(20)) * {SCORE_SCALE}) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    worst = sided.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("w"))
    return worst.select("ids", "a", "w.l", "w.r", "w.score")


def _standing_alone(phrases: DataFrame) -> DataFrame:
    """Phrases without those that mostly occur inside one longer phrase."""
    size = F.size("ids")
    inner = (phrases.where(size > 2).select("ids", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
             .select("ids", "a", "k", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("at"))
             .groupBy(F.slice("ids", F.col("at"), F.col("k")).alias("ids")).agg(F.max("a").alias("around")))
    least, of = COVERED
    return phrases.join(inner, "ids", "left").where(
        F.col("around").isNull() | (F.col("around") * of < F.col("a") * least)).select("ids", "a")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the two sides of its worst cut, the language's words ``n``, and ``score``.

    Words are runs without spaces and tabs, lower-cased in A-Z; phrases don't cross the punctuation
    marks .,;:!? and line breaks. A null language is 'und', null and empty texts hold no words, and
    repeated rows count each. Equal scores are ordered by count, then by phrase. Other columns
    are ignored; an empty table gives an empty result.
    """
    words = stored(count_words(docs), "words")
    phrases = stored(frequent_phrases(docs, words, least), "phrases")
    rated = _scored(phrases, words.where(F.col("n") >= least)).join(_standing_alone(phrases), ["ids", "a"], "left_semi")
    names = words.where(F.col("n") >= least).select("id", "lang", "word")
    placed = rated.join(names.select(F.col("id").alias("w1"), "lang"), F.get("ids", F.lit(0)) == F.col("w1"))
    order = [F.desc("score"), F.desc("a")]
    leading = stored(placed.withColumn("_rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                     .where(F.col("_rank") <= top).drop("_rank", "w1"), "leading_phrases")
    spelled = (leading.select("ids", F.posexplode("ids").alias("at", "id"))
               .join(names.select("id", "word"), "id").groupBy("ids")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                             lambda x: x["word"]), " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = leading.join(spelled, "ids").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("bigint"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of each language in all documents of a folder."""
    return collocations(read_table(spark, folder, "documents"))
