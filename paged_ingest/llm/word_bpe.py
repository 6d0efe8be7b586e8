"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them.

Tokens are first guessed by greedy longest match. A guess is what merging would give exactly
when every two neighbours, merged on their own, stay as they are; that is looked up for all
neighbours of a batch at once. Only words with a failing pair go through exact merging.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.byte_tokens import byte_alphabet
from paged_ingest.llm.common import read_table, text_slices
from paged_ingest.llm.letters import find

WORD_END = "</w>"
CACHED_CHUNKS = 800_000
END_ALONE = -1
GONE = -1


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordBpe:
    def __init__(self, definition: str):
        """``definition``: the tokenizer file's JSON text."""
        spec = json.loads(definition)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        merges = spec["model"]["merges"]
        self.rank = {self.vocab[a] << 20 | self.vocab[b]: i for i, (a, b) in enumerate(merges)}
        self.merged = [self.vocab[a + b] for a, b in merges]
        self.entries = ahocorasick.Automaton()      # a line break stands for the word's end
        for token, i in self.vocab.items():
            self.entries.add_word(token.replace(WORD_END, "\n"), i)
        self.entries.add_word("\n", END_ALONE)
        self.entries.make_automaton()
        self.tails: dict[int, list[int]] = {}       # an entry and the word's end, by entry
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = {b: c for c, b in byte_alphabet().items() if b != ord("\n")}
        self.pairs = np.empty(0, np.int64)          # neighbours checked so far, sorted
        self.stable = np.empty(0, bool)
        self.known: dict[str, tuple[int, bytes, bytes]] = {}    # tokens, their ids and texts, by run of text

    def merge(self, parts: list[int]) -> list[int]:
        """Apply merges in order of rank, leftmost first, until none is left."""
        rank, end = self.rank.get, len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting = [(r, i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a << 20 | b)) is not None]
        heapify(waiting)
        while waiting:
            low, i = heappop(waiting)
            j = after[i]
            if j == end or rank(parts[i] << 20 | parts[j]) != low:
                continue    # a neighbour was merged in the meantime
            parts[i], parts[j] = self.merged[low], GONE
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (r := rank(parts[i] << 20 | parts[j])) is not None:
                    heappush(waiting, (r, i))
            if (h := before[i]) >= 0 and (r := rank(parts[h] << 20 | parts[i])) is not None:
                heappush(waiting, (r, h))
        return [x for x in parts if x != GONE]

    def symbols(self, word: str) -> list[int]:
        """Single letters, the last one with the word's end."""
        end = word.endswith(WORD_END)
        letters = list(word[:-len(WORD_END)] if end else word)
        if end:
            letters[-1] += WORD_END
        return [self.vocab[x] for x in letters]

    def tail(self, entry: int) -> list[int]:
        """Longest vocabulary entries from the left for a word that ends in ``entry``,
        where no entry holds all of it and the word's end."""
        if entry not in self.tails:
            left, out = self.tokens[entry], []
            while left + WORD_END not in self.vocab:
                size = next(n for n in range(len(left) - 1, 0, -1) if left[:n] in self.vocab)
                out.append(self.vocab[left[:size]])
                left = left[size:]
            self.tails[entry] = [*out, self.vocab[left + WORD_END]]
        return self.tails[entry]

    def guess(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """Longest vocabulary entries from the left, and the word each belongs to, for
        words that each end in a line break."""
        found = np.array(list(self.entries.iter_long(lines)), np.int64).reshape(-1, 2)
        ends, ids = found[:, 0], found[:, 1]
        breaks = np.flatnonzero(np.frombuffer(lines.encode("utf-32-le"), np.uint32) == ord("\n"))
        alone = np.flatnonzero(ids == END_ALONE)
        tails = [self.tail(i) for i in ids[alone - 1].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[alone] = 0
        sizes[alone - 1] = [len(t) for t in tails]
        anew = np.zeros(len(ids), bool)
        anew[alone - 1] = True
        owner = np.repeat(np.searchsorted(breaks, ends), sizes)
        ids = np.repeat(ids, sizes)
        ids[np.repeat(anew, sizes)] = [i for t in tails for i in t]
        return ids, owner

    def learn(self, pairs: np.ndarray) -> None:
        """Find out for new neighbours whether merging leaves them as they are."""
        stable = np.empty(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            a, b = pair >> 20, pair & 0xFFFFF
            stable[i] = self.merge(self.symbols(self.tokens[a]) + self.symbols(self.tokens[b])) == [a, b]
        every = np.concatenate([self.pairs, pairs])
        order = np.argsort(every)
        self.pairs, self.stable = every[order], np.concatenate([self.stable, stable])[order]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words that hold no white space."""
        lines = "".join([f"{w}\n" for w in words]).encode().decode("latin-1").translate(self.letters)
        flat, owner = self.guess(lines)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs = flat[inner] << 20 | flat[inner + 1]
        distinct = np.unique(pairs)
        self.learn(distinct[find(self.pairs, distinct) == len(self.pairs)])
        wrong = owner[inner[~self.stable[find(self.pairs, pairs)]]] if len(pairs) else []
        cuts, ids = np.searchsorted(owner, np.arange(len(words) + 1)).tolist(), flat.tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        spelled = lines.split("\n")
        for i in np.unique(wrong):
            out[i] = self.merge(self.symbols(spelled[i] + WORD_END))
        return out

    def remember(self, chunks: list[str]) -> None:
        """Encode runs of text without ASCII white space and keep the results."""
        found = [self.pattern.findall(unicodedata.normalize("NFC", c).replace("Σ", "σ").lower())
                 for c in chunks]
        words = list({w for f in found for w in f})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        text = {w: (len(i), "".join([f"{t} " for t in i]).encode(), "".join([f"{self.tokens[t]} " for t in i]).encode())
                for w, i in ids.items()}
        for chunk, parts in zip(chunks, found, strict=True):
            if len(parts) == 1:
                self.known[chunk] = text[parts[0]]
            else:
                own = [text[w] for w in parts]
                self.known[chunk] = (sum(n for n, _, _ in own), b"".join([i for _, i, _ in own]),
                                     b"".join([t for _, _, t in own]))

    def digests(self, texts: pa.Array) -> tuple[np.ndarray, list[str], list[str]]:
        """Number of tokens, and SHA-256 of the ids and of the decoded text, of every text."""
        for token in self.special:      # they stand alone
            if pc.any(pc.match_substring(texts, token)).as_py():
                texts = pc.replace_substring(texts, token, f" {token} ")
        parts = pc.ascii_split_whitespace(texts)
        ends = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False)))
        coded = pc.list_flatten(parts).dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        for token, i in self.special.items():
            self.known[token] = 1, f"{i} ".encode(), f"{token} ".encode()
        self.remember([c for c in chunks if c not in self.known])
        many, ids, words = zip(*map(self.known.__getitem__, chunks), strict=True)
        n = np.append(0, np.cumsum(np.array(many)[coded.indices.to_numpy()]))[ends]
        return np.diff(n), joined_digests(ids, coded.indices, ends), joined_digests(words, coded.indices, ends)


def joined_digests(pieces: tuple[bytes, ...], order: pa.Array, ends: np.ndarray) -> list[str]:
    """SHA-256 of each text's pieces in a row, without the blank after the last one."""
    row = pa.array(pieces, pa.large_binary()).take(order)
    at = np.frombuffer(row.buffers()[1], np.int64)[ends].tolist()
    data = memoryview(row.buffers()[2] or b"")
    return [hashlib.sha256(data[a:max(a, b - 1)]).hexdigest() for a, b in zip(at, at[1:])]


_LOADED: dict[int, WordBpe] = {}


def loaded(definition: str) -> WordBpe:
    """One instance per worker process, so its caches last over tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(definition)
    return _LOADED[key]


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row.

    A null text is empty; an empty text has no tokens. Each row has its own result,
    whatever its id. Other columns are ignored.
    """
    with open(tokenizer or default_file(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(definition.value)
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                n, ids, words = bpe.digests(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)), "n_tokens": n,
                    "ids_sha256": ids, "decoded_sha256": words})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents of a folder."""
    return encode(read_table(spark, folder, "documents"))
