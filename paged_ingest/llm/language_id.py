"""Language of a text by one character language model per language.

The models are interpolated Kneser-Ney over the letters of words. Each order's n-grams of
all languages lie in one sorted hash array beside a matrix of their discounted
probabilities. A text gets the language with the lowest cross-entropy per letter, and is
rejected when even that one is far above what the training texts showed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.common import read_table, split_words, stored, text_slices
from paged_ingest.llm.letters import find, gram_hashes, letters_only, marked_letters

ORDER = 5
DISCOUNT = 0.75
# The models are fitted on about this many texts of each language.
SAMPLE_TEXTS = 500
# A text is rejected above this multiple of the highest cross-entropy in training.
REJECT_ABOVE = 1.5
UNKNOWN = "und"
WORDS_AT_ONCE = 20_000
# Words are counted in slices of about this many bytes of text.
COUNTED_BYTES = 1_000_000


@dataclass
class LanguageModels:
    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]      # by order: hashes, probability by language
    contexts: list[tuple[np.ndarray, np.ndarray]]   # by order: hashes, weight of the lower order
    floor: np.ndarray                               # of a letter never seen, by language
    limit: np.ndarray                               # cross-entropy beyond which a text is rejected

    def word_costs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-likelihood of each word under every language, and the number
        of symbols predicted (0 for words without letters)."""
        parts = [self._word_costs(letters_only(words.slice(i, WORDS_AT_ONCE)))
                 for i in range(0, max(1, len(words)), WORDS_AT_ONCE)]
        return np.concatenate([c for c, _ in parts]), np.concatenate([n for _, n in parts])

    def _word_costs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, owner, place = marked_letters(words)
        hashes = gram_hashes(codes, ORDER)
        p = np.broadcast_to(self.floor, (len(codes), len(self.languages)))
        for n in range(1, ORDER + 1):
            keys, seen = self.grams[n - 1]
            known, weights = self.contexts[n - 1]
            context = np.zeros_like(codes)
            if n > 1:
                context[1:] = hashes[n - 2][:-1]
            here = place >= max(1, n - 1)
            better = weights[find(known, context[here])] * p[here] + seen[find(keys, hashes[n - 1][here])]
            p = p.copy() if n == 1 else p
            p[here] = better
        p[place == 0] = 1
        costs = np.stack([np.bincount(owner, -np.log(p[:, k]), len(words))
                          for k in range(len(self.languages))], axis=1)
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        costs[sizes == 0] = 0
        return costs, np.where(sizes > 0, sizes + 1, 0)

    def text_costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol under every language, and the symbols, of each text."""
        words, rows = split_words(texts)
        coded = words.dictionary_encode()
        costs, sizes = self.word_costs(coded.dictionary)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        total = np.bincount(rows, sizes[codes], len(texts))
        sums = np.stack([np.bincount(rows, costs[codes, k], len(texts))
                         for k in range(len(self.languages))], axis=1)
        return sums / np.maximum(total, 1)[:, None], total


def kneser_ney(words: pa.Array, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """By order: n-gram hashes and discounted probabilities, context hashes and the
    weight each leaves to the lower order. Lower orders count distinct left neighbours,
    or occurrences where a word's start leaves no neighbour."""
    codes, owner, place = marked_letters(words)
    hashes = gram_hashes(codes, ORDER)
    out = []
    for n in range(1, ORDER + 1):
        here = np.flatnonzero(place >= max(1, n - 1))
        grams = hashes[n - 1][here]
        weight = counts[owner[here]].astype(np.float64)
        if n < ORDER:
            inner = place[here] >= n
            _, first = np.unique(hashes[n][here], return_index=True)
            fresh = np.zeros(len(here))
            fresh[first] = 1
            weight = np.where(inner, fresh, weight)
        keys, first, back = np.unique(grams, return_index=True, return_inverse=True)
        count = np.bincount(back, weight)
        context = np.where(n > 1, hashes[n - 2][here[first] - 1], 0).astype(np.uint64)
        known, of = np.unique(context, return_inverse=True)
        total = np.bincount(of, count)
        taken = np.minimum(count, DISCOUNT)
        out.append((keys, (count - taken) / total[of], known, np.bincount(of, taken) / total))
    return out


def _merged(parts: list[tuple[np.ndarray, np.ndarray]], absent: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted hash array for all languages; the last row stands for absent hashes."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys) + 1, len(parts)), absent, np.float32)
    for j, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), j] = v
    return keys, values


def _sample(texts: DataFrame) -> DataFrame:
    """About SAMPLE_TEXTS distinct texts of each language, chosen by a hash of the text."""
    texts = texts.withColumn("_hash", F.xxhash64("text"))
    sizes = texts.select("lang", "_hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    share = F.pmod("_hash", F.lit(1_000_000)) * F.col("_n") < 1_000_000 * SAMPLE_TEXTS
    return texts.join(F.broadcast(sizes), "lang").where(share).select("lang", "text").distinct()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch["text"], COUNTED_BYTES):
            words, rows = split_words(texts)
            langs = batch["lang"].slice(first, len(texts)).take(pa.array(rows))
            table = pa.table({"lang": langs, "word": letters_only(words)}).group_by(
                ["lang", "word"]).aggregate([([], "count_all")])
            yield from table.rename_columns(["lang", "word", "n"]).select(
                ["lang", "word", "n"]).combine_chunks().to_batches()


def fit(texts: DataFrame) -> LanguageModels | None:
    """Fit on rows ``lang``, ``text``; rows with a null in either are left out. None if
    nothing is left to learn from."""
    sample = stored(_sample(texts.dropna(subset=["lang", "text"]).select("lang", "text")), "language_sample")
    counted = (sample.mapInArrow(_word_counts, "lang string, word string, n bigint")
               .where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    if not languages:
        return None
    fitted = []
    for lang in languages:
        own = counted.filter(pc.equal(counted["lang"], lang)).sort_by("word")
        fitted.append(kneser_ney(own["word"].combine_chunks(), own["n"].to_numpy()))
    letters = len(np.unique(np.concatenate([f[0][0] for f in fitted]))) + 1
    models = LanguageModels(
        languages,
        [_merged([f[n][:2] for f in fitted], 0) for n in range(ORDER)],
        [_merged([f[n][2:] for f in fitted], 1) for n in range(ORDER)],
        np.full(len(languages), 1 / letters, np.float32), np.full(len(languages), np.inf))

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch["text"]):
                cost, size = models.text_costs(part)
                own = [models.languages.index(x) for x in batch["lang"].slice(first, len(part)).to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "lang": batch["lang"].slice(first, len(part)),
                    "cost": np.where(size > 0, cost[np.arange(len(part)), own], 0)})

    highest = {r["lang"]: r["cost"] for r in sample.mapInArrow(costs, "lang string, cost double")
               .groupBy("lang").agg(F.max("cost").alias("cost")).collect()}
    models.limit = np.array([REJECT_ABOVE * highest[x] for x in languages])
    return models


def told(spark: SparkSession, models: LanguageModels | None) -> F.Column:
    """What the models say of the column ``text``: ``lang_pred``, ``score`` and ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected, and so is
    every text if there was nothing to learn from. Ties go to the first language by
    name.
    """
    shared = spark.sparkContext.broadcast(models)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = shared.value
        for column in texts:
            names, scores, rejected = [], [], []
            for _, part in text_slices(column):
                if models is None:
                    names += [UNKNOWN] * len(part)
                    scores.append(np.zeros(len(part)))
                    rejected.append(np.ones(len(part), bool))
                    continue
                cost, size = models.text_costs(part)
                best = cost.argmin(axis=1)
                least = cost[np.arange(len(part)), best]
                odds = np.exp((least[:, None] - cost) * np.minimum(size, 100)[:, None]).sum(axis=1)
                names += [models.languages[b] if n else UNKNOWN for b, n in zip(best, size, strict=True)]
                scores.append(np.where(size > 0, 1 / odds, 0))
                rejected.append((size == 0) | (least > models.limit[best]))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)])),
                 pa.array(np.concatenate([*rejected, np.empty(0, bool)]))],
                ["lang_pred", "score", "rejected"])

    return F.arrow_udf(predict, "lang_pred string, score double, rejected boolean")(F.col("text").cast("string"))


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to rows with a ``text``; see :func:`told`.
    All other columns and all rows are kept, except that columns with the three names are replaced."""
    docs = docs.drop("lang_pred", "score", "rejected")
    return (docs.withColumn("_told", told(docs.sparkSession, models))
            .select(*docs.columns, "_told.lang_pred", "_told.score", "_told.rejected"))


def held_out(column: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose text is in a language learned from the other documents, with all their columns as
    they are, whatever their names."""
    models = fit(docs.where(~held_out()))
    return docs.where(~told(docs.sparkSession, models)["rejected"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of a folder, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    models = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), models).drop("text")
