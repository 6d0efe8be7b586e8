"""Toxic documents by a linear classifier over character n-grams.

A document's features are the n-grams inside its words that separate the labelled classes.
Each is scaled by its naive Bayes log-count ratio, and a logistic regression weighs the
scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.common import read_table, split_words, stored, text_slices
from paged_ingest.llm.language_id import COUNTED_BYTES, WORDS_AT_ONCE, held_out
from paged_ingest.llm.letters import find, gram_hashes, letters_only, marked_letters

ORDERS = (3, 4, 5, 6, 7)
# The classifier is fitted on about this many labelled texts.
SAMPLE_TEXTS = 20_000
SEPARATION = 3.0     # standard errors by which a feature's log-count ratio must differ from 0
TOXIC_FROM = 0.7
PAIRS_AT_ONCE = 1_000_000


@dataclass
class ToxicityModel:
    grams: np.ndarray      # sorted hashes of the features
    weights: np.ndarray    # log-count ratio times regression weight
    intercept: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) pairs, each once."""
        words, rows = split_words(texts)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        # Most n-grams are no feature; the first bits of their hashes tell that for nearly all.
        near = np.zeros(1 << 20, bool)
        near[self.grams >> np.uint64(44)] = True
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for i in range(0, len(coded.dictionary), WORDS_AT_ONCE):
            word, gram = word_grams(letters_only(coded.dictionary.slice(i, WORDS_AT_ONCE)))
            maybe = near[gram >> np.uint64(44)]
            word, at = word[maybe], find(self.grams, gram[maybe])
            found.append((word[at < len(self.grams)] + i, at[at < len(self.grams)]))
        word, at = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(word, kind="stable")
        word, at = word[order], at[order]
        telling = np.zeros(len(coded.dictionary), bool)
        telling[word] = True
        telling = telling[codes]
        pairs = np.unique(rows[telling] * np.int64(len(coded.dictionary) + 1) + codes[telling])
        rows, codes = np.divmod(pairs, len(coded.dictionary) + 1)
        low, high = np.searchsorted(word, codes), np.searchsorted(word, codes, side="right")
        many = high - low
        has = np.flatnonzero(many)
        many = many[has]
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pairs = np.repeat(rows[has], many) * np.int64(len(self.grams) + 1) + at[np.repeat(low[has], many) + inner]
        pairs = np.unique(pairs)
        return pairs // (len(self.grams) + 1), pairs % (len(self.grams) + 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, at = self.features(texts)
        return sigmoid(self.intercept + np.bincount(rows, self.weights[at], len(texts)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def word_grams(words: pa.Array, orders: tuple[int, ...] = ORDERS) -> tuple[np.ndarray, np.ndarray]:
    """(word, n-gram hash) of all n-grams inside the words, marks included."""
    codes, owner, place = marked_letters(words)
    hashes = gram_hashes(codes, max(orders))
    inside = [place >= n - 1 for n in orders]
    return (np.concatenate([owner[i] for i in inside]),
            np.concatenate([hashes[n - 1][i] for n, i in zip(orders, inside, strict=True)]))


def _words_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every text, counted by class."""
    for batch in batches:
        for first, texts in text_slices(batch["text"], COUNTED_BYTES):
            words, rows = split_words(texts)
            pairs = pa.table({"row": rows, "word": letters_only(words)}).group_by(["row", "word"]).aggregate([])
            toxic = batch["toxic"].slice(first, len(texts)).to_numpy(zero_copy_only=False)
            marks = toxic[pairs["row"].to_numpy()].astype(np.int64)
            table = pa.table({"word": pairs["word"], "bad": marks, "good": 1 - marks}).group_by(
                "word").aggregate([("bad", "sum"), ("good", "sum")])
            yield from table.select(["word", "bad_sum", "good_sum"]).rename_columns(
                ["word", "bad", "good"]).combine_chunks().to_batches()


def _grams_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of the words, counted by class."""
    for batch in batches:
        word, gram = word_grams(batch["word"])
        grams, of = np.unique(gram, return_inverse=True)
        bad, good = (np.bincount(of, batch[c].to_numpy()[word], len(grams)).astype(np.int64) for c in ("bad", "good"))
        yield pa.RecordBatch.from_pydict({"gram": grams.view(np.int64), "bad": bad, "good": good})


def telling_grams(words: DataFrame, n_bad: int, n_good: int) -> DataFrame:
    """The n-grams whose log-count ratios clearly differ from 0, and these ratios. Rare
    n-grams have a large error, so they need no limit of their own."""
    bad, good = F.sum("bad") + 1, F.sum("good") + 1
    return (words.mapInArrow(_grams_by_class, "gram bigint, bad bigint, good bigint")
            .groupBy("gram").agg((F.log(bad / (n_bad + 2)) - F.log(good / (n_good + 2))).alias("ratio"),
                                 F.sqrt(1 / bad + 1 / good).alias("_error"))
            .where(F.abs("ratio") >= SEPARATION * F.col("_error")).select("gram", "ratio"))


def logistic_weights(rows: np.ndarray, at: np.ndarray, scale: np.ndarray, toxic: np.ndarray,
                     steps: int = 200, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Regression weights of the scaled features, by Adam on the mean log loss. The (text, feature)
    pairs are gone through in blocks, to hold little beside them."""
    blocks = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(rows), PAIRS_AT_ONCE)]
    w = np.zeros(len(scale) + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        scaled, sums, slope = w[:-1] * scale, np.full(len(toxic), w[-1]), np.zeros_like(w)
        for b in blocks:
            sums += np.bincount(rows[b], scaled[at[b]], len(toxic))
        wrong = sigmoid(sums) - toxic
        for b in blocks:
            slope[:-1] += np.bincount(at[b], wrong[rows[b]], len(scale))
        slope[:-1] *= scale
        slope[-1] = wrong.sum()
        slope /= len(toxic)
        slope[:-1] += penalty * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1] * scale, float(w[-1])


def _sample(labelled: DataFrame) -> DataFrame:
    """About SAMPLE_TEXTS rows, chosen by a hash of text and id, so that copies of a text are
    drawn one by one."""
    share = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) * F.lit(labelled.count())
    return labelled.where(share < 1_000_000 * SAMPLE_TEXTS).select("text", "toxic")


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows with a null label are left out.
    With one class only, every score is 0 or 1; with no rows, 0."""
    labelled = labelled.dropna(subset=["toxic"]).select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = stored(_sample(labelled), "toxicity_sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    if not n_bad or not n_good:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 500.0 if n_bad else -500.0)
    words = (sample.mapInArrow(_words_by_class, "word string, bad bigint, good bigint")
             .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    told = telling_grams(words, n_bad, n_good).toArrow()
    grams, ratio = told["gram"].to_numpy().view(np.uint64), told["ratio"].to_numpy()
    order = np.argsort(grams)
    grams, ratio = grams[order], ratio[order]
    model = ToxicityModel(grams, ratio, 0.0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                rows, at = model.features(texts)
                cut = np.searchsorted(rows, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_pydict({
                    "toxic": batch["toxic"].slice(first, len(texts)),
                    "at": pa.ListArray.from_arrays(cut.astype(np.int32), at.astype(np.int32))})

    seen = sample.mapInArrow(found, "toxic int, at array<int>").toArrow()
    at = seen["at"].combine_chunks()
    rows = np.repeat(np.arange(len(at), dtype=np.int32), at.value_lengths().to_numpy(zero_copy_only=False))
    model.weights, model.intercept = logistic_weights(
        rows, at.flatten().to_numpy(), ratio, seen["toxic"].to_numpy())
    return model


def text_score(spark: SparkSession, model: ToxicityModel) -> F.Column:
    """The score (0 to 1) of the column ``text``; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate(
                [np.empty(0), *(shared.value.score(texts) for _, texts in text_slices(column))]))

    return F.arrow_udf(work, "double")(F.col("text").cast("string"))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from TOXIC_FROM on) to rows with a ``text``. All rows
    and other columns are kept, except that columns with the two names are replaced."""
    docs = docs.drop("score", "predicted")
    return (docs.withColumn("score", text_score(docs.sparkSession, model))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: labelled documents outside the held-out third."""
    marks = labels.where(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(marks, "doc_id")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't call toxic, with all their columns as
    they are, whatever their names."""
    return docs.where(text_score(docs.sparkSession, fit(labelled_texts(docs, labels))) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder, learned from its labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit(labelled_texts(docs, labels))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
