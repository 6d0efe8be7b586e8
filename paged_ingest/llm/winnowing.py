"""Document fingerprints by winnowing, in built-in SQL functions only.

Every run of five words is hashed. Of each window of consecutive hashes the smallest is
kept, the rightmost of equals, with its position. Two texts that share a run of
GRAM + WINDOW - 1 words therefore share a fingerprint entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paged_ingest.llm.common import read_table

GRAM = 5
WINDOW = 6
# Entries hold a 32-bit hash above the position, counted down so that the
# smallest entry of equal hashes is the rightmost.
_POSITIONS = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times, computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shifted_least(values: Column, by: int) -> Column:
    return _let(values, lambda v: F.zip_with(v, F.slice(v, by + 1, F.greatest(F.size(v), F.lit(1))),
                                             lambda a, b: F.least(a, b)))


def fingerprint(text: Column) -> Column:
    """Array of entries (hash * 2**31 + reversed position), in text order. Case counts
    not; a text of fewer than five words is one run, and one without words has none."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def entries(h: Column) -> Column:
        grams = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - GRAM, F.lit(0))),
            lambda i: F.shiftleft(F.xxhash64(*[F.get(h, i + j) for j in range(GRAM)]).bitwiseAND(F.lit(0xFFFFFFFF)), 31)
            .bitwiseOR((F.lit(_POSITIONS) - i).cast("bigint")))
        return F.when(F.size(h) > 0, grams).otherwise(F.array().cast("array<bigint>"))

    least, at = _let(hashes, entries), 1
    every = least
    while at < WINDOW:
        step = min(at, WINDOW - at)
        every = _shifted_least(every, step)
        at += step
    return F.array_distinct(_let(every, lambda m: F.slice(
        m, 1, F.greatest(F.size(m) - (WINDOW - 1), F.lit(1)))))


def as_text(entries: Column) -> Column:
    """Entries as ``hash:position``, in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.hex(F.shiftright(e, 31)), F.lit(":"),
        F.hex(F.lit(_POSITIONS) - e.bitwiseAND(F.lit(_POSITIONS))))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of the hashes of two fingerprints (0 to 1); 1 if both are empty."""
    def hashes(x: Column) -> Column:
        return F.array_distinct(F.transform(x, lambda e: F.shiftright(e, 31)))

    def share(x: Column, y: Column) -> Column:
        common = F.size(F.array_intersect(x, y))
        every = F.size(x) + F.size(y) - common
        return F.when(every == 0, F.lit(1.0)).otherwise(common / every)

    return _let(hashes(a), lambda x: _let(hashes(b), lambda y: share(x, y)))


def with_next(docs: DataFrame, own: Column) -> DataFrame:
    """Add ``own``, computed from each document's ``text``, and ``next_text`` and ``next_own``
    of the next document in descending ``doc_id``; the first follows the last.

    Ids are cut into ranges at quantiles, one per shuffle partition. Each range also gets
    the highest document of the range below, so neighbours meet inside ranges and whole
    texts are shuffled once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    cuts = [int(c) for c in cuts]
    for_cut = F.array(*[F.lit(c).cast("bigint") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    number = F.size(F.filter(for_cut, lambda c: c < F.col("doc_id")))
    tops = [(r["part"], r["top"]) for r in docs.groupBy(number.alias("part")).agg(
        F.max("doc_id").alias("top")).orderBy("part").collect()]
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    placed = docs.withColumns({"_part": number, "_guest": F.lit(False), "_order": F.col("doc_id")})
    if not tops:
        return placed.select(*docs.columns, own.alias("own"), F.col("text").alias("next_text"), own.alias("next_own"))
    home = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])
    guests = docs.where(F.col("doc_id").isin(list(above))).withColumns({
        "_part": F.element_at(home, F.col("doc_id")), "_guest": F.lit(True), "_order": F.lit(None).cast("bigint")})
    order = Window.partitionBy("_part").orderBy(F.desc_nulls_last("_order"))
    return (placed.union(guests).withColumn("next_text", F.lead("text").over(order)).withColumn("own", own)
            .withColumn("next_own", F.lead("own").over(order))
            .where("not _guest").drop("_part", "_guest", "_order"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last third is replaced by the
    start of the next document, and how alike they are.

    A null text is empty. Ids are expected once; rows with a null id are left out.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = with_next(texts, fingerprint(F.col("text")))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - third),
                      F.substring(F.col("next_text"), F.lit(1), third))
    return (marked.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"),
                          "own", F.col("next_own").alias("following"))
            .withColumn("changed", fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of a folder and of their edited copies."""
    return edited_likeness(read_table(spark, folder, "documents"))
