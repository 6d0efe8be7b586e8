"""Find licence texts in documents by the digest of a canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings don't count. A whole
document, or a whole line or paragraph of it, matches a known licence if the canonical texts are
equal, which is a join of digests. A licence of several paragraphs amid other text isn't found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.llm.common import read_table
from paged_ingest.llm.licence_texts import LICENCES, known_texts

# Spellings that licence texts use for one another: first form, then the one kept.
SPELLINGS = [
    ("licence", "license"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("authorisation", "authorization"),
    ("copyright holder", "copyright owner"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("https", "http"),
    ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("sub license", "sublicense"),
]


# What follows the word copyright where a line goes on with a sentence and names no holder.
_PROSE = (r"(?:and|are|disclaimer|doctrines|holders?|if|in|interest|is|laws?|licen[sc]es?|notices?|of|on|or|owners?|"
          r"ownership|permission|resulting|statement|to|treaty|the(?!.*\b(?:authors|contributors|developers|foundation|"
          r"project|regents|team)\b))\b")
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}©(]*(?:\(?(?:portions )?copyright[ \t:]++(?!" + _PROSE + r")\S.*|©.*|"
    r"\(c\)(?=[ \t]*copyright|.*\b(?:19|20)\d\d\b).*|all rights reserved[^\p{L}\p{N}]*)$")
# Sentences that put a work under a licence, and their pointer to the licence file.
UNDER = (r"^(?:(?:this|the) (?:[^ ]+ ){1,3}is )?(?:made )?(?:available|distributed|licensed|provided|published|released) under "
         r"(?:the terms (?:and conditions )?of )?(?:an? |the )?")
POINTER = r"^(licensed under .{2,80}?) see (?:the )?(?:[^ ]+ ){0,4}?license(?: [^ ]+){0,6}$"
NAME_IN_BSD = r"neither the name of .{1,100}? nor the names of (?:its|any) "


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, kept in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(kept))
    text = F.regexp_replace(F.regexp_replace(text, UNDER, "licensed under "), POINTER, "$1")
    return F.regexp_replace(text, NAME_IN_BSD, "neither the name of the copyright owner nor the names of its ")


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null if nothing is left of it."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``licence`` of known texts, one row for each digest."""
    rows = spark.createDataFrame(texts or known_texts(), "licence string, text string")
    return (rows.select(digest(F.col("text")).alias("digest"), "licence").dropna()
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row ``doc_id``, the ``digest`` of its whole text, the ``licence`` that this text is
    (or null) and ``notices``, the licences that whole lines of it are, sorted, each once.

    Null texts, and texts without letters or digits beside copyright lines, have no digest.
    Each row has its own result, whatever its id; other columns are ignored. ``known`` has one
    row per licence text and is broadcast.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    text = F.coalesce("text", F.lit(""))
    paragraphs = F.filter(F.split(text, r"\R[^\p{L}\p{N}]*\R"), lambda x: x.contains("\n") & (x != text))
    parts = F.array_distinct(F.concat(F.split(text, r"\R"), paragraphs))
    units = rows.select("row", "doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text"))),
        F.transform(parts, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text"))))).alias("part")).select(
        "row", "doc_id", "part.whole", digest(F.col("part.text")).alias("unit"))
    met = units.join(F.broadcast(known.withColumnRenamed("digest", "unit")), "unit", "left")
    return (met.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("unit"))).alias("digest"),
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")).drop("row"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents of a folder."""
    return scan(read_table(spark, folder, "documents"), known_licences(spark))
