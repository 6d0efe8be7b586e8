"""Pack tokenised documents into few fixed-length training sequences.

Best-fit decreasing runs on the histogram of lengths instead of on documents: the plan
says, for every length and rank within it, which sequence takes the piece and where.
Documents then take their slots by joining on length and rank, so the driver holds a
plan whose size depends on the sequence length only.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paged_ingest.llm.byte_tokens import default_file, forget, loaded
from paged_ingest.llm.common import read_table, release_memory, stored, text_slices

CAPACITY = 2048
END_ID = 0
LEAST_SALTS, ROWS_PER_SALT = 64, 250_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces of at most ``capacity`` tokens. Only the first piece
    of a longer document may be shorter."""
    sc = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as f:
        definition = sc.broadcast(f.read())
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(definition.value)
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                out = []
                for doc, text in zip(batch["doc_id"].slice(first, len(texts)).to_pylist(),
                                     texts.to_pylist(), strict=True):
                    ids = encoder.ids(text) + end
                    n = len(ids) // 4
                    start, stop = 0, (n - 1) % capacity + 1
                    for piece in range((n - 1) // capacity + 1):
                        out.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), SCHEMA.types, strict=True)],
                    schema=SCHEMA)
        del encoder
        forget()
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts.

    Returns rows (length, first_rank, last_rank, first_sequence, per_sequence, fill):
    the pieces of that length with ranks in the range lie ``per_sequence`` to a sequence,
    in consecutive sequences that already hold ``fill`` tokens.
    """
    slots = []
    room: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(room, (length, -1, -1))
            if at < len(room):
                free, first, many = room.pop(at)
            else:
                free, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = free // length
            full, rest = divmod(min(left, many * each), each)
            placed = full * each + rest
            slots.append((length, rank, rank + placed - 1, first, each, capacity - free))
            for used, start, n in ((each, first, full), (rest, first + full, int(rest > 0)),
                                   (0, first + full + (rest > 0), many - full - (rest > 0))):
                if n and free > used * length:
                    insort(room, (free - used * length, start, n))
            rank, left = rank + placed, left - placed
    return slots


def ranked(parts: DataFrame, salts: int) -> DataFrame:
    """Number the pieces of each length from 0. A common length is spread over salts,
    whose counts give the number each salt starts from."""
    # All values are hashed, so that rows without an id are spread too.
    parts = parts.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    counts = parts.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    return (parts.withColumn("_row", F.row_number().over(order) - 1)
            .join(starts, ["length", "_salt"])
            .withColumn("_rank", F.col("_from") + F.col("_row")).drop("_salt", "_from", "_row"))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies: ``sequence_id`` and ``offset``, with the
    piece's ``start`` in its document, ``length`` and the CRC-32 of its ids.

    A null or empty text is the closing id alone. Repeated rows are packed each; a null
    ``doc_id`` is kept. Other columns are ignored; an empty table gives an empty result.
    """
    parts = stored(pieces(docs, tokenizer or default_file(), capacity), "pieces")
    histogram = {r["length"]: r["n"] for r in
                 parts.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(histogram, capacity),
        "length bigint, _low bigint, _high bigint, _first bigint, _each bigint, _fill bigint")
    place = F.col("_rank") - F.col("_low")
    salts = LEAST_SALTS + sum(histogram.values()) // ROWS_PER_SALT
    return (ranked(parts, salts).join(F.broadcast(slots), "length")
            .where(F.col("_rank").between(F.col("_low"), F.col("_high")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_first") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_fill") + place % F.col("_each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing plan of all documents of a folder."""
    return pack(read_table(spark, folder, "documents"))
