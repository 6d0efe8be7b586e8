"""Connected components of a link table, by alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(low.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node of
    the links (a, b). Self links and repeated links change nothing.

    Each round is a handful of map-side combined groupings and joins; hubs are
    aggregated before the shuffle, and no node's neighbours are gathered in one row.
    Each round's links are stored, so the plan doesn't grow.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before = links.agg(mark).first()[0]
    while before[0]:
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
        now = links.agg(mark).first()[0]
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
