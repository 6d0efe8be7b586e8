"""Packing a table into page documents of the service's wire shape.

The inverse of decoding: rows in a given order are cut into pages of a fixed
size, and each page becomes ``{"fields": [...], "items": [[...], ...]}``.
Cells are written as variants, so strings become JSON strings, numbers JSON
numbers and nulls JSON null, all in one JVM-side ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.operators.frames import global_rank


def encode_pages(df: DataFrame, fields: list[str], order: list[str], page_size: int) -> DataFrame:
    """One row per page: page_no, first_pos, n_items, has_more (true except on
    the last page) and the JSON body. Each page is an aggregate of at most
    ``page_size`` rows."""
    ranked = global_rank(df, order, "pos")
    item = F.to_json(F.array(*[F.col(f).cast("variant") for f in fields]))
    pages = (ranked.withColumn("page_no", F.floor(F.col("pos") / page_size).cast("bigint"))
             .groupBy("page_no").agg(
                 F.array_sort(F.collect_list(F.struct(F.col("pos"), item.alias("item")))).alias("_rows"),
                 F.first("_total").alias("_total")))
    body = F.concat(F.lit('{"fields":'), F.to_json(F.array(*[F.lit(f) for f in fields])),
                    F.lit(',"items":['), F.array_join(F.transform("_rows", lambda r: r["item"]), ","),
                    F.lit("]}"))
    last_page = F.floor((F.col("_total") - 1) / page_size)
    return pages.select("page_no", (F.col("page_no") * page_size).cast("bigint").alias("first_pos"),
                        F.size("_rows").cast("int").alias("n_items"),
                        (F.col("page_no") < last_page).alias("has_more"),
                        body.alias("body"))
