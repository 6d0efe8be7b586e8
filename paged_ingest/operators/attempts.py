"""Attempt-level jobs over the landed request log (the ``responses`` table).

One row of the log is one HTTP attempt. Copies of an attempt can land more
than once (same ``attempt_id``); every job here counts an attempt once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import (OK, cell_type, page_text,
                                             with_envelope)

RESPONSE_COLUMNS = ["attempt_id", "request_id", "run_id", "chunk_id", "api_name", "lane",
                    "req_offset", "req_limit", "attempt", "sent_at", "elapsed_ms",
                    "http_status", "error", "body", "landed_at"]


def dedupe_attempts(responses: DataFrame) -> DataFrame:
    """One row per attempt_id. Copies are equal in every column, so any copy
    serves: one shuffle by attempt_id, and the first row of each key is kept
    (a window group limit, with no aggregation buffer holding bodies)."""
    return distinct_rows(responses).select(*RESPONSE_COLUMNS)


def distinct_attempts(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per attempt with the named columns only. Copies of an attempt are
    equal, so other columns, reply bodies above all, are never read."""
    return responses.select("attempt_id", *columns).distinct()


FACT_COLUMNS = ["attempt_id", "request_id", "run_id", "chunk_id", "api_name", "lane", "req_offset",
                "req_limit", "attempt", "sent_at", "elapsed_ms", "http_status", "landed_at"]


def attempt_facts(responses: DataFrame, by: str | None = None) -> DataFrame:
    """Distinct attempts with their envelope facts and class, without bodies.

    Each landed row is parsed where it is read, before any shuffle, and only
    the small facts travel on: code, msg, class, throttled, n_items, has_more
    (ok pages), has_more_kind, fields (ok pages), no_body, not_json and
    body_chars. Copies of an attempt are equal, so their facts are equal and
    collapse in a hash aggregation over all columns. With ``by`` the facts are
    hash-partitioned by that column first, and the de-duplication (and any
    later aggregate or window keyed by it) runs inside that partitioning.
    """
    e = with_envelope(responses)
    ok = F.col("class") == OK
    facts = e.select(
        *FACT_COLUMNS, "code", "msg", "class", "throttled", "n_items", "has_more", "has_more_kind",
        F.when(ok, F.try_variant_get("_v", "$.data.fields", "array<string>")).alias("fields"),
        F.col("body").isNull().alias("no_body"),
        (F.col("body").isNotNull() & F.col("_v").isNull()).alias("not_json"),
        F.char_length("body").cast("bigint").alias("body_chars"))
    if by:
        facts = facts.repartition(by)
    return facts.dropDuplicates()


def as_facts(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` itself when it already holds attempt facts (computed once and
    reused by several jobs), else the facts of the landed rows in ``df``."""
    if "class" in df.columns:
        return df
    return attempt_facts(df, by)


def classified_attempts(responses: DataFrame) -> DataFrame:
    """Distinct, classified attempts (see :func:`attempt_facts`)."""
    return as_facts(responses)


def distinct_rows(responses: DataFrame) -> DataFrame:
    """One landed row per attempt, body included, for jobs that need every
    body: one shuffle by attempt_id keeps the first copy of each."""
    w = Window.partitionBy("attempt_id").orderBy("attempt_id")
    return (responses.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def with_bodies(selected: DataFrame, responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Attach the reply body to selected attempts.

    Only the selected attempts' rows cross the shuffle with their bodies, once:
    the landed rows are semi-joined to the selection on attempt_id, one copy
    per attempt is kept inside that partitioning, and the selection's other
    columns are joined back on the same key.
    """
    keep = keep or [c for c in selected.columns if c != "attempt_id"]
    ids = selected.select("attempt_id")
    raw = (responses.select("attempt_id", "body")
           .join(ids, "attempt_id", "left_semi"))
    one = (raw.withColumn("_rn", F.row_number().over(Window.partitionBy("attempt_id").orderBy("attempt_id")))
           .filter(F.col("_rn") == 1).drop("_rn"))
    return selected.select("attempt_id", *keep).join(one, "attempt_id")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label every attempt ok / retryable / end_of_range / fatal."""
    return classified_attempts(responses).select(
        "attempt_id", "request_id", "api_name", "code", "msg", "class",
        "throttled", "n_items", "has_more")


def quarantine_bad_bodies(responses: DataFrame) -> DataFrame:
    """Attempts with a body that is not a readable JSON envelope.

    reason is 'not_json' when the text is not JSON at all (gateway HTML,
    truncated text) and 'no_code' when it is JSON but not an object with an
    integer code. The raw body is kept so the reply can be inspected later.
    """
    bad = (with_envelope(responses)
           .filter(F.col("body").isNotNull() & F.col("code").isNull())
           .select("attempt_id", "request_id", "api_name", "http_status",
                   F.when(F.col("_v").isNull(), F.lit("not_json")).otherwise(F.lit("no_code")).alias("reason"),
                   F.char_length("body").cast("bigint").alias("body_chars"), "body"))
    return distinct_rows(bad)


def ok_pages(responses: DataFrame) -> DataFrame:
    """Id and body of the distinct attempts of class ok. Other replies are dropped
    where they are read, so their bodies never cross the shuffle."""
    return distinct_rows(with_envelope(responses).filter(F.col("class") == OK).select("attempt_id", "body"))


def page_cells(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item and field of each page: item_no, field, value (the
    cell's exact JSON text; null for JSON null or a missing cell)."""
    keep = keep or ["attempt_id"]
    p = pages.select(*keep, page_text(F.col("body")).alias("_p"))
    items = p.select(*keep, F.col("_p.data.fields").alias("_fields"),
                     F.posexplode("_p.data.items").alias("item_no", "_item"))
    cells = items.select(*keep, "item_no", "_item",
                         F.posexplode("_fields").alias("_j", "field"))
    return cells.select(*keep, F.col("item_no").cast("bigint").alias("item_no"), "field",
                        F.get(F.col("_item"), F.col("_j")).alias("value"))


def decode_pages(responses: DataFrame) -> DataFrame:
    """Named cells of every successful page: attempt_id, item_no, field, value."""
    return page_cells(ok_pages(responses))


def infer_endpoint_schema(responses: DataFrame) -> DataFrame:
    """Columns and cell types of each endpoint, learned from its ok pages.

    position is the field's index in the earliest page listing it (by
    sent_at, then attempt_id); pages counts the ok attempts listing it; type is
    'null', 'string', 'long', 'double' or 'mixed' over all its cells. Every
    landed row is reduced where it is read to one small row per field with its
    type counts; copies collapse, and the final aggregation is a partial-then-
    final group by (api_name, field).
    """
    e = with_envelope(responses).filter(F.col("class") == OK)
    items = F.coalesce(F.try_variant_get("_v", "$.data.items", "array<variant>"),
                       F.array().cast("array<variant>"))
    # One pass over the items: each becomes the array of its cells' types.
    p = e.select(
        "api_name", "attempt_id", "sent_at",
        F.try_variant_get("_v", "$.data.fields", "array<string>").alias("_fields"),
        F.transform(items, lambda it: F.transform(
            F.coalesce(F.try_variant_get(it, "$", "array<variant>"), F.array().cast("array<variant>")),
            cell_type)).alias("_types"))
    per_field = p.select("api_name", "attempt_id", "sent_at", "_types",
                         F.posexplode("_fields").alias("position", "field"))
    types = F.transform("_types", lambda row: F.coalesce(F.get(row, F.col("position")), F.lit("null")))

    def n_of(pred):
        return F.size(F.filter(types, pred)).cast("bigint")

    per_field = per_field.select(
        "api_name", "field", "attempt_id", "sent_at", "position",
        n_of(lambda t: t != "null").alias("_nn"),
        n_of(lambda t: t == "string").alias("_str"),
        n_of(lambda t: t == "long").alias("_long"),
        n_of(lambda t: (t == "long") | (t == "double")).alias("_num")).dropDuplicates()
    agg = per_field.groupBy("api_name", "field").agg(
        F.min(F.struct("sent_at", "attempt_id", "position")).alias("_first"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("_nn").alias("_nn"), F.sum("_str").alias("_str"),
        F.sum("_long").alias("_long"), F.sum("_num").alias("_num"))
    kind = (F.when(F.col("_nn") == 0, F.lit("null"))
            .when(F.col("_str") == F.col("_nn"), F.lit("string"))
            .when(F.col("_long") == F.col("_nn"), F.lit("long"))
            .when(F.col("_num") == F.col("_nn"), F.lit("double"))
            .otherwise(F.lit("mixed")))
    return agg.select("api_name", "field", F.col("_first.position").cast("int").alias("position"),
                      F.col("pages").cast("bigint").alias("pages"), kind.alias("type"))


def endpoint_stop_style(responses: DataFrame) -> DataFrame:
    """How each endpoint's ok pages signal the end: a boolean has_more, a 0/1
    has_more, no flag at all, or a mix. Only endpoints whose pages all carry a
    flag may be read without treating a short page as the last one."""
    okp = as_facts(responses).filter(F.col("class") == OK)
    kind = F.col("has_more_kind")
    agg = okp.groupBy("api_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(kind == "bool").alias("bool_flag"),
        F.count_if(kind == "int").alias("int_flag"),
        F.count_if(kind == "none").alias("no_flag"))
    style = (F.when(F.col("bool_flag") == F.col("pages"), F.lit("bool"))
             .when(F.col("int_flag") == F.col("pages"), F.lit("int"))
             .when(F.col("no_flag") == F.col("pages"), F.lit("none"))
             .otherwise(F.lit("mixed")))
    return agg.select("api_name", "pages", "bool_flag", "int_flag", "no_flag", style.alias("style"))


def distinct_codes_approx(responses: DataFrame, field: str = "ts_code") -> DataFrame:
    """Distinct ``field`` values per endpoint over its ok pages, with the
    number of non-null cells.

    Each landed row is reduced where it is read to the array of its codes;
    copies collapse; then a two-level aggregation (a partial distinct on
    (api_name, code), one shuffle of the distinct pairs, a count per endpoint)
    gives the count. Its cost is bounded by the number of distinct codes, not
    of cells, and its answer is exact, which is within any error bound.
    """
    e = with_envelope(responses).filter(F.col("class") == OK)
    p = e.select("api_name", "attempt_id", page_text(F.col("body")).alias("_p"))
    pos = F.array_position(F.col("_p.data.fields"), field) - 1
    per_page = p.select("api_name", "attempt_id",
                        F.transform(F.col("_p.data.items"), lambda it: F.get(it, pos)).alias("_codes")
                        ).dropDuplicates(["attempt_id"])
    # Endpoints whose pages hold no code keep a null, which counts as 0.
    codes = per_page.select("api_name", F.explode_outer("_codes").alias("code"))
    pairs = codes.groupBy("api_name", "code").agg(F.count("code").alias("_n"))
    return pairs.groupBy("api_name").agg(
        F.sum("_n").cast("bigint").alias("n_cells"),
        F.count("code").cast("bigint").alias("approx_codes"))
