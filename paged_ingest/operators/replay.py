"""Sending failed page requests again, exactly as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import page_text
from paged_ingest.functions.params import as_map
from paged_ingest.operators.attempts import ok_pages
from paged_ingest.operators.requests import dead_letter_requests, request_outcomes, retry_queue


def failed_requests(responses: DataFrame, page_requests: DataFrame) -> DataFrame:
    """Every entry of the retry queue (``source`` 'retry') and of the dead letters ('dead_letter') with what
    it asked for: ``api_name``, ``req_offset`` and ``req_limit`` of its last attempt, ``fields`` and
    ``params`` as logged when it was sent. ``logged`` is false, and both are null, where no log of
    the request exists, so that it can't be rebuilt."""
    last = request_outcomes(responses).select("request_id", "last.api_name", "last.req_offset", "last.req_limit")
    entries = (retry_queue(responses).select("request_id", F.lit("retry").alias("source"))
               .union(dead_letter_requests(responses).select("request_id", F.lit("dead_letter"))))
    asked = page_requests.dropDuplicates(["request_id"]).select("request_id", "fields", "params", F.lit(True).alias("_log"))
    return (entries.join(last, "request_id").join(asked, "request_id", "left")
            .withColumn("logged", F.coalesce("_log", F.lit(False))).drop("_log"))


def exact_requests(entries: DataFrame) -> DataFrame:
    """The entries that can be rebuilt, as requests for
    :func:`paged_ingest.sources.request_scan.fetch_replies`; ``chunk_id`` is the request's id."""
    return entries.where("logged").select(
        F.col("request_id").alias("chunk_id"), "api_name", "fields", as_map(F.col("params")).alias("params"),
        F.lit("exact").alias("mode"), F.col("req_offset").alias("offset"), F.col("req_limit").alias("limit"))


def replayed_rows(log: DataFrame) -> DataFrame:
    """Rows that replayed requests returned: ``request_id``, ``item_no``, and the row's ``fields`` and ``cells``
    in the reply's order. ``log`` is the call log of the replay."""
    pages = ok_pages(log).join(log.select("attempt_id", F.col("chunk_id").alias("request_id")), "attempt_id")
    page = pages.select("request_id", page_text(F.col("body")).alias("_p"))
    return page.select("request_id", F.col("_p.data.fields").alias("fields"),
                       F.posexplode("_p.data.items").alias("item_no", "cells"))


def replay_report(entries: DataFrame, log: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per entry: what was sent, ``status`` ('ok', 'failed' or 'not_logged') and the rows returned."""
    text = F.array_join(F.transform(
        F.array_sort(F.transform("params", lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v")))),
        lambda e: F.when(e["v"].isNull(), e["k"]).otherwise(F.concat(e["k"], F.lit("="), e["v"]))), "&")
    answered = ok_pages(log).join(log.select("attempt_id", F.col("chunk_id").alias("request_id")), "attempt_id").select(
        "request_id", F.lit(True).alias("_ok")).distinct()
    counts = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    status = (F.when(~F.col("logged"), F.lit("not_logged")).when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("failed")))
    return (entries.join(answered, "request_id", "left").join(counts, "request_id", "left")
            .select("request_id", "source", "api_name", "fields", F.when(F.col("logged"), text).alias("params"),
                    "req_offset", "req_limit", status.alias("status"),
                    F.when(F.col("_ok"), F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_rows")))
