"""Page-level jobs: put each chunk's successful pages in service order, find
where the data ends, and turn the kept pages back into typed rows.

A page is one request with an ok attempt (its lowest ok attempt). Pages of
one run and chunk are ordered by requested offset (null first), then
request_id. A page is terminal when it says so (has_more false), when it has
no flag and came back shorter than requested, or when it is empty; pages
after the first terminal one are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paged_ingest.functions.envelope import END_OF_RANGE, OK, page_text
from paged_ingest.operators.attempts import with_bodies
from paged_ingest.operators.requests import attempts_by_request



def _page_order() -> list[F.Column]:
    return [F.col("req_offset").asc_nulls_first(), F.col("request_id").asc()]


def pick_pages(attempts: DataFrame) -> DataFrame:
    """One row per request that has an ok attempt: its lowest ok attempt.
    ``attempts`` must be classified and hash-partitioned by request_id."""
    w = Window.partitionBy("request_id").orderBy("attempt", "attempt_id")
    return (attempts.filter(F.col("class") == OK)
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def assemble(attempts: DataFrame) -> DataFrame:
    """Pages of every run and chunk in order, with page_no, terminal, kept,
    first_pos and gap. Keeps the page body and envelope for later decoding."""
    pages = pick_pages(attempts)
    # Only running frames: a page is kept when no earlier page is terminal,
    # so the window streams through a chunk however many pages it has.
    w = Window.partitionBy("run_id", "chunk_id").orderBy(*_page_order())
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    terminal = ((F.col("has_more") == F.lit(False))
                | (F.col("has_more").isNull() & F.col("req_limit").isNotNull()
                   & (F.col("n_items") < F.col("req_limit")))
                | (F.col("n_items") == 0))
    pages = (pages
             .withColumn("page_no", (F.row_number().over(w) - 1).cast("bigint"))
             .withColumn("terminal", F.coalesce(terminal, F.lit(False))))
    terminal_before = F.max(F.col("terminal").cast("int")).over(w_before)
    prev_offset = F.lag("req_offset").over(w)
    prev_items = F.lag("n_items").over(w)
    pages = (pages
             .withColumn("kept", F.coalesce(terminal_before, F.lit(0)) == 0)
             .withColumn("_before", F.coalesce(F.sum("n_items").over(w_before), F.lit(0)).cast("bigint"))
             .withColumn("_prev_end", prev_offset + prev_items))
    first_pos = F.when(F.col("kept"), F.col("_before"))
    gap = F.when(F.col("page_no") == 0, F.coalesce(F.col("req_offset") > 0, F.lit(False))).otherwise(
        F.coalesce(F.col("req_offset") != F.col("_prev_end"), F.lit(False)))
    return (pages.withColumn("first_pos", first_pos)
            .withColumn("gap", F.col("kept") & gap)
            .drop("_before", "_prev_end"))


def assemble_pages(responses: DataFrame) -> DataFrame:
    """Ordered pages with terminal, kept, first_pos and gap flags."""
    return assemble(attempts_by_request(responses)).select(
        "request_id", "run_id", "chunk_id", "req_offset", "n_items", "page_no",
        "terminal", "kept", "first_pos", "gap")


def page_gaps(responses: DataFrame) -> DataFrame:
    """Row ranges skipped between consecutive kept pages of a chunk, such as
    those left when the service caps a page below the requested size."""
    kept = (assemble(attempts_by_request(responses))
            .filter(F.col("kept") & F.col("req_offset").isNotNull()))
    w = Window.partitionBy("run_id", "chunk_id").orderBy(*_page_order())
    expected = F.coalesce(F.lag(F.col("req_offset") + F.col("n_items")).over(w), F.lit(0))
    return (kept.withColumn("gap_start", expected.cast("bigint"))
            .filter(F.col("req_offset") > F.col("gap_start"))
            .select("run_id", "chunk_id", "request_id", "gap_start",
                    F.col("req_offset").alias("gap_end"),
                    (F.col("req_offset") - F.col("gap_start")).alias("rows_missing")))


def field_order_drift(responses: DataFrame) -> DataFrame:
    """Kept pages whose field list differs from page 0 of the same run and
    chunk; same_names tells whether only the order changed."""
    kept = assemble(attempts_by_request(responses)).filter(F.col("kept"))
    kept = kept.withColumn("_fields", F.col("fields"))
    w = Window.partitionBy("run_id", "chunk_id").orderBy("page_no")
    first = F.first("_fields").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = kept.withColumn("_first_fields", first)
    differs = ~F.coalesce(F.col("_fields") == F.col("_first_fields"),
                          F.col("_fields").isNull() & F.col("_first_fields").isNull())
    same = F.coalesce(F.array_sort("_fields") == F.array_sort("_first_fields"), F.lit(False))
    return (kept.filter((F.col("page_no") > 0) & differs)
            .select("run_id", "chunk_id", "request_id", "page_no", same.alias("same_names")))


def latest_runs(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """For each chunk, the run with responses for it that started last
    (greatest started_at, then run_id)."""
    pairs = attempts.select("chunk_id", "run_id").distinct()
    pairs = pairs.join(runs.select("run_id", "started_at"), "run_id", "left")
    return pairs.groupBy("chunk_id").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))


def chunk_completion(attempts: DataFrame) -> DataFrame:
    """complete per (run_id, chunk_id): every request got an ok or
    end-of-range reply."""
    done = F.col("class").isin(OK, END_OF_RANGE)
    per_request = attempts.groupBy("request_id").agg(
        F.first("run_id").alias("run_id"), F.first("chunk_id").alias("chunk_id"),
        F.max(done.cast("int")).alias("_done"))
    return per_request.groupBy("run_id", "chunk_id").agg(
        (F.min("_done") == 1).alias("complete"))


def shared_facts(responses: DataFrame) -> DataFrame:
    """Request-partitioned attempt facts for jobs that use them in several
    branches: parsed once and checkpointed (they are small, and the
    checkpoint keeps their partitioning), instead of once per branch."""
    return attempts_by_request(responses).checkpoint()


def rows_per_chunk(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages and rows that each chunk's latest run delivered, and whether that
    run got a final answer for every request."""
    a = shared_facts(responses)
    latest = latest_runs(a, runs)
    a_latest = a.join(latest, ["chunk_id", "run_id"], "left_semi")
    pages = assemble(a_latest).filter(F.col("kept"))
    stats = pages.groupBy("run_id", "chunk_id").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n_items").alias("n_rows"))
    names = a_latest.groupBy("chunk_id").agg(F.first("api_name").alias("api_name"))
    return (latest.join(names, "chunk_id")
            .join(chunk_completion(a_latest), ["run_id", "chunk_id"], "left")
            .join(stats, ["run_id", "chunk_id"], "left")
            .select("chunk_id", "api_name", "run_id",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("complete", F.lit(False)).alias("complete")))


def decoded_rows(kept_pages: DataFrame, schema: T.StructType,
                 keep: tuple[str, ...] = ("chunk_id",), in_envelope: bool = True) -> DataFrame:
    """Typed rows of kept pages. Each cell is bound by the page's own field
    names, never by position; a field the page lacks is null. String columns
    keep the cell text; numeric columns are cast from it. Bodies are reply
    envelopes, or bare page documents with ``in_envelope=False``."""
    p = kept_pages.select(*keep, "first_pos", page_text(F.col("body"), in_envelope).alias("_p"))
    items = p.select(*keep, "first_pos", F.col("_p.data.fields").alias("_fields"),
                     F.posexplode("_p.data.items").alias("_item_no", "_item"))
    out = [*keep, (F.col("first_pos") + F.col("_item_no")).cast("bigint").alias("pos")]
    for field in schema.fields:
        text = F.get(F.col("_item"), F.array_position("_fields", F.lit(field.name)) - 1)
        cell = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
        out.append(cell.alias(field.name))
    return items.select(*out)


DAILY_SCHEMA = T.StructType([
    T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.StringType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("vol", T.DoubleType())])


def complete_chunk_pages(responses: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept pages of complete chunks (latest run only) and the chunks left out.

    Returns ``(pages, failed)``: pages are facts without bodies (attach them
    with :func:`paged_ingest.operators.attempts.with_bodies`); failed lists
    chunk_id, run_id of chunks whose latest run has a request without a final
    answer.
    """
    a = shared_facts(responses)
    latest = latest_runs(a, runs)
    a_latest = a.join(latest, ["chunk_id", "run_id"], "left_semi")
    completion = chunk_completion(a_latest)
    complete = completion.filter("complete").select("run_id", "chunk_id")
    failed = completion.filter(~F.col("complete")).select("chunk_id", "run_id")
    pages = (assemble(a_latest).filter(F.col("kept"))
             .join(complete, ["run_id", "chunk_id"], "left_semi"))
    return pages, failed


def decode_landed_responses(responses: DataFrame, runs: DataFrame, api_name: str = "daily",
                            schema: T.StructType = DAILY_SCHEMA) -> DataFrame:
    """Typed rows of one endpoint's landed replies, per chunk in page order,
    from complete chunks only (each chunk's latest run)."""
    scoped = responses.filter(F.col("api_name") == api_name)
    pages, _ = complete_chunk_pages(scoped, runs)
    return decoded_rows(with_bodies(pages.select("attempt_id", "chunk_id", "first_pos"), scoped), schema)
