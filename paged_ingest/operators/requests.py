"""Request-level jobs: how each page request's chain of attempts went.

All attempts of one request share ``request_id``. The log is hash-partitioned
by request_id once; de-duplication, classification and every per-request
aggregate or window then run inside that partitioning with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import FATAL, RETRYABLE
from paged_ingest.operators.attempts import as_facts

# Retry policy: 3 retries after the first try, so at most 4 attempts, and a
# delay of min(base * 2^k, cap) seconds before retry k + 1.
MAX_RETRIES = 3
BACKOFF_BASE_S = 1.0
BACKOFF_CAP_S = 60.0


def attempts_by_request(responses: DataFrame) -> DataFrame:
    """Distinct, classified attempts (facts, no bodies), hash-partitioned by
    request_id."""
    return as_facts(responses, by="request_id")


def backoff_delay(k: F.Column) -> F.Column:
    """Seconds to wait before the retry that follows ``k`` earlier retries."""
    return F.least(F.lit(BACKOFF_BASE_S) * F.pow(F.lit(2.0), k.cast("double")), F.lit(BACKOFF_CAP_S))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request: attempts, first and last attempt (by attempt
    number, then attempt_id) and the request's identifying columns."""
    a = attempts_by_request(responses)
    facts = F.struct("attempt_id", "class", "code", "msg", "sent_at", "chunk_id", "run_id",
                     "api_name", "req_offset", "req_limit")
    order = F.struct("attempt", "attempt_id")
    return a.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(facts, order).alias("first"),
        F.max_by(facts, order).alias("last"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at_any"))


def retry_chains(responses: DataFrame) -> DataFrame:
    """Each request's chain: attempts, first and final class, retries, whether
    it went past the retry budget and the time between first and last try."""
    o = request_outcomes(responses)
    span = (F.unix_micros("last_sent_at_any") - F.unix_micros("first_sent_at")) / F.lit(1e6)
    return o.select(
        "request_id", F.col("last.api_name").alias("api_name"), "attempts",
        F.col("first.class").alias("first_class"), F.col("last.class").alias("final_class"),
        (F.col("attempts") - 1).alias("retries"),
        (F.col("attempts") > MAX_RETRIES + 1).alias("over_budget"),
        span.cast("double").alias("span_s"))


def retry_queue(responses: DataFrame) -> DataFrame:
    """Requests whose last attempt failed in a retryable way and that still
    have retries left, with the delay before the next try (before jitter)."""
    o = request_outcomes(responses)
    return (o.filter((F.col("last.class") == RETRYABLE) & (F.col("attempts") < MAX_RETRIES + 1))
            .select("request_id", F.col("last.chunk_id").alias("chunk_id"),
                    F.col("last.run_id").alias("run_id"), F.col("last.api_name").alias("api_name"),
                    F.col("last.req_offset").alias("req_offset"),
                    F.col("last.req_limit").alias("req_limit"), "attempts",
                    F.col("last.sent_at").alias("last_sent_at"),
                    backoff_delay(F.col("attempts") - 1).alias("next_delay_s")))


def dead_letter_requests(responses: DataFrame) -> DataFrame:
    """Requests that retrying cannot cure: a fatal reply, or a retryable one
    after the retry budget is spent. The last code and message are kept."""
    o = request_outcomes(responses)
    fatal = F.col("last.class") == FATAL
    exhausted = (F.col("last.class") == RETRYABLE) & (F.col("attempts") >= MAX_RETRIES + 1)
    return (o.filter(fatal | exhausted)
            .select("request_id", F.col("last.chunk_id").alias("chunk_id"),
                    F.col("last.run_id").alias("run_id"), F.col("last.api_name").alias("api_name"),
                    "attempts", F.col("last.code").alias("code"), F.col("last.msg").alias("msg"),
                    F.when(fatal, F.lit("fatal")).otherwise(F.lit("retries_exhausted")).alias("reason")))


def backoff_compliance(responses: DataFrame) -> DataFrame:
    """For every retry, the gap after the previous attempt ended against the
    minimum backoff delay. The previous attempt is the one numbered
    ``attempt - 1`` (the greatest attempt_id if there are several), found with
    a range frame over the attempt number inside each request."""
    a = (responses.select("attempt_id", "request_id", "attempt", "sent_at", "elapsed_ms")
         .repartition("request_id").dropDuplicates())
    end_us = F.unix_micros("sent_at") + F.col("elapsed_ms").cast("bigint") * 1000
    a = a.withColumn("_end_us", end_us)
    prev_w = Window.partitionBy("request_id").orderBy("attempt").rangeBetween(-1, -1)
    prev = F.max_by(F.col("_end_us"), F.col("attempt_id")).over(prev_w)
    a = a.withColumn("_prev_end", prev)
    gap = (F.unix_micros("sent_at") - F.col("_prev_end")) / F.lit(1e6)
    return (a.filter((F.col("attempt") >= 1) & F.col("_prev_end").isNotNull())
            .select("attempt_id", "request_id", "attempt", gap.cast("double").alias("gap_s"),
                    backoff_delay(F.col("attempt") - 1).alias("min_delay_s"))
            .withColumn("too_early", F.col("gap_s") < F.col("min_delay_s")))
