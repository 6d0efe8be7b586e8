"""The request-log audit: per-endpoint summary of attempts and requests,
with the retry and dead-letter tables it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import END_OF_RANGE, FATAL, OK, RETRYABLE
from paged_ingest.operators.attempts import classified_attempts
from paged_ingest.operators.quota import quota_window
from paged_ingest.operators.requests import MAX_RETRIES, request_outcomes


def endpoint_audit(responses: DataFrame, api_limits: DataFrame) -> DataFrame:
    """Per endpoint: attempts, requests, requests by outcome (ok, waiting for a
    retry, dead letter, end of range), throttled attempts and attempts over
    the stored quota. Three aggregates keyed by api_name, joined at the end."""
    a = classified_attempts(responses)
    per_attempt = a.groupBy("api_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("throttled").alias("throttled"))
    o = request_outcomes(responses).select(
        F.col("last.api_name").alias("api_name"), F.col("last.class").alias("outcome"), "attempts")
    budget = MAX_RETRIES + 1
    per_request = o.groupBy("api_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == OK).alias("ok_requests"),
        F.count_if((F.col("outcome") == RETRYABLE) & (F.col("attempts") < budget)).alias("retry_pending"),
        F.count_if((F.col("outcome") == FATAL)
                   | ((F.col("outcome") == RETRYABLE) & (F.col("attempts") >= budget))).alias("dead_letter"),
        F.count_if(F.col("outcome") == END_OF_RANGE).alias("end_of_range"))
    over = (quota_window(responses, api_limits).groupBy("api_name")
            .agg(F.count_if("over_quota").alias("over_quota")))
    out = per_attempt.join(per_request, "api_name", "left").join(over, "api_name", "left")
    counts = ["requests", "ok_requests", "retry_pending", "dead_letter", "end_of_range", "over_quota"]
    return out.select("api_name", "attempts",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:5]],
                      F.col("throttled").cast("bigint").alias("throttled"),
                      F.coalesce(F.col("over_quota"), F.lit(0)).cast("bigint").alias("over_quota"))
