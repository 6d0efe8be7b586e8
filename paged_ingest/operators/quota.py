"""Quota and page-cap jobs over the request log.

The trailing-minute count of :func:`quota_window` is a range window. A window
partitioned by endpoint alone would put one busy endpoint's whole history in
one task, so calls are cut into ten-minute buckets per endpoint; the last
minute of each bucket is copied into the next one as read-only context, which
makes every trailing minute complete inside one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import OK, THROTTLE_TEXT
from paged_ingest.operators.attempts import classified_attempts, distinct_attempts
from paged_ingest.operators.limits import latest_limits

WINDOW_US = 60_000_000          # the quota window: one minute
BUCKET_US = 600_000_000         # window partitions: ten minutes of one endpoint

# Page sizes tried, largest first, when an endpoint has no unlimited probe.
FALLBACK_PAGE_SIZES = (500000, 200000, 100000, 50000, 20000, 10000, 5000)
DEFAULT_PAGE_SIZE = 5000


def trailing_minute(calls: DataFrame, key: str = "api_name", ts: str = "sent_at") -> DataFrame:
    """Add calls_in_window (calls of the same key in (t - 60 s, t], itself
    and ties included) and window_first_us (the earliest call time in it)."""
    t_us = F.unix_micros(F.col(ts))
    c = calls.withColumn("_t", t_us).withColumn("_home", F.floor(F.col("_t") / BUCKET_US))
    # One pass: every call goes to its own bucket, and a call in the last
    # minute of a bucket also goes to the next one as context.
    in_tail = F.col("_t") - F.col("_home") * BUCKET_US >= BUCKET_US - WINDOW_US
    buckets = F.when(in_tail, F.array(F.col("_home"), F.col("_home") + 1)).otherwise(F.array(F.col("_home")))
    both = c.withColumn("_bucket", F.explode(buckets))
    w = (Window.partitionBy(key, "_bucket").orderBy("_t")
         .rangeBetween(-(WINDOW_US - 1), 0))
    return (both.withColumn("calls_in_window", F.count(F.lit(1)).over(w))
            .withColumn("window_first_us", F.min("_t").over(w))
            .filter(F.col("_bucket") == F.col("_home")).drop("_home", "_bucket"))


def quota_window(responses: DataFrame, api_limits: DataFrame) -> DataFrame:
    """For every call: the endpoint's calls in the trailing minute against its
    stored quota, and the wait an overrun needed."""
    calls = distinct_attempts(responses, "api_name", "sent_at")
    quota = latest_limits(api_limits).select("api_name", F.col("rate_limit").alias("quota"))
    counted = trailing_minute(calls).join(quota, "api_name", "left")
    over = F.coalesce((F.col("quota") > 0) & (F.col("calls_in_window") > F.col("quota")), F.lit(False))
    wait = F.lit(60.0) - (F.col("_t") - F.col("window_first_us")) / F.lit(1e6)
    return counted.select("attempt_id", "api_name", "sent_at", "quota",
                          F.col("calls_in_window").cast("bigint").alias("calls_in_window"),
                          over.alias("over_quota"),
                          F.when(over, wait).cast("double").alias("wait_s"))


def quota_overruns(responses: DataFrame, api_limits: DataFrame) -> DataFrame:
    """Per endpoint: calls, calls over quota, the busiest trailing minute and
    the longest wait owed."""
    q = quota_window(responses, api_limits)
    return q.groupBy("api_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("over_quota").alias("over_quota_calls"),
        F.max("calls_in_window").alias("max_calls_in_window"),
        F.first("quota", ignorenulls=True).alias("quota"),
        F.max("wait_s").alias("worst_wait_s"))


def _parsed_once(responses: DataFrame) -> DataFrame:
    """Attempt facts for jobs that go over them several times. They are small, so they are parsed once
    and checkpointed, unless ``responses`` holds them already."""
    return responses if "class" in responses.columns else classified_attempts(responses).checkpoint()


def infer_rate_limit(responses: DataFrame) -> DataFrame:
    """Calls-per-minute quota of each endpoint from its first minute: the ok
    calls before the first throttled reply (all ok calls if none), at least 1."""
    a = _parsed_once(responses).select("api_name", "attempt_id", "sent_at", "class", "msg")
    t0 = a.groupBy("api_name").agg(F.min("sent_at").alias("window_start"))
    first_minute = (a.join(t0, "api_name")
                    .filter(F.unix_micros("sent_at") < F.unix_micros("window_start") + WINDOW_US))
    is_throttle = F.coalesce(F.contains(F.col("msg"), F.lit(THROTTLE_TEXT)), F.lit(False))
    order = F.struct("sent_at", "attempt_id")
    first_throttle = first_minute.groupBy("api_name").agg(
        F.min(F.when(is_throttle, order)).alias("_t"))
    counted = (first_minute.join(first_throttle, "api_name")
               .groupBy("api_name", "window_start", "_t").agg(
                   F.count_if((F.col("class") == OK)
                              & (F.col("_t").isNull() | (order < F.col("_t")))).alias("_ok")))
    return counted.select("api_name",
                          F.greatest(F.lit(1), F.col("_ok")).cast("int").alias("rate_limit"),
                          F.col("_t").isNotNull().alias("throttled"), "window_start")


MOST_LANES = 5
DEFAULT_QUOTA = 60


def lane_plan(stored: DataFrame, jobs: DataFrame, most_lanes: int = MOST_LANES) -> DataFrame:
    """How many parallel lanes a scan of each endpoint uses, so that every lane may make a call a minute. ``stored``:
    the current limits record. Endpoints without a record page by the default size and quota; 0 means no cap."""
    names = stored.select("api_name").union(jobs.select("api_name")).distinct()
    size = F.greatest(F.coalesce("limit_per_request", F.lit(DEFAULT_PAGE_SIZE)), F.lit(0)).cast("int")
    quota = F.greatest(F.coalesce("rate_limit", F.lit(DEFAULT_QUOTA)), F.lit(0)).cast("int")
    p = names.join(stored, "api_name", "left").select("api_name", size.alias("page_size"), quota.alias("quota"))
    lanes = (F.when(F.col("page_size") == 0, 1).when(F.col("quota") == 0, most_lanes)
             .otherwise(F.least(F.col("quota"), F.lit(most_lanes)))).cast("int")
    p = p.withColumn("lanes", lanes)
    return p.withColumn("calls_per_lane", F.when(F.col("quota") > 0, F.floor(F.col("quota") / F.col("lanes"))).cast("int")).withColumn(
        "rows_per_minute", F.nullif(F.col("quota").cast("bigint") * F.col("page_size"), F.lit(0)))


def infer_page_cap(responses: DataFrame) -> DataFrame:
    """Page cap of each endpoint: from its earliest unlimited request if that
    succeeded, else the largest fallback size that succeeded, else 5000.
    0 means no cap."""
    a = classified_attempts(responses)
    probe = F.struct("sent_at", "attempt_id", "class", "has_more", "n_items")
    fallback_ok = (F.col("class") == OK) & F.col("req_limit").isin(*FALLBACK_PAGE_SIZES)
    agg = a.groupBy("api_name").agg(
        F.min(F.when(F.col("req_limit").isNull(), probe)).alias("_u"),
        F.max(F.when(fallback_ok, F.col("req_limit"))).alias("_fallback"))
    n = F.col("_u.n_items")
    from_probe = (F.when(F.col("_u.has_more") == F.lit(False), F.lit(0))
                  .when(F.col("_u.has_more") == F.lit(True), n)
                  .when((n > 0) & (n % 1000 == 0), n)
                  .otherwise(F.lit(0)))
    probe_ok = F.col("_u").isNotNull() & (F.col("_u.class") == OK)
    cap = (F.when(probe_ok, from_probe)
           .when(F.col("_fallback").isNotNull(), F.col("_fallback"))
           .otherwise(F.lit(DEFAULT_PAGE_SIZE)))
    source = (F.when(probe_ok, F.lit("probe"))
              .when(F.col("_fallback").isNotNull(), F.lit("fallback"))
              .otherwise(F.lit("default")))
    return agg.select("api_name", cap.cast("int").alias("page_cap"), source.alias("source"))


def limits_drift(responses: DataFrame, api_limits: DataFrame) -> DataFrame:
    """The stored limits record against what the request log shows, per
    called endpoint: stored and inferred page cap and quota, and whether the
    record is stale. A page cap is stale when the log gives one (probe or
    fallback) that differs from the stored one; a quota is stale when the
    endpoint was throttled in its first minute at a count other than the
    stored quota. Three per-endpoint aggregates, joined on api_name."""
    stored = latest_limits(api_limits).select(
        "api_name", F.col("limit_per_request").alias("stored_page_cap"),
        F.col("rate_limit").alias("stored_quota"))
    responses = _parsed_once(responses)
    cap = infer_page_cap(responses).select(
        "api_name", F.col("page_cap").alias("inferred_page_cap"), F.col("source").alias("cap_source"))
    rate = infer_rate_limit(responses).select(
        "api_name", F.col("rate_limit").alias("inferred_quota"), "throttled")
    j = cap.join(rate, "api_name").join(stored, "api_name", "left")
    cap_stale = (F.col("cap_source").isin("probe", "fallback")
                 & ~F.col("stored_page_cap").eqNullSafe(F.col("inferred_page_cap")))
    quota_stale = F.col("throttled") & ~F.col("stored_quota").eqNullSafe(F.col("inferred_quota"))
    return j.select("api_name", "stored_page_cap", "inferred_page_cap", "cap_source",
                    "stored_quota", "inferred_quota", cap_stale.alias("page_cap_stale"),
                    quota_stale.alias("quota_stale"))
