"""Operational metrics over the request log: latency, health, lateness,
throughput, lane balance and restarts. Each is a partial-then-final
aggregation; the only joins are with per-run or per-job aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paged_ingest.functions.envelope import END_OF_RANGE, FATAL, OK, RETRYABLE
from paged_ingest.operators.attempts import classified_attempts, distinct_attempts

LATE_AFTER_S = 3600


def _seconds_between(start_us: F.Column, end_us: F.Column) -> F.Column:
    return ((end_us - start_us) / F.lit(1e6)).cast("double")


def _reply_end_us() -> F.Column:
    return F.unix_micros("sent_at") + F.col("elapsed_ms").cast("bigint") * 1000


def latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail reply times per endpoint over attempts that got a
    reply. Quantiles come from a mergeable sketch whose rank error is at most
    n / accuracy."""
    a = distinct_attempts(responses, "api_name", "http_status", "elapsed_ms").where("http_status is not null")
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (a.groupBy("api_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("api_name", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95"), F.col("_q")[2].cast("int").alias("p99")))


def endpoint_daily_health(responses: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: calls by outcome, throttles, missing replies,
    rows delivered and mean reply time."""
    a = classified_attempts(responses).withColumn("day", F.to_date("sent_at"))
    cls = F.col("class")
    return a.groupBy("api_name", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(cls == OK).alias("ok"),
        F.count_if(cls == RETRYABLE).alias("retryable"),
        F.count_if(cls == END_OF_RANGE).alias("end_of_range"),
        F.count_if(cls == FATAL).alias("fatal"),
        F.count_if("throttled").alias("throttled"),
        F.count_if("no_body").alias("no_reply"),
        F.coalesce(F.sum(F.when(cls == OK, F.col("n_items"))), F.lit(0)).cast("bigint").alias("rows"),
        F.avg("elapsed_ms").cast("double").alias("mean_elapsed_ms"))


def late_landings(responses: DataFrame) -> DataFrame:
    """How long after the reply arrived it was landed, per endpoint and day."""
    a = distinct_attempts(responses, "api_name", "sent_at", "elapsed_ms", "landed_at")
    delay = _seconds_between(_reply_end_us(), F.unix_micros("landed_at"))
    a = a.select("api_name", F.to_date("sent_at").alias("day"), delay.alias("_d"))
    return (a.groupBy("api_name", "day").agg(
                F.count(F.lit(1)).alias("attempts"),
                F.count_if(F.col("_d") > LATE_AFTER_S).alias("late"),
                F.max("_d").alias("max_delay_s"))
            .withColumn("late_share", (F.col("late") / F.col("attempts")).cast("double")))


def run_totals(responses: DataFrame) -> DataFrame:
    """Per run with attempts: rows (items of ok pages) and seconds from the
    first send to the last reply."""
    a = classified_attempts(responses)
    return a.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(F.col("class") == OK, F.col("n_items"))), F.lit(0))
         .cast("bigint").alias("rows"),
        _seconds_between(F.min(F.unix_micros("sent_at")), F.max(_reply_end_us())).alias("seconds"))


def fetch_throughput(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows, seconds and rows per second by the run's worker count."""
    t = run_totals(responses).join(runs.select("run_id", "max_workers"), "run_id")
    return (t.groupBy("max_workers").agg(
                F.count(F.lit(1)).alias("runs"), F.sum("rows").alias("rows"),
                F.sum("seconds").alias("seconds"))
            .withColumn("rows_per_s",
                        F.when(F.col("seconds") == 0, F.lit(0.0))
                         .otherwise(F.col("rows") / F.col("seconds")).cast("double")))


def lane_balance(responses: DataFrame) -> DataFrame:
    """Requests and rows per lane of each run, and each lane's share of the
    run's rows."""
    a = classified_attempts(responses)
    ok = F.col("class") == OK
    lanes = a.groupBy("run_id", "lane").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("ok_pages"),
        F.coalesce(F.sum(F.when(ok, F.col("n_items"))), F.lit(0)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("run_id"))
    return lanes.withColumn(
        "share", F.when(total > 0, F.col("rows") / total).cast("double"))


def run_restarts(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per job: runs, stopped runs, restarts, chunks fetched again by a later
    run, the status of its last run and runs that never ended."""
    pairs = (responses.select("chunk_id", "run_id").distinct()
             .join(runs.select("run_id", "job_id"), "run_id"))
    refetched = (pairs.groupBy("job_id", "chunk_id").agg(F.count(F.lit(1)).alias("_runs"))
                 .filter(F.col("_runs") >= 2)
                 .groupBy("job_id").agg(F.count(F.lit(1)).alias("refetched_chunks")))
    per_job = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "stopped").alias("stopped_runs"),
        F.count_if(F.col("attempt") > 1).alias("restarts"),
        F.max_by("status", F.struct("attempt", "started_at")).alias("last_status"),
        F.count_if(F.col("ended_at").isNull()).alias("open_runs"))
    return (per_job.join(refetched, "job_id", "left")
            .select("job_id", "runs", "stopped_runs", "restarts",
                    F.coalesce("refetched_chunks", F.lit(0)).cast("bigint").alias("refetched_chunks"),
                    "last_status", "open_runs"))
