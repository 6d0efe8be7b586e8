"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs whose result is a table of record (retry queue, dead letters,
quarantine, current bars, the limits record, the manifest, decoded rows)
write it below the session's shared folder first and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paged_ingest.operators import (attempts, audit, bars, chunks, encode, frames, metrics,
                                    pages, quota, repack, requests)
from paged_ingest.plans import export
from paged_ingest.plans.io import write_table
from paged_ingest.session import apply_job_conf, scratch_path, ship_package
from paged_ingest.sources.tables import read_table

ROWS_PER_FILE = 1_000_000


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, folder, name)


# ---- request log: attempts -------------------------------------------------

def dedupe_attempts(spark, folder):
    return attempts.dedupe_attempts(_t(spark, folder, "responses"))


def classify_responses(spark, folder):
    return attempts.classify_responses(_t(spark, folder, "responses"))


def quarantine_bad_bodies(spark, folder):
    q = write_table(attempts.quarantine_bad_bodies(_t(spark, folder, "responses")),
                    scratch_path(spark, "quarantine"))
    return q.drop("body")


def decode_pages(spark, folder):
    return attempts.decode_pages(_t(spark, folder, "responses"))


def infer_endpoint_schema(spark, folder):
    return attempts.infer_endpoint_schema(_t(spark, folder, "responses"))


def endpoint_stop_style(spark, folder):
    return attempts.endpoint_stop_style(_t(spark, folder, "responses"))


def distinct_codes_approx(spark, folder):
    return attempts.distinct_codes_approx(_t(spark, folder, "responses"))


# ---- request log: requests and pages ----------------------------------------

def retry_chains(spark, folder):
    return requests.retry_chains(_t(spark, folder, "responses"))


def retry_queue(spark, folder):
    return write_table(requests.retry_queue(_t(spark, folder, "responses")),
                       scratch_path(spark, "retry_queue"))


def dead_letter_requests(spark, folder):
    return write_table(requests.dead_letter_requests(_t(spark, folder, "responses")),
                       scratch_path(spark, "dead_letter"))


def backoff_compliance(spark, folder):
    return requests.backoff_compliance(_t(spark, folder, "responses"))


def assemble_pages(spark, folder):
    return pages.assemble_pages(_t(spark, folder, "responses"))


def page_gaps(spark, folder):
    return pages.page_gaps(_t(spark, folder, "responses"))


def field_order_drift(spark, folder):
    return pages.field_order_drift(_t(spark, folder, "responses"))


def rows_per_chunk(spark, folder):
    return pages.rows_per_chunk(_t(spark, folder, "responses"), _t(spark, folder, "runs"))


def decode_landed_responses(spark, folder, api_name: str = "daily"):
    """Typed rows of complete chunks, written partitioned by chunk, with the
    chunks left out written beside them as a failed list."""
    responses = _t(spark, folder, "responses").filter(F.col("api_name") == api_name)
    page_df, failed = pages.complete_chunk_pages(responses, _t(spark, folder, "runs"))
    root = scratch_path(spark, f"decoded_{api_name}")
    write_table(failed, f"{root}/failed_chunks")
    bodies = attempts.with_bodies(page_df.select("attempt_id", "chunk_id", "first_pos"), responses)
    return write_table(pages.decoded_rows(bodies, pages.DAILY_SCHEMA), f"{root}/rows",
                       partition_by=["chunk_id"], file_key=F.floor(F.col("pos") / ROWS_PER_FILE))


# ---- request log: quota, limits, metrics -------------------------------------

def quota_window(spark, folder):
    return quota.quota_window(_t(spark, folder, "responses"), _t(spark, folder, "api_limits"))


def quota_overruns(spark, folder):
    return quota.quota_overruns(_t(spark, folder, "responses"), _t(spark, folder, "api_limits"))


def infer_rate_limit(spark, folder):
    return quota.infer_rate_limit(_t(spark, folder, "responses"))


def infer_page_cap(spark, folder):
    return quota.infer_page_cap(_t(spark, folder, "responses"))


def latency_quantiles(spark, folder):
    return metrics.latency_quantiles(_t(spark, folder, "responses"))


def endpoint_daily_health(spark, folder):
    return metrics.endpoint_daily_health(_t(spark, folder, "responses"))


def late_landings(spark, folder):
    return metrics.late_landings(_t(spark, folder, "responses"))


def fetch_throughput(spark, folder):
    return metrics.fetch_throughput(_t(spark, folder, "responses"), _t(spark, folder, "runs"))


def lane_balance(spark, folder):
    return metrics.lane_balance(_t(spark, folder, "responses"))


def run_restarts(spark, folder):
    return metrics.run_restarts(_t(spark, folder, "runs"), _t(spark, folder, "responses"))


def request_log_audit(spark, folder):
    """Classify, split requests into retry and dead-letter tables, and write
    the per-endpoint summary; returns the summary."""
    # The facts are computed once, partitioned by request, and every output
    # of the audit is derived from that checkpoint.
    facts = attempts.attempt_facts(_t(spark, folder, "responses"), by="request_id").checkpoint()
    api_limits = _t(spark, folder, "api_limits")
    root = scratch_path(spark, "request_log_audit")
    write_table(requests.retry_queue(facts), f"{root}/retry")
    write_table(requests.dead_letter_requests(facts), f"{root}/dead_letter")
    return write_table(audit.endpoint_audit(facts, api_limits), f"{root}/summary")


# ---- limits record ------------------------------------------------------------


# ---- jobs, chunks and landed files ---------------------------------------------

def overlay_params(spark, folder):
    return chunks.overlay_params(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"))


def partition_name(spark, folder):
    return chunks.partition_names(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"))


def partition_key(spark, folder):
    return chunks.partition_keys(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"))


def partition_name_collisions(spark, folder):
    return chunks.partition_name_collisions(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"))


def endpoint_date_rule(index: int, params: dict, job: dict) -> str:
    """Example naming rule: endpoint, trade date (or 'nodate'), chunk index."""
    date = params.get("trade_date")
    return f"{job['api_name']}-{date if date is not None else 'nodate'}-{index}.{job['file_format']}"


def partition_name_custom(spark, folder):
    ship_package(spark)  # the rule runs on executors, which import it from this package
    return chunks.partition_names_custom(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"),
                                         endpoint_date_rule)


def validate_jobs(spark, folder):
    return chunks.validate_jobs(_t(spark, folder, "jobs"))


def resume_missing(spark, folder):
    return chunks.resume_missing(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"),
                                 _t(spark, folder, "landed_files"))


def torn_partitions(spark, folder):
    return chunks.torn_partitions(_t(spark, folder, "landed_files"))


def duplicate_chunks(spark, folder):
    return chunks.duplicate_chunks(_t(spark, folder, "chunks"))


def orphan_files(spark, folder):
    return chunks.orphan_files(_t(spark, folder, "landed_files"), _t(spark, folder, "chunks"),
                               _t(spark, folder, "jobs"))


def sink_manifest(spark, folder):
    m = chunks.sink_manifest(_t(spark, folder, "chunks"), _t(spark, folder, "jobs"),
                             _t(spark, folder, "responses"), _t(spark, folder, "runs"))
    return write_table(m, scratch_path(spark, "manifest"))


def chunk_status_report(spark, folder):
    m = sink_manifest(spark, folder)
    return chunks.chunk_status_report(m, _t(spark, folder, "jobs"), _t(spark, folder, "landed_files"))


# ---- landed result tables -------------------------------------------------------

def count_by_key(spark, folder):
    return frames.count_by_key(_t(spark, folder, "daily_bars"), "ts_code")


def project_fields(spark, folder):
    return frames.project_fields(_t(spark, folder, "daily_bars"), "ts_code, trade_date ,close,vol")


def filter_equals(spark, folder):
    return frames.filter_equals(_t(spark, folder, "securities"), {"list_status": "L", "market": "主板"})


def filter_key_list(spark, folder):
    banks = _t(spark, folder, "securities").filter(F.col("industry") == "银行").select("ts_code")
    return frames.filter_key_list(_t(spark, folder, "daily_bars"), "ts_code", banks)


def filter_date_range(spark, folder):
    return frames.filter_date_range(_t(spark, folder, "daily_bars"), "20240201", "20240229")


def slice_rows(spark, folder):
    bars = _t(spark, folder, "daily_bars")
    return frames.slice_rows(bars, frames.DAILY_SERVICE_ORDER, 1000, 500).select(
        "pos", *frames.DAILY_FIELDS)


def batch_keys(spark, folder):
    listed = _t(spark, folder, "securities").filter(F.col("list_status") == "L")
    return frames.batch_keys(listed, "ts_code", 3)


def union_batches(spark, folder):
    bars = _t(spark, folder, "daily_bars")
    a = bars.filter(F.col("trade_date") < "20240301").select(*frames.DAILY_FIELDS)
    b = bars.filter(F.col("trade_date") >= "20240301").select("ts_code", "trade_date", "close", "amount")
    return frames.union_batches([a, b], frames.DAILY_FIELDS + ["amount"])


def fetch_by_keys(spark, folder):
    listed = _t(spark, folder, "securities").filter(F.col("list_status") == "L")
    return frames.fetch_by_keys(_t(spark, folder, "daily_bars"), listed, "ts_code")


def daily_bars_latest(spark, folder):
    return write_table(frames.daily_bars_latest(_t(spark, folder, "daily_bars")),
                       scratch_path(spark, "daily_bars_current"))


def listed_daily_in_batches(spark, folder):
    return frames.listed_daily_in_batches(_t(spark, folder, "securities"), _t(spark, folder, "daily_bars"))


def encode_pages(spark, folder):
    bars = _t(spark, folder, "daily_bars")
    return encode.encode_pages(bars, frames.DAILY_FIELDS, frames.DAILY_SERVICE_ORDER, 1000)


def export_csv_bom(spark, folder):
    """Securities as one CSV file with a byte-order mark, read back as strings."""
    securities = _t(spark, folder, "securities")
    out = scratch_path(spark, "securities_csv")
    export.export_csv_bom(securities, out)
    return export.read_csv_export(spark, out, securities.columns)


def limits_drift(spark, folder):
    """Stored limits against the caps and quotas the request log shows."""
    return quota.limits_drift(_t(spark, folder, "responses"), _t(spark, folder, "api_limits"))


def chunk_size_report(spark, folder):
    """Rows per chunk of each job, and the share of its largest chunk."""
    return chunks.chunk_size_report(_t(spark, folder, "chunks"), _t(spark, folder, "responses"),
                                    _t(spark, folder, "runs"))


# ---- keeping bars complete and current ------------------------------------------

def merge_fresh_bars(spark, folder):
    """Stored bars merged with those of freshly landed replies. Fresh rows without code or date are set aside."""
    fresh = write_table(bars.fresh_bars(_t(spark, folder, "responses"), _t(spark, folder, "runs")),
                        scratch_path(spark, "fresh-bars"))
    keyed = F.col("ts_code").isNotNull() & F.col("trade_date").isNotNull()
    write_table(fresh.where(~keyed), scratch_path(spark, "bars-without-key"))
    return write_table(bars.merge_fresh_bars(_t(spark, folder, "daily_bars"), fresh.where(keyed)),
                       scratch_path(spark, "merged-bars"))


def backfill_chunks(spark, folder):
    return bars.missing_day_runs(_t(spark, folder, "securities"), _t(spark, folder, "daily_bars"))


def bar_versions(spark, folder):
    return write_table(bars.bar_versions(_t(spark, folder, "daily_bars")), scratch_path(spark, "bar-versions"))


def research_panel(spark, folder):
    return write_table(bars.research_panel(_t(spark, folder, "daily_bars"), _t(spark, folder, "securities"),
                                           _t(spark, folder, "responses")), scratch_path(spark, "research-panel"))


def landing_repair_plan(spark, folder):
    c, j = _t(spark, folder, "chunks"), _t(spark, folder, "jobs")
    manifest = chunks.sink_manifest(c, j, _t(spark, folder, "responses"), _t(spark, folder, "runs"))
    return write_table(chunks.landing_repair_plan(manifest, c, j, _t(spark, folder, "landed_files")),
                       scratch_path(spark, "repair-plan"))
