"""Jobs over pull configurations: jobs, their parameter chunks and the files
they landed.

``chunks`` can hold copies of a row (same chunk_id); every job here counts a
chunk once. Chunks are joined to their job by job_id; the jobs table is far
smaller than the chunks table, so adaptive execution turns that join into a
broadcast once it has measured the jobs side.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.functions import naming
from paged_ingest.functions.params import as_map, canonical, overlay
from paged_ingest.operators.pages import rows_per_chunk

DEFAULT_PAGE_SIZE = 5000


def unique_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.dropDuplicates(["chunk_id"])


def chunks_with_jobs(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct chunks with their job's settings and the merged parameters
    (column ``merged``: base parameters overlaid by the chunk's)."""
    j = jobs.select("job_id", "api_name", "fields", "base_params", "file_format", "output_dir",
                    "skip_existing", "continue_on_error", "concurrent", "page_size", "max_pages")
    c = unique_chunks(chunks).select("chunk_id", "job_id", "chunk_index", "params", "created_at")
    return (c.join(j, "job_id")
            .withColumn("merged", overlay(F.col("base_params"), F.col("params"))))


def overlay_params(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per chunk and merged parameter: key, value, source."""
    m = chunks_with_jobs(chunks, jobs)
    return (m.select("chunk_id", F.explode("merged").alias("_e"))
            .select("chunk_id", F.col("_e.key").alias("key"), F.col("_e.value").alias("value"),
                    F.col("_e.source").alias("source")))


def writing_chunks(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Chunks of jobs that land files (format exactly 'csv' or 'parquet'),
    with their default name and path."""
    m = chunks_with_jobs(chunks, jobs).filter(F.col("file_format").isin(*naming.FORMATS))
    name = naming.partition_name(F.col("merged"), F.col("chunk_index"), F.col("file_format"))
    return (m.withColumn("name", name)
            .withColumn("path", F.concat(F.col("output_dir"), F.lit("/"), F.col("name"))))


def partition_names(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Default landed file name and path of every writing chunk."""
    return writing_chunks(chunks, jobs).select("chunk_id", "name", "path")


def partition_keys(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """A landing key per writing chunk that never collides for different
    requests and is shared by identical ones."""
    w = writing_chunks(chunks, jobs)
    key = naming.chunk_key(F.col("api_name"), F.col("fields"), F.col("merged"), F.col("chunk_index"))
    return w.select("chunk_id", key.alias("chunk_key"))


def partition_name_collisions(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Default paths shared by chunks with different parameters: one of them
    would overwrite or skip the other."""
    w = writing_chunks(chunks, jobs).withColumn("_set", canonical(F.col("merged")))
    return (w.groupBy("path").agg(F.count_distinct("chunk_id").alias("chunks"),
                                  F.count_distinct("_set").alias("param_sets"))
            .filter(F.col("param_sets") >= 2))


NameRule = Callable[[int, dict, dict], str]


def partition_names_custom(chunks: DataFrame, jobs: DataFrame, rule: NameRule) -> DataFrame:
    """Names from a user rule ``rule(chunk_index, params, job)``, where
    ``params`` is the merged parameter dict and ``job`` holds ``api_name`` and
    ``file_format``. The rule runs in Arrow batches on the executors; its text
    is used unchanged, and an exception in it fails the job."""
    w = writing_chunks(chunks, jobs)

    @F.pandas_udf("string")
    def apply_rule(index: pd.Series, params: pd.Series, api_name: pd.Series,
                   file_format: pd.Series) -> pd.Series:
        out = []
        for i, p, a, f in zip(index, params, api_name, file_format):
            merged = dict(p) if p is not None else {}
            out.append(rule(int(i), merged, {"api_name": a, "file_format": f}))
        return pd.Series(out, dtype=object)

    return w.select("chunk_id", apply_rule(F.col("chunk_index"), as_map(F.col("merged")),
                                           F.col("api_name"), F.col("file_format")).alias("name"))


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Settings check before any request: the first problem found, if any."""
    fmt = F.col("file_format")
    bad_format = fmt.isNotNull() & ~fmt.isin(*naming.FORMATS)
    no_dir = fmt.isNotNull() & (F.col("output_dir").isNull() | (F.col("output_dir") == ""))
    bad_paging = F.coalesce(F.col("page_size") < 0, F.lit(False)) | F.coalesce(F.col("max_pages") < 1, F.lit(False))
    reason = (F.when(bad_format, F.lit("bad_format"))
              .when(no_dir, F.lit("no_output_dir"))
              .when(bad_paging, F.lit("bad_paging")))
    return jobs.select("job_id", reason.isNull().alias("valid"), reason.alias("reason"))


def _present(landed_files: DataFrame) -> DataFrame:
    return landed_files.select("path").withColumn("_present", F.lit(True))


def resume_missing(chunks: DataFrame, jobs: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Writing chunks that still need a fetch: their job re-lands everything
    (skip_existing off) or no file exists at their default path."""
    w = writing_chunks(chunks, jobs).join(_present(landed_files), "path", "left")
    return (w.filter(~F.col("skip_existing") | F.col("_present").isNull())
            .select("chunk_id", "job_id", "path"))


# Landed files this small cannot hold a complete partition.
MIN_PARTITION_BYTES = 32


def torn_partitions(landed_files: DataFrame) -> DataFrame:
    """Landed files that cannot be complete partitions: temporary leftovers,
    empty files and files too short to be whole."""
    path = F.col("path")
    temp = path.rlike(r"\.(csv|parquet)\.tmp[0-9]+$")
    short = (path.endswith(".csv") | path.endswith(".parquet")) & (F.col("bytes") < MIN_PARTITION_BYTES)
    reason = (F.when(temp, F.lit("temp")).when(F.col("bytes") == 0, F.lit("empty"))
              .when(short, F.lit("short")))
    return (landed_files.select("path", "bytes", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks resubmitted to the same job with the same parameters (as a set);
    each names the chunk to keep (earliest created_at, then smallest id)."""
    c = unique_chunks(chunks).withColumn("_set", canonical(F.col("params")))
    keep = c.groupBy("job_id", "_set").agg(
        F.min_by("chunk_id", F.struct("created_at", "chunk_id")).alias("keep_chunk_id"))
    return (c.join(keep, ["job_id", "_set"])
            .filter(F.col("chunk_id") != F.col("keep_chunk_id"))
            .select("chunk_id", "job_id", "keep_chunk_id"))


def _dir_prefixes(path: F.Column) -> F.Column:
    """Every prefix of ``path`` that ends just before a '/'."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def orphan_files(landed_files: DataFrame, chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Landed files that belong to no writing chunk, and whether they lie in
    some job's output folder. The folder test is an equi-join of each path's
    folder prefixes with the jobs' output folders, not a scan of all pairs."""
    owned = partition_names(chunks, jobs).select("path").distinct()
    orphans = landed_files.join(owned, "path", "left_anti")
    dirs = jobs.filter(F.col("output_dir").isNotNull()).select(F.col("output_dir").alias("_dir")).distinct()
    with_dirs = (orphans.select("path", F.explode(_dir_prefixes(F.col("path"))).alias("_dir"))
                 .filter(F.instr(F.col("path"), "/") > 0)
                 .join(dirs, "_dir", "left_semi").select("path").distinct()
                 .withColumn("under_job", F.lit(True)))
    return (orphans.join(with_dirs, "path", "left")
            .select("path", "bytes", "modified_at",
                    F.coalesce("under_job", F.lit(False)).alias("under_job")))


def resolve_limits(chunks: DataFrame, jobs: DataFrame, stored: DataFrame) -> DataFrame:
    """Page size and quota for every chunk: the job's explicit page size, else
    the stored cap, else the default; the quota is the stored one (null when
    unknown). ``stored`` is the current limits record, one row per endpoint."""
    m = chunks_with_jobs(chunks, jobs).select("chunk_id", "api_name", "page_size")
    s = stored.select("api_name", F.col("limit_per_request").alias("_stored"),
                      F.col("rate_limit").alias("quota"))
    r = m.join(s, "api_name", "left")
    size = F.coalesce(F.col("page_size"), F.col("_stored"), F.lit(DEFAULT_PAGE_SIZE)).cast("int")
    source = (F.when(F.col("page_size").isNotNull(), F.lit("explicit"))
              .when(F.col("_stored").isNotNull(), F.lit("stored"))
              .otherwise(F.lit("default")))
    return r.select("chunk_id", "api_name", size.alias("page_size"), source.alias("page_source"),
                    F.col("quota").cast("int").alias("quota"))


def sink_manifest(chunks: DataFrame, jobs: DataFrame, responses: DataFrame,
                  runs: DataFrame) -> DataFrame:
    """Landing manifest of every writing chunk: written (its latest run got
    every page), failed (it did not), or pending (never requested)."""
    w = writing_chunks(chunks, jobs).select("chunk_id", "job_id", "chunk_index", "path")
    rpc = rows_per_chunk(responses, runs).select("chunk_id", "n_rows", "complete")
    m = w.join(rpc, "chunk_id", "left")
    status = (F.when(F.col("complete").isNull(), F.lit("pending"))
              .when(F.col("complete"), F.lit("written")).otherwise(F.lit("failed")))
    n_rows = (F.when(F.col("complete").isNull(), F.lit(0).cast("bigint"))
              .when(F.col("complete"), F.col("n_rows")))
    return m.select("chunk_id", "job_id", "chunk_index", "path", status.alias("status"),
                    n_rows.cast("bigint").alias("n_rows"))


def landing_repair_plan(manifest: DataFrame, chunks: DataFrame, jobs: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Chunks whose landed file can't be trusted, with the first ``reason`` that applies: 'not_written' (its last run
    didn't get every page), 'missing', 'torn', or 'shared' (the path stands for different requests)."""
    torn = torn_partitions(landed_files).select("path", F.lit(True).alias("_torn"))
    shared = partition_name_collisions(chunks, jobs).select("path", F.lit(True).alias("_shared"))
    reason = (F.when(F.col("status") != "written", F.lit("not_written")).when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.col("_torn"), F.lit("torn")).when(F.col("_shared"), F.lit("shared")))
    return (manifest.join(_present(landed_files), "path", "left").join(torn, "path", "left").join(shared, "path", "left")
            .select("chunk_id", "job_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull()))


def chunk_status_report(manifest: DataFrame, jobs: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per job: chunks written, failed and pending, files present and rows."""
    m = manifest.join(_present(landed_files), "path", "left")
    agg = m.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("status") == "written").alias("written"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("_present").isNotNull()).alias("files_present"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows"))
    return agg.join(jobs.select("job_id", "api_name"), "job_id").select(
        "job_id", "api_name", "chunks", "written", "failed", "pending", "files_present", "rows")


def chunk_size_report(chunks: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """How each job's landed rows spread over its chunks (each chunk's latest
    run): chunks, complete chunks, rows, the largest chunk and its share of
    the job's rows, and the mean. A large share marks a hot chunk worth
    splitting before the next pull, as one chunk is read by one lane."""
    sizes = rows_per_chunk(responses, runs).join(
        unique_chunks(chunks).select("chunk_id", "job_id"), "chunk_id")
    agg = sizes.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if("complete").alias("complete_chunks"),
        F.sum("n_rows").cast("bigint").alias("rows"),
        F.max("n_rows").cast("bigint").alias("max_rows"),
        F.avg("n_rows").cast("double").alias("mean_rows"))
    return agg.withColumn("top_share", F.when(F.col("rows") > 0, F.col("max_rows") / F.col("rows")).cast("double"))
