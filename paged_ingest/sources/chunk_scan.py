"""Scanning an endpoint once per parameter chunk, on Spark tasks.

The chunk table (``chunk_index``, ``params``) is spread round-robin over
``lanes`` partitions and each partition runs the paging client for its chunks
inside ``mapInArrow``. The output interleaves three kinds of records:

* ``row``   – one data row, with the chunk and its position in the chunk;
* ``chunk`` – one status record per chunk: ok or failed, rows, error code;
* ``call``  – one record per HTTP attempt (the run's request log).

Fetching is not repeatable (offset paging has no snapshot), so callers land
the records once (:func:`land_scan`) and derive rows, statuses and the log
from what was landed. In tolerant mode a failed chunk's rows are removed with
an anti join on the status records; in strict mode the first failure fails the
task, and the job.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paged_ingest.sources.cells import read_cell, reader
from paged_ingest.sources.paging import (ApiError, Pacer, Pager, ScanOptions, TransportError,
                                         bind_rows)
from paged_ingest.sources.transport import load_transport

RECORD_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("chunk_index", T.LongType()),
    T.StructField("pos", T.LongType()),
]
STATUS_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("msg", T.StringType()),
]
CALL_FIELDS = [
    T.StructField("lane", T.IntegerType()),
    T.StructField("request_no", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("req_offset", T.LongType()),
    T.StructField("req_limit", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("error", T.StringType()),
]
# Records are handed to Spark once there are this many, whichever chunks they are from.
BATCH_ROWS = 4096
# Parameters that steer paging rather than select data.
PAGING_PARAMS = ("offset", "limit")


def record_schema(data: T.StructType) -> T.StructType:
    return T.StructType(RECORD_FIELDS + list(data.fields) + STATUS_FIELDS + CALL_FIELDS)


def _chunk_options(base: dict, params: dict) -> ScanOptions:
    opts = dict(base)
    p = {k: v for k, v in (params or {}).items() if k not in PAGING_PARAMS}
    for k in PAGING_PARAMS:
        if params and params.get(k) not in (None, ""):
            opts[k] = int(params[k])
    opts["params"] = {**opts.get("params", {}), **p}
    return ScanOptions.from_dict(opts)


def scan_chunks(chunks: DataFrame, data_schema: T.StructType, transport: str,
                options: dict, transport_options: dict | None = None, lanes: int = 4,
                tolerant: bool = False, lanes_per_chunk: int = 1) -> DataFrame:
    """Records of a chunked scan (see module doc). ``chunks`` has
    ``chunk_index`` and ``params`` (map of string to string). ``options`` are
    scan options shared by all chunks; a chunk's ``offset`` and ``limit``
    parameters set its row range. ``options['quota']`` is shared by all lanes.

    With ``lanes_per_chunk`` K above 1 every chunk is read as K sub-lanes of
    fixed-size pages (sub-lane k reads pages k, k+K, ...), which run as
    separate units of work: a chunk that holds a large share of all rows is
    then read in parallel instead of by one task. Positions stay the rows'
    offsets within the chunk, and a chunk fails when any of its sub-lanes
    fails."""
    out_schema = record_schema(data_schema)
    arrow_schema = to_arrow_schema(out_schema)
    columns = [f.name for f in data_schema.fields]
    readers = [reader(f.dataType) for f in data_schema.fields]
    names = [f.name for f in out_schema.fields]
    t_opts = dict(transport_options or {})
    base = dict(options)
    n_lanes = max(1, lanes)
    if base.get("quota"):
        # Each lane paces itself to floor(quota / lanes) calls a minute, so
        # there are never more lanes than calls a minute.
        n_lanes = min(n_lanes, base["quota"])

    no_row = (None,) * (len(names) - len(RECORD_FIELDS) - len(columns))

    def batch(records):
        out = pa.RecordBatch.from_pydict(dict(zip(names, zip(*records, strict=True), strict=True)), schema=arrow_schema)
        records.clear()
        return out

    def record(**values):
        return tuple(values.get(n) for n in names)

    k_lanes = max(1, lanes_per_chunk)

    def fetch(batches):
        lane = TaskContext.get().partitionId() if TaskContext.get() else 0
        client = load_transport(transport, t_opts)
        share = max(1, base["quota"] // n_lanes) if base.get("quota") else None
        pacer = Pacer(share)
        held = []
        for rb in batches:
            for chunk in rb.to_pylist():
                index = chunk["chunk_index"]
                params = dict(chunk["params"] or {})
                opts = _chunk_options(base, params)
                sub = chunk["_sub_lane"]
                if k_lanes > 1:
                    opts.mode = "lanes"
                pager = Pager(client, opts, lane=sub, lanes=k_lanes, pacer=pacer)
                n_rows, status, code, msg = 0, "ok", None, None
                try:
                    for page in pager.scan():
                        for i, row in enumerate(bind_rows(page, columns)):
                            cells = [read_cell(v, k, c) for c, v, k in zip(columns, row, readers)]
                            held.append(("row", index, page.offset - opts.offset + i, *cells, *no_row))
                            n_rows += 1
                        if len(held) >= BATCH_ROWS:
                            yield batch(held)
                except (ApiError, TransportError) as e:
                    if not tolerant:
                        raise
                    status, code, msg = "failed", getattr(e, "code", None), str(getattr(e, "msg", e))
                for a in pager.log:
                    held.append(record(
                        kind="call", chunk_index=index, lane=lane, request_no=a.request_no,
                        attempt=a.attempt, req_offset=a.req_offset, req_limit=a.req_limit,
                        sent_at=a.sent_at, elapsed_ms=a.elapsed_ms, code=a.code, msg=a.msg,
                        n_items=a.n_items, error=a.error))
                held.append(record(kind="chunk", chunk_index=index, status=status,
                                   n_rows=0 if status == "failed" else n_rows, code=code, msg=msg))
                if len(held) >= BATCH_ROWS:
                    yield batch(held)
        if held:
            yield batch(held)

    units = chunks.select(F.col("chunk_index").cast("bigint"), F.col("params"),
                          F.explode(F.sequence(F.lit(0), F.lit(k_lanes - 1))).alias("_sub_lane"))
    return units.repartition(n_lanes).mapInArrow(fetch, out_schema)


def land_scan(records: DataFrame, path: str) -> DataFrame:
    """Write the records once and read them back, so every later use reads
    the same fetch."""
    records.write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def scan_parts(records: DataFrame, data_schema: T.StructType) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split landed records into (rows, statuses, calls). Rows of failed
    chunks are removed."""
    kind = F.col("kind")
    lanes = records.filter(kind == "chunk")
    failed_lane = F.col("status") == "failed"
    status = lanes.groupBy("chunk_index").agg(
        F.when(F.max(failed_lane.cast("int")) == 1, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(F.max(failed_lane.cast("int")) == 1, F.lit(0)).otherwise(F.sum("n_rows"))
         .cast("bigint").alias("n_rows"),
        F.max_by("code", failed_lane).alias("code"),
        F.max_by("msg", failed_lane).alias("msg"))
    failed = status.filter(F.col("status") == "failed").select("chunk_index")
    rows = (records.filter(kind == "row")
            .join(failed, "chunk_index", "left_anti")
            .select("chunk_index", "pos", *[f.name for f in data_schema.fields]))
    calls = records.filter(kind == "call").select(
        "chunk_index", "lane", "request_no", "attempt", "req_offset", "req_limit", "sent_at",
        "elapsed_ms", "code", "msg", "n_items", "error")
    return rows, status, calls


def params_map(params_json: str) -> F.Column:
    """A literal map column from a JSON object of parameters."""
    d = json.loads(params_json)
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])
