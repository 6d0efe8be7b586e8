"""Join small chunks of a job into requests that fill one page each.

Chunks are taken in order and each joins the current request while it fits, so where a request
begins depends on all chunks before it. To spread a large job over tasks, the order is cut
into blocks. Every block first tells how it would end for each number of rows that the open
request may hold at its start; chaining these answers gives every block its true start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paged_ingest.functions.params import canonical, param_value
from paged_ingest.operators.chunks import chunks_with_jobs, duplicate_chunks, resolve_limits
from paged_ingest.operators.frames import global_rank
from paged_ingest.operators.pages import rows_per_chunk

BLOCK_CHUNKS = 200_000
ORDER = ["job_id", "others", "code", "chunk_id"]


class Fill:
    """Requests over consecutive chunks of one group, for any request already open."""

    def __init__(self, chunks: pd.DataFrame):
        self.ids = chunks["chunk_id"].to_numpy()
        self.n = len(chunks)
        self.page = int(chunks["page_size"].iloc[0]) or np.iinfo(np.int64).max // 4
        self.before = np.append(0, np.cumsum(chunks["n_rows"].to_numpy()))
        fits = np.searchsorted(self.before, self.before[:-1] + self.page, side="right") - 1
        self.next = np.maximum(fits, np.arange(1, self.n + 1))

    def first_start(self, held: int | None) -> int:
        """The first chunk that begins a request, if one with ``held`` rows is open (None: none is)."""
        if held is None:
            return 0
        return max(0, int(np.searchsorted(self.before, self.page - held, side="right")) - 1)

    def heads(self, held: int | None, head: int | None) -> np.ndarray:
        """For every chunk, the id of the chunk that begins its request."""
        out = np.empty(self.n, np.int64)
        at = self.first_start(held)
        out[:at] = head if at else 0
        while at < self.n:
            out[at:self.next[at]] = self.ids[at]
            at = self.next[at]
        return out

    def endings(self) -> list[tuple[int, int | None, int]]:
        """(most rows held at the start, head, rows) of the request open at the end, ascending. A null
        head stands for the request open at the start, whose rows grow by ``rows``."""
        last = np.arange(self.n + 1)
        for i in range(self.n - 1, -1, -1):
            if self.next[i] < self.n:
                last[i] = last[self.next[i]]
        # A start is possible only where the chunks before it fit, and never between chunks without rows.
        starts = np.flatnonzero((self.before <= self.page) & np.append(np.diff(self.before) > 0, True))
        starts = starts[np.append(True, last[starts][1:] != last[starts][:-1])]
        # One chunk can hold more than a page; then even a chunk without rows begins the next request.
        most = np.append(np.iinfo(np.int64).max, self.page - self.before[starts])
        starts = np.append(0, starts)
        return [(int(m), int(self.ids[e]) if e < self.n else None, int(self.before[-1] - (self.before[e] if e < self.n else 0)))
                for m, e in zip(most[::-1], last[starts][::-1], strict=True)]


def _groups(block: pd.DataFrame) -> list[pd.DataFrame]:
    block = block.sort_values("pos", ignore_index=True)
    new = (block["job_id"] != block["job_id"].shift()) | (block["others"] != block["others"].shift())
    cuts = [*np.flatnonzero(new), len(block)]
    return [block.iloc[a:b] for a, b in zip(cuts, cuts[1:])]


def _block_ending(block: pd.DataFrame) -> pd.DataFrame:
    groups = _groups(block)
    last = Fill(groups[-1])
    endings = last.endings()
    if len(groups) > 1:     # the last group begins here, so nothing is open before it
        head = last.heads(None, None)[-1]
        endings = [(np.iinfo(np.int64).max, int(head), int(groups[-1]["n_rows"].to_numpy()[last.heads(None, None) == head].sum()))]
    first, final = groups[0].iloc[0], groups[-1].iloc[0]
    return pd.DataFrame([{
        "block": first["block"], "first_job": first["job_id"], "first_others": first["others"],
        "last_job": final["job_id"], "last_others": final["others"],
        "most": [e[0] for e in endings], "head": [e[1] for e in endings], "rows": [e[2] for e in endings]}])


def _open_requests(endings: list) -> dict[int, tuple[int, int]]:
    """The (rows, head) of the request that is open where a block begins, for blocks that go on with a group."""
    found, group, held, head = {}, None, None, None
    for e in endings:
        goes_on = group == (e["first_job"], e["first_others"])
        if goes_on:
            found[e["block"]] = held, head
        at = next(i for i, m in enumerate(e["most"]) if m >= held) if goes_on else len(e["most"]) - 1
        if e["head"][at] is None:
            held += e["rows"][at]
        else:
            held, head = e["rows"][at], e["head"][at]
        group = e["last_job"], e["last_others"]
    return found


def request_heads(chunks: DataFrame, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """``chunk_id`` and ``head``, the chunk that begins its request. Takes ``chunk_id``, ``job_id``, ``others`` (a text;
    only chunks equal in it join), ``code``, ``n_rows`` and ``page_size`` (0: no bound), none of them null.

    The driver holds one open request for each block, and per block at most as many endings as a page has rows.
    """
    blocks = (global_rank(chunks, ORDER, "pos").withColumn("block", F.floor(F.col("pos") / block_chunks))
              .select("block", "pos", "chunk_id", "job_id", "others", "n_rows", "page_size"))
    endings = blocks.groupBy("block").applyInPandas(
        _block_ending, "block bigint, first_job bigint, first_others string, last_job bigint, last_others string, "
                       "most array<bigint>, head array<bigint>, rows array<bigint>")
    opened = _open_requests(endings.orderBy("block").collect())

    def assign(block: pd.DataFrame) -> pd.DataFrame:
        held, head = opened.get(int(block["block"].iloc[0]), (None, None))
        heads = []
        for group in _groups(block):
            heads.append(pd.DataFrame({"chunk_id": group["chunk_id"], "head": Fill(group).heads(held, head)}))
            held, head = None, None
        return pd.concat(heads)

    return blocks.groupBy("block").applyInPandas(assign, "chunk_id bigint, head bigint")


def repack_chunks(chunks: DataFrame, jobs: DataFrame, stored_limits: DataFrame, responses: DataFrame,
                  runs: DataFrame, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """The requests that would fetch all chunks again: ``chunk_id`` (the smallest), ``job_id``, ``codes``, ``n_chunks``
    and ``n_rows``.

    Chunks that equal an earlier one are left out. A chunk may join others if its last run got every
    page, it names codes, and it sets no limit or offset. It joins those of its job that agree in all
    other parameters, in order of code, while their rows fit one page. Any other chunk stays alone.
    """
    page = resolve_limits(chunks, jobs, stored_limits).select("chunk_id", F.col("page_size").alias("_page"))
    landed = rows_per_chunk(responses, runs).where("complete").select("chunk_id", "n_rows")
    merged = F.col("merged")
    known = (chunks_with_jobs(chunks, jobs).join(duplicate_chunks(chunks), "chunk_id", "left_anti")
             .join(page, "chunk_id").join(landed, "chunk_id", "left")
             .select("chunk_id", "job_id", param_value(merged, "ts_code").alias("code"), "n_rows",
                     F.col("_page").alias("page_size"),
                     canonical(F.filter(merged, lambda e: e["key"] != "ts_code")).alias("others"),
                     (param_value(merged, "limit").isNull() & param_value(merged, "offset").isNull()).alias("_whole"))
             .checkpoint())
    joinable = F.col("_whole") & F.col("n_rows").isNotNull() & (F.coalesce("code", F.lit("")) != "")
    heads = request_heads(known.where(joinable), block_chunks)
    names = F.filter(F.split("code", ","), lambda c: c != "")
    codes = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(names)))), ",")
    return (known.join(heads, "chunk_id", "left").groupBy(F.coalesce("head", "chunk_id").alias("_head"))
            .agg(F.min("chunk_id").alias("chunk_id"), F.min("job_id").alias("job_id"),
                 F.when(F.count("code") > 0, codes).alias("codes"),
                 F.count(F.lit(1)).alias("n_chunks"), F.sum("n_rows").alias("n_rows"))
            .drop("_head"))
