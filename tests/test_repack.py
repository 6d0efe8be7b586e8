"""Chunks join requests as in a plain pass over all of them, wherever the blocks are cut."""

import random

import pytest

from paged_ingest.operators.repack import request_heads


def one_pass(rows):
    out, group = {}, None
    for chunk, job, others, _, n, page in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        if group == (job, others) and (page == 0 or held + n <= page):
            held += n
        else:
            group, held, head = (job, others), n, chunk
        out[chunk] = head
    return out


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_heads_do_not_depend_on_blocks(spark, block):
    rng = random.Random(block)
    pages = {1: 10, 2: 0, 3: 25, 4: 1}
    rows = []
    for chunk in range(240):
        job = rng.choice([1, 1, 1, 2, 3, 4])    # one job holds half of the chunks
        rows.append((chunk, job, rng.choice(["a", "a", "b"]), f"{rng.randrange(50):03d}",
                     rng.choice([0, 0, 1, 2, 5, 9, 10, 11, 40]), pages[job]))
    df = spark.createDataFrame(rows, "chunk_id bigint, job_id bigint, others string, code string, n_rows bigint, page_size int")
    assert {r["chunk_id"]: r["head"] for r in request_heads(df, block).collect()} == one_pass(rows)


def test_no_chunks(spark):
    df = spark.createDataFrame([], "chunk_id bigint, job_id bigint, others string, code string, n_rows bigint, page_size int")
    assert request_heads(df).collect() == []
