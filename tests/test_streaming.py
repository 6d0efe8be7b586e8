"""Streams over small made-up reply files: counts once per attempt, however
the copies arrive, and a restart from the checkpoint adds nothing."""

import json
from datetime import timedelta

import pytest

from paged_ingest.session import scratch_path
from paged_ingest.streaming.request_audit import read_request_audit, start_request_audit
from tests.test_operators import RESP_SCHEMA, T0, responses


@pytest.mark.parametrize("bound", [None, "3650 days"])
def test_audit_stream_counts_each_attempt_once(spark, bound):
    ok = json.dumps({"code": 0, "msg": "", "data": {"fields": ["a"], "items": [["x"]]}})
    busy = json.dumps({"code": 40203, "msg": "每分钟最多访问50次"})
    rows = [{"body": ok}, {"body": busy, "sent_at": T0 + timedelta(seconds=20)},
            {"body": None, "sent_at": T0 + timedelta(minutes=1)}]
    df = responses(spark, rows)
    source = scratch_path(spark, "test-audit-in")
    df.write.parquet(f"{source}/part=0")
    df.filter("attempt_id = 1").write.parquet(f"{source}/part=1")   # a copy landing later
    out, ckpt = scratch_path(spark, "test-audit-out"), scratch_path(spark, "test-audit-ckpt")
    schema = spark.createDataFrame([], RESP_SCHEMA).schema
    for _ in range(2):
        start_request_audit(spark, source, schema, out, ckpt, copies_land_within=bound).awaitTermination()
    got = sorted((r.minute.minute, r.calls, r.ok, r.retryable, r.throttled)
                 for r in read_request_audit(spark, out).collect())
    assert got == [(0, 2, 1, 1, 1), (1, 1, 0, 1, 0)]
