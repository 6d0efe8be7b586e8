"""Operators on small tables built here, including odd rows. All replies and
parameters below are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from paged_ingest.operators import attempts, chunks, encode, frames, metrics, pages, quota
from paged_ingest.plans import export
from paged_ingest.session import scratch_path
from paged_ingest.sources.chunk_scan import scan_chunks, scan_parts

T0 = datetime(2024, 1, 2, 9, 0, 0)
RESP_SCHEMA = ("attempt_id long, request_id long, run_id long, chunk_id long, api_name string, "
               "lane int, req_offset long, req_limit long, attempt int, sent_at timestamp, "
               "elapsed_ms int, http_status int, error string, body string, landed_at timestamp")
ENTRY = "array<struct<key: string, value: string>>"


def responses(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(attempt_id=i, request_id=i, run_id=1, chunk_id=1, api_name="x", lane=0,
                 req_offset=None, req_limit=None, attempt=0, sent_at=T0, elapsed_ms=10,
                 http_status=200, error=None, body=None, landed_at=T0)
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, RESP_SCHEMA)


def ok_body(n, has_more=None, fields=("ts_code",)):
    data = {"fields": list(fields), "items": [[f"{i:06d}.SZ"] for i in range(n)]}
    if has_more is not None:
        data["has_more"] = has_more
    return json.dumps({"code": 0, "msg": "", "data": data})


def test_classes_of_odd_bodies(spark):
    rows = [{"body": ok_body(2, 1)}, {"body": "<html>502</html>"}, {"body": '{"code":0,"data":{"items":[['},
            {"body": '{"code":"0"}'}, {"body": None},
            {"body": json.dumps({"code": 40300, "msg": "参数OFFSET超出范围"})},
            {"body": json.dumps({"code": 40203, "msg": "每分钟最多访问50次"})},
            {"body": json.dumps({"code": 40001, "msg": "bad token"})}]
    got = {r.attempt_id: (r["class"], r.throttled, r.n_items, r.has_more)
           for r in attempts.classify_responses(responses(spark, rows)).collect()}
    assert got == {0: ("ok", False, 2, True), 1: ("retryable", False, None, None),
                   2: ("retryable", False, None, None), 3: ("retryable", False, None, None),
                   4: ("retryable", False, None, None), 5: ("end_of_range", False, None, None),
                   6: ("retryable", True, None, None), 7: ("fatal", False, None, None)}
    reasons = {r.attempt_id: r.reason for r in attempts.quarantine_bad_bodies(responses(spark, rows)).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "no_code"}


def test_decoded_cells_keep_exact_number_text(spark):
    body = '{"code":0,"data":{"fields":["a","b"],"items":[["x,1.0]",74.0],["y",12345678901234567.891],[null]]}}'
    got = sorted((r.item_no, r.field, r.value) for r in
                 attempts.decode_pages(responses(spark, [{"body": body}])).collect())
    assert got == [(0, "a", "x,1.0]"), (0, "b", "74.0"), (1, "a", "y"), (1, "b", "12345678901234567.891"),
                   (2, "a", None), (2, "b", None)]


@pytest.mark.parametrize("n,has_more,cap", [(6000, True, 6000), (6000, False, 0), (2000, None, 2000), (1234, None, 0)])
def test_page_cap_from_unlimited_probe(spark, n, has_more, cap):
    df = responses(spark, [{"body": ok_body(n, has_more)}])
    row = quota.infer_page_cap(df).first()
    assert (row.page_cap, row.source) == (cap, "probe")


def test_page_cap_fallback_and_default(spark):
    df = responses(spark, [{"body": json.dumps({"code": 500, "msg": "x"})},
                           {"body": ok_body(3), "req_limit": 20000, "sent_at": T0 + timedelta(seconds=1)},
                           {"body": ok_body(3), "req_limit": 7, "api_name": "y"}])
    got = {r.api_name: (r.page_cap, r.source) for r in quota.infer_page_cap(df).collect()}
    assert got == {"x": (20000, "fallback"), "y": (5000, "default")}


def test_quota_window_example(spark):
    df = responses(spark, [{"sent_at": T0 + timedelta(seconds=s)} for s in (0, 30, 59, 90)])
    limits = spark.createDataFrame([("x", 100, 2, T0)], "api_name string, limit_per_request int, rate_limit int, last_updated timestamp")
    got = {r.attempt_id: (r.calls_in_window, r.over_quota, r.wait_s) for r in quota.quota_window(df, limits).collect()}
    assert got == {0: (1, False, None), 1: (2, False, None), 2: (3, True, 1.0), 3: (2, False, None)}


def test_quota_window_across_hour_buckets(spark):
    base = datetime(2024, 1, 2, 9, 59, 30)
    df = responses(spark, [{"sent_at": base + timedelta(seconds=s)} for s in (0, 10, 40, 45)])
    limits = spark.createDataFrame([("x", 100, 3, T0)], "api_name string, limit_per_request int, rate_limit int, last_updated timestamp")
    got = {r.attempt_id: r.calls_in_window for r in quota.quota_window(df, limits).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 4}


def chunk_frame(spark, rows):
    return spark.createDataFrame(rows, f"chunk_id long, job_id long, chunk_index int, params {ENTRY}, created_at timestamp")


def job_frame(spark, rows):
    return spark.createDataFrame(rows, f"job_id long, api_name string, fields string, base_params {ENTRY}, "
                                       "file_format string, output_dir string, skip_existing boolean, "
                                       "continue_on_error boolean, concurrent boolean, page_size int, "
                                       "max_pages int, created_at timestamp")


def test_default_names_and_keys(spark):
    jobs = job_frame(spark, [(1, "daily", None, [("limit", "2")], "csv", "/out", True, False, False, None, None, T0),
                             (2, "daily", None, [], "csv", "/out2", True, False, False, None, None, T0)])
    c = chunk_frame(spark, [(10, 1, 0, [("trade_date", "20260101")], T0),
                            (11, 1, 1, [("trade_date", "20260102")], T0),
                            (12, 1, 2, [("k", "a,b")], T0), (13, 1, 3, [("k", "a b")], T0),
                            (14, 1, 4, [("k", "银行")], T0), (15, 1, 5, [("k", "保险")], T0),
                            (16, 2, 7, [], T0), (16, 2, 7, [], T0), (17, 1, 8, [("k", None)], T0)])
    names = {r.chunk_id: r.name for r in chunks.partition_names(c, jobs).collect()}
    assert names[10] == "limit=2__trade_date=20260101.csv"
    assert names[11] == "limit=2__trade_date=20260102.csv"
    assert names[12] == names[13] == "k=a_b__limit=2.csv"
    assert names[14] == names[15] == "k=empty__limit=2.csv"
    assert names[16] == "part-000007.csv"
    assert names[17] == "k=None__limit=2.csv"
    keys = {r.chunk_id: r.chunk_key for r in chunks.partition_keys(c, jobs).collect()}
    assert len(keys) == 8 and len(set(keys.values())) == 8
    assert keys[14].startswith("k=empty__limit=2-")


def test_encode_then_decode_round_trip(spark):
    rows = [(f"{i % 3:06d}.SZ", f"2024010{i % 9 + 1}", None if i == 4 else i * 1.25) for i in range(25)]
    df = spark.createDataFrame(rows, "ts_code string, trade_date string, close double")
    enc = encode.encode_pages(df, ["ts_code", "trade_date", "close"], ["ts_code", "trade_date", "close"], 10)
    assert [(r.page_no, r.n_items, r.has_more) for r in enc.orderBy("page_no").collect()] == \
        [(0, 10, True), (1, 10, True), (2, 5, False)]
    kept = enc.select(F.lit(1).alias("chunk_id"), F.col("first_pos"), "body")
    schema = T.StructType([T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.StringType()),
                           T.StructField("close", T.DoubleType())])
    back = pages.decoded_rows(kept, schema, in_envelope=False).orderBy("pos").collect()
    expected = sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or 0)))
    assert [(r.ts_code, r.trade_date, r.close) for r in back] == expected


def test_global_rank_matches_a_sort(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    ranked = frames.global_rank(df, ["k"]).collect()
    assert sorted((r.rank, r.k) for r in ranked) == [(i, i) for i in range(1000)]


SERVICE = "tests.fake_service:range_service"
SCHEMA = T.StructType([T.StructField("value", T.LongType())])


def test_tolerant_chunk_scan_drops_failed_chunks(spark):
    c = spark.createDataFrame([(0, {"p": "a"}), (1, {"p": "b"})], "chunk_index long, params map<string,string>")
    rec = scan_chunks(c, SCHEMA, SERVICE, {"api_name": "fake", "page_size": 2, "mode": "sequential",
                                           "retries": 3, "jitter": 0, "backoff_base_s": 0},
                      {"total_rows": 5, "fail_offsets": [2]}, lanes=2, tolerant=True)
    rows, status, calls = scan_parts(rec.checkpoint(), SCHEMA)
    assert rows.count() == 0
    assert sorted((r.chunk_index, r.status, r.code) for r in status.collect()) == \
        [(0, "failed", 40001), (1, "failed", 40001)]
    assert calls.count() == 4


def test_a_chunk_split_over_sub_lanes_gives_every_row_once(spark):
    c = spark.createDataFrame([(0, {"p": "a"}), (1, {"p": "b"})], "chunk_index long, params map<string,string>")
    rec = scan_chunks(c, SCHEMA, SERVICE, {"api_name": "fake", "page_size": 2, "retries": 0},
                      {"total_rows": 11, "cap": 1}, lanes=3, lanes_per_chunk=3)
    rows, status, _ = scan_parts(rec.checkpoint(), SCHEMA)
    got = sorted((r.chunk_index, r.pos, r.value) for r in rows.collect())
    assert got == [(i, v, v) for i in (0, 1) for v in range(11)]
    assert sorted((r.chunk_index, r.status, r.n_rows) for r in status.collect()) == [(0, "ok", 11), (1, "ok", 11)]


def test_quota_window_matches_brute_force_on_a_hot_endpoint(spark):
    import random
    rnd = random.Random(7)
    base = datetime(2024, 1, 2, 9, 55, 0)
    rows = []
    for i in range(400):   # most calls belong to one endpoint, across bucket edges
        api = "hot" if i % 10 else "cold"
        rows.append({"api_name": api, "sent_at": base + timedelta(microseconds=rnd.randrange(0, 1_800_000_000))})
    rows.append({"api_name": "hot", "sent_at": rows[0]["sent_at"]})          # a tie
    rows.append({"api_name": "hot", "sent_at": rows[1]["sent_at"] + timedelta(seconds=60)})  # exactly 60 s later
    df = responses(spark, rows)
    limits = spark.createDataFrame([("hot", 100, 30, T0), ("cold", 100, 0, T0)],
                                   "api_name string, limit_per_request int, rate_limit int, last_updated timestamp")
    got = {r.attempt_id: (r.calls_in_window, r.over_quota, None if r.wait_s is None else round(r.wait_s, 6))
           for r in quota.quota_window(df, limits).collect()}
    quotas = {"hot": 30, "cold": 0}
    for i, r in enumerate(rows):
        t = r["sent_at"]
        window = [u["sent_at"] for u in rows
                  if u["api_name"] == r["api_name"] and t - timedelta(seconds=60) < u["sent_at"] <= t]
        over = quotas[r["api_name"]] > 0 and len(window) > quotas[r["api_name"]]
        wait = round(60 - (t - min(window)).total_seconds(), 6) if over else None
        assert got[i] == (len(window), over, wait), i


def test_csv_export_starts_with_a_byte_order_mark_and_round_trips(spark):
    from paged_ingest.plans.export import export_csv_bom, exported_file, read_csv_export
    # Made-up rows: leading and trailing spaces, full-width text, empty and null values.
    rows = [("000001.SZ", "  平安 银行 ", ""), ("000002.SZ", "ＳＴ万科　", None), ("000003.SZ", "a,b \"q\"", "x")]
    df = spark.createDataFrame(rows, "ts_code string, name string, note string")
    out = scratch_path(spark, "test-export")
    export_csv_bom(df, out)
    with open(exported_file(out), "rb") as f:
        raw = f.read()
    assert raw[:3] == b"\xef\xbb\xbf" and raw.count(b"\xef\xbb\xbf") == 1
    back = read_csv_export(spark, out, df.columns).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_jobs_without_reply_facts_do_not_read_bodies(spark, data_dir):
    responses = spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")
    limits = spark.read.parquet(f"{data_dir}/sf0.001/api_limits.parquet")
    for job in (quota.quota_window(responses, limits), quota.quota_overruns(responses, limits),
                metrics.latency_quantiles(responses), metrics.late_landings(responses)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "body" not in plan


def test_count_of_an_empty_table_has_a_total(spark):
    table = spark.createDataFrame([], "ts_code string")
    assert [tuple(r) for r in frames.count_by_key(table, "ts_code").collect()] == [(None, 0)]


def test_csv_export_keeps_line_breaks_and_quotes(spark, tmp_path):
    rows = [("a\nb", 'say "x"'), ("back\\slash", ""), (None, "c,d")]   # made up for the test
    table = spark.createDataFrame(rows, "one string, two string")
    folder = str(tmp_path / "export")
    export.export_csv_bom(table, folder)
    back = export.read_csv_export(spark, folder, ["one", "two"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with open(export.exported_file(folder), encoding="utf-8-sig") as f:
        text = f.read()
    assert text.count("one,two") == 1 and '"say ""x"""' in text


def test_text_after_the_json_value_makes_a_body_unreadable(spark):
    rows = [{"body": ok_body(1)}, {"body": ok_body(1) + " \n"}, {"body": ok_body(1) + " <html>"},
            {"body": ok_body(1) + "," + ok_body(1)}, {"body": ""}]
    got = attempts.classify_responses(responses(spark, rows)).collect()
    assert [r["class"] for r in sorted(got, key=lambda r: r.attempt_id)] == ["ok"] * 2 + ["retryable"] * 3


def test_endpoints_without_codes_count_zero(spark):
    rows = [{"body": ok_body(3)}, {"api_name": "y", "body": ok_body(2, fields=("other",))},
            {"api_name": "z", "body": ok_body(0)}]
    got = attempts.distinct_codes_approx(responses(spark, rows)).collect()
    assert {tuple(r) for r in got} == {("x", 3, 3), ("y", 0, 0), ("z", 0, 0)}
