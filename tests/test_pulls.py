"""Pulls of many different requests, and tables that are replaced as a whole. The service and all rows are made up."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paged_ingest.operators import bars
from paged_ingest.operators.quota import quota_window
from paged_ingest.operators.requests import dead_letter_requests, retry_queue
from paged_ingest.plans.versions import  read_current, replace_table
from paged_ingest.session import scratch_path
from paged_ingest.sources.datasource import PagedApiStreamReader, register

SERVICE = "tests.fake_service:range_service"
VALUE = T.StructType([T.StructField("value", T.LongType())])
QUICK = {"backoff_base_s": 0.0, "jitter": 0.0}


def chunks(spark, *params):
    return spark.createDataFrame([(i, p) for i, p in enumerate(params)], "chunk_index bigint, params map<string,string>")


def test_a_wrong_row_count_leaves_the_old_version(spark):
    root = scratch_path(spark, "versions")
    replace_table(spark.range(3), root)
    with pytest.raises(ValueError, match="unchanged"):
        replace_table(spark.range(4), root, expected_rows=5)
    assert read_current(spark, root).count() == 3


JOBS = ("job_id bigint, api_name string, fields string, base_params array<struct<key:string,value:string>>, file_format string, "
        "output_dir string, skip_existing boolean, continue_on_error boolean, concurrent boolean, page_size int, max_pages int, "
        "created_at timestamp")
CHUNKS = ("chunk_id bigint, job_id bigint, chunk_index int, params array<struct<key:string,value:string>>, created_at timestamp")
LIMITS = "api_name string, limit_per_request int, rate_limit int, last_updated timestamp"


def test_stream_fetches_only_new_rows(spark):
    register(spark)
    out, checkpoint = scratch_path(spark, "followed"), scratch_path(spark, "followed-checkpoint")
    for total in (0, 7, 7, 20):
        rows = (spark.readStream.format("paged_api").schema("pos bigint, value bigint").option("transport", SERVICE)
                .option("transport_options", json.dumps({"total_rows": total, "cap": 2})).option("api_name", "fake")
                .option("page_size", "3").option("lanes", "2").load())
        (rows.select("*", F.lit(total).alias("total")).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    read = spark.read.schema("pos bigint, value bigint, total int").parquet(out).collect()
    assert sorted(tuple(r) for r in read) == [(i, i, 7 if i < 7 else 20) for i in range(20)]


@pytest.mark.parametrize("total", [0, 1, 2, 3, 5, 8, 100])
def test_stream_finds_where_the_endpoint_ends(total):
    options = {"api_name": "fake", "transport": SERVICE, "transport_options": json.dumps({"total_rows": total})}
    assert PagedApiStreamReader(VALUE, options).latestOffset() == {"pos": total}
    bounded = PagedApiStreamReader(VALUE, {**options, "rows_per_batch": "4"})
    bounded.initialOffset()
    assert bounded.latestOffset() == {"pos": min(total, 4)}


def test_merging_again_changes_nothing_and_missing_columns_wipe_nothing(spark):
    def at(day):
        return datetime(2024, 1, day)
    stored = spark.createDataFrame([("a", "d1", 1.0, 2.0, 3.0, 4.0, None, at(1))],
                                   "ts_code string, trade_date string, open double, high double, low double, close double, vol double, landed_at timestamp")
    fresh = spark.createDataFrame([("a", "d1", None, None, None, 9.0, None, at(2), ["ts_code", "trade_date", "close"]),
                                   ("a", "d1", 7.0, None, None, 8.0, None, at(1), ["open", "close", "high"]),
                                   ("b", "d1", None, None, None, 5.0, None, at(1), ["close"])], "ts_code string, trade_date string, "
                                  "open double, high double, low double, close double, vol double, landed_at timestamp, fields array<string>")
    once = bars.merge_fresh_bars(stored, fresh)
    assert {tuple(r) for r in once.collect()} == {("a", "d1", 7.0, None, 3.0, 9.0, None, at(2), "fresh"),
                                                  ("b", "d1", None, None, None, 5.0, None, at(1), "fresh")}
    again = bars.merge_fresh_bars(once, fresh).drop("source").collect()
    assert sorted(again) == sorted(once.drop("source").collect())
