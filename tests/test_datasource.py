"""The paged_api data source read through Spark, with an in-process service."""

import json

from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, In, LessThanOrEqual
from pyspark.sql import types as T

from paged_ingest.sources.datasource import PagedApiPushdownReader, register

SERVICE = "tests.fake_service:range_service"
SCHEMA = T.StructType([T.StructField("pos", T.LongType()), T.StructField("value", T.LongType()),
                       T.StructField("square", T.DoubleType())])


def read(spark, service_options, **options):
    register(spark)
    r = (spark.read.format("paged_api").schema(SCHEMA)
         .option("transport", SERVICE).option("transport_options", json.dumps(service_options))
         .option("api_name", "fake").option("fields", "value,square")
         .option("retries", "0"))
    for k, v in options.items():
        r = r.option(k, str(v))
    return r.load()


def test_lanes_read_every_row_once_with_its_position(spark):
    df = read(spark, {"total_rows": 23, "cap": 3}, mode="lanes", lanes=4, page_size=5)
    assert df.rdd.getNumPartitions() == 4
    assert sorted((r.pos, r.value, r.square) for r in df.collect()) == [(i, i, float(i * i)) for i in range(23)]


def test_offset_and_limit_through_spark(spark):
    df = read(spark, {"total_rows": 50}, mode="lanes", lanes=3, page_size=4, offset=7, limit=10)
    assert sorted(r.pos for r in df.collect()) == list(range(7, 17))


def test_empty_endpoint_keeps_the_declared_schema(spark):
    df = read(spark, {"total_rows": 0}, mode="sequential", page_size=5)
    assert df.schema == SCHEMA and df.count() == 0


def test_pushdown_turns_filters_into_parameters_and_hands_them_back():
    mapping = {"trade_date": {"ge": "start_date", "le": "end_date", "eq": "trade_date"},
               "ts_code": {"in": "ts_code"}}
    reader = PagedApiPushdownReader(SCHEMA, {"api_name": "daily", "pushdown": json.dumps(mapping)})
    filters = [GreaterThanOrEqual(("trade_date",), "20240201"), LessThanOrEqual(("trade_date",), "20240229"),
               In(("ts_code",), ("000001.SZ", "000002.SZ")), EqualTo(("other",), 1)]
    returned = list(reader.pushFilters(filters))
    assert returned == filters
    assert reader.scan["params"] == {"start_date": "20240201", "end_date": "20240229",
                                     "ts_code": "000001.SZ,000002.SZ"}
