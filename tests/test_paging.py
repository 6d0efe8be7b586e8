"""The paging client on its own, with an in-process service."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from paged_ingest.sources.cells import read_cell, reader
from paged_ingest.sources.paging import (ApiError, Pacer, Pager, ScanOptions, bind_rows,
                                         parse_body)
from tests.fake_service import RangeService

LONG = reader(T.LongType())


def scan(service, lanes=1, **opts):
    base = dict(api_name="fake", page_size=2, retries=3, jitter=0, backoff_base_s=0)
    base.update(opts)
    rows = []
    for lane in range(lanes):
        pager = Pager(service, ScanOptions(**base), lane=lane, lanes=lanes, sleep=lambda s: None)
        for page in pager.scan():
            for i, row in enumerate(bind_rows(page, ["value"])):
                rows.append((page.offset + i, LONG(row[0])))
    return [v for _, v in sorted(rows)]


def test_lanes_return_rows_in_service_order():
    assert scan(RangeService(6), lanes=3, mode="lanes", limit=6) == [0, 1, 2, 3, 4, 5]


def test_cap_below_page_size_leaves_no_gap():
    assert scan(RangeService(10, cap=3), lanes=3, mode="lanes", page_size=4) == list(range(10))


def test_offset_and_limit_select_a_range():
    assert scan(RangeService(10), lanes=2, mode="lanes", page_size=4, offset=3, limit=5) == [3, 4, 5, 6, 7]
    assert scan(RangeService(10), mode="sequential", page_size=4, offset=3, limit=5) == [3, 4, 5, 6, 7]


def test_no_request_reaches_past_offset_plus_limit():
    s = RangeService(100, cap=3)
    scan(s, lanes=2, mode="lanes", page_size=4, offset=3, limit=5)
    assert all(c["params"]["offset"] + c["params"]["limit"] <= 8 for c in s.calls)


def test_short_page_without_flag_ends_the_scan():
    s = RangeService(5, has_more=False)
    assert scan(s, mode="sequential") == [0, 1, 2, 3, 4]
    assert len(s.calls) == 3


def test_exact_multiple_ends_on_an_empty_page():
    s = RangeService(4, has_more=False)
    assert scan(s, mode="sequential") == [0, 1, 2, 3]
    assert len(s.calls) == 3


def test_silent_cap_is_followed_when_short_pages_do_not_end():
    s = RangeService(10, cap=3, has_more=False)
    assert scan(s, mode="sequential", page_size=4, short_page_ends=False) == list(range(10))


@pytest.mark.parametrize("total,limit", [(0, None), (5, 0)])
def test_empty_results(total, limit):
    assert scan(RangeService(total), mode="lanes", lanes=2, limit=limit) == []


def test_retryable_code_is_tried_retries_plus_one_times_and_keeps_its_code():
    s = RangeService(5, fail_codes=[503] * 10)
    with pytest.raises(ApiError) as e:
        scan(s, mode="sequential")
    assert e.value.code == 503 and len(s.calls) == 4


def test_fatal_code_is_not_retried():
    s = RangeService(5, fail_codes=[40001])
    with pytest.raises(ApiError) as e:
        scan(s, mode="sequential")
    assert e.value.code == 40001 and len(s.calls) == 1


def test_timeout_is_retried_with_the_same_timeout():
    s = RangeService(2, timeouts=1)
    assert scan(s, mode="sequential", retries=1, timeout_s=12) == [0, 1]
    assert [c["timeout"] for c in s.calls][:2] == [12, 12]


def test_cells_bind_by_name_when_field_order_changes():
    s = RangeService(4, swap_fields_after=2)
    pager = Pager(s, ScanOptions(api_name="fake", page_size=2, mode="sequential"))
    rows = [[LONG(v) for v in r] for p in pager.scan()
            for r in bind_rows(p, ["value", "square"])]
    assert rows == [[i, i * i] for i in range(4)]


def test_numbers_keep_their_exact_text():
    env = parse_body('{"code":0,"data":{"fields":["a"],"items":[[12345678901234567.891],[74.0]]}}')
    assert [str(r[0]) for r in env["data"]["items"]] == ["12345678901234567.891", "74.0"]


def test_pacer_keeps_every_trailing_minute_within_its_share():
    now = [0.0]
    times = []
    pacer = Pacer(3, clock=lambda: now[0], sleep=lambda s: now.__setitem__(0, now[0] + s))
    for _ in range(10):
        pacer.wait()
        times.append(now[0])
    for t in times:
        assert sum(1 for u in times if t - 60 < u <= t) <= 3


def test_single_request_sends_no_offset():
    s = RangeService(5)
    assert scan(s, mode="single") == [0, 1, 2, 3, 4]
    assert len(s.calls) == 1 and "offset" not in s.calls[0]["params"]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=150, deadline=None)
@given(total=st.integers(0, 60), cap=st.one_of(st.none(), st.integers(1, 9)),
       page=st.integers(1, 12), offset=st.integers(0, 20),
       limit=st.one_of(st.none(), st.integers(0, 40)), lanes=st.integers(1, 5),
       mode=st.sampled_from(["lanes", "sequential"]), has_more=st.booleans())
def test_scan_equals_a_slice_of_the_source(total, cap, page, offset, limit, lanes, mode, has_more):
    # Without has_more a server cap is silent, so short pages must not end the scan.
    s = RangeService(total, cap=cap, has_more=has_more)
    got = scan(s, lanes=lanes if mode == "lanes" else 1, mode=mode, page_size=page, offset=offset,
               limit=limit, short_page_ends=has_more or cap is None)
    end = total if limit is None else min(total, offset + limit)
    assert got == list(range(offset, max(offset, end)))


def test_lanes_never_outnumber_the_quota():
    from paged_ingest.sources.datasource import PagedApiReader
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("value", T.LongType())])
    r = PagedApiReader(schema, {"api_name": "x", "mode": "lanes", "lanes": "8", "quota": "5"})
    assert len(r.partitions()) == 5
    r = PagedApiReader(schema, {"api_name": "x", "mode": "lanes", "lanes": "8"})
    assert len(r.partitions()) == 8


def test_cells_keep_their_value_or_fail():
    assert [LONG(v) for v in (74.0, "74.0", "12345678901234567", True, "", None)] == [
        74, 74, 12345678901234567, 1, None, None]
    for value, kind in ((74.5, T.LongType()), ("n/a", T.DoubleType()), ("NaN", T.IntegerType()), ([1], T.LongType())):
        with pytest.raises(ApiError, match="does not fit"):
            read_cell(value, reader(kind), "value")


def test_offset_error_on_the_first_page_is_an_error():
    class Rejects(RangeService):
        def __call__(self, api_name, params, fields, timeout=None):
            return '{"code": 40300, "msg": "bad offset or limit"}'
    with pytest.raises(ApiError, match="bad offset"):
        scan(Rejects(5), mode="sequential")
    assert scan(Rejects(5), mode="sequential", offset=3) == []


def test_declared_types_hold_cells_exactly_or_report_them():
    def of(kind, value):
        bad = []
        return read_cell(parse_body(f'{{"v": {value}}}')["v"], reader(kind), "v", bad), bad
    assert of(T.DecimalType(6, 2), "1234.50") == (Decimal("1234.50"), [])
    assert of(T.DecimalType(6, 2), "0") == (Decimal("0.00"), []) and of(T.DecimalType(2, 2), "0.05")[1] == []
    for kind, value in ((T.DecimalType(6, 2), "12345.5"), (T.DecimalType(6, 2), "0.005"), (T.DateType(), '"20240230"'),
                        (T.DateType(), '"2024"'), (T.IntegerType(), "3000000000"), (T.TimestampType(), '"soon"'),
                        (T.ArrayType(T.LongType()), "[1, 2.5]"), (T.ArrayType(T.LongType()), "1"), (T.BooleanType(), "2")):
        assert of(kind, value) == (None, ["v"]), (kind, value)
    assert of(T.DateType(), '"20240229"')[0] == of(T.DateType(), "20240229")[0] == date(2024, 2, 29)
    assert of(T.TimestampType(), '"2024-01-02T03:04:05.000006"')[0] == datetime(2024, 1, 2, 3, 4, 5, 6, timezone.utc)
    assert of(T.ArrayType(T.DoubleType()), "[1, null, 2.5]")[0] == [1.0, None, 2.5]
    assert of(T.StructType([T.StructField("a", T.LongType())]), '{"a": 1, "b": 2}')[0] == {"a": 1}
    assert of(T.StringType(), '{"k": 1.50, "l": [1, "x"]}')[0] == '{"k":1.50,"l":[1,"x"]}'
    assert of(T.LongType(), '""') == (None, []) and of(T.StringType(), "12345678901234567.8910")[0] == "12345678901234567.8910"
