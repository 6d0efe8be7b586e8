"""An in-process paged service for tests: it serves the integers
0 .. total_rows - 1 as column ``value`` (plus ``square``), opens no socket,
and can be scripted to cap pages, drop has_more, swap field order or fail."""

import json

from paged_ingest.sources.paging import TransportError


class RangeService:
    def __init__(self, total_rows=6, cap=None, has_more=True, fail_codes=None, timeouts=0,
                 swap_fields_after=None, fail_offsets=None, fail_code=40001, fail_params=None):
        self.total_rows, self.cap, self.has_more = total_rows, cap, has_more
        self.fail_codes = list(fail_codes or [])     # codes answered to the first calls
        self.timeouts = timeouts                     # first calls that time out
        self.swap_fields_after = swap_fields_after   # offsets >= this list fields reversed
        self.fail_offsets = set(fail_offsets or [])  # offsets answered with fail_code
        self.fail_code = fail_code
        self.fail_params = dict(fail_params or {})  # params that fail every page after the first
        self.calls = []

    def __call__(self, api_name, params, fields, timeout=None):
        self.calls.append({"params": dict(params), "timeout": timeout})
        if self.timeouts:
            self.timeouts -= 1
            raise TransportError("timed out")
        if self.fail_codes:
            return json.dumps({"code": self.fail_codes.pop(0), "msg": "busy"})
        offset = params.get("offset")
        hit = self.fail_params and all(params.get(k) == v for k, v in self.fail_params.items())
        if offset in self.fail_offsets or (hit and offset):
            return json.dumps({"code": self.fail_code, "msg": "invalid credential"})
        start = int(offset or 0)
        take = self.total_rows - start
        if params.get("limit") is not None:
            take = min(take, int(params["limit"]))
        if self.cap:
            take = min(take, self.cap)
        take = max(0, take)
        names = ["value", "square"]
        if self.swap_fields_after is not None and start >= self.swap_fields_after:
            names = names[::-1]
        rows = [{"value": i, "square": i * i} for i in range(start, start + take)]
        data = {"fields": names, "items": [[r[n] for n in names] for r in rows]}
        if self.has_more:
            data["has_more"] = start + take < self.total_rows
        return json.dumps({"code": 0, "msg": "", "data": data})


def range_service(**options):
    return RangeService(**options)
