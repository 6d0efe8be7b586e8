"""The paging client that runs inside Spark tasks.

One call of :meth:`Pager.scan` reads one parameter set of one endpoint and
yields pages of rows with their positions in service order. The client:

* pages sequentially (offset advances by the rows received), in lanes (lane
  *i* of *N* reads pages *i*, *i+N*, ... of a fixed size, which is how Spark
  partitions read one endpoint in parallel), or with one unpaged request;
* follows up a page that came back shorter than requested while the service
  says more rows exist, so a server cap below the page size leaves no gap;
* retries retryable replies at most ``retries`` times per request, with
  exponential backoff, and keeps the service code of a final failure;
* paces its own calls so that no trailing minute holds more than its share
  of the endpoint's quota (the share is ``floor(quota / lanes)``);
* binds cells to columns by the page's own field names, never by position;
* records every attempt, so a run leaves a request log behind.

No Spark objects are used here; the module is imported on executors.
"""

from __future__ import annotations

import json
import math
import random
import time
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

# Service codes a retry may cure (see paged_ingest.functions.envelope).
RETRYABLE_CODES = (-1, 40203, 500, 503)
# Message fragments of an offset past the end of the data ("out of range").
END_OF_RANGE_TEXTS = ("offset", "超出范围")
WINDOW_S = 60.0


class TransportError(Exception):
    """No usable reply: connection failure, timeout or unreadable body. ``status`` and
    ``body`` are those of a reply that came with an error status."""

    def __init__(self, message: str, status: int | None = None, body: str | None = None):
        super().__init__(message)
        self.status, self.body = status, body


class ApiError(Exception):
    """A final error reply of the service, with its code kept."""

    def __init__(self, code, msg):
        super().__init__(f"code {code}: {msg}")
        self.code = code
        self.msg = msg


class JsonNumber(str):
    """A JSON number kept as the exact text the service sent."""


def parse_body(body) -> dict:
    """Parse a reply body; numbers stay exact text (:class:`JsonNumber`)."""
    if isinstance(body, dict):
        return body
    try:
        if isinstance(body, bytes):
            body = body.decode("utf-8")
        env = json.loads(body, parse_float=JsonNumber, parse_int=JsonNumber)
    except ValueError as e:
        raise TransportError(f"unreadable reply: {e}") from None
    if not isinstance(env, dict):
        raise TransportError("reply is not a JSON object")
    return env


def reply_text(reply) -> str | None:
    """A reply as the text it was sent as."""
    if isinstance(reply, bytes):
        return reply.decode("utf-8", errors="replace")
    return json.dumps(reply, ensure_ascii=False) if isinstance(reply, dict) else reply


def _int_code(code):
    if isinstance(code, bool) or code is None:
        return None
    if isinstance(code, int):
        return code
    if isinstance(code, JsonNumber) and code.lstrip("-").isdigit():
        return int(code)
    return None


def _flag(value):
    if isinstance(value, bool):
        return value
    if value in (0, 1) or value in ("0", "1"):
        return str(value) == "1"
    return None


@dataclass
class ScanOptions:
    api_name: str
    fields: str = ""
    params: dict = field(default_factory=dict)
    mode: str = "sequential"          # sequential | lanes | single | exact (one request for the given range)
    page_size: int = 5000             # 0 means one unpaged request
    offset: int | None = 0
    limit: int | None = None
    max_pages: int | None = None
    retries: int = 3
    backoff_base_s: float = 1.0
    backoff_cap_s: float = 60.0
    jitter: float = 0.1
    quota: int | None = None          # calls a minute for the whole scan; 0/None = no pacing
    short_page_ends: bool = True      # a short page without has_more ends the scan
    timeout_s: float | None = 60.0
    retryable_codes: tuple = RETRYABLE_CODES

    @staticmethod
    def from_dict(d: dict) -> "ScanOptions":
        known = {f for f in ScanOptions.__dataclass_fields__}
        return ScanOptions(**{k: v for k, v in d.items() if k in known})


@dataclass
class Page:
    offset: int              # position of the first row in service order
    fields: list
    items: list
    has_more: bool | None


@dataclass
class Attempt:
    request_no: int
    attempt: int
    req_offset: int | None
    req_limit: int | None
    sent_at: datetime
    elapsed_ms: int
    code: int | None
    msg: str | None
    n_items: int | None
    error: str | None
    http_status: int | None = None
    body: str | None = None  # kept on request only


class Pacer:
    """Sliding-window limiter: at most ``per_minute`` calls in any trailing
    60 s, for the calls made through this object."""

    def __init__(self, per_minute: int | None, clock=time.time, sleep=time.sleep, margin_s: float = 0.05,
                 window_s: float = WINDOW_S):
        self.per_minute = per_minute if per_minute and per_minute > 0 else None
        self.clock, self.sleep, self.margin_s, self.window_s = clock, sleep, margin_s, window_s
        self.calls: deque = deque()

    def wait(self) -> None:
        if self.per_minute is None:
            return
        while True:
            now = self.clock()
            while self.calls and self.calls[0] <= now - self.window_s:
                self.calls.popleft()
            if len(self.calls) < self.per_minute:
                self.calls.append(now)
                return
            self.sleep(self.calls[0] + self.window_s - now + self.margin_s)


Transport = Callable[..., object]


class Pager:
    """Reads one parameter set of one endpoint through ``transport``.

    ``transport(api_name=..., params=..., fields=..., timeout=...)`` returns a
    reply body (text, bytes or an already parsed dict) or raises
    :class:`TransportError` when there is no usable reply.
    """

    def __init__(self, transport: Transport, options: ScanOptions, lane: int = 0, lanes: int = 1,
                 pacer: Pacer | None = None, sleep=time.sleep, clock=time.time, keep_bodies: bool = False):
        self.transport, self.o, self.lane, self.lanes = transport, options, lane, max(1, lanes)
        self.sleep, self.clock, self.keep_bodies = sleep, clock, keep_bodies
        share = None
        if options.quota:
            share = max(1, options.quota // self.lanes)
        self.pacer = pacer or Pacer(share, clock=clock, sleep=sleep)
        self.log: list[Attempt] = []
        self.calls = 0
        self.requests = 0

    # -- one request -------------------------------------------------------
    def _backoff(self, k: int) -> float:
        d = min(self.o.backoff_base_s * (2 ** k), self.o.backoff_cap_s)
        return d + random.uniform(0, self.o.jitter * d) if self.o.jitter else d

    def request(self, offset: int | None, limit: int | None) -> dict | None:
        """One page request with retries. Returns the envelope, or None when
        the service answers that the offset is past the end of the data."""
        params = dict(self.o.params)
        params.update({k: v for k, v in (("offset", offset), ("limit", limit)) if v is not None})
        self.requests += 1
        last_code, last_msg = None, None
        for attempt in range(self.o.retries + 1):
            self.pacer.wait()
            sent = self.clock()
            self.calls += 1
            code = msg = error = None
            n_items = None
            env = reply = status = None
            try:
                reply = self.transport(api_name=self.o.api_name, params=params,
                                       fields=self.o.fields, timeout=self.o.timeout_s)
                status = 200
                env = parse_body(reply)
                code = _int_code(env.get("code"))
                msg = env.get("msg")
                if code is None:
                    error = "reply without an integer code"
            except TransportError as e:
                error = str(e)
                if reply is None:
                    reply, status = e.body, e.status
            elapsed = int((self.clock() - sent) * 1000)
            if code == 0:
                n_items = len(((env.get("data") or {}).get("items")) or [])
            self.log.append(Attempt(self.requests, attempt, offset, limit,
                                    datetime.fromtimestamp(sent, tz=timezone.utc), elapsed,
                                    code, None if msg is None else str(msg), n_items, error, status,
                                    reply_text(reply) if self.keep_bodies else None))
            if code == 0:
                return env
            if code is not None and code not in self.o.retryable_codes:
                text = str(msg or "").lower()
                # On the first page this more likely means a bad parameter.
                if offset and any(t.lower() in text for t in END_OF_RANGE_TEXTS):
                    return None
                raise ApiError(code, msg)
            last_code, last_msg = (code, msg) if code is not None else (last_code, error)
            if attempt < self.o.retries:
                self.sleep(self._backoff(attempt))
        raise ApiError(last_code, last_msg)

    @staticmethod
    def _page(env: dict | None, offset: int) -> Page:
        if env is None:
            return Page(offset, [], [], False)
        data = env.get("data") or {}
        return Page(offset, list(data.get("fields") or []), list(data.get("items") or []),
                    _flag(data.get("has_more")) if "has_more" in data else None)

    # -- scans ---------------------------------------------------------------
    def scan(self) -> Iterator[Page]:
        o = self.o
        if o.mode == "single" or (not o.page_size and o.mode != "exact"):
            if self.lane == 0:
                yield self._page(self.request(None, None), 0)
            return
        if o.mode == "exact":
            yield self._page(self.request(o.offset, o.limit), o.offset or 0)
            return
        if o.mode == "lanes":
            yield from self._scan_lane()
        else:
            yield from self._scan_sequential()

    def _ends(self, page: Page, asked: int) -> bool:
        n = len(page.items)
        if n == 0 or page.has_more is False:
            return True
        return page.has_more is None and n < asked and self.o.short_page_ends

    def _scan_sequential(self) -> Iterator[Page]:
        o = self.o
        pos, pages = o.offset, 0
        end = o.offset + o.limit if o.limit is not None else None
        while end is None or pos < end:
            asked = o.page_size if end is None else min(o.page_size, end - pos)
            page = self._page(self.request(pos, asked), pos)
            if page.items:
                yield page
            pos += len(page.items)
            pages += 1
            if self._ends(page, asked) or (o.max_pages and pages >= o.max_pages):
                return

    def _scan_lane(self) -> Iterator[Page]:
        """Pages lane, lane + lanes, ... each of ``page_size`` rows; a page that
        comes back short is followed up until its range is full."""
        o = self.o
        end_all = o.offset + o.limit if o.limit is not None else None
        max_pages = o.max_pages
        if max_pages is None and o.limit is not None:
            max_pages = math.ceil(o.limit / o.page_size)
        k = self.lane
        while max_pages is None or k < max_pages:
            start = o.offset + k * o.page_size
            end = start + o.page_size if end_all is None else min(start + o.page_size, end_all)
            if start >= end:
                return
            pos = start
            while pos < end:
                asked = end - pos
                page = self._page(self.request(pos, asked), pos)
                if page.items:
                    yield page
                pos += len(page.items)
                if self._ends(page, asked):
                    return
            k += self.lanes


def bind_rows(page: Page, columns: list[str]) -> list[list]:
    """Cells of each item, in ``columns`` order, looked up by field name."""
    index = {name: i for i, name in enumerate(page.fields)}
    where = [index.get(c) for c in columns]
    rows = []
    for item in page.items:
        n = len(item)
        rows.append([item[j] if j is not None and j < n else None for j in where])
    return rows
