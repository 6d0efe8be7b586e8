"""``spark.read.format("paged_api")``: one endpoint as a DataFrame.

Options (all strings):

* ``transport`` – ``"module:factory"`` building the transport on executors,
  ``transport_options`` – JSON keyword options for it;
* ``api_name``, ``fields`` (comma list sent upstream), ``params`` (JSON object
  of request parameters sent as given);
* ``mode`` – ``sequential`` (the default: one page at a time, the offset
  advancing by the rows received), ``lanes`` (parallel fixed-size pages) or
  ``single``; ``lanes`` – number of Spark partitions in lanes mode (5);
* ``page_size``, ``offset``, ``limit``, ``max_pages``, ``retries``,
  ``backoff_base_s``, ``quota`` (calls a minute shared by all lanes),
  ``short_page_ends`` (true/false), ``timeout_s``.

The schema is declared by the reader (``spark.read.schema(...)``); a declared
column ``pos BIGINT`` receives each row's position in service order (``position_column`` gives
another name, or none), and the other columns are bound to the reply's fields by name, in any
type that :mod:`paged_ingest.sources.cells` reads, lists and nested objects included. A cell that doesn't fit
its type fails the scan, unless ``misfit_column`` names a declared ``array<string>`` column: then the cell is
null and its column's name is listed there. Without a declared
schema the columns are ``pos`` and every requested field as a string.

:class:`PagedApiPushdownDataSource` (``paged_api_pushdown``) also turns table
filters into request parameters through the ``pushdown`` option, a JSON
object ``{"column": {"eq": param, "in": param, "ge": param, "le": param}}``.
Spark re-checks every filter on the returned rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paged_ingest.sources.cells import read_cell, reader
from paged_ingest.sources.paging import ApiError, Pager, ScanOptions, bind_rows
from paged_ingest.sources.transport import load_transport

DEFAULT_LANES = 5
_INT_OPTIONS = ("page_size", "offset", "limit", "max_pages", "retries", "quota")
_FLOAT_OPTIONS = ("backoff_base_s", "backoff_cap_s", "jitter", "timeout_s")


def scan_options(options: dict) -> dict:
    """Typed scan options from the string options of a reader."""
    out: dict = {"api_name": options["api_name"], "fields": options.get("fields", "") or "",
                 "mode": options.get("mode", "sequential"),
                 "params": json.loads(options.get("params", "{}") or "{}")}
    for k in _INT_OPTIONS:
        if options.get(k) not in (None, ""):
            out[k] = int(options[k])
    for k in _FLOAT_OPTIONS:
        if options.get(k) not in (None, ""):
            out[k] = float(options[k])
    if "short_page_ends" in options:
        out["short_page_ends"] = str(options["short_page_ends"]).lower() == "true"
    return out


def page_batches(pager: Pager, schema: StructType, options: dict) -> Iterator[pa.RecordBatch]:
    """One Arrow batch per page of a scan: cells are converted column by column and handed to
    Spark without per-row objects."""
    position, report = options.get("position_column", "pos"), options.get("misfit_column")
    names = [f.name for f in schema.fields]
    readers = {f.name: reader(f.dataType) for f in schema.fields if f.name not in (position, report)}
    arrow_schema = to_arrow_schema(schema)
    for page in pager.scan():
        rows = bind_rows(page, names)
        misfits: list[list[str]] = [[] for _ in rows]
        columns = {}
        for j, name in enumerate(names):
            if name == position:
                columns[name] = list(range(page.offset, page.offset + len(rows)))
            elif name != report:
                columns[name] = [read_cell(r[j], readers[name], name, bad if report else None)
                                 for r, bad in zip(rows, misfits)]
        if report:
            columns[report] = [bad or None for bad in misfits]
        yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)


def misfit_counts(rows: DataFrame, misfit_column: str = "misfits") -> DataFrame:
    """How many cells of each column didn't fit its declared type."""
    return rows.select(F.explode(misfit_column).alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("cells"))


class LanePartition(InputPartition):
    def __init__(self, lane: int):
        super().__init__(lane)
        self.lane = lane


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = dict(options)
        self.scan = scan_options(self.options)

    def _lanes(self) -> int:
        if self.scan["mode"] != "lanes":
            return 1
        lanes = max(1, int(self.options.get("lanes", str(DEFAULT_LANES))))
        # Lanes share the quota without talking to each other, so each needs
        # at least one call a minute of its own: never more lanes than that.
        quota = self.scan.get("quota")
        return min(lanes, quota) if quota else lanes

    def partitions(self):
        return [LanePartition(i) for i in range(self._lanes())]

    def read(self, partition):
        transport = load_transport(self.options["transport"],
                                   json.loads(self.options.get("transport_options", "{}") or "{}"))
        opts = ScanOptions.from_dict(self.scan)
        pager = Pager(transport, opts, lane=partition.lane, lanes=self._lanes())
        yield from page_batches(pager, self.schema, self.options)


class PagedApiDataSource(DataSource):
    """A paged, rate-limited JSON endpoint read as a table."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        fields = [f.strip() for f in (self.options.get("fields") or "").split(",") if f.strip()]
        if not fields:
            raise ValueError("declare a schema with spark.read.schema(...) or list the fields")
        return StructType([StructField("pos", LongType())] +
                          [StructField(f, StringType()) for f in fields])

    def reader(self, schema: StructType):
        return PagedApiReader(schema, self.options)

    def streamReader(self, schema: StructType):
        return PagedApiStreamReader(schema, self.options)


class RangePartition(InputPartition):
    def __init__(self, start: int, stop: int):
        super().__init__(start)
        self.start, self.stop = start, stop


class PagedApiStreamReader(DataSourceStreamReader):
    """Follows an endpoint that grows at its end. Stream offsets are positions in the endpoint, so each
    micro-batch requests only the rows after the last one, and a restart goes on from its checkpoint.

    A batch takes all new rows, or ``rows_per_batch`` of them if that is set, and is read in ranges by ``lanes``
    tasks. Where the endpoint ends is found by asking whether rows exist from a position on, which takes a number
    of calls that grows with the logarithm of its length. Those calls ask for ``probe_rows`` rows (1); 0 suits services that send has_more.
    """

    def __init__(self, schema: StructType, options: dict):
        self.schema, self.options = schema, dict(options)
        self.scan = scan_options(self.options)
        self.lanes = max(1, int(self.options.get("lanes", str(DEFAULT_LANES))))
        self.rows = int(self.options.get("rows_per_batch", "0"))
        self.at: int | None = None

    def _pager(self, **own) -> Pager:
        transport = load_transport(self.options["transport"],
                                   json.loads(self.options.get("transport_options", "{}") or "{}"))
        return Pager(transport, ScanOptions.from_dict({**self.scan, **own}), lanes=self.lanes)

    def initialOffset(self) -> dict:
        self.at = self.scan.get("offset", 0)
        return {"pos": self.at}

    def latestOffset(self) -> dict:
        pager, probe = self._pager(), int(self.options.get("probe_rows", "1"))

        def more(position: int) -> bool:
            page = pager._page(pager.request(position, probe), position)
            return bool(page.items or page.has_more)

        # After a restart only Spark knows the checkpoint, so the first end is looked for from the start.
        start, step = self.at or self.scan.get("offset", 0), 1
        if not more(start):
            return {"pos": start}
        if self.rows and self.at is not None and more(start + self.rows - 1):
            return {"pos": start + self.rows}
        low = start
        while more(start + step):
            low, step = start + step, 2 * step
        high = start + step
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if more(middle) else (low, middle)
        return {"pos": high}

    def partitions(self, start: dict, end: dict) -> list[RangePartition]:
        first, last = start["pos"], end["pos"]
        self.at = last
        size = max(self.scan.get("page_size") or 1, -(-(last - first) // self.lanes))
        return [RangePartition(a, min(a + size, last)) for a in range(first, last, size)]

    def read(self, partition: RangePartition) -> Iterator[pa.RecordBatch]:
        size = partition.stop - partition.start
        pager = self._pager(mode="sequential", offset=partition.start, limit=size, short_page_ends=False)
        seen = 0
        for batch in page_batches(pager, self.schema, self.options):
            seen += batch.num_rows
            yield batch
        if seen != size:  # the offset would move past rows that never came
            raise ApiError(None, f"{seen} of {size} rows from position {partition.start} on")

    def commit(self, end: dict) -> None:
        self.at = max(self.at or 0, end["pos"])


class PagedApiPushdownReader(PagedApiReader):
    """Reader that sends supported filters upstream as request parameters."""

    def pushFilters(self, filters):
        mapping = json.loads(self.options.get("pushdown", "{}") or "{}")
        params = self.scan["params"]
        for f in filters:
            name = type(f).__name__
            attr = f.attribute[0] if getattr(f, "attribute", None) else None
            rule = mapping.get(attr, {}) if attr else {}
            if name == "EqualTo" and "eq" in rule:
                params[rule["eq"]] = f.value
            elif name == "In" and "in" in rule:
                params[rule["in"]] = ",".join(str(v) for v in f.value)
            elif name == "GreaterThanOrEqual" and "ge" in rule:
                params[rule["ge"]] = f.value
            elif name == "LessThanOrEqual" and "le" in rule:
                params[rule["le"]] = f.value
            # Every filter is handed back, so Spark checks it on the rows.
            yield f


class PagedApiPushdownDataSource(PagedApiDataSource):
    @classmethod
    def name(cls):
        return "paged_api_pushdown"

    def reader(self, schema: StructType):
        return PagedApiPushdownReader(schema, self.options)


def register(spark) -> None:
    """Register both data sources with a session."""
    spark.dataSource.register(PagedApiDataSource)
    spark.dataSource.register(PagedApiPushdownDataSource)
