"""JSON cells as values of declared Spark types.

A cell fits its type if the type holds it exactly: a number without rounding, a date that exists. Numbers
arrive as the text the service sent. An empty text is a missing value for all types but strings.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime, timezone
from decimal import Decimal, InvalidOperation

from pyspark.sql import types as T

from paged_ingest.sources.paging import ApiError, JsonNumber

DATE_FORMATS = {8: "%Y%m%d", 10: "%Y-%m-%d"}
WHOLE = {T.LongType: 64, T.IntegerType: 32, T.ShortType: 16, T.ByteType: 8}


class Misfit(ValueError):
    """A cell that its declared type can't hold."""


def json_text(value) -> str:
    """A nested cell's JSON text, with every number as it was sent."""
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str:
    return value if type(value) is str else str(value) if isinstance(value, JsonNumber) else json_text(value)


def _number(value) -> Decimal:
    if isinstance(value, (list, dict)):
        raise Misfit(value)
    try:
        found = Decimal(int(value) if isinstance(value, bool) else str(value))
    except InvalidOperation:
        raise Misfit(value) from None
    if not found.is_finite():
        raise Misfit(value)
    return found


def _whole(bits: int) -> Callable:
    def read(value) -> int:
        found = _number(value)
        if found != found.to_integral_value() or not -(1 << bits - 1) <= found < 1 << bits - 1:
            raise Misfit(value)
        return int(found)
    return read


def _decimal(kind: T.DecimalType) -> Callable:
    def read(value) -> Decimal:
        sign, digits, exponent = _number(value).normalize().as_tuple()
        if -exponent > kind.scale or any(digits) and len(digits) + exponent > kind.precision - kind.scale:
            raise Misfit(value)
        return Decimal((sign, digits + (0,) * (exponent + kind.scale), -kind.scale))
    return read


def _date(value) -> date:
    text = str(value)
    try:
        return datetime.strptime(text, DATE_FORMATS[len(text)]).date()
    except (KeyError, ValueError):
        raise Misfit(value) from None


def _timestamp(value) -> datetime:
    try:
        found = datetime.fromisoformat(str(value))
    except ValueError:
        raise Misfit(value) from None
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def _boolean(value) -> bool:
    known = {"true": True, "1": True, "false": False, "0": False}
    text = str(value).lower()
    if text not in known:
        raise Misfit(value)
    return known[text]


def _list(kind: T.ArrayType) -> Callable:
    item = reader(kind.elementType)

    def read(value) -> list:
        if not isinstance(value, list):
            raise Misfit(value)
        return [item(v) for v in value]
    return read


def _object(kinds: Callable[[str], T.DataType], names: list[str] | None) -> Callable:
    def read(value) -> dict:
        if not isinstance(value, dict):
            raise Misfit(value)
        return {n: reader(kinds(n))(value.get(n)) for n in (value if names is None else names)}
    return read


def reader(kind: T.DataType) -> Callable:
    """A function from a JSON cell to a Python value of a Spark type, which raises Misfit."""
    if isinstance(kind, T.StringType):
        read = _text
    elif type(kind) in WHOLE:
        read = _whole(WHOLE[type(kind)])
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        def read(value):
            return float(_number(value))
    elif isinstance(kind, T.DecimalType):
        read = _decimal(kind)
    elif isinstance(kind, T.DateType):
        read = _date
    elif isinstance(kind, T.TimestampType):
        read = _timestamp
    elif isinstance(kind, T.BooleanType):
        read = _boolean
    elif isinstance(kind, T.ArrayType):
        read = _list(kind)
    elif isinstance(kind, T.StructType):
        read = _object({f.name: f.dataType for f in kind.fields}.__getitem__, kind.names)
    elif isinstance(kind, T.MapType):
        read = _object(lambda _: kind.valueType, None)
    else:
        raise ValueError(f"cells can't be read as {kind.simpleString()}")
    missing = () if isinstance(kind, T.StringType) else ("",)
    return lambda value: None if value is None or value in missing and isinstance(value, str) else read(value)


def read_cell(value, read: Callable, column: str, misfits: list[str] | None = None):
    """A cell read by :func:`reader`. If it doesn't fit, it is null and the column is added to ``misfits``; without such
    a list the scan fails."""
    try:
        return read(value)
    except Misfit:
        if misfits is None:
            raise ApiError(None, f"cell {value!r} does not fit column {column}") from None
        misfits.append(column)
        return None
