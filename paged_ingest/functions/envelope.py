"""Column expressions over reply bodies of the paged service.

A reply body is a JSON envelope ``{"code": INT, "msg": STRING, "data":
{"fields": [...], "items": [[...], ...], "has_more": ...}}``. Everything here is
built from Spark SQL functions, so parsing stays inside whole-stage codegen.

Two parses are used:

* ``try_parse_json`` (variant) for the envelope itself: code, msg, has_more,
  item counts and cell types.
* ``from_json`` over a copy of the body in which every bare JSON number has
  been quoted, for cell text. Spark's JSON reader re-renders numbers through a
  double when asked for strings; quoting first keeps every digit exactly as
  the service wrote it (``74.0``, ``12345678901234567.891``, ``-2e-06``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service codes that a retry may cure: -1 (system busy), 40203 (throttled),
# 500 and 503 (server busy). Code 0 is success; every other code is final.
RETRYABLE_CODES = (-1, 40203, 500, 503)

# Message text of a throttled call: "at most N calls a minute".
THROTTLE_TEXT = "每分钟最多访问"

# Message fragments of an offset past the end of the data: the word "offset"
# (any case) and "超出范围" ("out of range").
END_OF_RANGE_TEXTS = ("offset", "超出范围")

# Classes of one landed attempt.
OK, RETRYABLE, END_OF_RANGE, FATAL = "ok", "retryable", "end_of_range", "fatal"

# JSON string literal (escapes included) and JSON number, as Java regexes.
_JSON_STRING_RE = r'"(?:[^"\\]|\\.)*+"'
_JSON_NUMBER_RE = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

PAGE_TEXT_SCHEMA = ("data struct<fields: array<string>, "
                    "items: array<array<string>>>")


def parse_variant(body: Column) -> Column:
    """The body as a variant, null when it is not valid JSON.

    The parser stops after the first value, so the body is read as the first of two
    array elements: any text after its value then breaks the array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    whole = (F.try_variant_get(pair, "$[1]", "int") == 0) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def envelope_columns(v: Column) -> dict[str, Column]:
    """Envelope facts from a parsed body ``v`` (variant).

    Returns code (INT, only when the body is an object whose code is a JSON
    integer), msg, has_more (true/1 → true, false/0 → false, else null),
    has_more_kind ('bool', 'int', 'none' or 'other') and n_items.
    """
    code_v = F.try_variant_get(v, "$.code", "variant")
    code_is_int = F.schema_of_variant(code_v) == F.lit("BIGINT")
    code = F.when(code_is_int, F.try_variant_get(v, "$.code", "int"))
    msg = F.when(code.isNotNull(), F.try_variant_get(v, "$.msg", "string"))
    hm = F.try_variant_get(v, "$.data.has_more", "variant")
    hm_type = F.schema_of_variant(hm)
    hm_long = F.try_variant_get(v, "$.data.has_more", "bigint")
    has_more = (F.when(hm_type == "BOOLEAN", F.try_variant_get(v, "$.data.has_more", "boolean"))
                .when((hm_type == "BIGINT") & hm_long.isin(0, 1), hm_long == 1))
    has_more_kind = (F.when(hm.isNull() | F.is_variant_null(hm), F.lit("none"))
                     .when(hm_type == "BOOLEAN", F.lit("bool"))
                     .when((hm_type == "BIGINT") & hm_long.isin(0, 1), F.lit("int"))
                     .otherwise(F.lit("other")))
    items = F.try_variant_get(v, "$.data.items", "array<variant>")
    n_items = F.coalesce(F.size(items).cast("bigint"), F.lit(0).cast("bigint"))
    return {"code": code, "msg": msg, "has_more": has_more,
            "has_more_kind": has_more_kind, "n_items": n_items}


def response_class(body: Column, code: Column, msg: Column) -> Column:
    """ok / retryable / end_of_range / fatal for one attempt."""
    lower = F.lower(msg)
    end_of_range = F.lit(False)
    for text in END_OF_RANGE_TEXTS:
        end_of_range = end_of_range | F.coalesce(F.contains(lower, F.lit(text.lower())), F.lit(False))
    return (F.when(code == 0, F.lit(OK))
            .when(body.isNull() | code.isNull() | code.isin(*RETRYABLE_CODES), F.lit(RETRYABLE))
            .when(end_of_range, F.lit(END_OF_RANGE))
            .otherwise(F.lit(FATAL)))


def throttled(msg: Column) -> Column:
    return F.coalesce(F.contains(msg, F.lit(THROTTLE_TEXT)), F.lit(False))


def with_envelope(df, body: str = "body"):
    """Add code, msg, class, throttled, n_items (ok only), has_more (ok only),
    has_more_kind and the parsed variant ``_v`` to a frame of attempts."""
    v = parse_variant(F.col(body))
    parsed = df.withColumn("_v", v)
    cols = envelope_columns(F.col("_v"))
    parsed = (parsed
              .withColumn("code", cols["code"])
              .withColumn("msg", cols["msg"]))
    cls = response_class(F.col(body), F.col("code"), F.col("msg"))
    is_ok = cls == OK
    return (parsed
            .withColumn("class", cls)
            .withColumn("throttled", throttled(F.col("msg")))
            .withColumn("n_items", F.when(is_ok, cols["n_items"]))
            .withColumn("has_more", F.when(is_ok, cols["has_more"]))
            .withColumn("has_more_kind", F.when(is_ok, cols["has_more_kind"])))


def quote_numbers(body: Column) -> Column:
    """Rewrite a JSON text so that every bare number becomes a JSON string.

    String literals are cut out first and put back unchanged, so digits inside
    strings are never touched.
    """
    segments = F.split(body, _JSON_STRING_RE)
    strings = F.regexp_extract_all(body, F.lit(_JSON_STRING_RE), 0)
    # zip_with evaluates both arrays once; segments has one more element than
    # strings, and the missing partner arrives as null.
    return F.array_join(
        F.zip_with(segments, strings, lambda s, lit_text: F.concat(
            F.regexp_replace(s, _JSON_NUMBER_RE, '"$0"'),
            F.coalesce(lit_text, F.lit("")))),
        "")


def page_text(body: Column, in_envelope: bool = True) -> Column:
    """Struct ``data{fields, items}`` with every cell as its exact JSON text
    (strings unescaped, numbers as written, true/false as words, null as null).
    With ``in_envelope=False`` the body is a bare page ``{fields, items}``."""
    text = quote_numbers(body)
    if not in_envelope:
        text = F.concat(F.lit('{"data":'), text, F.lit("}"))
    return F.from_json(text, PAGE_TEXT_SCHEMA)


def cell_type(cell_v: Column) -> Column:
    """'null', 'string', 'long' (integer that fits in 64 bits), 'double'
    (any other number) or 'other' for one variant cell."""
    t = F.schema_of_variant(cell_v)
    return (F.when(cell_v.isNull() | (t == "VOID"), F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BIGINT", F.lit("long"))
            .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit("double"))
            .otherwise(F.lit("other")))
