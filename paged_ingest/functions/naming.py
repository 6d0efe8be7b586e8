"""Names of landed partitions.

The default name of a chunk's file is built from its merged parameters: each
key and value is made safe for a file name, entries are sorted by their
original key, joined as ``key=value`` pairs with ``__`` and given the format's
extension. With no parameters the name is ``part-`` and the chunk index
padded to six digits.

Names alone collide (every all-Chinese value becomes ``empty``; endpoint and
fields are not part of the name), so landing uses :func:`chunk_key`, which
keeps the readable name and appends a digest of the whole request.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a name part; every run of other characters becomes "_".
UNSAFE_RUN = r"[^0-9A-Za-z._=-]+"
# Dots and underscores trimmed from both ends of a name part.
EDGE_TRIM = r"^[._]+|[._]+$"
EMPTY_PART = "empty"
# Text a null parameter value is rendered as.
NULL_VALUE_TEXT = "None"
FORMATS = ("csv", "parquet")
# How much of a readable name a landing key starts with.
READABLE_CHARS = 120


def safe_part(text: Column) -> Column:
    """One key or value made safe for a file name."""
    cleaned = F.regexp_replace(F.regexp_replace(text, UNSAFE_RUN, "_"), EDGE_TRIM, "")
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(EMPTY_PART))


def readable_name(merged: Column, chunk_index: Column) -> Column:
    """The default file name without its extension."""
    ordered = F.array_sort(F.transform(merged, lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"))))
    pairs = F.transform(ordered, lambda e: F.concat(
        safe_part(e["k"]), F.lit("="), safe_part(F.coalesce(e["v"], F.lit(NULL_VALUE_TEXT)))))
    return F.when(F.size(merged) == 0, F.format_string("part-%06d", chunk_index)).otherwise(
        F.array_join(pairs, "__"))


def partition_name(merged: Column, chunk_index: Column, file_format: Column) -> Column:
    """The default file name of a chunk, with the format as extension."""
    return F.concat(readable_name(merged, chunk_index), F.lit("."), file_format)


def request_digest(api_name: Column, fields: Column, merged: Column) -> Column:
    """A digest equal for two chunks exactly when endpoint, field list and
    merged parameters (as a set; null distinct from 'None') are equal."""
    pairs = F.array_sort(F.transform(merged, lambda e: F.array(e["key"], e["value"])))
    doc = F.to_json(F.array(F.to_json(F.array(api_name, fields)), F.to_json(pairs)))
    return F.substring(F.sha2(doc, 256), 1, 32)


def chunk_key(api_name: Column, fields: Column, merged: Column, chunk_index: Column) -> Column:
    """Landing key: the start of the readable name, then a digest of the request. It is always short enough
    for a folder name.

    A chunk without parameters has no readable name of its own (its default
    name carries the chunk index, which says nothing about the request), so
    its key is ``part-`` and the digest.
    """
    readable = F.when(F.size(merged) == 0, F.lit("part")).otherwise(readable_name(merged, chunk_index))
    return F.concat(F.substring(readable, 1, READABLE_CHARS), F.lit("-"), request_digest(api_name, fields, merged))
