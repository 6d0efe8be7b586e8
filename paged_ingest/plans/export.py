"""Exporting a whole result as one CSV file with a UTF-8 byte-order mark,
as spreadsheet tools expect, and reading such a file back."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
# Null is written as nothing and the empty string as "" (Spark's default),
# so both survive;
# spaces inside values are kept as they are.
CSV_EXPORT_OPTIONS = {"header": "true", "nullValue": "",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                      "encoding": "UTF-8", "escape": '"', "multiLine": "true"}


def export_csv_bom(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a single CSV file (one part file in ``folder``) whose
    first bytes are the UTF-8 byte-order mark EF BB BF.

    The mark is the first character of the first header name, so the writer
    itself produces it. A single file means one writing task; the rows reach
    it through one shuffle, so everything before the write stays parallel.
    """
    first, *rest = df.columns
    out = df.withColumnRenamed(first, BOM + first)
    out.repartition(1).write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).csv(folder)
    return df


def exported_file(folder: str) -> str:
    """Path of the single CSV part file in ``folder`` (local or mounted)."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    files = sorted(glob.glob(os.path.join(local, "part-*.csv")))
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file in {folder}, found {len(files)}")
    return files[0]


# On reading, a quoted empty field ("") becomes this marker and then the empty
# string again, while an unquoted empty field becomes null.
EMPTY_MARK = "\u0000"


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the read marker of quoted empty fields back into ''."""
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def read_csv_export(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as a string and no inference;
    null and the empty string stay distinct."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.read.schema(schema).options(**CSV_EXPORT_OPTIONS)
           .option("emptyValue", EMPTY_MARK).csv(folder))
    return restore_empty_strings(raw)
