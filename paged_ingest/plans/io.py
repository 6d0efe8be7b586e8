"""Writing result tables so that a job's output commits before it is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", file_key=None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the committed table.

    Spark's file commit protocol publishes the files only when every task has
    finished, so readers of ``path`` never see a half-written table, and the
    previous version of a table (at its own path) stays readable meanwhile.
    """
    if partition_by:
        # One task per partition value (and ``file_key`` value), so a value
        # gets one file, not one per task, and a large value several files.
        keys = [F.col(c) for c in partition_by] + ([file_key] if file_key is not None else [])
        df = df.repartition(*keys)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.schema(df.schema).parquet(path).select(*df.columns)
