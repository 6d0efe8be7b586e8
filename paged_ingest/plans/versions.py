"""Tables that are replaced as a whole, at once, while readers go on reading.

Layout::

    <root>/version=<id>/...      one complete table each, never changed after it is written
    <root>/_current/             one small row per commit, naming a version

A new version is written in full beside the old one and only then named as current, by a single file that
appears at once. Until that moment readers find the old version, afterwards the new one, and a failed
or repeated job leaves the table as it was. The current version is an ordinary folder that any
reader of its format can load. Old versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paged_ingest.plans.download import CSV_OPTIONS, ROWS_PER_FILE, current_manifest, new_run_id, read_landed

COMMITS = "version string, rows bigint, format string, committed_at timestamp"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All committed versions of a table (none before the first)."""
    try:
        return spark.read.schema(COMMITS).parquet(f"{root}/_current")
    except AnalysisException:
        return spark.createDataFrame([], COMMITS)


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version, which holds exactly its rows."""
    last = commits(spark, root).orderBy(F.desc("version")).first()
    return f"{root}/version={last['version']}" if last else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a table that is kept as Parquet."""
    folder = current_folder(spark, root)
    if folder is None:
        raise ValueError(f"{root} has no committed version")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None, file_format: str = "parquet",
                  expected_rows: int | None = None, file_key: F.Column | None = None) -> str:
    """Write ``df`` as the new version and make it current; returns its folder.

    With ``partition_by``, each partition gets one file, or one for each value of ``file_key``. If ``expected_rows`` is
    given and the written table has another number of rows, the old version stays current
    and a ValueError is raised.
    """
    spark, version = df.sparkSession, new_run_id()
    folder = f"{root}/version={version}"
    keys = [*(partition_by or []), *([] if file_key is None else [file_key])]
    helper = [c for c in df.columns if c.startswith("_")]
    schema, df = df.drop(*helper).schema, (df.repartition(*keys) if keys else df).drop(*helper)
    writer = df.write.mode("errorifexists").format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(folder)
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    written = reader.load(folder).count()
    if expected_rows is not None and written != expected_rows:
        raise ValueError(f"{written} rows were written where {expected_rows} were expected; {root} is unchanged")
    row = spark.createDataFrame([(version, written, file_format, datetime.now(timezone.utc))], COMMITS)
    row.coalesce(1).write.mode("append").parquet(f"{root}/_current")
    return folder


def publish_landed(spark: SparkSession, output_dir: str, data_schema: T.StructType, file_format: str, root: str) -> str:
    """Make the rows of a chunked download (see :mod:`paged_ingest.plans.download`) the current version of the table at
    ``root``, a folder per chunk; returns the version's folder.

    After a refresh, or a stream's repeated batch, that folder holds each chunk's latest rows once, and
    nothing of chunks that came back empty. The manifest's row count is checked first.
    """
    return replace_table(_landed(spark, output_dir, data_schema, file_format), root, ["chunk"], file_format,
                         _manifest_rows(spark, output_dir))


def _manifest_rows(spark: SparkSession, output_dir: str) -> int:
    return current_manifest(spark, output_dir).agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]


def _landed(spark: SparkSession, output_dir: str, data_schema: T.StructType, file_format: str) -> DataFrame:
    return read_landed(spark, output_dir, data_schema, file_format).drop("run")


def compact_landed(spark: SparkSession, output_dir: str, data_schema: T.StructType, file_format: str, root: str,
                   part: F.Column, name: str) -> DataFrame:
    """Rewrite the many chunks of a download as one Parquet table at ``root`` with a partition for each value of ``part``
    (a text, called ``name``), which replaces the table's earlier version.

    A partition gets no more files than it had chunks. The chunks stay as they are, so readers of
    either table see every row once throughout, and compacting again changes nothing. Returns ``name``, ``n_chunks`` and
    ``n_rows`` for each partition.
    """
    rows = _landed(spark, output_dir, data_schema, file_format).withColumn(name, part)
    sizes = rows.groupBy(name).agg(F.count_distinct("chunk").alias("n_chunks"), F.count(F.lit(1)).alias("n_rows")).checkpoint()
    files = F.least("n_chunks", F.ceil(F.col("n_rows") / ROWS_PER_FILE)).alias("_files")
    # Null-safe, so that rows without a value keep their place.
    spread = (rows.withColumnRenamed("chunk", "_chunk").alias("r").join(sizes.select(F.col(name).alias("_part"), files),
                                                                   F.col(name).eqNullSafe(F.col("_part"))))
    replace_table(spread, root, [name], "parquet", _manifest_rows(spark, output_dir),
                  F.pmod(F.xxhash64("_chunk"), F.col("_files")))
    return sizes
