"""Decoding landed replies as they stream in.

Each micro-batch appends its raw attempts to a landed table partitioned by a
bucket of the chunk id, then re-decodes only the chunks it touched, from
everything landed for them so far (reading only their buckets), with the
batch decoder (:func:`paged_ingest.operators.pages.complete_chunk_pages`). The
decoded rows of those chunks are written under the batch's epoch together
with a version record per chunk; the current table is every chunk's rows of
its latest version. So a chunk appears once all its pages are in, is replaced
when a later run of it arrives, and a replayed epoch rewrites only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paged_ingest.operators.attempts import with_bodies
from paged_ingest.operators.pages import DAILY_SCHEMA, complete_chunk_pages, decoded_rows

# Landed replies are partitioned by chunk bucket so an epoch reads only the
# buckets of the chunks it touched.
CHUNK_BUCKETS = 64


def start_decode_stream(spark: SparkSession, source_dir: str, schema: T.StructType, runs: DataFrame,
                        root: str, checkpoint_dir: str, api_name: str = "daily",
                        data_schema: T.StructType = DAILY_SCHEMA, max_files_per_trigger: int | None = None):
    """Start the decoding stream over Parquet files landing in ``source_dir``."""
    stream = (spark.readStream.schema(schema)
              .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
              .parquet(source_dir)
              .filter(F.col("api_name") == api_name))

    landed_schema = T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType()),
                                                        T.StructField("epoch", T.LongType())])
    bucket = F.pmod(F.xxhash64("chunk_id"), F.lit(CHUNK_BUCKETS)).cast("int")

    def decode_epoch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        epoch = F.lit(epoch_id).cast("bigint")
        (batch.withColumn("bucket", bucket).withColumn("epoch", epoch).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "epoch")
         .parquet(f"{root}/landed"))
        touched = batch.select("chunk_id").distinct()
        # At most CHUNK_BUCKETS small integers: the partitions this epoch must read.
        buckets = [r[0] for r in touched.select(bucket).distinct().collect()]
        landed = (spark.read.schema(landed_schema).parquet(f"{root}/landed")
                  .filter(F.col("bucket").isin(buckets)).drop("bucket", "epoch")
                  .join(touched, "chunk_id", "left_semi"))
        pages, _failed = complete_chunk_pages(landed, runs)
        rows = decoded_rows(with_bodies(pages.select("attempt_id", "chunk_id", "first_pos"), landed),
                            data_schema)
        (rows.withColumn("epoch", epoch).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/rows"))
        (touched.withColumn("epoch", epoch).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/versions"))

    return (stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(decode_epoch).trigger(availableNow=True).start())


def read_decoded(spark: SparkSession, root: str, data_schema: T.StructType = DAILY_SCHEMA) -> DataFrame:
    """Current decoded rows: each chunk's rows from its latest version; none before the
    first reply has arrived."""
    try:
        versions = spark.read.parquet(f"{root}/versions")
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([
            T.StructField("chunk_id", T.LongType()), T.StructField("pos", T.LongType()), *data_schema.fields]))
    latest = versions.groupBy("chunk_id").agg(F.max("epoch").alias("epoch"))
    rows = spark.read.parquet(f"{root}/rows")
    return (rows.join(latest, ["chunk_id", "epoch"], "left_semi")
            .select("chunk_id", "pos", *[f.name for f in data_schema.fields]))
