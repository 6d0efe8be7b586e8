"""Chunk definitions arriving as files, landed as a stream.

Every micro-batch of new chunk definitions runs the chunked download with
skip_existing on: chunks already recorded in the manifest (a resubmitted
chunk, or a batch replayed after a failure) are neither fetched nor landed
again, and each batch appends its manifest rows after its data commits. The
stream's checkpoint records which definition files were consumed, so a
restart after draining does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paged_ingest.plans.download import download_chunks

CHUNK_FILE_SCHEMA = T.StructType([
    T.StructField("chunk_index", T.LongType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])


def start_chunk_ingest(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, **download_options):
    """Start landing chunk definitions (Parquet files of chunk_index, params)
    from ``source_dir``; ``download_options`` are those of
    :func:`paged_ingest.plans.download.download_chunks`."""
    stream = (spark.readStream.schema(CHUNK_FILE_SCHEMA)
              .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
              .parquet(source_dir))

    def land(batch: DataFrame, epoch_id: int) -> None:
        download_chunks(spark, batch, skip_existing=True, **download_options)

    return (stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(land).trigger(availableNow=True).start())
