"""Per-endpoint, per-minute call and outcome counts over responses arriving
as files.

Copies of an attempt may land at any time, so de-duplication keeps every
attempt_id seen in the state store (use the RocksDB provider on a cluster; the
state holds keys only) and no watermark drops late rows. Counts are a
streaming aggregation in update mode; each micro-batch's changed groups are
written under their epoch, and a replayed epoch overwrites its own folder, so
a restart from the checkpoint never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paged_ingest.functions.envelope import END_OF_RANGE, FATAL, OK, RETRYABLE, with_envelope

KEYS = ["api_name", "minute"]
COUNTS = ["calls", "ok", "retryable", "end_of_range", "fatal", "throttled"]


def attempt_classes(attempts: DataFrame) -> DataFrame:
    """Per landed row: its attempt, endpoint, minute, class and throttle flag.
    Bodies are parsed where they are read and do not go further."""
    return (with_envelope(attempts)
            .select("attempt_id", "api_name", F.date_trunc("minute", "sent_at").alias("minute"),
                    "class", "throttled", "landed_at"))


def minute_counts(classes: DataFrame) -> DataFrame:
    """Counts per endpoint and minute of distinct classified attempts."""
    c = classes
    cls = F.col("class")
    return c.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(cls == OK).alias("ok"),
        F.count_if(cls == RETRYABLE).alias("retryable"),
        F.count_if(cls == END_OF_RANGE).alias("end_of_range"),
        F.count_if(cls == FATAL).alias("fatal"),
        F.count_if("throttled").alias("throttled"))


def start_request_audit(spark: SparkSession, source_dir: str, schema: T.StructType,
                        output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        copies_land_within: str | None = None):
    """Start the audit stream over Parquet files landing in ``source_dir``;
    runs until the files present are processed (availableNow).

    By default every attempt_id stays in the de-duplication state, so a copy
    is recognised however late it lands. When copies are known to land within
    a bound (``copies_land_within``, e.g. ``"2 days"`` of landed_at), the state
    keeps each key only that long."""
    stream = (spark.readStream.schema(schema)
              .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
              .parquet(source_dir))
    classes = attempt_classes(stream)
    if copies_land_within:
        classes = (attempt_classes(stream.withWatermark("landed_at", copies_land_within))
                   .dropDuplicatesWithinWatermark(["attempt_id"]))
    else:
        classes = classes.dropDuplicates(["attempt_id"])
    counts = minute_counts(classes)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(output_dir))

    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write_epoch)
            .trigger(availableNow=True)
            .start())


def read_request_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current counts: the latest epoch's row of every endpoint-minute."""
    rows = spark.read.parquet(output_dir)
    latest = rows.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in COUNTS]), F.col("epoch")).alias("_c"))
    return latest.select(*KEYS, *[F.col(f"_c.{c}").cast("bigint").alias(c) for c in COUNTS])
