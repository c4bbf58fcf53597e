"""Streaming ingestion of daily extract files.

Lines are decoded, split and checked with the same expressions as the batch
ingest (``tillroll.sources.extracts``).  Redelivered files repeat their
lines exactly, so the stream drops repeats of ``(file_name, line_no)`` with
``dropDuplicates``, whose memory lives in the checkpointed state store: a
file delivered again adds nothing, even after a restart.  Each batch writes
its valid lines, its quarantined lines and its per-day counts under its own
batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import extracts
from tillroll.streaming.common import read_batches, use_rocksdb_state, write_batch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]
)
VALID_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
BAD_SCHEMA = "file_name string, line_no int, line string, reason string"
COUNT_SCHEMA = "delivery_day date, valid_lines bigint, bad_lines bigint"


def read_extract_stream(spark: SparkSession, landing: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Extract lines arriving as Parquet files under ``landing``.

    A batch is bounded by its bytes, since each batch costs seconds and
    extract files are small and many.
    """
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
        .select("file_name", "line_no", "raw")
    )


def _ingest_batch(sink: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = extracts.parse_extract_lines(batch).persist()
        try:
            valid = parsed.where(F.col("kind") == "valid").select(extracts.EXTRACT_COLUMNS)
            bad = parsed.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")
            write_batch(valid, sink, "valid", batch_id)
            write_batch(bad, sink, "bad", batch_id)
            counts = (
                parsed.where(F.col("kind").isin("valid", "bad"))
                .groupBy(extracts.delivery_day(F.col("file_name")).alias("delivery_day"))
                .agg(
                    F.count_if(F.col("kind") == "valid").cast("bigint").alias("valid_lines"),
                    F.count_if(F.col("kind") == "bad").cast("bigint").alias("bad_lines"),
                )
            )
            write_batch(counts, sink, "day_counts", batch_id)
        finally:
            parsed.unpersist()

    return process


def start_extract_stream(
    spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
):
    """Start the ingest stream: repeats of (file_name, line_no) are dropped via state."""
    use_rocksdb_state(spark)
    distinct = stream.dropDuplicates(["file_name", "line_no"])
    writer = distinct.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_ingest_batch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, "valid", VALID_SCHEMA).select(VALID_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, "bad", BAD_SCHEMA).select("file_name", "line_no", "line", "reason")


def daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Valid and quarantined lines per delivery day, over all batches so far."""
    counts = read_batches(spark, sink, "day_counts", COUNT_SCHEMA)
    return (
        counts.groupBy("delivery_day")
        .agg(
            F.sum("valid_lines").cast("bigint").alias("valid_lines"),
            F.sum("bad_lines").cast("bigint").alias("bad_lines"),
        )
        .orderBy("delivery_day")
    )
