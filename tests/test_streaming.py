"""Streaming jobs give the batch results, across batch boundaries and a restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from tillroll.sources import extracts, tables
from tillroll.streaming import extracts as extract_stream
from tillroll.streaming.common import run_to_end


def _deliver(raw, landing, lo, hi):
    raw.where((F.col("source_order") >= lo) & (F.col("source_order") < hi)).coalesce(1).write.mode("append").parquet(landing)


def test_extract_stream_ignores_redelivery(spark, data_root):
    lines = tables.extract_lines(spark, f"{data_root}/sf0.001")
    root = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ck"
    first = lines.dropDuplicates(["file_name", "line_no"])
    first.repartition("file_name").write.mode("append").partitionBy("file_name").parquet(landing)
    run_to_end(extract_stream.start_extract_stream(spark, extract_stream.read_extract_stream(spark, landing), sink, ckpt))
    # A whole day's files delivered again after the restart.
    again = first.where(F.col("file_name").endswith("0111.csv") | F.col("file_name").endswith("0112.csv"))
    again.repartition("file_name").write.mode("append").partitionBy("file_name").parquet(landing)
    run_to_end(extract_stream.start_extract_stream(spark, extract_stream.read_extract_stream(spark, landing), sink, ckpt))

    assert sorted(tuple(r) for r in extract_stream.ingested_lines(spark, sink).collect()) == sorted(
        tuple(r) for r in extracts.ingest_extract_lines(lines).collect()
    )
    assert sorted(tuple(r) for r in extract_stream.quarantined_lines(spark, sink).collect()) == sorted(
        tuple(r) for r in extracts.extract_bad_lines(lines).collect()
    )
    days = {r["delivery_day"]: (r["valid_lines"], r["bad_lines"]) for r in extract_stream.daily_counts(spark, sink).collect()}
    assert sum(v for v, _ in days.values()) == extracts.ingest_extract_lines(lines).count()


def test_many_small_extract_files_share_a_batch(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    # Made-up lines, one for each file.
    line = F.lit("2000000001,55,TOY,2,2024-01-11 09:05:00,2.95,1234567,France").cast("binary")
    files = spark.range(20).select(F.format_string("pos_%04d_20240111.csv", "id").alias("file_name"), F.lit(1).alias("line_no"), line.alias("raw"))
    files.write.partitionBy("file_name").parquet(landing)
    run_to_end(extract_stream.start_extract_stream(spark, extract_stream.read_extract_stream(spark, landing), sink, checkpoint))
    assert extract_stream.ingested_lines(spark, sink).count() == 20
    assert len(list((tmp_path / "out" / "valid").iterdir())) == 1
    assert [tuple(r) for r in extract_stream.daily_counts(spark, sink).collect()] == [(dt.date(2024, 1, 11), 20, 0)]
    assert len(list((tmp_path / "out" / "day_counts").iterdir())) == 1
