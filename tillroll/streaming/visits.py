"""Shop visits of each customer, kept up to date as lines arrive.

A visit is a stretch of purchases with no pause of more than half an hour.
Each batch merges the lines that the cleaning stream kept into the open visits.
Visits that lines of the usual delay can't change any more are closed: they leave the state
that the next batch reads.  Visits merge like single lines do, so a line that
is later than that still finds its closed visit when visits are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources import fs
from tillroll.streaming.common import batch_path, read_batches, write_batch

PAUSE = dt.timedelta(minutes=30)
#: How long after other lines of its time a line usually arrives at the latest.
DELAY = dt.timedelta(days=40)
OPEN, CLOSED = "open_visits", "closed_visits"
SCHEMA = (
    "customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "invoices array<string>, units_sold bigint, revenue decimal(38,3)"
)


def merge_visits(visits: DataFrame) -> DataFrame:
    """Visits that lie at most a pause apart made into one; columns as in ``SCHEMA``.

    Lines of one customer and minute are one row before any window sees them.
    """
    sums = [
        F.array_distinct(F.flatten(F.collect_set("invoices"))).alias("invoices"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
    ]
    by_start = Window.partitionBy("customer_id").orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("visit_start") > reached + F.lit(PAUSE), F.lit(True))
    numbered = visits.withColumn("_starts", starts.cast("int")).withColumn(
        "_visit", F.sum("_starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = numbered.groupBy("customer_id", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *sums
    )
    return merged.drop("_visit")


def line_visits(clean: DataFrame) -> DataFrame:
    """Lines with a date as visits of no length, one for each customer and time."""
    return (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", F.col("invoice_date").alias("visit_start"))
        .agg(
            F.first("invoice_date").alias("visit_end"),
            F.collect_set("invoice_no").alias("invoices"),
            F.sum("quantity").alias("units_sold"),
            F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
        )
    )


def _open_before(spark: SparkSession, sink: str, batch_id: int | None = None) -> DataFrame:
    """The open visits after the newest batch, or the newest one before ``batch_id``."""
    ids = [int(name.split("=")[1]) for name in fs.list_children(spark, f"{sink}/{OPEN}") if "=" in name]
    ids = [i for i in ids if batch_id is None or i < batch_id]
    return spark.read.schema(SCHEMA).parquet(batch_path(sink, OPEN, max(ids))) if ids else spark.createDataFrame([], SCHEMA)


def update_visits(spark: SparkSession, sink: str, batch_id: int) -> None:
    """Merge the cleaned lines of a batch into the visits; a replay of the batch gives the same."""
    clean = spark.read.parquet(batch_path(sink, "cleaned", batch_id))
    merged = merge_visits(_open_before(spark, sink, batch_id).unionByName(line_visits(clean))).persist()
    try:
        latest = merged.agg(F.max("visit_end").cast("string")).first()[0]  # as text, free of time zones
        final = F.coalesce(F.col("visit_end") < F.lit(latest).cast("timestamp_ntz") - F.lit(DELAY + PAUSE), F.lit(False))
        write_batch(merged.where(final), sink, CLOSED, batch_id)
        write_batch(merged.where(~final), sink, OPEN, batch_id)
    finally:
        merged.unpersist()


def customer_visits(spark: SparkSession, sink: str) -> DataFrame:
    """All visits so far, with their distinct orders, units and revenue."""
    closed = read_batches(spark, sink, CLOSED, SCHEMA).select(_open_before(spark, sink).columns)
    visits = merge_visits(closed.unionByName(_open_before(spark, sink)))
    return visits.select(
        "customer_id", "visit_start", "visit_end", F.size("invoices").cast("long").alias("orders"), "units_sold", "revenue"
    )
