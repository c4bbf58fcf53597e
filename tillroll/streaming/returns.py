"""Returns that a customer's purchases of the last 90 days don't explain, flagged as they arrive.

A return and a sale may arrive in either order.  Each batch pairs its returns with all
sales so far, and its sales with the returns of earlier batches, so every pair
counts once.  Lines are stored by month, and a batch reads only the months
that its own lines can reach: old sales leave its work without being lost
for a line that comes very late.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_space
from tillroll.operators import cleaning
from tillroll.plans.appending import unknown_lines
from tillroll.schemas import RAW_COLUMNS, RAW_SCHEMA
from tillroll.streaming.common import batch_path, read_batches, write_batch

PERIOD = dt.timedelta(days=90)
_LINES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", month int, batch_id bigint"


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def units_bought(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """``source_order`` of each return, and ``units`` that its customer bought of the product in the period before.

    That is what was bought up to the return, less what was bought before the
    period, so one running sum answers both and no return meets every sale.
    """
    key = ["customer_id", "code"]
    code = F.upper(strip_space("stock_code")).alias("code")
    asked = returns.select("source_order", "customer_id", code, "invoice_date")
    sold = sales.select("customer_id", code, F.col("invoice_date").alias("time"), "quantity")
    sold = sold.join(asked.select(*key).distinct(), key, "left_semi")
    # At the same time, the start of a period comes before sales and a return after them.
    sold = sold.groupBy(*key, "time").agg(F.sum("quantity").alias("units")).withColumn("place", F.lit(1))
    ends = F.array(
        F.struct((F.col("invoice_date") - F.lit(PERIOD)).alias("time"), F.lit(0).alias("place"), F.lit(-1).alias("sign")),
        F.struct(F.col("invoice_date").alias("time"), F.lit(2).alias("place"), F.lit(1).alias("sign")),
    )
    events = asked.select("source_order", *key, F.inline(ends)).unionByName(sold, allowMissingColumns=True)
    so_far = Window.partitionBy(*key).orderBy("time", "place").rowsBetween(Window.unboundedPreceding, 0)
    summed = events.withColumn("before", F.coalesce(F.sum("units").over(so_far), F.lit(0)))
    found = summed.where(F.col("sign").isNotNull()).groupBy("source_order")
    return found.agg(F.sum(F.col("sign") * F.col("before")).cast("bigint").alias("units"))


def _reach(lines: DataFrame, before: int, after: int) -> Column | None:
    """The months that lie up to so many months before or after those of ``lines``, as a condition on stored lines."""
    first, last = lines.agg(F.min("month"), F.max("month")).first()
    return None if first is None else F.col("month").between(first - before, last + after)


def _flag_batch(spark: SparkSession, sink: str):
    def earlier(table: str, batch_id: int, reach: Column) -> DataFrame:
        return read_batches(spark, sink, table, _LINES).where((F.col("batch_id") < batch_id) & reach).drop("batch_id")

    def store(lines: DataFrame, table: str, batch_id: int) -> DataFrame:
        write_batch(lines, sink, table, batch_id, partition_by=("month",))
        schema = _LINES.removesuffix(", batch_id bigint")
        return spark.read.schema(schema).parquet(batch_path(sink, table, batch_id))

    def process(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(RAW_SCHEMA.fieldNames()).where(F.col("invoice_date").isNotNull())
        dated = dated.withColumn("month", _month(F.col("invoice_date")))
        named = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
        returns = store(dated.where((F.col("quantity") < 0) & named), "returns", batch_id)
        kept = cleaning.first_copies(cleaning.passing_lines(dated), keys=[*RAW_COLUMNS, "month"])
        if (reach := _reach(kept, 0, 0)) is not None:
            kept = unknown_lines(kept, earlier("sales", batch_id, reach))  # a copy of an older line is no sale
        sales = store(kept.select(*RAW_SCHEMA.fieldNames(), "month"), "sales", batch_id)
        found = [spark.createDataFrame([], "source_order bigint, units bigint")]
        # 90 days reach into the third month before or after.
        if (reach := _reach(returns, 3, 0)) is not None:
            found.append(units_bought(returns, earlier("sales", batch_id, reach).unionByName(sales)))
        if (reach := _reach(sales, 0, 3)) is not None:
            found.append(units_bought(earlier("returns", batch_id, reach), sales))
        write_batch(reduce(DataFrame.unionAll, found).where("units <> 0"), sink, "bought", batch_id)

    return process


def start_return_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the stream over raw lines; a replayed batch replaces what it wrote before."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_flag_batch(spark, sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def checked_returns(spark: SparkSession, sink: str) -> DataFrame:
    """Every return so far, the units bought in the 90 days before it, and whether these explain it."""
    returns = read_batches(spark, sink, "returns", _LINES)
    bought = read_batches(spark, sink, "bought", "source_order bigint, units bigint").groupBy("source_order")
    returned = -F.col("quantity").cast("bigint")
    found = returns.join(bought.agg(F.sum("units").alias("units")), "source_order", "left")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return found.select(
        "source_order",
        "customer_id",
        returned.alias("returned_units"),
        units.alias("units_bought"),
        (units >= returned).alias("explained"),
    )
