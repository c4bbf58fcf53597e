"""One repeated line and one customer holding a third of the input.

Cleaning, the quarantine, the customer dimension and the fact must count
such hot groups exactly; they are checked against plain Python.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import cleaning, dimensions, facts
from tillroll.operators.facts import Dimensions
from tillroll.schemas import RAW_SCHEMA


def _rows():
    # Made-up lines: line 0 is repeated 1,500 times (with nulls in two
    # columns), customer 7 holds every repeat plus 500 distinct lines.
    when = dt.datetime(2011, 5, 1, 10, 0)
    rows = []
    hot = ("500", "HOT", None, 2, when, Decimal("1.25"), 7, None)
    for i in range(1500):
        rows.append((i,) + hot)
    for i in range(500):
        rows.append((1500 + i, f"6{i:03d}", f"C{i % 40}", f"item {i % 40}", 1 + i % 3, when + dt.timedelta(days=i % 30), Decimal("2.50"), 7, "France"))
    for i in range(2500):
        cust = None if i % 50 == 0 else 100 + i % 90
        rows.append((2000 + i, f"7{i:04d}", f"C{i % 40}", f"item {i % 40}", 1, when + dt.timedelta(days=i % 60), Decimal("3.00"), cust, "Spain"))
    return rows


def test_hot_duplicate_group_and_hot_customer(spark):
    rows = _rows()
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(6)

    passing = [r for r in rows if r[7] is not None]
    seen, kept, copies = set(), [], []
    for r in sorted(passing):
        key = r[1:]
        (copies if key in seen else kept).append(r[0])
        seen.add(key)

    rejected = cleaning.rejected_lines(raw)
    got = Counter(r["rule"] for r in rejected.collect())
    assert got["duplicates"] == len(copies) == 1499
    assert got["null_customer_id"] == sum(1 for r in rows if r[7] is None)
    dup_orders = {r["source_order"] for r in rejected.where(F.col("rule") == "duplicates").collect()}
    assert dup_orders == set(copies)

    clean = cleaning.clean_lines(raw)
    assert sorted(r["source_order"] for r in clean.collect()) == sorted(kept)

    dim = dimensions.dim_customer(clean)
    by_id = {r["customer_id"]: r for r in dim.collect()}
    assert sorted(r["customer_key"] for r in by_id.values()) == list(range(1, len(by_id) + 1))
    assert by_id[7]["country"] == "France"  # the hot line has no country

    dims = Dimensions(
        dim, dimensions.dim_product(clean, spark.createDataFrame([], "category string, keyword string, priority int")),
        dimensions.dim_date(clean), dimensions.dim_country(clean, spark.createDataFrame([], "country_name string, region string")),
    )
    # A null country is a member of the country dimension, so every kept line resolves.
    fact = facts.fact_sales(clean, dims)
    assert sorted(r["sales_id"] for r in fact.collect()) == list(range(1, len(kept) + 1))


def test_one_customer_with_a_third_of_the_lines_is_joined_by_several_tasks(spark):
    when = dt.datetime(2011, 5, 1, 10, 0)
    customer = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(100 + F.col("id") % 5000)
    lines = spark.range(0, 300_000, numPartitions=12).select(
        F.col("id").alias("source_order"),
        F.col("id").cast("string").alias("invoice_no"),
        F.lit("A").alias("stock_code"),
        F.lit(when).cast("timestamp_ntz").alias("invoice_date"),
        customer.alias("customer_id"),
        F.lit("France").alias("country"),
    )
    customers = spark.range(6_000).select(F.col("id").alias("customer_id"), (F.col("id") + 1).alias("customer_key"))
    dims = Dimensions(
        customers,
        spark.createDataFrame([("A", 1)], "stock_code string, product_key long"),
        spark.createDataFrame([(when.date(), 20110501)], "full_date date, date_key int"),
        spark.createDataFrame([("France", 1)], "country_name string, country_key long"),
    )
    # Sizes at which Spark splits a partition, scaled down to the size of the test.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        keyed = facts.resolve_keys(lines, dims)
        wrong = keyed.where(~F.col("customer_key").eqNullSafe(F.col("customer_id") + 1) | F.col("product_key").isNull())
        assert keyed.count() == 300_000 and wrong.isEmpty()
        found = keyed.select("source_order", "customer_key")
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan, plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
