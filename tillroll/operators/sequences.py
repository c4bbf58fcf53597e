"""Products that customers buy one after another on successive purchase days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import in_small_tasks
from tillroll.operators.reports import sales
from tillroll.operators.star import Star
from tillroll.plans.workspace import checkpointed
from tillroll.sources.lookups import small_lookup


def next_product_sequences(star: Star, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of all customers bought day after day.

    A sequence is only as frequent as each part of it.  So pairs are made
    of products that enough customers bought, and longer sequences of a
    frequent one and a frequent pair that starts with its last product.  A customer
    counts once, and has one row for each sequence and day on which it ends.
    """
    codes = star.dim_product.where(F.col("stock_code").isNotNull()).select("product_key", "stock_code")
    lines = sales(star).select("customer_key", "date_key", "product_key")
    bought = checkpointed(in_small_tasks(lines, lines.count(), *lines.columns).distinct())
    customers = bought.select("customer_key").distinct().count()
    least = min_share * customers
    in_order = Window.partitionBy("customer_key").orderBy("date_key")  # one row for each purchase day
    days = bought.select("customer_key", "date_key").distinct().withColumn("day", F.row_number().over(in_order))

    def frequent(found: DataFrame, *by: str) -> DataFrame:
        counts = found.select("customer_key", *by).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("customers"))
        return counts.where(F.col("customers") >= least)

    usual = frequent(bought, "product_key").join(codes, "product_key").select("product_key", "stock_code")
    steps = checkpointed(
        bought.join(usual, "product_key").join(days, ["customer_key", "date_key"]).select("customer_key", "day", "stock_code")
    )
    rows, by_day = steps.count(), ["customer_key", "day"]
    following = steps.select("customer_key", (F.col("day") - 1).alias("day"), F.col("stock_code").alias("next"))

    # A customer's days lie in one task, which so counts the customer once for each pair before anything is shuffled.
    baskets = in_small_tasks(steps, rows, "customer_key").groupBy(*by_day).agg(F.collect_set("stock_code").alias("codes"))
    after = Window.partitionBy("customer_key").orderBy("day")  # one row for each purchase day
    days_on = baskets.select("*", F.lead("day").over(after).alias("then"), F.lead("codes").over(after).alias("next"))
    pairs = days_on.where(F.col("then") == F.col("day") + 1).select("customer_key", "then", "next", F.explode("codes").alias("last"))
    longer = pairs.select("customer_key", F.col("then").alias("day"), "last", F.explode("next").alias("next")).select(
        *by_day, F.array("last", "next").alias("codes")
    )
    counts = checkpointed(frequent(longer, "codes"))
    listed = [counts]
    pairs = small_lookup(counts.select(F.col("codes")[0].alias("last"), F.col("codes")[1].alias("next")))
    following = following.join(small_lookup(pairs.select("next").distinct()), "next", "left_semi")
    while not counts.isEmpty():
        ends = checkpointed(longer.join(small_lookup(counts.select("codes")), "codes", "left_semi").distinct())
        size = max(rows, ends.count())
        longer = in_small_tasks(ends, size, *by_day).join(in_small_tasks(following, size, *by_day), by_day)
        longer = longer.select("*", F.element_at("codes", -1).alias("last")).join(pairs, ["last", "next"], "left_semi")
        longer = longer.select("customer_key", (F.col("day") + 1).alias("day"), F.concat("codes", F.array("next")).alias("codes"))
        counts = checkpointed(frequent(longer, "codes"))
        listed.append(counts)
    return reduce(DataFrame.unionAll, listed).select(
        F.array_join("codes", " > ").alias("sequence"),
        F.size("codes").alias("sequence_length"),
        "customers",
        (F.col("customers") / customers).alias("share"),
    )
