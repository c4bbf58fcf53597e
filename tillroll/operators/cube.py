"""Revenue at every level of month, country and category, from daily summaries.

A summary has one row for each day, country and category with sales.  Sums add up
over any groups and days.  Distinct orders and customers don't, so a summary
keeps a sketch of each set; sketches merge without counting anyone twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.reports import sales
from tillroll.operators.star import Star
from tillroll.sources.lookups import small_lookup

#: Size of a sketch: counts are off by 0.8 % on average, and by 5 % next to never.
SKETCH_BITS = 14
#: Levels by the columns that they leave out, as bits of (month, country, category).
LEVELS = [
    "month+country+category",
    "month+country",
    "month+category",
    "month",
    "country+category",
    "country",
    "category",
    "all",
]


def daily_summaries(star: Star) -> DataFrame:
    """Revenue, units and sketches of orders and customers per day, country of sale and category."""
    countries = small_lookup(star.dim_country.select("country_key", "country_name"))
    categories = star.dim_product.select("product_key", "product_category")
    lines = sales(star).join(countries, "country_key").join(categories, "product_key")
    return lines.groupBy("date_key", "country_name", "product_category").agg(
        F.sum("total_amount").cast(T.DecimalType(38, 2)).alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        F.hll_sketch_agg("invoice_no", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
    )


def revenue_cube(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Revenue, units, orders and customers at all eight levels, over the days from ``first`` to ``last``.

    Columns that a level leaves out are null; ``level`` tells such a null from
    a country that is not known.
    """
    key = F.col("date_key")
    if first:
        summaries = summaries.where(key >= int(first.strftime("%Y%m%d")))
    if last:
        summaries = summaries.where(key <= int(last.strftime("%Y%m%d")))
    month = F.floor(key / 100).cast("int")
    levels = F.array(*map(F.lit, LEVELS))
    cube = summaries.withColumn("month_key", month).cube("month_key", "country_name", "product_category")
    return cube.agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("revenue").cast(T.DecimalType(38, 2)).alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
    ).select(
        "level",
        F.floor(F.col("month_key") / 100).cast("int").alias("year"),
        (F.col("month_key") % 100).alias("month"),
        "country_name",
        "product_category",
        "revenue",
        "units_sold",
        "orders",
        "customers",
    ).where(F.col("revenue").isNotNull())
