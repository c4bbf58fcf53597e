"""The four dimensions of the star: country, product, customer and date.

All are built from the cleaned lines.  Codes and countries are stripped of
surrounding white space first (``star_lines``), so that ``10A`` and ``'10A '``
are one product and the fact joins cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import calendar_columns
from tillroll.functions.rules import SEGMENTS, segment_of
from tillroll.functions.text import strip_space
from tillroll.operators.keys import number_rows
from tillroll.plans.workspace import checkpointed
from tillroll.schemas import DIM_COUNTRY, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, conform
from tillroll.sources.lookups import category_rules, small_lookup

UNMAPPED_REGION = "Other"
NO_DESCRIPTION = "Uncategorized"
NO_KEYWORD = "General Giftware"


def load_time(load_ts=None) -> Column:
    """Audit time stamped on loaded rows: ``load_ts`` if given, else now."""
    if load_ts is None:
        return F.current_timestamp()
    return F.lit(load_ts).cast(T.TimestampType())


def star_lines(clean: DataFrame) -> DataFrame:
    """Cleaned lines with stripped stock code and country, ready for key matching."""
    return clean.withColumns(
        {"stock_code": strip_space("stock_code"), "country": strip_space("country")}
    )


# ---------------------------------------------------------------------------
# Country


def dim_country(clean: DataFrame, regions: DataFrame, load_ts=None) -> DataFrame:
    """One row per distinct stripped country (null included), with its region.

    ``country_key`` follows ascending binary order of the name, null last.
    A name not found exactly in ``regions`` belongs to region ``Other``.
    """
    # One row per country, saved once: the numbering reads it three times.
    names = checkpointed(star_lines(clean).select(F.col("country").alias("country_name")).distinct())
    lookup = small_lookup(regions.select("country_name", "region"))
    with_region = names.join(lookup, "country_name", "left").withColumn(
        "region", F.coalesce(F.col("region"), F.lit(UNMAPPED_REGION))
    )
    keyed = number_rows(with_region, ["country_name"], "country_key")
    return conform(keyed.withColumn("created_at", load_time(load_ts)), DIM_COUNTRY)


# ---------------------------------------------------------------------------
# Product


def category_of(description: Column, keywords: DataFrame) -> Column:
    """Category of the lowest-priority keyword found inside ``description``.

    Keywords are compared exactly as substrings, so ``DESIGN`` contains
    ``SIGN``.  No match gives ``General Giftware``; null ``Uncategorized``.
    """
    rules = category_rules(keywords)
    words, categories = (F.array(*[F.lit(r[i]) for r in rules]).cast("array<string>") for i in (0, 1))
    # Two flat arrays, not one nested condition for each keyword, so any number of keywords plans.
    first = F.array_position(F.transform(words, lambda w: F.instr(description, w) > 0), True)
    matched = F.when(first > 0, F.get(categories, (first - 1).cast("int"))).otherwise(F.lit(NO_KEYWORD))
    return F.when(description.isNull(), F.lit(NO_DESCRIPTION)).otherwise(matched)


def product_categories(clean: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each distinct description of the cleaned lines (null included) with its category."""
    descs = clean.select("description").distinct()
    return descs.select("description", category_of(F.col("description"), keywords).alias("product_category"))


def dim_product(clean: DataFrame, keywords: DataFrame, load_ts=None) -> DataFrame:
    """One row per stripped stock code with its first-seen description and category.

    The description is the one on the code's line with the smallest
    ``source_order`` (an empty text counts as null, and a null stays even if
    later lines have one).  ``min_by`` aggregates partially before the
    shuffle, so a hot code costs one row per map task.
    """
    lines = star_lines(clean)
    firsts = lines.groupBy("stock_code").agg(
        F.min_by(F.nullif(F.col("description"), F.lit("")), F.col("source_order")).alias(
            "description"
        )
    )
    categorized = firsts.withColumn("product_category", category_of(F.col("description"), keywords))
    # One row per product, saved once: the numbering reads it three times.
    keyed = number_rows(checkpointed(categorized), ["stock_code"], "product_key")
    ts = load_time(load_ts)
    return conform(keyed.withColumns({"created_at": ts, "updated_at": ts}), DIM_PRODUCT)


# ---------------------------------------------------------------------------
# Customer


def customer_first_purchase(clean: DataFrame) -> DataFrame:
    """Each customer's calendar date of their earliest invoice line."""
    return clean.groupBy("customer_id").agg(
        F.to_date(F.min("invoice_date")).alias("first_purchase_date")
    )


def customer_primary_country(clean: DataFrame) -> DataFrame:
    """Each customer's most frequent non-null stripped country, by lines.

    Ties go to the country first in binary order (``mode`` with
    ``deterministic=True``).  Customers without any country are absent.
    """
    lines = star_lines(clean)
    return (
        lines.groupBy("customer_id")
        .agg(F.mode("country", deterministic=True).alias("country"))
        .where(F.col("country").isNotNull())
    )


def customer_segments(clean: DataFrame) -> DataFrame:
    """Each customer's exact lifetime spend and spend segment."""
    spend = clean.groupBy("customer_id").agg(
        F.sum("total_amount").cast(T.DecimalType(38, 3)).alias("total_spend")
    )
    return spend.withColumn("customer_segment", segment_of("total_spend"))


def customer_profile(clean: DataFrame) -> DataFrame:
    """First purchase, primary country and segment in one aggregation per customer."""
    lines = star_lines(clean)
    agg = lines.groupBy("customer_id").agg(
        F.to_date(F.min("invoice_date")).alias("first_purchase_date"),
        F.mode("country", deterministic=True).alias("country"),
        F.sum("total_amount").alias("total_spend"),
    )
    return agg.withColumn("customer_segment", segment_of("total_spend"))


def dim_customer(clean: DataFrame, load_ts=None) -> DataFrame:
    """One row per customer with a primary country; keys follow ``customer_id``."""
    profile = customer_profile(clean).where(F.col("country").isNotNull()).drop("total_spend")
    # One row per customer, saved once: the numbering reads it three times.
    keyed = number_rows(checkpointed(profile), ["customer_id"], "customer_key")
    ts = load_time(load_ts)
    return conform(keyed.withColumns({"created_at": ts, "updated_at": ts}), DIM_CUSTOMER)


def with_unknown_customer(dim: DataFrame) -> DataFrame:
    """``dim_customer`` plus the unknown member: key 0, all attributes null."""
    spark = dim.sparkSession
    unknown = spark.createDataFrame(
        [(0, None, None, None, None, None, None)], DIM_CUSTOMER
    )
    return dim.unionByName(unknown)


def customer_segment_counts(dim: DataFrame) -> DataFrame:
    """Customers of ``dim_customer`` per segment; all four segments, 0 when empty."""
    spark = dim.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)], "customer_segment string, _o int")
    counts = dim.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))
    return (
        names.join(counts, "customer_segment", "left")
        .select("customer_segment", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
    )


# ---------------------------------------------------------------------------
# Date


def dim_date(clean: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last invoice date, inclusive.

    The span is found with one global min/max; the days are generated from
    it, so the work does not grow with the number of lines.
    """
    bounds = clean.agg(
        F.to_date(F.min("invoice_date")).alias("lo"), F.to_date(F.max("invoice_date")).alias("hi")
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return conform(days.select(*calendar_columns("d")), DIM_DATE)
