"""The sales fact: cleaned lines keyed by the four dimensions.

Key resolution is four left equi-joins.  Date and country dimensions are
bounded (days of the span, countries of the world) and are broadcast after a
size check.  Customers and products grow with the data, so Spark chooses the
strategy at run time: adaptive execution broadcasts a side that turns out
small and splits skewed partitions (one customer may hold a third of the
lines) when it keeps a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.dimensions import load_time, star_lines
from tillroll.operators.keys import number_rows
from tillroll.plans.workspace import checkpointed
from tillroll.schemas import FACT_SALES, conform
from tillroll.sources.lookups import small_lookup

KEY_COLUMNS = {
    "customer": "customer_key",
    "product": "product_key",
    "date": "date_key",
    "country": "country_key",
}


@dataclass
class Dimensions:
    """The four dimension tables a fact is keyed against."""

    customer: DataFrame
    product: DataFrame
    date: DataFrame
    country: DataFrame


def resolve_keys(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned lines with the four surrogate keys, null where a key does not resolve.

    Customers match by ``customer_id``, products by stripped code, dates by
    the calendar day of ``invoice_date`` and countries by stripped name.
    Codes and countries match null to null.
    """
    lines = star_lines(clean)
    cust = dims.customer.select(F.col("customer_id").alias("_cid"), "customer_key")
    return _other_keys(lines.join(cust, lines["customer_id"] == cust["_cid"], "left").drop("_cid"), dims)


def _other_keys(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """``lines`` with the keys of product, date and country."""
    lines = lines.withColumn("_day", F.to_date("invoice_date"))
    prod = dims.product.select(F.col("stock_code").alias("_code"), "product_key")
    date = small_lookup(dims.date.select(F.col("full_date").alias("_day2"), "date_key"))
    ctry = small_lookup(dims.country.select(F.col("country_name").alias("_cname"), "country_key"))
    out = (
        lines.join(prod, lines["stock_code"].eqNullSafe(prod["_code"]), "left")
        .join(date, lines["_day"] == date["_day2"], "left")
        .join(ctry, lines["country"].eqNullSafe(ctry["_cname"]), "left")
    )
    return out.drop("_code", "_day", "_day2", "_cname")


def unresolved_key_counts(keyed: DataFrame) -> DataFrame:
    """Cleaned lines missing each key, and lines missing any (dropped from the fact)."""
    missing = [F.col(c).isNull() for c in KEY_COLUMNS.values()]
    anyk = missing[0]
    for m in missing[1:]:
        anyk = anyk | m
    aggs = [F.count_if(m).alias(name) for name, m in zip(KEY_COLUMNS, missing)]
    aggs.append(F.count_if(anyk).alias("any"))
    names = list(KEY_COLUMNS) + ["any"]
    totals = keyed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).cast("bigint").alias("lines")) for n in names])
    return totals.select(F.inline(rows))


def round_money(lines: DataFrame) -> DataFrame:
    """``lines`` with money as the fact stores it: 2 places, half away from zero."""
    return lines.withColumns(
        {
            "unit_price": F.round("unit_price", 2).cast(T.DecimalType(10, 2)),
            "total_amount": F.round("total_amount", 2).cast(T.DecimalType(12, 2)),
        }
    )


def fact_rows(
    keyed: DataFrame, load_ts=None, lines: DataFrame | None = None, after: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Fact rows from keyed lines; ``sales_id`` numbers them in ``source_order``, from ``after`` + 1.

    ``lines`` (the cleaned lines the fact is built from) lets the numbering
    find its bucket boundaries with a one-column scan instead of evaluating
    the key joins twice.  Money is rounded once, here, half away from zero
    to 2 places: a price of 0.001 is stored as 0.00.  Columns of the lines
    named in ``keep`` come along.
    """
    numbered = number_rows(keyed, ["source_order"], "sales_id", cuts_from=lines)
    numbered = numbered.withColumn("sales_id", F.col("sales_id") + after)
    schema = T.StructType([*FACT_SALES.fields, *[keyed.schema[c] for c in keep]])
    return conform(
        round_money(numbered).withColumns({"is_return": F.lit(False), "created_at": load_time(load_ts)}), schema
    )


def fact_columns(keyed: DataFrame) -> DataFrame:
    """``source_order`` and the columns of keyed lines that a fact is made of, without the texts of dimensions."""
    return keyed.select("source_order", *[c for c in FACT_SALES.fieldNames() if c in keyed.columns])


def complete_lines(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned lines whose four keys all resolve, with the keys, not yet numbered."""
    return resolve_keys(clean, dims).dropna(subset=list(KEY_COLUMNS.values()))


def fact_sales(clean: DataFrame, dims: Dimensions, load_ts=None) -> DataFrame:
    """One row per cleaned line whose four keys all resolve."""
    return fact_rows(complete_lines(clean, dims), load_ts, lines=clean)


def fact_sales_unknown_customer(lines: DataFrame, dims: Dimensions, load_ts=None) -> DataFrame:
    """Fact rows keeping guests and unmatched customers under ``customer_key`` 0.

    ``lines`` are cleaned without the null-customer rule.  Lines missing a
    product, date or country key are still dropped.  Guest lines, a large
    share under one null key, stay out of the customer join.
    """
    # Saved once: the numbering reads it three times.
    return fact_rows(checkpointed(lines_with_unknown_customer(lines, dims)), load_ts)


def lines_with_unknown_customer(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Lines whose other keys resolve, under ``customer_key`` 0 where the customer doesn't."""
    unknown = F.lit(0).cast("bigint")
    named = resolve_keys(lines.where(F.col("customer_id").isNotNull()), dims)
    guests = _other_keys(star_lines(lines.where(F.col("customer_id").isNull())), dims)
    keyed = named.withColumn("customer_key", F.coalesce("customer_key", unknown)).unionByName(
        guests.withColumn("customer_key", unknown)
    )
    return keyed.dropna(subset=["product_key", "date_key", "country_key"])
