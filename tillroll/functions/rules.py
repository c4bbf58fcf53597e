"""Business rules as column expressions: cleaning rules and spend segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six cleaning rules in the order they are applied.  A line is charged to
# the first rule it fails.
RULES = [
    "null_customer_id",
    "cancelled_orders",
    "non_product_codes",
    "invalid_quantity",
    "invalid_price",
    "duplicates",
]

# Stock codes that are not products (postage, manual, carriage, bank charges,
# marketplace fees), matched exactly as stored, before any case change.
NON_PRODUCT_CODES = ["POST", "M", "DOT", "BANK CHARGES", "AMAZONFEE"]

# Lifetime-spend cut-offs, highest first: spend >= cut-off gives the segment.
SEGMENT_CUTOFFS = [(5000, "VIP"), (1000, "High Value"), (200, "Mid Value")]
LOWEST_SEGMENT = "Low Value"
SEGMENTS = [name for _, name in SEGMENT_CUTOFFS] + [LOWEST_SEGMENT]


def rule_failures(codes: list[str] | None = None) -> list[tuple[str, Column]]:
    """The row-wise rules 1-5 as (name, failing-condition) pairs.

    A null invoice number or stock code passes rules 2 and 3; a null
    quantity or price fails rules 4 and 5.
    """
    codes = NON_PRODUCT_CODES if codes is None else codes
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("cancelled_orders", F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))),
        ("non_product_codes", F.coalesce(F.col("stock_code").isin(codes), F.lit(False))),
        ("invalid_quantity", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
        ("invalid_price", ~F.coalesce(F.col("unit_price") > 0, F.lit(False))),
    ]


def first_failed_rule(skip: tuple[str, ...] = (), codes: list[str] | None = None) -> Column:
    """Name of the first of rules 1-5 the line fails, or null when it passes them."""
    expr = None
    for name, failed in rule_failures(codes):
        if name in skip:
            continue
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def passes_rules(skip: tuple[str, ...] = (), codes: list[str] | None = None) -> Column:
    """True when the line passes rules 1-5, as a conjunction Parquet can push down.

    Never null: ``x IS NOT NULL AND x > 0`` is false for a null ``x``.
    """
    codes = NON_PRODUCT_CODES if codes is None else codes
    parts = {
        "null_customer_id": F.col("customer_id").isNotNull(),
        "cancelled_orders": ~F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)),
        "non_product_codes": ~F.coalesce(F.col("stock_code").isin(codes), F.lit(False)),
        "invalid_quantity": F.col("quantity").isNotNull() & (F.col("quantity") > 0),
        "invalid_price": F.col("unit_price").isNotNull() & (F.col("unit_price") > 0),
    }
    expr = F.lit(True)
    for name, cond in parts.items():
        if name not in skip:
            expr = expr & cond
    return expr


def segment_of(spend: Column | str) -> Column:
    """Spend segment for a lifetime spend; exactly 200 is Mid Value."""
    spend = F.col(spend) if isinstance(spend, str) else spend
    expr = None
    for cutoff, name in SEGMENT_CUTOFFS:
        cond = spend >= F.lit(cutoff)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_SEGMENT))
