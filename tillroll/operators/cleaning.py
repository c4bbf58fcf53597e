"""Cleaning of raw invoice lines, with an account of every line removed.

Rules, applied in order; a line is charged to the first one it fails:

1. ``null_customer_id``  - no customer (guest checkout)
2. ``cancelled_orders``  - invoice number starts with upper-case ``C``
3. ``non_product_codes`` - postage, manual and fee codes, as stored
4. ``invalid_quantity``  - quantity null or not above 0
5. ``invalid_price``     - unit price null or not above 0
6. ``duplicates``        - among lines passing 1-5, equal in all eight raw
   columns to a line with a smaller ``source_order``

Rules 1-5 are row-wise filters that Spark pushes into the scan.  Rule 6 first
counts a hash of each line.  Only lines whose hash occurs more than once can
have copies; they are grouped by the eight columns, keeping the smallest
``source_order`` of each group.  All other lines stay where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import div_round
from tillroll.functions.rules import RULES, first_failed_rule, passes_rules
from tillroll.functions.text import clean_description, clean_stock_code
from tillroll.plans.workspace import checkpointed
from tillroll.schemas import AMOUNT, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.lookups import small_lookup

RULE = "rule"
HASH = "_hash"
#: Hashes of repeated lines that may be broadcast: one number each.
MAX_REPEATED_HASHES = 4_000_000


def tag_rules(raw: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rule``: the first of rules 1-5 the line fails, null if it passes."""
    return raw.withColumn(RULE, first_failed_rule(skip))


def passing_lines(raw: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Lines that pass rules 1-5 (a plain filter, pushed down to the scan)."""
    return raw.where(passes_rules(skip))


def maybe_repeated(lines: DataFrame, keys: Sequence[str] = RAW_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """``lines`` in two parts: those that may equal another in ``keys``, and those that equal none.

    Equal lines have equal hashes, nulls included, so a line whose hash
    occurs once has no copy.  Only hashes are counted and shuffled, which takes
    a small part of the memory and disk that whole lines would.  The hashes
    that occur more often are saved, and broadcast unless they are too many.
    """
    hashed = lines.withColumn(HASH, F.xxhash64(*keys))
    counts = hashed.groupBy(HASH).agg(F.count(F.lit(1)).alias("_n"))
    repeated = checkpointed(counts.where(F.col("_n") > 1).select(HASH))
    if repeated.count() <= MAX_REPEATED_HASHES:
        repeated = F.broadcast(repeated)
    return tuple(hashed.join(repeated, HASH, how).select(lines.columns) for how in ("left_semi", "left_anti"))


def first_copies(lines: DataFrame, order_col: str = "source_order", keys=None) -> DataFrame:
    """Rule 6: keep one line per group of equal ``keys``, the one with the smallest ``order_col``.

    Nulls compare equal.  The surviving line of a group is rebuilt from the
    group key and ``min(order_col)``.
    """
    keys = RAW_COLUMNS if keys is None else keys
    repeated, single = maybe_repeated(lines, keys)
    firsts = repeated.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return firsts.unionByName(single.select(*keys, order_col))


def normalize(lines: DataFrame) -> DataFrame:
    """Upper-case the code, strip and upper-case the description, add amounts.

    ``total_amount`` is the exact decimal product of quantity and unit price;
    ``is_return`` is always false for cleaned lines.
    """
    return lines.withColumns(
        {
            "stock_code": clean_stock_code("stock_code"),
            "description": clean_description("description"),
            "total_amount": (F.col("quantity") * F.col("unit_price")).cast(AMOUNT),
            "is_return": F.lit(False),
        }
    )


def clean_lines(raw: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned lines: rules 1-6 in order, then normalisation.

    ``skip`` names rules to leave out (for example ``null_customer_id`` to
    keep guest lines).  Columns follow ``CLEAN_SCHEMA``.
    """
    kept = first_copies(passing_lines(raw.select(RAW_SCHEMA.fieldNames()), skip))
    out = normalize(kept)
    return out.select(CLEAN_SCHEMA.fieldNames())


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every line the cleaning removes, unchanged, with the rule it fails first.

    Lines failing rules 1-5 need no shuffle.  Later copies among the passing
    lines are those whose ``source_order`` lies above the smallest of their
    group of equal lines.
    """
    tagged = tag_rules(raw.select(RAW_SCHEMA.fieldNames()))
    failed = tagged.where(~passes_rules())
    repeated, _ = maybe_repeated(tagged.where(passes_rules()))
    copies = repeated.join(*_first_places(repeated), "left_semi").withColumn(RULE, F.lit("duplicates"))
    return failed.unionByName(copies)


def _first_places(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Groups of equal lines with their first place, and the condition that a line is a later one of a group.

    Groups come from a partial aggregation (a line repeated a billion times is
    one row per task), and only those of more than one line are kept and
    saved.  Few groups are broadcast; many are joined by a shuffle, in which
    the one-row side of a hot group lets the skew handling split its lines
    over many tasks.  No window ever holds a whole group.
    """
    repeated = (
        lines.groupBy(*RAW_COLUMNS)
        .agg(F.min("source_order").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_f_{c}") for c in RAW_COLUMNS], "_first")
    )
    repeated = small_lookup(checkpointed(repeated))
    cond = F.col("source_order") > F.col("_first")
    for c in RAW_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    return repeated, cond


def tag_all_rules(raw: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Every raw line with ``rule``: the first of all six rules it fails, null if it is kept."""
    tagged = tag_rules(raw.select(RAW_SCHEMA.fieldNames()), skip)
    repeated, single = maybe_repeated(tagged.where(F.col(RULE).isNull()))
    found = repeated.join(*_first_places(repeated), "left")
    copies = found.withColumn(RULE, F.when(F.col("_first").isNotNull(), F.lit("duplicates"))).select(tagged.columns)
    return tagged.where(F.col(RULE).isNotNull()).unionByName(single).unionByName(copies)


def cancelled_lines(raw: DataFrame) -> DataFrame:
    """Lines charged to ``cancelled_orders``: a customer, and an upper-case ``C`` invoice."""
    return raw.select(RAW_SCHEMA.fieldNames()).where(
        F.col("customer_id").isNotNull() & F.col("invoice_no").startswith("C")
    )


def return_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with a negative quantity, before any rule, with its signed amount."""
    return raw.select(RAW_SCHEMA.fieldNames()).where(F.col("quantity") < 0).withColumn(
        "return_amount", (F.col("quantity") * F.col("unit_price")).cast(AMOUNT)
    )


# ---------------------------------------------------------------------------
# Cleaning report


def _pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` half away from zero to 2 places; 0 when whole is 0."""
    return F.coalesce(
        div_round(part, whole, scale=2, num_scale=0, den_scale=0, factor=100),
        F.lit(0),
    ).cast(T.DecimalType(5, 2))


def report_from_totals(totals: DataFrame) -> DataFrame:
    """Turn one row of counters into the six-row cleaning report.

    ``totals`` has ``initial_rows``, ``final_rows`` and ``removed_<rule>`` for
    each rule.  Every report row repeats the run totals.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("rule_order"),
                F.lit(name).alias("rule"),
                F.col(f"removed_{name}").cast("bigint").alias("removed"),
            )
            for i, name in enumerate(RULES)
        ]
    )
    initial = F.col("initial_rows").cast("bigint")
    final = F.col("final_rows").cast("bigint")
    return (
        totals.select(F.inline(rows), initial.alias("initial_rows"), final.alias("final_rows"))
        .select(
            F.col("rule_order").cast("int"),
            "rule",
            "removed",
            _pct(F.col("removed"), F.col("initial_rows")).alias("removed_pct"),
            "initial_rows",
            "final_rows",
            (F.col("initial_rows") - F.col("final_rows")).alias("total_removed"),
            _pct(F.col("final_rows"), F.col("initial_rows")).alias("retention_pct"),
        )
    )


def cleaning_totals(raw: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """One row of cleaning counters, found in a single scan.

    Lines failing rules 1-5 collapse into one group per rule during the
    map-side partial aggregation; passing lines group by their eight
    columns, so each group is one kept line and its other members are
    duplicates.
    """
    tagged = tag_rules(raw.select(RAW_SCHEMA.fieldNames()), skip)
    passing = F.col(RULE).isNull()
    keys = [F.when(passing, F.col(c)).alias(c) for c in RAW_COLUMNS]
    groups = tagged.groupBy(F.col(RULE), *keys).agg(F.count(F.lit(1)).alias("n"))
    per_rule = groups.groupBy(RULE).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("groups")
    )
    aggs = [
        F.coalesce(F.sum(F.when(F.col(RULE) == name, F.col("lines"))), F.lit(0)).alias(
            f"removed_{name}"
        )
        for name in RULES[:-1]
    ]
    aggs += [
        F.coalesce(
            F.sum(F.when(F.col(RULE).isNull(), F.col("lines") - F.col("groups"))), F.lit(0)
        ).alias("removed_duplicates"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("initial_rows"),
        F.coalesce(F.sum(F.when(F.col(RULE).isNull(), F.col("groups"))), F.lit(0)).alias(
            "final_rows"
        ),
    ]
    return per_rule.agg(*aggs)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Lines removed per rule with shares of the input, totals and retention."""
    return report_from_totals(cleaning_totals(raw))


def clean_extract_lines(ingested: DataFrame) -> DataFrame:
    """Clean ingested extract lines by the same six rules and normalisation.

    'Earlier' for the duplicates rule means the smaller ``(file_name,
    line_no)``, file name first in binary order, so a repeat inside a file
    or in another file is a duplicate.
    """
    return normalize(kept_extract_lines(ingested)).select(
        "file_name", "line_no", *RAW_COLUMNS, "total_amount", "is_return"
    )


def kept_extract_lines(ingested: DataFrame) -> DataFrame:
    """The ingested extract lines that pass the six rules, with their text as delivered."""
    firsts = passing_lines(ingested).groupBy(*RAW_COLUMNS).agg(
        F.min(F.struct("file_name", "line_no")).alias("_first")
    )
    return firsts.select("_first.file_name", "_first.line_no", *RAW_COLUMNS)
