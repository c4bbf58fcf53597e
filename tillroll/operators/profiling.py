"""Profiles of the raw invoice lines, before cleaning.

Each profile is one or two global aggregations over the raw table, so the
scan is shared by all the counters a profile needs and only one row (or one
row per column) reaches the driver.  ``source_order`` is never profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import maybe_repeated
from tillroll.operators.keys import quantiles
from tillroll.operators.validation import merge_rows
from tillroll.schemas import RAW_COLUMNS

NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_id"]


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(0.0)).otherwise(part.cast("double") * 100.0 / whole.cast("double"))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Type and non-null count of each raw column, with the row count."""
    types = dict((f.name, f.dataType.simpleString()) for f in raw.schema.fields)
    totals = raw.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{c}") for c in RAW_COLUMNS]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_nn_{c}").cast("bigint").alias("non_null"),
                F.col("_rows").cast("bigint").alias("row_count"),
            )
            for i, c in enumerate(RAW_COLUMNS)
        ]
    )
    return totals.select(F.inline(rows))


def profile_head(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lines with the smallest ``source_order`` (a top-k, not a sort)."""
    return raw.orderBy("source_order").limit(n)


def profile_numeric(raw: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Exact quartiles interpolate between order statistics at q * (count - 1).
    ``exact=False`` uses ``percentile_approx``, whose rank error is at most
    count / ``accuracy``, and needs one scan.
    """
    aggs = []
    for c in NUMERIC_COLUMNS:
        x = F.col(c)
        xd = x.cast("double")
        if exact:
            q = F.array(*[F.lit(v).cast("double") for v in quantiles(raw, c, [0.25, 0.5, 0.75])])
        else:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            (F.sum(x).cast("double") / F.nullif(F.count(x), F.lit(0))).alias(f"{c}__mean"),
            F.stddev_samp(xd).alias(f"{c}__std"),
            F.min(x).cast("double").alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(x).cast("double").alias(f"{c}__max"),
        ]
    totals = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].cast("double").alias("p25"),
                F.col(f"{c}__q")[1].cast("double").alias("p50"),
                F.col(f"{c}__q")[2].cast("double").alias("p75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in NUMERIC_COLUMNS
        ]
    )
    return totals.select(F.inline(rows))


def profile_numeric_approx(raw: DataFrame) -> DataFrame:
    """``profile_numeric`` with approximate quartiles, for very large inputs."""
    return profile_numeric(raw, exact=False)


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Null count per raw column and its share of all rows."""
    totals = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in RAW_COLUMNS],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n_{c}").cast("bigint").alias("nulls"),
                _pct(F.col(f"_n_{c}"), F.col("_rows")).alias("null_pct"),
            )
            for c in RAW_COLUMNS
        ]
    )
    return totals.select(F.inline(rows))


_CARD = [("invoices", "invoice_no"), ("stock_codes", "stock_code"), ("customers", "customer_id"), ("countries", "country")]


def profile_cardinality(raw: DataFrame) -> DataFrame:
    """Distinct non-null invoices, codes, customers and countries, compared as stored.

    Each column is counted by itself and read alone; counting them together
    would send every line once for each column.
    """
    return merge_rows(*[raw.agg(F.count_distinct(c).cast("bigint").alias(name)) for name, c in _CARD])


def profile_cardinality_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same four counts (1% relative standard deviation)."""
    return raw.agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(name) for name, c in _CARD])


def _country_counts(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def profile_top_countries(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most lines; equal counts in binary order of name."""
    return _country_counts(raw).orderBy(F.col("lines").desc(), F.col("country").asc()).limit(n)


def profile_top_share(raw: DataFrame) -> DataFrame:
    """The top country's share of the lines that have a country."""
    counts = _country_counts(raw)
    best = F.min_by(F.struct((-F.col("lines")).alias("neg"), F.col("country").alias("c")), F.struct((-F.col("lines")), F.col("country")))
    agg = counts.agg(best.alias("b"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines_with_country"))
    return agg.select(
        F.col("b.c").alias("top_country"),
        (-F.col("b.neg")).cast("bigint").alias("top_lines"),
        "lines_with_country",
        F.when(
            F.col("lines_with_country") > 0,
            (-F.col("b.neg")).cast("double") * 100.0 / F.col("lines_with_country").cast("double"),
        ).alias("share_pct"),
    )


def _anomaly_counts() -> list[Column]:
    return [
        F.count_if(F.col("quantity") < 0).cast("bigint").alias("negative_quantity"),
        F.count_if(F.col("invoice_no").startswith("C")).cast("bigint").alias("cancelled"),
        F.count_if(F.col("unit_price") <= 0).cast("bigint").alias("non_positive_price"),
    ]


def profile_anomalies(raw: DataFrame) -> DataFrame:
    """Overlapping counts of negative quantities, cancellations and non-positive prices."""
    t = raw.agg(F.count(F.lit(1)).alias("_rows"), *_anomaly_counts())
    return t.select(
        "negative_quantity",
        _pct(F.col("negative_quantity"), F.col("_rows")).alias("negative_quantity_pct"),
        "cancelled",
        _pct(F.col("cancelled"), F.col("_rows")).alias("cancelled_pct"),
        "non_positive_price",
        _pct(F.col("non_positive_price"), F.col("_rows")).alias("non_positive_price_pct"),
    )


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Lines repeating an earlier line in all eight columns (group size - 1, summed)."""
    repeated, _ = maybe_repeated(raw)  # all others are groups of one
    groups = repeated.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_lines"))


def profile_date_range(raw: DataFrame) -> DataFrame:
    """First and last invoice time and the whole days between them, cut down."""
    t = raw.agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
    return t.select(
        "first_date",
        "last_date",
        F.expr("timestampdiff(DAY, first_date, last_date)").cast("bigint").alias("days_elapsed"),
    )


def profile_daily_counts(raw: DataFrame) -> DataFrame:
    """Lines per calendar day that has lines."""
    return (
        raw.where(F.col("invoice_date").isNotNull())
        .groupBy(F.to_date("invoice_date").alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .orderBy("day")
    )


def profile_max_length(raw: DataFrame) -> DataFrame:
    """Length in characters of the longest non-null description."""
    return raw.agg(F.max(F.char_length("description")).cast("int").alias("max_description_length"))


def profile_summary(raw: DataFrame) -> DataFrame:
    """Size, gaps, anomalies, duplicates, cardinalities and time range in one row."""
    simple = raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(RAW_COLUMNS)).cast("int").alias("columns"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customers"),
        F.count_if(F.col("description").isNull()).cast("bigint").alias("null_descriptions"),
        *_anomaly_counts(),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    merged = merge_rows(simple, profile_cardinality(raw), profile_duplicates(raw))
    return merged.select(
        "rows",
        "columns",
        "null_customers",
        "null_descriptions",
        "cancelled",
        "negative_quantity",
        "non_positive_price",
        "duplicate_lines",
        "invoices",
        "stock_codes",
        "customers",
        "countries",
        "first_date",
        "last_date",
    )
