"""Checks on a built or stored star.  Each returns a DataFrame; checks carry ``passed``.

Parquet enforces no keys, so key, uniqueness, not-null and length rules are
checked here as aggregations.  Every check is a distributed aggregate or an
anti-join; none brings rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.star import Star
from tillroll.schemas import DIMENSIONS, MAX_LENGTHS

_DIM_OF_KEY = {
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "date_key": "dim_date",
    "country_key": "dim_country",
}


def merge_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames are stacked (each fills only its own columns) and folded with
    ``first(ignorenulls)``: a union and a global aggregate, no join.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def table_row_counts(star: Star) -> DataFrame:
    """Rows per star table and the sum over the four dimensions."""
    tables = star.tables()
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    dims = counts.where(F.col("table_name").isin(DIMENSIONS)).agg(
        F.lit("total_dimensions").alias("table_name"),
        F.sum("row_count").cast("bigint").alias("row_count"),
    )
    return counts.unionByName(dims)


def fact_totals(fact: DataFrame) -> DataFrame:
    """Total revenue (returns included), distinct customers, first and last date key."""
    return fact.agg(
        F.sum("total_amount").cast(T.DecimalType(38, 2)).alias("revenue"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
        F.min("date_key").cast("int").alias("min_date_key"),
        F.max("date_key").cast("int").alias("max_date_key"),
    )


def fact_summary(fact: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``revenue`` (sum of total_amount to 2 places, 0 when empty)."""
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.round(F.coalesce(F.sum("total_amount"), F.lit(0)), 2)
        .cast(T.DecimalType(38, 2))
        .alias("revenue"),
    )


def row_count_check(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two ``fact_summary`` rows by row count."""
    return merge_rows(
        built.select(F.col("rows").alias("built_rows")),
        stored.select(F.col("rows").alias("stored_rows")),
    ).withColumn("passed", F.col("built_rows") == F.col("stored_rows"))


def revenue_check(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two ``fact_summary`` rows by revenue, within 0.01 percent."""
    both = merge_rows(
        built.select(F.col("revenue").alias("built_revenue")),
        stored.select(F.col("revenue").alias("stored_revenue")),
    )
    diff = F.abs(F.col("built_revenue") - F.col("stored_revenue")).cast("double") * 100 / F.col(
        "built_revenue"
    ).cast("double")
    diff = F.when(F.col("built_revenue") == 0, F.lit(None).cast("double")).otherwise(diff)
    return both.withColumn("diff_pct", diff).withColumn(
        "passed",
        F.coalesce(
            F.col("diff_pct") < 0.01,
            (F.col("built_revenue") == 0) & (F.col("stored_revenue") == 0),
        ),
    )


def reconcile_row_count(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Built fact rows against stored fact rows; passes when equal."""
    return row_count_check(fact_summary(built), fact_summary(stored))


def reconcile_revenue(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Built against stored fact revenue; passes within 0.01 percent, or when both are 0."""
    return revenue_check(fact_summary(built), fact_summary(stored))


def _orphan_flags(star: Star) -> DataFrame:
    """Fact rows with one flag per foreign key: true when it has no dimension row."""
    tables = star.tables()
    fact = star.fact_sales
    for key, dim_name in _DIM_OF_KEY.items():
        present = tables[dim_name].select(F.col(key).alias(f"_{key}")).distinct().withColumn(
            f"_has_{key}", F.lit(True)
        )
        fact = fact.join(present, fact[key] == present[f"_{key}"], "left").drop(f"_{key}")
    return fact


def orphan_counts(star: Star) -> DataFrame:
    """Fact rows per foreign key whose value is null or absent from its dimension."""
    flagged = _orphan_flags(star)
    aggs = [F.count_if(F.col(f"_has_{k}").isNull()).cast("bigint").alias(k) for k in _DIM_OF_KEY]
    totals = flagged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("foreign_key"), F.col(k).alias("orphans")) for k in _DIM_OF_KEY])
    return totals.select(F.inline(rows)).withColumn("passed", F.col("orphans") == 0)


def orphan_rows(star: Star) -> DataFrame:
    """Fact rows whose customer is null or has no row in ``dim_customer``."""
    fact = star.fact_sales
    known = star.dim_customer.select("customer_key").where(F.col("customer_key").isNotNull())
    return fact.join(known, "customer_key", "left_anti").select(fact.columns)


def non_product_leaks(dim_product: DataFrame, codes=("POST", "M")) -> DataFrame:
    """Products whose code is exactly a postage or manual code."""
    return dim_product.where(F.col("stock_code").isin(list(codes))).select(
        "product_key", "stock_code", "description"
    )


def _violation(table: str, column: str, rule: str, count: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        count.cast("bigint").alias("violations"),
    )


def _repeats(df: DataFrame, column: str, include_null: bool) -> DataFrame:
    """Rows whose value of ``column`` occurs more than once (nulls counted apart)."""
    base = df.select(column)
    if not include_null:
        base = base.where(F.col(column).isNotNull())
    groups = base.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))


def constraint_violations(star: Star) -> DataFrame:
    """Violations of key, unique, not-null and length rules, one row per broken rule."""
    tables = star.tables()
    pieces: list[DataFrame] = []
    # Primary keys: null or repeated.
    pk = {
        "dim_customer": "customer_key",
        "dim_product": "product_key",
        "dim_date": "date_key",
        "dim_country": "country_key",
        "fact_sales": "sales_id",
    }
    for table, key in pk.items():
        df = tables[table]
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = groups.agg(
            F.coalesce(
                F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)
            ).alias("v")
        )
        pieces.append(bad.select(_violation(table, key, "primary_key", F.col("v")).alias("x")))
    # Unique non-null values.
    for table, col in [("dim_date", "full_date"), ("dim_country", "country_name")]:
        reps = _repeats(tables[table], col, include_null=False)
        pieces.append(reps.select(_violation(table, col, "unique", F.col("v")).alias("x")))
    # Not null.
    not_null = [("dim_date", "full_date")] + [
        ("fact_sales", c)
        for c in ["invoice_no", "product_key", "date_key", "country_key", "quantity", "unit_price", "total_amount"]
    ]
    by_table: dict[str, list[str]] = {}
    for t, c in not_null:
        by_table.setdefault(t, []).append(c)
    lengths: dict[str, list[tuple[str, int]]] = {}
    for t, c, n in MAX_LENGTHS:
        lengths.setdefault(t, []).append((c, n))
    for table in tables:
        structs = [
            _violation(table, c, "not_null", F.count_if(F.col(c).isNull()))
            for c in by_table.get(table, [])
        ] + [
            _violation(table, c, "max_length", F.count_if(F.char_length(c) > n))
            for c, n in lengths.get(table, [])
        ]
        if structs:
            pieces.append(
                tables[table].agg(F.array(*structs).alias("a")).select(F.explode("a").alias("x"))
            )
    out = reduce(DataFrame.unionByName, pieces).select("x.*")
    return out.where(F.col("violations") > 0)


def revenue_consistency_check(star: Star) -> DataFrame:
    """Revenue by month, country and product each adds up to the fact's total."""
    s = star.fact_sales.where(~F.col("is_return"))
    total = s.agg(F.sum("total_amount").alias("_fact"))

    def view(name: str, grouped: DataFrame) -> DataFrame:
        return grouped.agg(
            F.sum("_g").alias("_u"), F.sum(F.round("_g", 2)).alias("_r")
        ).select(F.lit(name).alias("view"), "_u", "_r")

    fact_view = total.select(
        F.lit("fact").alias("view"), F.col("_fact").alias("_u"), F.round("_fact", 2).alias("_r")
    )
    month = view(
        "month",
        s.join(star.dim_date.select("date_key", "year", "month"), "date_key")
        .groupBy("year", "month")
        .agg(F.sum("total_amount").alias("_g")),
    )
    country = view(
        "country",
        s.join(star.dim_country.select("country_key"), "country_key")
        .groupBy("country_key")
        .agg(F.sum("total_amount").alias("_g")),
    )
    product = view(
        "product",
        s.join(star.dim_product.select("product_key"), "product_key")
        .groupBy("product_key")
        .agg(F.sum("total_amount").alias("_g")),
    )
    views = reduce(DataFrame.unionByName, [fact_view, month, country, product])
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    # Four rows: the window over them is trivially small.
    fact_total = F.max(F.when(F.col("view") == "fact", F.coalesce(F.col("_u"), zero))).over(
        Window.partitionBy()
    )
    return views.select(
        "view",
        F.coalesce(F.col("_u"), zero).cast(T.DecimalType(38, 2)).alias("unrounded_total"),
        F.coalesce(F.col("_r"), zero).cast(T.DecimalType(38, 2)).alias("rounded_total"),
        (F.coalesce(F.col("_u"), zero) == fact_total).alias("passed"),
    )


def star_differences(first: Star, second: Star) -> DataFrame:
    """Per table, rows of either star with no identical row in the other.

    Audit times are ignored; repeated rows count with multiplicity.  Rows of
    the first star count up and those of the second down, so both directions
    are found in one comparison.
    """
    audit = {"created_at", "updated_at"}
    parts = []
    for name, a in first.tables().items():
        b = second.tables()[name]
        cols = [c for c in a.columns if c not in audit]
        both = a.select(*cols, F.lit(1).alias("_side")).unionAll(b.select(*cols, F.lit(-1).alias("_side")))
        excess = both.groupBy(*cols).agg(F.sum("_side").alias("_excess"))
        diff = excess.agg(F.coalesce(F.sum(F.abs("_excess")), F.lit(0)).alias("d"))
        ra = a.agg(F.count(F.lit(1)).alias("ra"))
        rb = b.agg(F.count(F.lit(1)).alias("rb"))
        parts.append(
            merge_rows(ra, rb, diff).select(
                F.lit(name).alias("table_name"),
                F.col("ra").cast("bigint").alias("rows_first"),
                F.col("rb").cast("bigint").alias("rows_second"),
                F.col("d").cast("bigint").alias("differing_rows"),
                (F.col("d") == 0).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
