"""Reports and views over the star.

All reports but ``invoice_detail`` read only fact rows that are not returns,
inner-joined to the dimensions by key.  Money is summed exactly and rounded
half away from zero at the end.  Ranks are SQL ``RANK()`` by revenue
descending; top-k lists break ties by their grain columns.

Global ranks over products or customers use ``rank_rows`` so that no window
runs in a single task; top-k per group uses a plain window with a rank
filter, which Spark limits per group before the shuffle.

``avg_order_value`` has two meanings, as in the warehouse's own views: per
invoice (revenue / orders) in the monthly and country reports, and the mean
line amount in the customer reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import div_round, round_half_up, to_money2
from tillroll.functions.text import strip_space
from tillroll.operators.cleaning import first_copies
from tillroll.operators.keys import in_small_tasks, number_rows, rank_rows
from tillroll.operators.star import Star
from tillroll.plans.workspace import checkpointed
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources.lookups import small_lookup


def sales(star: Star) -> DataFrame:
    """Fact rows that are not returns."""
    return star.fact_sales.where(~F.col("is_return"))


def _monthly_sums(star: Star) -> DataFrame:
    dates = small_lookup(star.dim_date.select("date_key", "year", "month", "month_name"))
    return (
        sales(star)
        .join(dates, "date_key")
        .groupBy("year", "month", "month_name")
        .agg(
            F.sum("total_amount").alias("_sum"),
            F.count_distinct("invoice_no").alias("orders"),
        )
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each month with sales."""
    return _monthly_sums(star).select(
        "year",
        "month",
        "month_name",
        to_money2("_sum").alias("revenue"),
        F.col("orders").cast("bigint"),
        div_round("_sum", "orders").alias("avg_order_value"),
    ).orderBy("year", "month")


def _with_previous(monthly: DataFrame) -> DataFrame:
    # One row per month: the window input is bounded by the calendar.
    w = Window.orderBy("year", "month")
    prev = F.lag("revenue").over(w)
    return monthly.withColumn("prev_month_revenue", prev).withColumns(
        {
            "mom_change": (F.col("revenue") - F.col("prev_month_revenue")).cast(T.DecimalType(38, 2)),
            "mom_growth_pct": div_round(
                F.col("revenue") - F.col("prev_month_revenue"),
                F.col("prev_month_revenue"),
                scale=2,
                num_scale=2,
                den_scale=2,
                factor=100,
            ),
        }
    )


def mom_growth(star: Star) -> DataFrame:
    """Each month against the previous month that had sales, across years and gaps."""
    monthly = _monthly_sums(star).select("year", "month", "month_name", to_money2("_sum").alias("revenue"))
    return (
        _with_previous(monthly)
        .select(
            "year",
            "month",
            "month_name",
            "revenue",
            F.col("prev_month_revenue").cast(T.DecimalType(38, 2)),
            "mom_change",
            "mom_growth_pct",
        )
        .orderBy("year", "month")
    )


def cumulative_revenue(star: Star) -> DataFrame:
    """Monthly revenue in whole pounds with a running total restarting each year."""
    monthly = _monthly_sums(star).select(
        "year", "month", "month_name", round_half_up("_sum", 0).alias("revenue")
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "cumulative_revenue", F.sum("revenue").over(w).cast(T.DecimalType(38, 0))
    ).orderBy("year", "month")


def vw_monthly_revenue(star: Star) -> DataFrame:
    """Monthly view: revenue, orders, change on the previous month, running total per year."""
    monthly = _monthly_sums(star).select(
        "year", "month", "month_name", to_money2("_sum").alias("revenue"), F.col("orders").cast("bigint")
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _with_previous(monthly)
        .withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(T.DecimalType(38, 2)))
        .select(
            "year",
            "month",
            "month_name",
            "revenue",
            "orders",
            F.col("prev_month_revenue").cast(T.DecimalType(38, 2)),
            "mom_change",
            "mom_growth_pct",
            "cumulative_revenue",
        )
        .orderBy("year", "month")
    )


# ---------------------------------------------------------------------------
# Products


def _product_sums(star: Star) -> DataFrame:
    lines = sales(star).select("product_key", "invoice_no", "total_amount", "quantity", "unit_price")
    # Nearly every line is the only one of its product and invoice, so a task holds most of its lines.
    lines = in_small_tasks(lines, lines.count(), "product_key", "invoice_no")
    per_key = lines.groupBy("product_key").agg(
        F.sum("total_amount").alias("_sum"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_distinct("invoice_no").cast("bigint").alias("orders"),
        F.sum("unit_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
    )
    prods = star.dim_product.select("product_key", "stock_code", "description", "product_category")
    return per_key.join(prods, "product_key")


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; equal revenue by smaller code, null last."""
    return (
        _product_sums(star)
        .select(
            "stock_code",
            "product_category",
            "description",
            "orders",
            "units_sold",
            to_money2("_sum").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), F.col("stock_code").asc_nulls_last())
        .limit(n)
    )


def product_category_rank(star: Star) -> DataFrame:
    """Every product ranked within its category by revenue in whole pounds."""
    sums = _product_sums(star).select(
        "stock_code",
        "description",
        "product_category",
        round_half_up("_sum", 0).alias("revenue"),
        "units_sold",
    )
    return rank_rows(checkpointed(sums), "revenue", "category_rank", partition_by=["product_category"])


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """Top ``n`` products of each category by 2-place revenue, ties included."""
    sums = _product_sums(star).select(
        "stock_code",
        "description",
        "product_category",
        to_money2("_sum").alias("revenue"),
        "units_sold",
    )
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc())
    return (
        sums.withColumn("category_rank", F.rank().over(w).cast("bigint"))
        .where(F.col("category_rank") <= n)
        .orderBy("product_category", "category_rank", "stock_code")
    )


def vw_product_performance(star: Star) -> DataFrame:
    """Product view: revenue, units, orders, mean price, ranks in category and overall."""
    sums = _product_sums(star).select(
        "stock_code",
        "description",
        "product_category",
        "_sum",
        to_money2("_sum").alias("revenue"),
        "units_sold",
        "orders",
        div_round("_price_sum", "_lines").alias("avg_unit_price"),
    )
    # One row per product, saved once: the two rankings read it six times.
    ranked = rank_rows(checkpointed(sums), "_sum", "category_rank", partition_by=["product_category"])
    ranked = rank_rows(ranked, "_sum", "overall_rank")
    return ranked.select(
        "stock_code",
        "description",
        "product_category",
        "revenue",
        "units_sold",
        "orders",
        "avg_unit_price",
        "category_rank",
        "overall_rank",
    )


# ---------------------------------------------------------------------------
# Countries


def _country_sums(star: Star) -> DataFrame:
    # Collapse lines to invoices first: the two distinct counts then expand
    # invoice-level rows instead of lines.
    per_invoice = sales(star).groupBy("country_key", "invoice_no", "customer_key").agg(
        F.sum("total_amount").alias("_s")
    )
    per_country = per_invoice.groupBy("country_key").agg(
        F.sum("_s").alias("_sum"),
        F.count_distinct("invoice_no").cast("bigint").alias("orders"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
    )
    countries = small_lookup(star.dim_country.select("country_key", "country_name", "region"))
    return per_country.join(countries, "country_key")


def country_revenue(star: Star) -> DataFrame:
    """Revenue, orders and customers per country of sale, with its region."""
    return (
        _country_sums(star)
        .select("country_name", "region", to_money2("_sum").alias("revenue"), "orders", "customers")
        .orderBy(F.col("revenue").desc(), F.col("country_name").asc_nulls_last())
    )


def vw_country_revenue(star: Star) -> DataFrame:
    """Country view: ``country_revenue`` plus revenue per order."""
    return (
        _country_sums(star)
        .select(
            "country_name",
            "region",
            to_money2("_sum").alias("revenue"),
            "orders",
            "customers",
            div_round("_sum", "orders").alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc(), F.col("country_name").asc_nulls_last())
    )


# ---------------------------------------------------------------------------
# Customers


def _customer_country_sums(star: Star) -> DataFrame:
    dates = small_lookup(star.dim_date.select("date_key", "full_date"))
    countries = small_lookup(star.dim_country.select("country_key", "country_name"))
    per_key = (
        sales(star)
        .join(dates, "date_key")
        .groupBy("customer_key", "country_key")
        .agg(
            F.count_distinct("invoice_no").cast("bigint").alias("total_orders"),
            F.sum("total_amount").alias("_sum"),
            F.count(F.lit(1)).alias("_lines"),
            F.min("full_date").alias("first_order_date"),
            F.max("full_date").alias("last_order_date"),
        )
    )
    custs = star.dim_customer.select(
        "customer_key", "customer_id", "customer_segment", "first_purchase_date"
    )
    return per_key.join(custs, "customer_key").join(countries, "country_key")


def top_customers_per_segment(star: Star, n: int = 5) -> DataFrame:
    """Top ``n`` (customer, country of sale) groups of each segment by revenue.

    ``avg_order_value`` here is the mean line amount.  Ties go to the
    smaller ``customer_id``, then ``country_name``.
    """
    sums = _customer_country_sums(star).select(
        "customer_id",
        "customer_segment",
        "country_name",
        "total_orders",
        to_money2("_sum").alias("total_revenue"),
        div_round("_sum", "_lines").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )
    w = Window.partitionBy("customer_segment").orderBy(
        F.col("total_revenue").desc(),
        F.col("customer_id").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    )
    return (
        sums.withColumn("segment_rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("segment_rank") <= n)
        .orderBy("customer_segment", "segment_rank")
    )


def vw_customer_summary(star: Star) -> DataFrame:
    """Customer view per (customer, country of sale): orders, revenue, dates, ranks.

    ``avg_order_value`` is the mean line amount; ``customer_lifespan_days``
    counts calendar days from the first to the last order date.
    """
    sums = _customer_country_sums(star).select(
        "customer_id",
        "customer_segment",
        "first_purchase_date",
        "country_name",
        "total_orders",
        "_sum",
        to_money2("_sum").alias("total_revenue"),
        div_round("_sum", "_lines").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifespan_days"),
    )
    # One row per (customer, country), saved once: the two rankings read it six times.
    ranked = rank_rows(checkpointed(sums), "_sum", "segment_rank", partition_by=["customer_segment"])
    ranked = rank_rows(ranked, "_sum", "overall_rank")
    return ranked.drop("_sum")


# ---------------------------------------------------------------------------
# One invoice


def invoice_detail(star: Star, invoice_no: str) -> DataFrame:
    """One invoice's rows by day, customer and country, returns included."""
    fact = star.fact_sales.where(F.col("invoice_no") == F.lit(invoice_no))
    dates = star.dim_date.select("date_key", "full_date")
    custs = star.dim_customer.select("customer_key", "customer_id")
    countries = star.dim_country.select("country_key", "country_name")
    joined = fact.join(dates, "date_key", "left").join(custs, "customer_key", "left").join(
        countries, "country_key", "left"
    )
    return joined.groupBy("invoice_no", "full_date", "customer_id", "country_name").agg(
        F.sum("quantity").cast("bigint").alias("total_units"),
        to_money2(F.sum("total_amount")).alias("total_revenue"),
    )


# ---------------------------------------------------------------------------
# Trends: category and country by month, customer cohorts, returns


def _month_of_sale(star: Star) -> DataFrame:
    """Sales rows with the calendar year and month of their date key."""
    dates = small_lookup(star.dim_date.select("date_key", "year", "month", "month_name"))
    return sales(star).join(dates, "date_key")


def category_monthly_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders and units per product category and month.

    Lines are first summed per (month, category, invoice), so the distinct
    order count is a count of invoice-level rows; an invoice that spans
    several categories counts once in each.
    """
    prods = small_lookup(star.dim_product.select("product_key", "product_category"))
    per_invoice = (
        _month_of_sale(star)
        .join(prods, "product_key")
        .groupBy("year", "month", "month_name", "product_category", "invoice_no")
        .agg(F.sum("total_amount").alias("_s"), F.sum("quantity").alias("_u"))
    )
    sums = per_invoice.groupBy("year", "month", "month_name", "product_category").agg(
        F.sum("_s").alias("_sum"),
        F.count("invoice_no").cast("bigint").alias("orders"),
        F.sum("_u").cast("bigint").alias("units_sold"),
    )
    return sums.select(
        "year",
        "month",
        "month_name",
        "product_category",
        to_money2("_sum").alias("revenue"),
        "orders",
        "units_sold",
    ).orderBy("year", "month", "product_category")


def region_category_mix(star: Star) -> DataFrame:
    """Revenue per sales region and product category, with the category's share of the region.

    Lines are summed per (country, product) first and then rolled up, so
    the shares come from two small aggregates; ``share_pct`` is the exact
    revenue share rounded half away from zero to 2 places.
    """
    per_pair = sales(star).groupBy("country_key", "product_key").agg(F.sum("total_amount").alias("_s"))
    countries = small_lookup(star.dim_country.select("country_key", "region"))
    prods = small_lookup(star.dim_product.select("product_key", "product_category"))
    mix = (
        per_pair.join(countries, "country_key")
        .join(prods, "product_key")
        .groupBy("region", "product_category")
        .agg(F.sum("_s").alias("_sum"))
    )
    region = Window.partitionBy("region")
    return (
        mix.withColumn("_region_sum", F.sum("_sum").over(region))
        .select(
            "region",
            "product_category",
            to_money2("_sum").alias("revenue"),
            div_round("_sum", "_region_sum", scale=2, num_scale=2, den_scale=2, factor=100).alias("share_pct"),
        )
        .orderBy("region", F.col("revenue").desc(), "product_category")
    )


def country_monthly_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders and distinct customers per country of sale and month."""
    per_invoice = (
        _month_of_sale(star)
        .groupBy("year", "month", "month_name", "country_key", "invoice_no", "customer_key")
        .agg(F.sum("total_amount").alias("_s"))
    )
    sums = per_invoice.groupBy("year", "month", "month_name", "country_key").agg(
        F.sum("_s").alias("_sum"),
        F.count_distinct("invoice_no").cast("bigint").alias("orders"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
    )
    countries = small_lookup(star.dim_country.select("country_key", "country_name", "region"))
    return (
        sums.join(countries, "country_key")
        .select(
            "year",
            "month",
            "month_name",
            "country_name",
            "region",
            to_money2("_sum").alias("revenue"),
            "orders",
            "customers",
        )
        .orderBy("year", "month", F.col("revenue").desc(), F.col("country_name").asc_nulls_last())
    )


def weekday_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders, units and revenue per order for each day of the week.

    Days follow the calendar dimension: Monday is 0 and Saturday and Sunday
    are the weekend.  Lines are summed per (day, invoice) first, so the order
    count is a count of invoice-level rows.
    """
    dates = small_lookup(star.dim_date.select("date_key", "day_of_week", "day_name", "is_weekend"))
    per_invoice = (
        sales(star)
        .join(dates, "date_key")
        .groupBy("day_of_week", "day_name", "is_weekend", "invoice_no")
        .agg(F.sum("total_amount").alias("_s"), F.sum("quantity").alias("_u"))
    )
    sums = per_invoice.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.sum("_s").alias("_sum"),
        F.count("invoice_no").cast("bigint").alias("orders"),
        F.sum("_u").cast("bigint").alias("units_sold"),
    )
    return sums.select(
        "day_of_week",
        "day_name",
        "is_weekend",
        to_money2("_sum").alias("revenue"),
        "orders",
        "units_sold",
        div_round("_sum", "orders").alias("avg_order_value"),
    ).orderBy("day_of_week")


def customer_cohorts(star: Star) -> DataFrame:
    """Customers grouped by the month of their first sale, and how many buy in each later month.

    One row per (cohort month, months since it) with at least one buyer:
    ``customers`` bought in that month, ``cohort_size`` is everyone of the
    cohort and ``retention_pct`` their ratio in percent.  Each customer's
    months come from one aggregation whose partial step keeps one small set
    of months per customer and task, so a customer with a great many lines
    is reduced before the shuffle; the set is bounded by the calendar.
    """
    months = _month_of_sale(star).select(
        "customer_key", (F.col("year") * 12 + F.col("month") - 1).alias("_m")
    )
    per_customer = months.groupBy("customer_key").agg(F.collect_set("_m").alias("_ms"))
    active = per_customer.select(
        F.array_min("_ms").alias("_first"), F.explode("_ms").alias("_m")
    )
    counts = active.groupBy("_first", "_m").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    w = Window.partitionBy("_first")
    out = counts.withColumn("cohort_size", F.max(F.when(F.col("_m") == F.col("_first"), F.col("customers"))).over(w))
    return (
        out.select(
            (F.col("_first") / 12).cast("int").alias("cohort_year"),
            (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
            (F.col("_m") - F.col("_first")).cast("int").alias("months_since_first"),
            "customers",
            "cohort_size",
            div_round("customers", "cohort_size", scale=2, num_scale=0, den_scale=0, factor=100).alias(
                "retention_pct"
            ),
        )
        .orderBy("cohort_year", "cohort_month", "months_since_first")
    )


def repurchase_interval(star: Star) -> DataFrame:
    """Days between a customer's consecutive order dates, summarised per segment.

    ``repeat_customers`` have at least two order dates; ``intervals`` counts
    the gaps, ``mean_days`` is their mean and ``median_days`` their exact
    median (the mean of the two middle gaps for an even count).  A customer
    contributes one row per order date, so the per-customer window is
    bounded by the calendar.  The median comes from a histogram of gap
    lengths per segment (at most one row per day of the span), never from
    the gaps of a segment gathered in one place.
    """
    dates = small_lookup(star.dim_date.select("date_key", "full_date"))
    days = sales(star).select("customer_key", "date_key").distinct().join(dates, "date_key")
    w = Window.partitionBy("customer_key").orderBy("full_date")
    gaps = days.select(
        "customer_key", F.datediff("full_date", F.lag("full_date").over(w)).alias("gap")
    ).where(F.col("gap").isNotNull())
    custs = star.dim_customer.select("customer_key", "customer_segment")
    seg_gaps = gaps.join(custs, "customer_key")
    totals = seg_gaps.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").cast("bigint").alias("repeat_customers"),
        F.count(F.lit(1)).cast("bigint").alias("intervals"),
        F.sum("gap").alias("_days"),
    )
    hist = seg_gaps.groupBy("customer_segment", "gap").agg(F.count(F.lit(1)).alias("_n"))
    cum = Window.partitionBy("customer_segment").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_upto", F.sum("_n").over(cum)).withColumn("_from", F.col("_upto") - F.col("_n") + 1)
    # Positions of the middle gap(s), 1-based: (n+1) div 2 and n div 2 + 1.
    lo_pos = F.floor((F.col("intervals") + 1) / 2)
    hi_pos = F.floor(F.col("intervals") / 2) + 1
    middle = (
        hist.join(totals.select("customer_segment", "intervals"), "customer_segment")
        .groupBy("customer_segment")
        .agg(
            F.max(F.when((F.col("_from") <= lo_pos) & (lo_pos <= F.col("_upto")), F.col("gap"))).alias("_lo"),
            F.max(F.when((F.col("_from") <= hi_pos) & (hi_pos <= F.col("_upto")), F.col("gap"))).alias("_hi"),
        )
    )
    return (
        totals.join(middle, "customer_segment")
        .select(
            "customer_segment",
            "repeat_customers",
            "intervals",
            div_round("_days", "intervals", scale=2, num_scale=0, den_scale=0).alias("mean_days"),
            ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast(T.DecimalType(12, 1)).alias("median_days"),
        )
        .orderBy("customer_segment")
    )


RFM_TILES = 5


def ntile(df: DataFrame, order: list[str], name: str, tiles: int, rows: int) -> DataFrame:
    """Add ``name`` = SQL ``NTILE(tiles)`` over ``order`` (ascending), for ``rows`` rows.

    Rows are numbered 1..n in order by ``number_rows`` (range buckets, no
    single-task window); tile sizes then follow NTILE's rule: the first
    ``n mod tiles`` tiles hold one row more than the rest.  ``order`` must
    identify rows uniquely.
    """
    numbered = number_rows(df, order, "_i")
    q, r = divmod(rows, tiles)
    i = F.col("_i")
    big = r * (q + 1)
    head = F.floor((i - 1) / F.lit(q + 1)) + 1
    tail = F.lit(r) + F.floor((i - 1 - F.lit(big)) / F.lit(max(q, 1))) + 1
    return numbered.withColumn(name, F.when(i <= F.lit(big), head).otherwise(tail).cast("int")).drop("_i")


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1-5 by quintile.

    Recency is the days from the customer's last order date to the last
    order date of all sales; frequency is distinct orders and monetary the
    revenue.  Scores are ``NTILE(5)``: recency ascending by days descending
    (the most recent buyers score 5), frequency and monetary ascending, ties
    broken by ``customer_id``.  The per-customer rows are saved once before
    the three numberings read them.
    """
    dates = small_lookup(star.dim_date.select("date_key", "full_date"))
    per_key = (
        sales(star)
        .join(dates, "date_key")
        .groupBy("customer_key")
        .agg(
            F.max("full_date").alias("last_order_date"),
            F.count_distinct("invoice_no").cast("bigint").alias("frequency"),
            F.sum("total_amount").alias("_sum"),
        )
    )
    custs = star.dim_customer.select("customer_key", "customer_id", "customer_segment")
    rows = per_key.join(custs, "customer_key").select(
        "customer_id",
        "customer_segment",
        "last_order_date",
        "frequency",
        to_money2("_sum").alias("monetary"),
    )
    rows = checkpointed(rows)
    last = rows.agg(F.max("last_order_date").alias("d"), F.count(F.lit(1)).alias("n")).first()
    n = int(last["n"])
    rows = rows.withColumn("recency_days", F.datediff(F.lit(last["d"]), F.col("last_order_date")))
    scored = ntile(rows.withColumn("_neg_recency", -F.col("recency_days")), ["_neg_recency", "customer_id"], "r_score", RFM_TILES, n)
    scored = ntile(scored, ["frequency", "customer_id"], "f_score", RFM_TILES, n)
    scored = ntile(scored, ["monetary", "customer_id"], "m_score", RFM_TILES, n)
    return scored.select(
        "customer_id",
        "customer_segment",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_score"),
    ).orderBy("customer_id")


#: Unit-price bands by their lower bound in pounds.
PRICE_BANDS = {"under 1": 0, "1 to 2": 1, "2 to 5": 2, "5 to 10": 5, "10 to 20": 10, "20 and over": 20}


def price_band_revenue(star: Star) -> DataFrame:
    """Revenue and units sold per unit-price band; a price on a bound is in the higher band.

    All bands are listed; those without sales have zeros.
    """
    reached = [F.when(F.col("unit_price") >= low, F.lit(low)) for low in sorted(PRICE_BANDS.values(), reverse=True)]
    sums = (
        sales(star)
        .groupBy(F.coalesce(*reached).alias("_low"))
        .agg(F.sum("total_amount").alias("_sum"), F.sum("quantity").alias("_units"))
    )
    bands = star.fact_sales.sparkSession.createDataFrame(list(PRICE_BANDS.items()), "price_band string, low int")
    return (
        bands.join(sums, F.col("low") == F.col("_low"), "left")
        .select(
            "price_band",
            F.col("low").cast("decimal(10,2)").alias("price_from"),
            to_money2(F.coalesce("_sum", F.lit(0))).alias("revenue"),
            F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_sold"),
        )
        .orderBy("price_from")
    )


def product_return_rate(star: Star, returns: DataFrame) -> DataFrame:
    """Returned against sold units for every product of the star.

    ``returns`` are raw lines with a negative quantity (the returns table);
    their codes are stripped and upper-cased to match the product
    dimension.  As among the sales, guests and repeated lines don't count.
    Both sides are summed per product before they meet, so the
    join is between two per-product aggregates.  ``return_rate`` is
    returned units over sold units, to four places; null when none sold.
    """
    returned = (
        first_copies(
            returns.where((F.col("quantity") < 0) & F.col("customer_id").isNotNull()),
            keys=[*RAW_COLUMNS, "return_amount"],
        )
        .select(F.upper(strip_space("stock_code")).alias("stock_code"), "quantity", "return_amount")
        .groupBy("stock_code")
        .agg(
            (-F.sum("quantity")).cast("bigint").alias("units_returned"),
            F.count(F.lit(1)).cast("bigint").alias("return_lines"),
            (-F.sum("return_amount")).alias("_ret"),
        )
    )
    sold = sales(star).groupBy("product_key").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    prods = star.dim_product.select("product_key", "stock_code", "description", "product_category")
    per_product = prods.join(sold, "product_key", "left").join(
        returned, prods["stock_code"].eqNullSafe(returned["stock_code"]), "left"
    )
    return per_product.select(
        prods["stock_code"],
        "description",
        "product_category",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("units_returned", F.lit(0)).cast("bigint").alias("units_returned"),
        F.coalesce("return_lines", F.lit(0)).cast("bigint").alias("return_lines"),
        to_money2(F.coalesce("_ret", F.lit(0))).alias("returned_value"),
        div_round(
            F.coalesce("units_returned", F.lit(0)), "units_sold", scale=4, num_scale=0, den_scale=0
        ).alias("return_rate"),
    ).orderBy(F.col("stock_code").asc_nulls_last())


# ---------------------------------------------------------------------------
# From raw lines


def monthly_revenue_from_lines(clean: DataFrame) -> DataFrame:
    """Monthly revenue straight from cleaned lines, each amount rounded to pence first.

    Lines of customers left out of the customer dimension still count.
    """
    lines = clean.where(F.col("invoice_date").isNotNull()).select(
        F.year("invoice_date").alias("year"),
        F.month("invoice_date").alias("month"),
        F.round("total_amount", 2).alias("amount"),
        "invoice_no",
    )
    sums = lines.groupBy("year", "month").agg(
        F.sum("amount").alias("_sum"), F.count_distinct("invoice_no").alias("orders")
    )
    return sums.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        to_money2("_sum").alias("revenue"),
        F.col("orders").cast("bigint"),
        div_round("_sum", "orders").alias("avg_order_value"),
    ).orderBy("year", "month")


VIEWS = {
    "vw_monthly_revenue": vw_monthly_revenue,
    "vw_product_performance": vw_product_performance,
    "vw_customer_summary": vw_customer_summary,
    "vw_country_revenue": vw_country_revenue,
}


def register_view(name: str, star: Star) -> DataFrame:
    """Build one view and register it as a temporary view under ``name``."""
    df = VIEWS[name](star)
    df.createOrReplaceTempView(name)
    return df
