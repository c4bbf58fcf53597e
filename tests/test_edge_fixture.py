"""The edge fixture: one line per rule and per tricky case, with hand-checked results."""

from decimal import Decimal

import pytest

from tests.fixtures import edge_lines
from tillroll.operators import cleaning, dimensions, facts, reports, validation
from tillroll.operators.star import Star
from tillroll.sources import tables

D = Decimal


@pytest.fixture(scope="module")
def lookups(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return tables.country_regions(spark, folder), tables.category_keywords(spark, folder)


@pytest.fixture(scope="module")
def star(spark, lookups):
    regions, keywords = lookups
    clean = cleaning.clean_lines(edge_lines(spark)).cache()
    dims = facts.Dimensions(
        dimensions.dim_customer(clean),
        dimensions.dim_product(clean, keywords),
        dimensions.dim_date(clean),
        dimensions.dim_country(clean, regions),
    )
    dims = facts.Dimensions(*[d.cache() for d in (dims.customer, dims.product, dims.date, dims.country)])
    fact = facts.fact_sales(clean, dims).cache()
    return Star(dims.customer, dims.product, dims.date, dims.country, fact)


def test_each_rule_removes_one_line(spark):
    report = cleaning.cleaning_report(edge_lines(spark)).orderBy("rule_order").collect()
    assert [r["removed"] for r in report] == [1, 1, 1, 1, 1, 1]
    assert report[0]["final_rows"] == 9 and report[0]["initial_rows"] == 15
    assert report[0]["retention_pct"] == D("60.00")
    assert report[0]["removed_pct"] == D("6.67")


def test_rejected_lines_hold_the_rest(spark):
    rejected = {r["source_order"]: r["rule"] for r in cleaning.rejected_lines(edge_lines(spark)).collect()}
    assert rejected == {
        2: "duplicates",
        11: "null_customer_id",
        12: "cancelled_orders",
        13: "non_product_codes",
        14: "invalid_quantity",
        15: "invalid_price",
    }
    kept = {r["source_order"] for r in cleaning.clean_lines(edge_lines(spark)).collect()}
    assert kept.isdisjoint(rejected) and len(kept | set(rejected)) == 15


def test_cleaned_text(spark):
    rows = {r["source_order"]: r for r in cleaning.clean_lines(edge_lines(spark)).collect()}
    assert rows[1]["description"] == "RED MUG" and rows[3]["stock_code"] == "10A"
    assert rows[8]["stock_code"] == "M"
    assert rows[9]["total_amount"] == D("0.001")


def test_star_sizes_and_revenue(star):
    assert star.fact_sales.count() == 9
    totals = validation.fact_totals(star.fact_sales).first()
    assert totals["revenue"] == D("7199.99") and totals["customers"] == 5
    assert star.dim_product.count() == 7
    assert star.dim_country.count() == 6
    assert star.dim_date.count() == 62
    assert star.fact_sales.select("invoice_no").distinct().count() == 7
    price = star.fact_sales.join(star.dim_product, "product_key").where("stock_code = '50'").first()
    assert price["unit_price"] == D("0.00")


def test_segments_and_countries(star):
    seg = {r["customer_segment"]: r["customers"] for r in dimensions.customer_segment_counts(star.dim_customer).collect()}
    assert seg == {"VIP": 1, "High Value": 1, "Mid Value": 2, "Low Value": 1}
    c3 = star.dim_customer.where("customer_id = 3").first()
    assert c3["country"] == "Austria"
    regions = {r["country_name"]: r["region"] for r in star.dim_country.collect()}
    assert regions["Atlantis"] == "Other" and regions["Unspecified"] == "Unknown"


def test_categories(star):
    cats = {r["stock_code"]: r["product_category"] for r in star.dim_product.collect()}
    assert cats == {
        "10A": "Kitchen & Dining",
        "60": "Kitchen & Dining",
        "20": "Bags & Purses",
        "30": "Home Decor",
        "40": "Uncategorized",
        "M": "General Giftware",
        "50": "General Giftware",
    }
    assert [r["stock_code"] for r in validation.non_product_leaks(star.dim_product).collect()] == ["M"]


def test_monthly_reports(star):
    rows = reports.vw_monthly_revenue(star).collect()
    got = [
        (r["year"], r["month"], r["revenue"], r["orders"], r["prev_month_revenue"], r["mom_change"], r["mom_growth_pct"], r["cumulative_revenue"])
        for r in rows
    ]
    assert got == [
        (2010, 12, D("400.00"), 1, None, None, None, D("400.00")),
        (2011, 1, D("700.00"), 2, D("400.00"), D("300.00"), D("75.00"), D("700.00")),
        (2011, 3, D("6099.99"), 4, D("700.00"), D("5399.99"), D("771.43"), D("6799.99")),
    ]
    aov = [r["avg_order_value"] for r in reports.monthly_revenue(star).collect()]
    assert aov == [D("400.00"), D("350.00"), D("1525.00")]
    cum = reports.cumulative_revenue(star).where("month = 3").first()
    assert cum["revenue"] == D("6100") and cum["cumulative_revenue"] == D("6800")


def test_overall_ranks(star):
    ranks = {r["stock_code"]: r["overall_rank"] for r in reports.vw_product_performance(star).collect()}
    assert ranks == {"40": 1, "30": 2, "10A": 3, "60": 3, "20": 5, "M": 6, "50": 7}


def test_customer_country_pairs(star):
    assert reports.vw_customer_summary(star).count() == 6
