"""Guest lines keep their place in the fact under the unknown customer."""

from tests.fixtures import edge_lines
from tillroll.operators import cleaning, dimensions, facts
from tillroll.operators.facts import Dimensions
from tillroll.plans import star_build
from tillroll.sources import snapshots


def test_guests_and_unlisted_customers_get_key_zero(spark):
    guest = (16, "1013", "10A", "RED MUG", 2, edge_lines(spark).first()["invoice_date"], 20, None, "United Kingdom")
    raw = edge_lines(spark).unionByName(
        spark.createDataFrame([guest], "source_order bigint, invoice_no string, stock_code string, description string, "
        "quantity int, invoice_date timestamp, unit_price int, customer_id bigint, country string")
    )
    clean = cleaning.clean_lines(raw)
    customers = dimensions.dim_customer(clean.where("customer_id <> 2"))
    dims = Dimensions(
        dimensions.with_unknown_customer(customers),
        dimensions.dim_product(clean, spark.createDataFrame([], "keyword string, category string, priority int")),
        dimensions.dim_date(clean),
        dimensions.dim_country(clean, spark.createDataFrame([], "country_name string, region string")),
    )
    lines = cleaning.clean_lines(raw, skip=("null_customer_id",))
    fact = facts.fact_sales_unknown_customer(lines, dims)
    zero = {r["invoice_no"] for r in fact.where("customer_key = 0").collect()}
    assert zero == {r["invoice_no"] for r in lines.where("customer_id is null or customer_id = 2").collect()}
    assert "1013" in zero
    assert sorted(r["sales_id"] for r in fact.collect()) == list(range(1, lines.count() + 1))
    assert fact.join(dims.customer, "customer_key", "left_anti").count() == 0


def test_stored_report_equals_the_computed_one(spark, tmp_path):
    for raw in (edge_lines(spark), edge_lines(spark).limit(0)):
        stored = star_build.clean_and_store(spark, raw, str(tmp_path), snapshots.new_run_id())
        assert sorted(stored.collect()) == sorted(cleaning.cleaning_report(raw).collect())
