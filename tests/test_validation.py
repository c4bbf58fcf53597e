"""Every check must fail on damaged input and pass on a sound star."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_lines
from tillroll.operators import cleaning, validation
from tillroll.operators.star import Star
from tillroll.plans import star_build
from tillroll.sources import snapshots, tables


@pytest.fixture(scope="module")
def stored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="star-")
    run, counts = star_build.build_star_run(
        spark, edge_lines(spark), tables.country_regions(spark, folder), tables.category_keywords(spark, folder), root
    )
    return root, run, {r["table_name"]: r["row_count"] for r in counts.collect()}


def test_run_counts_and_publication(spark, stored):
    root, run, counts = stored
    assert counts == {
        "dim_customer": 5, "dim_product": 7, "dim_date": 62, "dim_country": 6, "fact_sales": 9, "cleaned_lines": 9,
    }
    assert snapshots.latest_complete_run(spark, root) == run


def _star(spark, stored):
    root, run, _ = stored
    return star_build.read_star(spark, root, run)


def test_sound_star_passes(spark, stored):
    star = _star(spark, stored)
    assert all(r["passed"] for r in validation.orphan_counts(star).collect())
    assert validation.orphan_rows(star).count() == 0
    assert validation.constraint_violations(star).count() == 0
    assert all(r["passed"] for r in validation.revenue_consistency_check(star).collect())
    assert validation.reconcile_row_count(star.fact_sales, star.fact_sales).first()["passed"]


def test_removed_dimension_row_is_an_orphan(spark, stored):
    star = _star(spark, stored)
    damaged = Star(star.dim_customer.where("customer_id <> 1"), star.dim_product, star.dim_date, star.dim_country, star.fact_sales)
    counts = {r["foreign_key"]: (r["orphans"], r["passed"]) for r in validation.orphan_counts(damaged).collect()}
    assert counts["customer_key"] == (3, False) and counts["product_key"] == (0, True)
    assert validation.orphan_rows(damaged).count() == 3
    assert not all(r["passed"] for r in validation.revenue_consistency_check(
        Star(star.dim_customer, star.dim_product.where("stock_code <> '40'"), star.dim_date, star.dim_country, star.fact_sales)
    ).collect())


def test_missing_stored_row_and_changed_revenue_fail(spark, stored):
    star = _star(spark, stored)
    fact = star.fact_sales
    assert not validation.reconcile_row_count(fact, fact.where("sales_id <> 1")).first()["passed"]
    bumped = fact.withColumn(
        "total_amount", F.when(F.col("sales_id") == 1, F.col("total_amount") + F.lit(Decimal("1.44"))).otherwise(F.col("total_amount"))
    )
    result = validation.reconcile_revenue(fact, bumped).first()
    assert not result["passed"] and result["diff_pct"] > 0.01
    assert validation.reconcile_revenue(fact, fact).first()["passed"]


def test_constraint_violations_reported(spark, stored):
    star = _star(spark, stored)
    dup = star.dim_product.unionByName(star.dim_product.limit(1))
    long_code = dup.unionByName(
        star.dim_product.limit(1).withColumn("product_key", F.lit(99).cast("bigint")).withColumn("stock_code", F.lit("X" * 51))
    )
    damaged = Star(star.dim_customer, long_code, star.dim_date, star.dim_country, star.fact_sales)
    found = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in validation.constraint_violations(damaged).collect()}
    assert found == {("dim_product", "product_key", "primary_key"): 2, ("dim_product", "stock_code", "max_length"): 1}


def test_empty_input(spark, data_root):
    folder = f"{data_root}/sf0.001"
    empty = edge_lines(spark).limit(0)
    report = cleaning.cleaning_report(empty).collect()
    assert len(report) == 6 and all(r["removed"] == 0 and r["retention_pct"] == 0 for r in report)
    root = tempfile.mkdtemp(prefix="star-")
    _, counts = star_build.build_star_run(
        spark, empty, tables.country_regions(spark, folder), tables.category_keywords(spark, folder), root
    )
    assert all(r["row_count"] == 0 for r in counts.collect())
    totals = validation.fact_totals(star_build.latest_star(spark, root).fact_sales).first()
    assert totals["revenue"] is None and totals["customers"] == 0


def test_reload_gives_the_same_star(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="star-")
    args = (tables.invoice_lines(spark, folder), tables.country_regions(spark, folder), tables.category_keywords(spark, folder))
    first, _ = star_build.build_star_run(spark, *args, root)
    second, _ = star_build.build_star_run(spark, *args, root)
    diff = validation.star_differences(star_build.read_star(spark, root, first), star_build.read_star(spark, root, second))
    assert all(r["passed"] for r in diff.collect())


def test_two_stars_are_compared_in_one_pass(spark):
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    second = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c")], "k int, v string")
    found = validation.star_differences(Star(*[first] * 5), Star(*[second] * 5))
    assert {(r["rows_first"], r["rows_second"], r["differing_rows"], r["passed"]) for r in found.collect()} == {(3, 4, 3, False)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 5 * 2 * 2  # each table is read to count its rows, and once to compare them
