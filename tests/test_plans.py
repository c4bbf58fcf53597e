"""Plan shape: no Python in the loop, filters reach the scan, no single-task windows over lines."""

from tillroll.operators import cleaning, dimensions, facts, keys, reports
from tillroll.plans import queries
from tillroll.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_star_build(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clean = cleaning.clean_lines(tables.invoice_lines(spark, folder))
    dims = facts.Dimensions(
        dimensions.dim_customer(clean),
        dimensions.dim_product(clean, tables.category_keywords(spark, folder)),
        dimensions.dim_date(clean),
        dimensions.dim_country(clean, tables.country_regions(spark, folder)),
    )
    plan = _plan(facts.fact_sales(clean, dims))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_cleaning_filters_reach_the_scan(spark, data_root):
    raw = tables.invoice_lines(spark, f"{data_root}/sf0.001")
    plan = _plan(cleaning.cancelled_lines(raw))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(customer_id)" in pushed and "StringStartsWith(invoice_no,C)" in pushed


def test_profile_reads_only_needed_columns(spark, data_root):
    from tillroll.operators import profiling

    raw = tables.invoice_lines(spark, f"{data_root}/sf0.001")
    plan = _plan(profiling.profile_max_length(raw))
    assert "ReadSchema: struct<description:string>" in plan


def test_reports_read_no_raw_line_once_the_star_is_published(spark, data_root):
    folder = f"{data_root}/sf0.001"
    queries.published_star(spark, folder)
    for report in (queries.monthly_revenue, queries.orphan_counts, queries.unresolved_key_counts):
        assert "invoice_lines" not in _plan(report(spark, folder))


def test_changed_input_gives_a_new_star(spark, data_root, tmp_path):
    for name in queries.STAR_INPUTS:
        tables.read_table(spark, f"{data_root}/sf0.001", name).write.parquet(f"{tmp_path}/{name}.parquet")
    before = queries.monthly_revenue(spark, str(tmp_path)).count()
    extra = tables.read_table(spark, str(tmp_path), "invoice_lines").limit(1).selectExpr(
        "-1L source_order", "'1' invoice_no", "'X' stock_code", "'x' description", "1 quantity",
        "timestamp_ntz'1999-01-01 10:00:00' invoice_date", "cast(1 as decimal(12,3)) unit_price", "1L customer_id", "'France' country"
    )
    extra.write.mode("append").parquet(f"{tmp_path}/invoice_lines.parquet")
    assert queries.monthly_revenue(spark, str(tmp_path)).count() == before + 1


def test_line_windows_are_bucketed(spark):
    df = spark.range(0, 60000).selectExpr("id as source_order")
    numbered = keys.number_rows(df, ["source_order"], "sales_id")
    plan = _plan(numbered)
    assert "hashpartitioning(_bucket" in plan
    assert numbered.select("sales_id").distinct().count() == 60000
