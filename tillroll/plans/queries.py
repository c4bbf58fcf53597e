"""Named queries over a folder of input tables: each takes ``(spark, folder)``.

``folder`` holds ``invoice_lines``, ``country_regions``, ``category_keywords``
and ``extract_lines`` as Parquet.  Reports read the published star built
from that folder's inputs: the star is built once per version of the inputs
(named by a digest of their rows) and stored in the shared
folder, as a warehouse would keep it, and every report reads those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    cleaning,
    clusters,
    cube,
    dimensions,
    facts,
    forecast,
    profiling,
    reports,
    sequences,
    similar_codes,
    validation,
)
from tillroll.operators.star import Star
from tillroll.plans import star_build
from tillroll.plans.workspace import job_root
from tillroll.sources import snapshots, tables

STAR_INPUTS = ["invoice_lines", "country_regions", "category_keywords"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.invoice_lines(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(_raw(spark, folder))


def star_root(spark: SparkSession, folder: str) -> str:
    """Run folder of the stars built from this version of ``folder``'s inputs."""
    paths = [tables.table_path(folder, t) for t in STAR_INPUTS]
    return job_root(spark, "star", star_build.input_fingerprint(spark, paths))


def _published_run(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Folder and id of the newest published star of these inputs, which is built if there is none."""
    root = star_root(spark, folder)
    if not snapshots.complete_runs(spark, root):
        star_build.build_star_run(
            spark,
            _raw(spark, folder),
            tables.country_regions(spark, folder),
            tables.category_keywords(spark, folder),
            root,
        )
    return root, snapshots.latest_complete_run(spark, root)


def published_star(spark: SparkSession, folder: str) -> Star:
    """The newest published star of these inputs."""
    return star_build.read_star(spark, *_published_run(spark, folder))


def _star_and_lines(spark: SparkSession, folder: str) -> tuple[Star, DataFrame]:
    """A published star and the cleaned lines of the same run."""
    run = _published_run(spark, folder)
    return star_build.read_star(spark, *run), snapshots.read_snapshot(spark, *run, "cleaned")


# ---------------------------------------------------------------------------
# Cleaning


def cleaning_report(spark, folder):
    """The report that the newest cleaning run stored beside its snapshot."""
    root = _ensure_snapshot(spark, folder)
    return star_build.stored_report(spark, root, snapshots.latest_complete_run(spark, root))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the table ``name`` of a new run, published, and read back."""
    root, run_id = job_root(spark, "tables", name), snapshots.new_run_id()
    path = snapshots.write_snapshot(df, root, run_id, name)
    snapshots.mark_complete(spark, root, run_id)
    return spark.read.parquet(path)


def rejected_lines(spark, folder):
    """Store the lines that a cleaning rule rejects, with the rule."""
    return _stored(spark, cleaning.rejected_lines(_raw(spark, folder)), "rejected_lines")


def cancelled_lines(spark, folder):
    """Store the lines of cancelled invoices."""
    return _stored(spark, cleaning.cancelled_lines(_raw(spark, folder)), "cancelled_lines")


def return_lines(spark, folder):
    """Store the lines with a negative quantity."""
    return _stored(spark, cleaning.return_lines(_raw(spark, folder)), "return_lines")


def snapshot_root(spark: SparkSession, folder: str) -> str:
    """Run folder of the cleaned snapshots of this version of ``folder``'s invoice lines."""
    fp = star_build.input_fingerprint(spark, [tables.table_path(folder, "invoice_lines")])
    return job_root(spark, "cleaned", fp)


def warehouse_root(spark: SparkSession, folder: str, part: str) -> str:
    paths = [tables.table_path(folder, t) for t in STAR_INPUTS]
    return job_root(spark, "warehouse", star_build.input_fingerprint(spark, paths), part)


def clean_invoice_lines(spark, folder):
    """Clean into a new snapshot (with its report and marker) and read it back."""
    root = snapshot_root(spark, folder)
    run_id = star_build.clean_run(spark, _raw(spark, folder), root)
    return snapshots.read_snapshot(spark, root, run_id, "cleaned")


def _ensure_snapshot(spark, folder) -> str:
    root = snapshot_root(spark, folder)
    if not snapshots.complete_runs(spark, root):
        star_build.clean_run(spark, _raw(spark, folder), root)
    return root


# ---------------------------------------------------------------------------
# Dimensions


def dim_country(spark, folder):
    return dimensions.dim_country(_clean(spark, folder), tables.country_regions(spark, folder))


def product_categories(spark, folder):
    return dimensions.product_categories(_clean(spark, folder), tables.category_keywords(spark, folder))


def dim_product(spark, folder):
    return dimensions.dim_product(_clean(spark, folder), tables.category_keywords(spark, folder))


def customer_first_purchase(spark, folder):
    return dimensions.customer_first_purchase(_clean(spark, folder))


def customer_primary_country(spark, folder):
    return dimensions.customer_primary_country(_clean(spark, folder))


def customer_segments(spark, folder):
    return dimensions.customer_segments(_clean(spark, folder))


def dim_customer(spark, folder):
    return dimensions.dim_customer(_clean(spark, folder))


def dim_date(spark, folder):
    return dimensions.dim_date(_clean(spark, folder))


def customer_segment_counts(spark, folder):
    return dimensions.customer_segment_counts(published_star(spark, folder).dim_customer)


# ---------------------------------------------------------------------------
# Fact


def fact_sales(spark, folder):
    return published_star(spark, folder).fact_sales


def unresolved_key_counts(spark, folder):
    star, clean = _star_and_lines(spark, folder)
    return facts.unresolved_key_counts(facts.resolve_keys(clean, star.dimensions()))


def fact_sales_unknown_customer(spark, folder):
    """The fact with guest lines under key 0, and a stored customer dimension that has this key."""
    dims = published_star(spark, folder).dimensions()
    dims.customer = _stored(spark, dimensions.with_unknown_customer(dims.customer), "dim_customer_with_unknown")
    lines = cleaning.clean_lines(_raw(spark, folder), skip=("null_customer_id",))
    return facts.fact_sales_unknown_customer(lines, dims)


# ---------------------------------------------------------------------------
# Validation


def table_row_counts(spark, folder):
    return validation.table_row_counts(published_star(spark, folder))


def fact_totals(spark, folder):
    return validation.fact_totals(published_star(spark, folder).fact_sales)


def _built_and_stored(spark, folder):
    star, clean = _star_and_lines(spark, folder)
    built = facts.round_money(facts.complete_lines(clean, star.dimensions()))
    return built, star.fact_sales


def reconcile_row_count(spark, folder):
    built, stored = _built_and_stored(spark, folder)
    return validation.reconcile_row_count(built, stored)


def reconcile_revenue(spark, folder):
    built, stored = _built_and_stored(spark, folder)
    return validation.reconcile_revenue(built, stored)


def orphan_counts(spark, folder):
    return validation.orphan_counts(published_star(spark, folder))


def orphan_rows(spark, folder):
    return validation.orphan_rows(published_star(spark, folder))


def non_product_leaks(spark, folder):
    return validation.non_product_leaks(published_star(spark, folder).dim_product)


def constraint_violations(spark, folder):
    return validation.constraint_violations(published_star(spark, folder))


def revenue_consistency_check(spark, folder):
    return validation.revenue_consistency_check(published_star(spark, folder))


# ---------------------------------------------------------------------------
# Reports and views


def monthly_revenue(spark, folder):
    return reports.monthly_revenue(published_star(spark, folder))


def top_products(spark, folder):
    return reports.top_products(published_star(spark, folder), 10)


def invoice_detail(spark, folder, invoice_no: str | None = None):
    """One invoice's detail; by default the first invoice of the fact by ``sales_id``."""
    star = published_star(spark, folder)
    if invoice_no is None:
        first = star.fact_sales.orderBy("sales_id").select("invoice_no").limit(1).collect()
        invoice_no = first[0]["invoice_no"] if first else ""
    return reports.invoice_detail(star, invoice_no)


def country_revenue(spark, folder):
    return reports.country_revenue(published_star(spark, folder))


def mom_growth(spark, folder):
    return reports.mom_growth(published_star(spark, folder))


def product_category_rank(spark, folder):
    return reports.product_category_rank(published_star(spark, folder))


def top_products_per_category(spark, folder):
    return reports.top_products_per_category(published_star(spark, folder), 3)


def cumulative_revenue(spark, folder):
    return reports.cumulative_revenue(published_star(spark, folder))


def top_customers_per_segment(spark, folder):
    return reports.top_customers_per_segment(published_star(spark, folder), 5)


def vw_monthly_revenue(spark, folder):
    return reports.register_view("vw_monthly_revenue", published_star(spark, folder))


def vw_product_performance(spark, folder):
    return reports.register_view("vw_product_performance", published_star(spark, folder))


def vw_customer_summary(spark, folder):
    return reports.register_view("vw_customer_summary", published_star(spark, folder))


def vw_country_revenue(spark, folder):
    return reports.register_view("vw_country_revenue", published_star(spark, folder))


def category_monthly_revenue(spark, folder):
    return reports.category_monthly_revenue(published_star(spark, folder))


def price_band_revenue(spark, folder):
    return reports.price_band_revenue(published_star(spark, folder))


def region_category_mix(spark, folder):
    return reports.region_category_mix(published_star(spark, folder))


def country_monthly_revenue(spark, folder):
    return reports.country_monthly_revenue(published_star(spark, folder))


def weekday_revenue(spark, folder):
    return reports.weekday_revenue(published_star(spark, folder))


def customer_cohorts(spark, folder):
    return reports.customer_cohorts(published_star(spark, folder))


def repurchase_interval(spark, folder):
    return reports.repurchase_interval(published_star(spark, folder))


def customer_rfm(spark, folder):
    return reports.customer_rfm(published_star(spark, folder))


def product_return_rate(spark, folder):
    return reports.product_return_rate(published_star(spark, folder), cleaning.return_lines(_raw(spark, folder)))


def revenue_cube(spark, folder):
    """Store daily summaries of the published star and report every level from them."""
    return cube.revenue_cube(_stored(spark, cube.daily_summaries(published_star(spark, folder)), "daily_summaries"))


def next_product_sequences(spark, folder):
    return sequences.next_product_sequences(published_star(spark, folder))


def similar_product_codes(spark, folder):
    return similar_codes.similar_product_codes(published_star(spark, folder).dim_product)


def category_forecast(spark, folder):
    """Store the forecast and its errors on the last four weeks; the forecast."""
    made = _stored(spark, forecast.category_forecast(published_star(spark, folder)), "category_forecast")
    _stored(spark, forecast.forecast_errors(made), "forecast_errors")
    return made


def customer_clusters(spark, folder):
    return clusters.customer_clusters(published_star(spark, folder))


def monthly_revenue_from_raw(spark, folder):
    return reports.monthly_revenue_from_lines(_clean(spark, folder))


# ---------------------------------------------------------------------------
# Profiles


def profile_columns(spark, folder):
    return profiling.profile_columns(_raw(spark, folder))


def profile_head(spark, folder):
    return profiling.profile_head(_raw(spark, folder))


def profile_numeric(spark, folder):
    return profiling.profile_numeric(_raw(spark, folder))


def profile_numeric_approx(spark, folder):
    return profiling.profile_numeric_approx(_raw(spark, folder))


def profile_nulls(spark, folder):
    return profiling.profile_nulls(_raw(spark, folder))


def profile_cardinality(spark, folder):
    return profiling.profile_cardinality(_raw(spark, folder))


def profile_cardinality_approx(spark, folder):
    return profiling.profile_cardinality_approx(_raw(spark, folder))


def profile_top_countries(spark, folder):
    return profiling.profile_top_countries(_raw(spark, folder))


def profile_top_share(spark, folder):
    return profiling.profile_top_share(_raw(spark, folder))


def profile_anomalies(spark, folder):
    return profiling.profile_anomalies(_raw(spark, folder))


def profile_duplicates(spark, folder):
    return profiling.profile_duplicates(_raw(spark, folder))


def profile_date_range(spark, folder):
    return profiling.profile_date_range(_raw(spark, folder))


def profile_daily_counts(spark, folder):
    return profiling.profile_daily_counts(_raw(spark, folder))


def profile_max_length(spark, folder):
    return profiling.profile_max_length(_raw(spark, folder))


def profile_summary(spark, folder):
    return profiling.profile_summary(_raw(spark, folder))


# ---------------------------------------------------------------------------
# Whole runs


def build_star_run(spark, folder):
    """Build and publish a fresh star run from the folder's inputs; row counts per table."""
    root = star_root(spark, folder)
    _, counts = star_build.build_star_run(
        spark,
        _raw(spark, folder),
        tables.country_regions(spark, folder),
        tables.category_keywords(spark, folder),
        root,
    )
    return counts


def _star_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _raw(spark, folder), tables.country_regions(spark, folder), tables.category_keywords(spark, folder)


def append_extracts_to_star(spark, folder):
    """Append the extract files to the published star, if they have new lines; the fact after the load."""
    from tillroll.plans import appending
    from tillroll.sources import extracts

    run = appending.append_lines(
        spark,
        extracts.ingest_extract_lines(tables.extract_lines(spark, folder)),
        *_star_inputs(spark, folder),
        base=_published_run(spark, folder),
        root=warehouse_root(spark, folder, "star-with-extracts"),
    )
    return star_build.read_table(spark, *run, "fact_sales").drop("created_at")


# ---------------------------------------------------------------------------
# Extract files


def ingest_extract_files(spark, folder):
    from tillroll.sources import extracts

    lines = tables.extract_lines(spark, folder)
    _stored(spark, extracts.extract_bad_lines(lines), "extract_quarantine")
    return _stored(spark, extracts.ingest_extract_lines(lines), "extract_lines")


def extract_bad_lines(spark, folder):
    from tillroll.sources import extracts

    return extracts.extract_bad_lines(tables.extract_lines(spark, folder))


def clean_extract_lines(spark, folder):
    return cleaning.clean_extract_lines(ingest_extract_files(spark, folder))


# ---------------------------------------------------------------------------
# Warehouse loads and exports


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
