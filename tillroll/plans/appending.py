"""Add newly delivered lines to a stored star without rebuilding it.

A load writes a new run that extends the one before it.  The run holds only
the new rows of the fact, but all dimensions, since customers who bought again change.
Readers take the newest complete run, so they see its dimensions and the
fact rows of the whole chain together, or those of the run before.

Each load keeps the lines it took, as delivered.  Lines that equal one of
these or one of the first load's raw lines are known, so a file that comes
again adds nothing.  It also keeps totals per customer and country, so that later loads
can bring customers up to date without reading old lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rules import segment_of
from tillroll.operators import cleaning, dimensions, facts
from tillroll.operators.facts import Dimensions
from tillroll.operators.keys import number_rows
from tillroll.operators.star import Star
from tillroll.plans import star_build
from tillroll.plans.workspace import checkpointed
from tillroll.schemas import CLEAN_SCHEMA, DIM_COUNTRY, DIM_CUSTOMER, DIM_PRODUCT, RAW_COLUMNS, conform
from tillroll.sources import fs, snapshots

TAKEN, TOTALS = "taken_lines", "customer_totals"


def _is_same(columns: list[str]) -> F.Column:
    """Whether two rows aliased ``a`` and ``b`` are equal in ``columns``, nulls included."""
    return reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])


def unknown_lines(delivered: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``delivered`` that equal no row of ``known`` in all eight raw columns.

    Only known lines of the delivered period are read.
    """
    # As text, the times don't depend on any time zone.
    ends = [F.min("invoice_date").cast("string"), F.max("invoice_date").cast("string")]
    first, last = [F.lit(x).cast("timestamp_ntz") for x in delivered.agg(*ends).first()]
    known = known.where(F.col("invoice_date").between(first, last))
    return delivered.alias("a").join(known.alias("b"), _is_same(RAW_COLUMNS), "left_anti")


def customer_totals(clean: DataFrame) -> DataFrame:
    """Lines, spend and first purchase of each customer in each country."""
    return dimensions.star_lines(clean).groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("spend"), F.min("invoice_date").alias("first_at")
    )


def _new_members(members: DataFrame, dim: DataFrame, name: str, key: str) -> DataFrame:
    """``members`` that ``dim`` lacks, numbered on from its largest key by ``name``, null last."""
    fresh = members.alias("a").join(dim.alias("b"), _is_same([name]), "left_anti")
    last = dim.agg(F.max(key)).first()[0] or 0
    return number_rows(checkpointed(fresh), [name], key).withColumn(key, F.col(key) + last)


def _customers(old: DataFrame, totals: DataFrame, clean: DataFrame, load_ts) -> DataFrame:
    """``old`` with the customers of ``clean`` brought up to date, or added if a new line has their country."""
    fewest = F.when(F.col("country").isNotNull(), F.struct(-F.col("lines"), "country"))
    buyers = dimensions.star_lines(clean).groupBy("customer_id").agg((F.count("country") > 0).alias("placed"))
    profile = (
        totals.join(buyers, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.to_date(F.min("first_at")).alias("first_purchase_date"),
            F.min_by("country", fewest).alias("country"),
            segment_of(F.sum("spend")).alias("customer_segment"),
            F.first("placed").alias("placed"),
        )
    )
    profile = checkpointed(profile)
    now = dimensions.load_time(load_ts)
    changing = ["first_purchase_date", "country", "customer_segment"]
    both = old.alias("a").join(profile.alias("b"), "customer_id", "left")
    changed = F.col("placed").isNotNull()
    kept = both.select(
        "customer_key",
        "customer_id",
        *[F.when(changed, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in changing],
        "created_at",
        F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    added = _new_members(profile.where("placed"), old, "customer_id", "customer_key")
    return kept.unionByName(conform(added.withColumns({"created_at": now, "updated_at": now}), DIM_CUSTOMER))


def _extended(star: Star, clean: DataFrame, totals: DataFrame, regions: DataFrame, keywords: DataFrame, load_ts) -> dict[str, DataFrame]:
    """The dimensions of ``star`` with the members that ``clean`` adds; old members keep their keys."""
    products = dimensions.dim_product(clean, keywords, load_ts).drop("product_key")
    countries = dimensions.dim_country(clean, regions, load_ts).drop("country_key")
    days = star.dim_date.select(F.col("full_date").cast("timestamp_ntz").alias("invoice_date"))
    return {
        "dim_customer": _customers(star.dim_customer, totals, clean, load_ts),
        "dim_product": star.dim_product.unionByName(
            conform(_new_members(products, star.dim_product, "stock_code", "product_key"), DIM_PRODUCT)
        ),
        "dim_date": dimensions.dim_date(days.unionAll(clean.select("invoice_date"))),
        "dim_country": star.dim_country.unionByName(
            conform(_new_members(countries, star.dim_country, "country_name", "country_key"), DIM_COUNTRY)
        ),
    }


def append_lines(
    spark: SparkSession,
    delivered: DataFrame,
    raw: DataFrame,
    regions: DataFrame,
    keywords: DataFrame,
    base: tuple[str, str],
    root: str,
    load_ts=None,
) -> tuple[str, str]:
    """Append ``delivered``, ingested extract lines, to the newest star under ``root``.

    If ``root`` has none, the star of the run ``base``, built from ``raw``, is the first of
    the chain.  Returns root and id of the run that now is the newest; it is
    an old one if no line is new.  ``unresolved_keys`` in the new run counts
    the lines that lack a key.  Raises ``CheckFailed`` and publishes nothing if
    the stored rows fail a check.
    """
    load_ts = load_ts or star_build.now_utc()
    loads = snapshots.complete_runs(spark, root)
    current = (root, loads[0]) if loads else base
    *appended, first = star_build.run_chain(spark, *current)
    taken = [spark.read.parquet(f"{folder}/{TAKEN}").select(RAW_COLUMNS) for folder in appended]
    known = reduce(DataFrame.unionAll, taken, raw.select(RAW_COLUMNS))
    new = checkpointed(unknown_lines(checkpointed(cleaning.kept_extract_lines(delivered)), known))
    if new.isEmpty():
        return current

    run_id = snapshots.new_run_id()
    folder = snapshots.run_path(root, run_id)
    number_rows(new, ["file_name", "line_no"], "source_order").write.parquet(f"{folder}/{TAKEN}")
    clean = cleaning.normalize(spark.read.parquet(f"{folder}/{TAKEN}")).select(CLEAN_SCHEMA.fieldNames())
    if appended:
        totals = spark.read.parquet(f"{appended[0]}/{TOTALS}")
    else:
        totals = customer_totals(spark.read.parquet(f"{first}/cleaned"))
    sums = [F.sum("lines").alias("lines"), F.sum("spend").alias("spend"), F.min("first_at").alias("first_at")]
    totals.unionByName(customer_totals(clean)).groupBy("customer_id", "country").agg(*sums).write.parquet(f"{folder}/{TOTALS}")

    star = star_build.read_star(spark, *current)
    totals = spark.read.parquet(f"{folder}/{TOTALS}")
    for name, table in _extended(star, clean, totals, regions, keywords, load_ts).items():
        star_build.write_table(table, root, run_id, name)
    dims = Dimensions(*[star_build.read_table(spark, root, run_id, f"dim_{d}") for d in ("customer", "product", "date", "country")])
    last = star.fact_sales.agg(F.max("sales_id")).first()[0] or 0
    star_build.require(star_build.store_fact(spark, clean, dims, root, run_id, load_ts, after=last), run_id)
    facts.unresolved_key_counts(facts.resolve_keys(clean, dims)).write.parquet(f"{folder}/unresolved_keys")
    fs.write_marker(spark, f"{folder}/{star_build.EXTENDS}", snapshots.run_path(*current))
    snapshots.mark_complete(spark, root, run_id)
    return root, run_id
