"""Build, store, validate and publish the star in one run.

Layout under a root folder::

    <root>/<run_id>/cleaned            cleaned lines (Parquet)
    <root>/<run_id>/cleaning_report    six-row report
    <root>/<run_id>/dim_customer ...   four dimensions
    <root>/<run_id>/fact_sales         fact, partitioned by month_key
    <root>/<run_id>/_COMPLETE          written last, after the checks pass

Each stage reads back what the previous stage wrote, which cuts the lineage:
a lost executor only recomputes the stage it was in, and the cleaned lines
are computed once even though five builders read them.  Readers take the
newest run with the marker, so they see the five tables of one run together
and never a run that stopped part way.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rules import RULES
from tillroll.operators import cleaning, dimensions, facts, validation
from tillroll.operators.facts import Dimensions
from tillroll.operators.star import Star
from tillroll.schemas import (
    CLEAN_SCHEMA,
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    STAR_TABLES,
    conform,
)
from tillroll.sources import fs, snapshots

SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "dim_country": DIM_COUNTRY,
    "fact_sales": FACT_SALES,
}


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------------------
# Cleaning run


def clean_and_store(spark: SparkSession, raw: DataFrame, root: str, run_id: str) -> DataFrame:
    """Clean ``raw`` into run ``run_id`` and write its cleaning report beside it.

    Duplicates are the lines that pass the other rules less those stored, so
    the report needs one more scan but no second removal of duplicates.
    Returns the report as stored.
    """
    raw = raw.select(CLEAN_SCHEMA.fieldNames()[:9])
    snapshots.write_snapshot(cleaning.clean_lines(raw), root, run_id, "cleaned")
    final = F.lit(snapshots.read_snapshot(spark, root, run_id, "cleaned").count())
    rule = F.col(cleaning.RULE)
    totals = cleaning.tag_rules(raw).agg(
        F.count(F.lit(1)).alias("initial_rows"),
        *[F.count_if(rule == r).alias(f"removed_{r}") for r in RULES[:-1]],
        (F.count_if(rule.isNull()) - final).alias("removed_duplicates"),
        final.alias("final_rows"),
    )
    report = cleaning.report_from_totals(totals)
    report.coalesce(1).write.mode("errorifexists").parquet(f"{snapshots.run_path(root, run_id)}/cleaning_report")
    return stored_report(spark, root, run_id)


def stored_report(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The cleaning report that run ``run_id`` stored."""
    return spark.read.parquet(f"{snapshots.run_path(root, run_id)}/cleaning_report")


def clean_run(spark: SparkSession, raw: DataFrame, root: str) -> str:
    """One cleaning run: snapshot and report under a new run id, then the marker."""
    run_id = snapshots.new_run_id()
    clean_and_store(spark, raw, root, run_id)
    snapshots.mark_complete(spark, root, run_id)
    return run_id


# ---------------------------------------------------------------------------
# Star tables


def write_table(df: DataFrame, root: str, run_id: str, name: str) -> str:
    path = f"{snapshots.run_path(root, run_id)}/{name}"
    if name == "fact_sales":
        (
            df.withColumn("month_key", (F.col("date_key") / 100).cast("int"))
            .sortWithinPartitions("month_key", "date_key", "invoice_no")
            .write.mode("errorifexists")
            .partitionBy("month_key")
            .parquet(path)
        )
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


#: Names, in a run that was appended to another, the folder of that other run.
EXTENDS = "_EXTENDS"


def run_chain(spark: SparkSession, root: str, run_id: str) -> list[str]:
    """Folders of a run and of those it was appended to, newest first."""
    chain = [snapshots.run_path(root, run_id)]
    while fs.exists(spark, f"{chain[-1]}/{EXTENDS}"):
        chain.append(fs.read_text(spark, f"{chain[-1]}/{EXTENDS}"))
    return chain


def read_table(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    """A stored star table, read with its fixed schema (so an empty table reads too).

    The fact of an appended run is made up of the rows of its whole chain.
    """
    from pyspark.sql import types as T

    schema = SCHEMAS[name]
    if name == "fact_sales":
        schema = T.StructType(schema.fields + [T.StructField("month_key", T.IntegerType())])
    folders = run_chain(spark, root, run_id) if name == "fact_sales" else [snapshots.run_path(root, run_id)]
    parts = [spark.read.schema(schema).parquet(f"{folder}/{name}") for folder in folders]
    return conform(reduce(DataFrame.unionAll, parts), SCHEMAS[name])


def read_star(spark: SparkSession, root: str, run_id: str) -> Star:
    return Star(**{name: read_table(spark, root, run_id, name) for name in STAR_TABLES})


def build_dimensions(spark, clean: DataFrame, regions: DataFrame, keywords: DataFrame, load_ts) -> dict[str, DataFrame]:
    return {
        "dim_customer": dimensions.dim_customer(clean, load_ts),
        "dim_product": dimensions.dim_product(clean, keywords, load_ts),
        "dim_date": dimensions.dim_date(clean),
        "dim_country": dimensions.dim_country(clean, regions, load_ts),
    }


def store_dimensions(spark, clean, regions, keywords, root: str, run_id: str, load_ts) -> Dimensions:
    for name, df in build_dimensions(spark, clean, regions, keywords, load_ts).items():
        write_table(df, root, run_id, name)
    return Dimensions(
        read_table(spark, root, run_id, "dim_customer"),
        read_table(spark, root, run_id, "dim_product"),
        read_table(spark, root, run_id, "dim_date"),
        read_table(spark, root, run_id, "dim_country"),
    )


class CheckFailed(RuntimeError):
    """A stored table failed a load check; the run is left unpublished."""


def require(checks: DataFrame, run_id: str) -> None:
    """Raise ``CheckFailed`` unless all ``checks`` of the run passed."""
    failed = checks.where(~F.col("passed")).select("check").collect()
    if failed:
        raise CheckFailed(f"run {run_id} failed checks: {[r['check'] for r in failed]}")


def fact_checks(built_summary: DataFrame, star: Star) -> DataFrame:
    """The load checks: row count, revenue and orphans per foreign key.

    ``built_summary`` is ``validation.fact_summary`` of the fact as built.
    Columns ``check, built_value, stored_value, passed``; values are exact.
    """
    from pyspark.sql import types as T

    money = T.DecimalType(38, 2)
    stored_summary = validation.fact_summary(star.fact_sales)
    rc = validation.row_count_check(built_summary, stored_summary).select(
        F.lit("row_count").alias("check"),
        F.col("built_rows").cast(money).alias("built_value"),
        F.col("stored_rows").cast(money).alias("stored_value"),
        "passed",
    )
    rv = validation.revenue_check(built_summary, stored_summary).select(
        F.lit("revenue").alias("check"),
        F.col("built_revenue").cast(money).alias("built_value"),
        F.col("stored_revenue").cast(money).alias("stored_value"),
        "passed",
    )
    orphans = validation.orphan_counts(star).select(
        F.concat(F.lit("orphans_"), F.regexp_replace("foreign_key", "_key$", "")).alias("check"),
        F.lit(0).cast(money).alias("built_value"),
        F.col("orphans").cast(money).alias("stored_value"),
        "passed",
    )
    return rc.unionByName(rv).unionByName(orphans)


def store_fact(spark, clean: DataFrame, dims: Dimensions, root: str, run_id: str, load_ts, after: int = 0) -> DataFrame:
    """Build and store the fact, then check the stored copy against the build.

    The keyed lines are written to a staging folder of the run first and
    read back, so numbering them (which reads its input for bucket sizes
    and again for the rows) never evaluates the key joins twice.  The built
    row count and revenue are those of the staged lines.  Returns the check
    rows.
    """
    stage = f"{snapshots.run_path(root, run_id)}/_keyed_lines"
    keyed = facts.fact_columns(facts.complete_lines(clean, dims))
    keyed.write.mode("errorifexists").parquet(stage)
    staged = spark.read.schema(keyed.schema).parquet(stage)
    summary = validation.fact_summary(facts.round_money(staged))
    summary = spark.createDataFrame(summary.collect(), summary.schema)  # one row, needed after the stage is gone
    write_table(facts.fact_rows(staged, load_ts, after=after), root, run_id, "fact_sales")
    fs.remove_stage(spark, stage)
    stored = Star(
        dims.customer, dims.product, dims.date, dims.country, read_table(spark, root, run_id, "fact_sales")
    )
    return fact_checks(summary, stored)


def build_star_run(
    spark: SparkSession,
    raw: DataFrame,
    regions: DataFrame,
    keywords: DataFrame,
    root: str,
    load_ts=None,
) -> tuple[str, DataFrame]:
    """Clean, build, store, check and publish one star run.

    Returns (run_id, row counts per stored table and for the cleaned lines).
    Raises ``CheckFailed`` and leaves the run unpublished if a check fails.
    """
    load_ts = load_ts or now_utc()
    run_id = snapshots.new_run_id()
    clean_and_store(spark, raw, root, run_id)
    clean = snapshots.read_snapshot(spark, root, run_id, "cleaned")
    dims = store_dimensions(spark, clean, regions, keywords, root, run_id, load_ts)
    require(store_fact(spark, clean, dims, root, run_id, load_ts), run_id)
    snapshots.mark_complete(spark, root, run_id)
    return run_id, stored_counts(spark, root, run_id)


def stored_counts(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Row counts of the stored tables of a run, and of its cleaned lines."""
    parts = []
    for name in [*STAR_TABLES, "cleaned"]:
        df = (
            snapshots.read_snapshot(spark, root, run_id, "cleaned")
            if name == "cleaned"
            else read_table(spark, root, run_id, name)
        )
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit("cleaned_lines" if name == "cleaned" else name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def latest_star(spark: SparkSession, root: str) -> Star:
    """The star of the newest published run under ``root``."""
    return read_star(spark, root, snapshots.latest_complete_run(spark, root))


#: Raise this whenever a rule of the library changes what a star holds.
RULES_VERSION = 2


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files of the input tables and of the library's rules.

    Files count by name, size and time of change, so no row is read.  After a
    change that leaves all three as they were, build a new run, which readers
    then take.
    """
    import hashlib

    h = hashlib.sha256(str(RULES_VERSION).encode())
    for p in paths:
        h.update(f"{p}|{fs.file_stamps(spark, p)};".encode())
    return h.hexdigest()[:16]
