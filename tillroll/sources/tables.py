"""Readers for the input tables, each typed by its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_SCHEMA, conform


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines, typed by the raw schema."""
    return conform(read_table(spark, folder, "invoice_lines"), RAW_SCHEMA)


def country_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_regions").select("country_name", "region")


def category_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_keywords").select("keyword", "category", "priority")


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_lines").select("file_name", "line_no", "raw")
