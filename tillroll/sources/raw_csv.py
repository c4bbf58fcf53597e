"""Reader for the raw invoice export: a Latin-1 CSV file with a header.

The file is read with a fixed all-text schema (never inferred), then typed
with the same column expressions the extract parser uses.  ``source_order``
records each line's position: the scan's file path and split offset plus the
row's index inside its split give an order that follows the file, and rows
are then numbered 1..n in that order without a single-partition sort.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.keys import number_rows
from tillroll.schemas import CSV_HEADER, PRICE, RAW_SCHEMA, conform
from tillroll.sources.extracts import _CUSTOMER, _parse_time

TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in CSV_HEADER])


def read_raw_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Typed raw invoice lines from the CSV file(s) at ``path``; fails if missing.

    Empty unquoted fields are null; padding inside fields is kept.
    ``CustomerID`` may be written as ``17850.0``; ``InvoiceDate`` may be
    ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm``.

    Large files are split over tasks, which a line break inside a quoted field
    makes impossible.  Reading such a file fails, unless ``line_breaks`` is
    set; then each file is read by one task.
    """
    text = (
        spark.read.schema(TEXT_SCHEMA)
        .option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    positioned = text.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    typed = positioned.select(
        "_path",
        "_start",
        "_row",
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").try_cast("int").alias("quantity"),
        _parse_time(F.col("InvoiceDate")).alias("invoice_date"),
        F.col("UnitPrice").try_cast(PRICE).alias("unit_price"),
        F.regexp_extract("CustomerID", _CUSTOMER, 1).try_cast("bigint").alias("customer_id"),
        F.col("Country").alias("country"),
    )
    # One numeric position per split: files in path order, then split offsets.
    # The two sources of paths write a different number of slashes after the scheme.
    listed = [(i, re.sub("^([^:/]+):/+", r"\1:/", path)) for i, path in enumerate(sorted(text.inputFiles()))]
    # Joined by a shuffle, all lines of a file would go to one task.
    files = spark.createDataFrame(listed, "_file bigint, _path string")
    located = typed.withColumn("_path", F.regexp_replace("_path", "^([^:/]+):/+", "$1:/")).join(F.broadcast(files), "_path", "left").withColumn(
        "_pos", F.coalesce("_file", F.lit(-1)) * F.lit(1 << 42) + F.col("_start")
    )
    numbered = number_rows(located, ["_pos", "_row"], "source_order")
    return conform(numbered, RAW_SCHEMA)
