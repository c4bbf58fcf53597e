"""Parsing of the daily extract files, kept as raw lines of bytes.

Every step is a column expression, so parsing runs in the scan's stage with
no Python in the loop:

* bytes are decoded as Latin-1 (even files really written in UTF-8) and one
  trailing carriage return is dropped;
* blank lines and repeated header lines are skipped;
* fields are split at commas outside double quotes; a quoted field loses
  its quotes and doubled quotes become one; an empty field is null;
* a line is valid with exactly eight fields, an integer quantity, a real
  time as ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm``, a non-negative price
  with at most three decimals, and an empty or integer customer id
  (``1234567.0`` allowed).  Otherwise the first failed check is its reason.

Files delivered twice are identical line for line, so one row is kept per
``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import CSV_HEADER, PRICE

HEADER_LINE = ",".join(CSV_HEADER)
REASONS = ["field_count", "quantity", "invoice_date", "unit_price", "customer_id"]

# Stands for a comma between fields; Latin-1 text can't hold it.
_BETWEEN_FIELDS = "\uE000"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_INTEGER = r"^[+-]?\d+$"
_PRICE = r"^(\d+(\.\d{0,3})?|\.\d{1,3})$"
_CUSTOMER = r"^(\d+)(\.0)?$"


def decoded_line(raw: Column) -> Column:
    """The line's text: Latin-1 decoded, one trailing carriage return removed."""
    return F.regexp_replace(F.decode(raw, "ISO-8859-1"), F.lit("\r\\z"), F.lit(""))


def _split_fields(line: Column) -> Column:
    """The fields of ``line``: cut at commas that an even number of quotes follows.

    The line is cut at its quotes, which takes the same steps however many
    it has.  Every second piece, counted from the end, lies outside quotes.
    """
    unpaired = (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 1
    pieces = F.split(F.when(unpaired, F.concat(F.lit('"'), line)).otherwise(line), '"', -1)
    marked = F.array_join(
        F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", _BETWEEN_FIELDS)).otherwise(p)), '"'
    )
    return F.split(F.when(unpaired, F.substr(marked, F.lit(2))).otherwise(marked), _BETWEEN_FIELDS, -1)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, '^"|"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(field == "", F.lit(None)).otherwise(value)


def _parse_time(text: Column) -> Column:
    """A ``timestamp_ntz`` from either accepted layout; null if not a real time."""
    us = F.format_string(
        "%s-%s-%s %s:%s:00",
        F.regexp_extract(text, _US_TIME, 3),
        F.lpad(F.regexp_extract(text, _US_TIME, 1), 2, "0"),
        F.lpad(F.regexp_extract(text, _US_TIME, 2), 2, "0"),
        F.lpad(F.regexp_extract(text, _US_TIME, 4), 2, "0"),
        F.regexp_extract(text, _US_TIME, 5),
    )
    candidate = F.when(text.rlike(_ISO_TIME), text).when(text.rlike(_US_TIME), us)
    return candidate.try_cast(T.TimestampNTZType())


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Decode, split and check every extract line.

    Returns ``file_name, line_no, line, kind, reason`` plus the eight typed
    columns, where ``kind`` is ``blank``, ``header``, ``valid`` or ``bad``.
    The line is split once into an array of unquoted fields; the checks
    then read array elements.
    """
    split = F.transform(_split_fields(F.col("line")), _unquote)
    base = lines.select("file_name", "line_no", decoded_line(F.col("raw")).alias("line")).withColumn(
        "_f", split
    )
    text = {name: F.get(F.col("_f"), i) for i, name in enumerate(_FIELD_NAMES)}
    fields = F.struct(
        F.size("_f").alias("_n"),
        text["invoice_no"].alias("invoice_no"),
        text["stock_code"].alias("stock_code"),
        text["description"].alias("description"),
        F.when(text["quantity"].rlike(_INTEGER), text["quantity"].try_cast("int")).alias("quantity"),
        _parse_time(text["invoice_date"]).alias("invoice_date"),
        F.when(text["unit_price"].rlike(_PRICE), text["unit_price"].try_cast(PRICE)).alias("unit_price"),
        F.when(
            text["customer_id"].rlike(_CUSTOMER),
            F.regexp_extract(text["customer_id"], _CUSTOMER, 1).try_cast("bigint"),
        ).alias("customer_id"),
        text["country"].alias("country"),
        text["customer_id"].isNull().alias("_no_cust"),
    )
    # A generator is a barrier: filters on the parsed columns stay above it,
    # so the split runs once per line instead of once per reference.
    typed = base.select("file_name", "line_no", "line", F.inline(F.array(fields)))
    reason = (
        F.when(F.col("_n") != 8, F.lit("field_count"))
        .when(F.col("quantity").isNull(), F.lit("quantity"))
        .when(F.col("invoice_date").isNull(), F.lit("invoice_date"))
        .when(F.col("unit_price").isNull(), F.lit("unit_price"))
        .when(F.col("customer_id").isNull() & ~F.col("_no_cust"), F.lit("customer_id"))
    )
    kind = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("line") == HEADER_LINE, F.lit("header"))
        .when(F.col("reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("bad"))
    )
    return typed.withColumn("reason", reason).withColumn("kind", kind).drop("_n", "_no_cust")


_FIELD_NAMES = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

EXTRACT_COLUMNS = [
    "file_name",
    "line_no",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: redelivered copies are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])


def ingest_extract_lines(lines: DataFrame) -> DataFrame:
    """Valid extract lines as typed invoice lines, one per ``(file_name, line_no)``."""
    parsed = parse_extract_lines(distinct_lines(lines))
    return parsed.where(F.col("kind") == "valid").select(EXTRACT_COLUMNS)


def extract_bad_lines(lines: DataFrame) -> DataFrame:
    """Malformed extract lines with the first check each fails."""
    parsed = parse_extract_lines(distinct_lines(lines))
    return parsed.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")


def delivery_day(file_name: Column) -> Column:
    """The delivery day in a ``pos_FFFF_YYYYMMDD.csv`` file name."""
    return F.to_date(F.regexp_extract(file_name, r"_(\d{8})\.csv$", 1), "yyyyMMdd")
