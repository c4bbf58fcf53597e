"""Fixed schemas of the raw, cleaned and star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a raw invoice line, in export order.
RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

PRICE = T.DecimalType(12, 3)
AMOUNT = T.DecimalType(23, 3)
MONEY2 = T.DecimalType(38, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_order", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("total_amount", AMOUNT),
        T.StructField("is_return", T.BooleanType()),
    ]
)

# Header of the raw CSV export and of the daily extract files.
CSV_HEADER = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_purchase_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_key", T.LongType(), False),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

DIM_COUNTRY = T.StructType(
    [
        T.StructField("country_key", T.LongType(), False),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("sales_id", T.LongType(), False),
        T.StructField("invoice_no", T.StringType(), False),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType(), False),
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("country_key", T.LongType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("unit_price", T.DecimalType(10, 2), False),
        T.StructField("total_amount", T.DecimalType(12, 2), False),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STAR_TABLES = ["dim_customer", "dim_product", "dim_date", "dim_country", "fact_sales"]
DIMENSIONS = STAR_TABLES[:4]

# Maximum lengths in characters, as the warehouse declares them.
MAX_LENGTHS = [
    ("dim_product", "stock_code", 50),
    ("dim_product", "description", 500),
    ("dim_product", "product_category", 100),
    ("dim_customer", "country", 100),
    ("dim_customer", "customer_segment", 50),
    ("dim_country", "country_name", 100),
    ("dim_country", "region", 100),
    ("dim_date", "month_name", 20),
    ("dim_date", "day_name", 20),
    ("fact_sales", "invoice_no", 50),
]


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
