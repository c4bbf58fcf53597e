"""Parsing of extract lines: every check and every quoting rule."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources import extracts

HEADER = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Made-up extract lines covering each accepted form and each reason for rejection.
LINES = [
    ("pos_0001_20240111.csv", 1, HEADER + b"\r"),
    ("pos_0001_20240111.csv", 2, b"2000000001,123A,CAF\xc9 MUG,6,2024-01-11 09:05:00,1.5,1234567,United Kingdom\r"),
    ("pos_0001_20240111.csv", 3, b'2000000001,55,"SIGN ""HOME, SWEET HOME""",2,1/11/2024 9:05,2.95,1234567.0,France'),
    ("pos_0001_20240111.csv", 4, b""),
    ("pos_0001_20240111.csv", 5, HEADER),
    ("pos_0001_20240111.csv", 6, b"2000000002,77,TOY,12x,2024-01-11 10:00:00,1.00,1,EIRE"),
    ("pos_0001_20240111.csv", 7, b"2000000002,77,TOY,1,1/11/2024 25:61,1.00,1,EIRE"),
    ("pos_0001_20240111.csv", 8, b"2000000002,77,TOY,1,2024-01-11 10:00:00,\xa32.1,1,EIRE"),
    ("pos_0001_20240111.csv", 9, b"2000000002,77,TOY,1,2024-01-11 10:00:00,2.1,N/A,EIRE"),
    ("pos_0001_20240111.csv", 10, b"2000000002,77"),
    ("pos_0001_20240111.csv", 11, b"2000000003,88, padded ,3,2024-01-11 10:00:00,0.001,7,Spain"),
    ("pos_0001_20240111.csv", 12, b"2000000003,88, padded ,3,2024-01-11 10:00:00,0.001,7,Spain"),
    ("pos_0001_20240111.csv", 13, b"2000000005,88,GUEST,3,2024-01-11 10:00:00,1,,Spain"),
    ("pos_0002_20240112.csv", 1, b"2000000003,88, padded ,3,2024-01-11 10:00:00,0.001,7,Spain"),
    ("pos_0002_20240112.csv", 2, b"2000000004,99,X,1,2024-01-12 10:00:00,1.1234,5,Spain"),
    ("pos_0002_20240112.csv", 2, b"2000000004,99,X,1,2024-01-12 10:00:00,1.1234,5,Spain"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, raw binary")


def test_valid_lines_are_typed(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in extracts.ingest_extract_lines(_lines(spark)).collect()}
    assert set(rows) == {
        ("pos_0001_20240111.csv", 2),
        ("pos_0001_20240111.csv", 3),
        ("pos_0001_20240111.csv", 11),
        ("pos_0001_20240111.csv", 12),
        ("pos_0001_20240111.csv", 13),
        ("pos_0002_20240112.csv", 1),
    }
    a = rows[("pos_0001_20240111.csv", 2)]
    assert a["description"] == "CAFÉ MUG" and a["country"] == "United Kingdom"
    assert a["unit_price"] == Decimal("1.500") and a["customer_id"] == 1234567
    b = rows[("pos_0001_20240111.csv", 3)]
    assert b["description"] == 'SIGN "HOME, SWEET HOME"'
    assert b["invoice_date"] == dt.datetime(2024, 1, 11, 9, 5) and b["customer_id"] == 1234567
    c = rows[("pos_0001_20240111.csv", 11)]
    assert c["description"] == " padded " and c["customer_id"] == 7
    assert rows[("pos_0001_20240111.csv", 13)]["customer_id"] is None


def test_bad_lines_carry_first_reason(spark):
    bad = {r["line_no"] if r["file_name"].startswith("pos_0001") else -r["line_no"]: r["reason"]
           for r in extracts.extract_bad_lines(_lines(spark)).collect()}
    assert bad == {6: "quantity", 7: "invoice_date", 8: "unit_price", 9: "customer_id", 10: "field_count", -2: "unit_price"}


def test_a_comma_separates_if_an_even_number_of_quotes_follows(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a",', k=rng.randint(0, 12))) for _ in range(500)] + ['"' * 100_000, '"a",' * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, line string")
    found = dict(df.select("i", extracts._split_fields(F.col("line"))).collect())
    for i, text in enumerate(texts):
        fields, quotes = [""], text.count('"')
        for c in text:
            quotes -= c == '"'
            if c == "," and quotes % 2 == 0:
                fields.append("")
            else:
                fields[-1] += c
        assert found[i] == fields


def test_a_line_of_many_quotes_lands_in_quarantine(spark):
    lines = [("pos_0001_20240111.csv", i, raw) for i, raw in enumerate([b'"' * 100_000, b'"a",' * 50_000, LINES[1][2]])]
    df = spark.createDataFrame(lines, "file_name string, line_no int, raw binary")
    assert sorted((r["line_no"], r["reason"]) for r in extracts.extract_bad_lines(df).collect()) == [
        (0, "field_count"),
        (1, "field_count"),
    ]
    assert extracts.ingest_extract_lines(df).count() == 1


def test_extract_cleaning_keeps_first_copy_by_file_and_line(spark):
    cleaned = cleaning.clean_extract_lines(extracts.ingest_extract_lines(_lines(spark))).collect()
    keys = sorted((r["file_name"], r["line_no"]) for r in cleaned)
    assert keys == [("pos_0001_20240111.csv", 2), ("pos_0001_20240111.csv", 3), ("pos_0001_20240111.csv", 11)]
    padded = [r for r in cleaned if r["line_no"] == 11][0]
    assert padded["description"] == "PADDED" and padded["total_amount"] == Decimal("0.003")
