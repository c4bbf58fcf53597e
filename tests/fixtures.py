"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.schemas import RAW_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# Made-up invoice lines, one per edge case: padding, case, keyword order,
# segment cut-offs, country ties, unmapped countries and each cleaning rule.
EDGE_LINES = [
    (1, "1001", "10A", " red mug ", 10, ts("2010-12-31 09:00"), Decimal("20"), 1, "United Kingdom"),
    (2, "1001", "10A", " red mug ", 10, ts("2010-12-31 09:00"), Decimal("20"), 1, "United Kingdom"),
    (3, "1001", "10a", "RED MUG", 10, ts("2010-12-31 09:00"), Decimal("20"), 1, "United Kingdom"),
    (4, "1002", "20", "CHRISTMAS CAKE BAG", 1, ts("2011-01-01 10:00"), Decimal("200"), 2, "France"),
    (5, "1003", "30", "RETRO DESIGN TIN", 5, ts("2011-01-03 11:00"), Decimal("100"), 3, "Germany"),
    (6, "1004", "30", "GARDEN TIN", 5, ts("2011-03-01 12:00"), Decimal("100"), 3, "Austria"),
    (7, "1005", "40", None, 50, ts("2011-03-01 13:00"), Decimal("100"), 4, "Atlantis"),
    (8, "1006", "m", "manual", 1, ts("2011-03-02 08:00"), Decimal("199.99"), 5, "Unspecified"),
    (9, "1006", "50", "PADS", 1, ts("2011-03-02 08:00"), Decimal("0.001"), 5, "Unspecified"),
    (10, "1007", "60", "TEA CUP", 4, ts("2011-03-02 08:30"), Decimal("100"), 1, "United Kingdom"),
    (11, "C1008", "10A", "RED MUG", -1, ts("2011-03-02 09:00"), Decimal("20"), None, "United Kingdom"),
    (12, "C1009", "POST", "POSTAGE", -1, ts("2011-03-02 09:00"), Decimal("18"), 1, "United Kingdom"),
    (13, "1010", "POST", "POSTAGE", 1, ts("2011-03-02 09:00"), Decimal("18"), 1, "United Kingdom"),
    (14, "1011", "20", "CAKE BAG", 0, ts("2011-03-02 09:00"), Decimal("0"), 2, "France"),
    (15, "1012", "20", "CAKE BAG", 1, ts("2011-03-02 09:00"), Decimal("0"), 2, "France"),
]


def edge_lines(spark):
    return spark.createDataFrame(EDGE_LINES, RAW_SCHEMA)


def raw_lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
