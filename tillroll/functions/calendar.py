"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column | str) -> list[Column]:
    """Date-dimension columns for the date ``d``.

    ``week`` is the ISO-8601 week while ``year`` stays the calendar year, so
    2011-01-01 is year 2011, week 52.  ``day_of_week`` counts from Monday = 0.
    Month and day names are the full English names.
    """
    d = F.col(d) if isinstance(d, str) else d
    dow = F.weekday(d)
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]
