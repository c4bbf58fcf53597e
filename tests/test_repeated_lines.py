"""Removal of repeated lines moves only lines that may have copies."""

from pyspark.sql import functions as F

from tillroll.operators import cleaning, profiling
from tillroll.schemas import RAW_SCHEMA, conform


def _lines(spark, n, copies=0):
    """``n`` made-up lines in four partitions; the first ``copies`` of them come again at the end."""
    order = F.col("id")
    number = F.when(order < n, order).otherwise(order - n)
    lines = spark.range(0, n + copies, numPartitions=4).select(
        order.alias("source_order"),
        F.concat(F.lit("5"), number).alias("invoice_no"),
        F.lit("A1").alias("stock_code"),
        F.when(number % 2 == 0, F.lit("box")).alias("description"),
        F.lit(2).alias("quantity"),
        F.lit("2011-05-01 10:00:00").alias("invoice_date"),
        F.lit("1.25").alias("unit_price"),
        F.lit(7).alias("customer_id"),
        F.lit("France").alias("country"),
    )
    return conform(lines, RAW_SCHEMA)


def _orders(df):
    return sorted(r["source_order"] for r in df.select("source_order").collect())


def test_lines_without_copies_stay_in_their_partition(spark):
    clean = cleaning.clean_lines(_lines(spark, 1000)).select("source_order")
    parts = [sorted(r[0] for r in part) for part in clean.rdd.glom().collect() if part]
    assert sorted(parts) == [list(range(i, i + 250)) for i in range(0, 1000, 250)]


def test_only_copies_are_grouped_whether_hashes_are_broadcast_or_not(spark, monkeypatch):
    raw = _lines(spark, 200, copies=60)
    for most in (cleaning.MAX_REPEATED_HASHES, 0):
        monkeypatch.setattr(cleaning, "MAX_REPEATED_HASHES", most)
        repeated, single = cleaning.maybe_repeated(raw)
        assert _orders(repeated) == [*range(60), *range(200, 260)]
        assert _orders(single) == list(range(60, 200))
        assert _orders(cleaning.clean_lines(raw)) == list(range(200))
        assert _orders(cleaning.rejected_lines(raw)) == list(range(200, 260))
        tagged = cleaning.tag_all_rules(raw)
        assert _orders(tagged) == list(range(260))
        assert _orders(tagged.where(F.col("rule") == "duplicates")) == list(range(200, 260))
        assert profiling.profile_duplicates(raw).first()[0] == 60
