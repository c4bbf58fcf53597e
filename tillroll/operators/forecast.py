"""Forecast of daily revenue per product category and country of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import sales
from tillroll.operators.star import Star
from tillroll.plans.workspace import checkpointed
from tillroll.sources.lookups import small_lookup

#: Days that are tested, and days that are forecast.
HORIZON = 28
#: Weeks before a forecast from which it is made.
WEEKS = 8


def category_forecast(star: Star) -> DataFrame:
    """Revenue of the last four weeks beside its forecast, and the forecast of the next four.

    The forecast of a day is the median of the same weekday over the eight
    weeks before the period, days without sales included.  The median makes
    the least absolute error, and one large order doesn't move it.  The
    baseline is the revenue of 28 days before.
    """
    dates = small_lookup(star.dim_date.select("date_key", F.col("full_date").alias("day")))
    lines = sales(star).join(dates, "date_key").join(star.dim_product.select("product_key", "product_category"), "product_key")
    lines = lines.join(small_lookup(star.dim_country.select("country_key", "country_name")), "country_key")
    group = ["product_category", "country_name"]
    daily = checkpointed(lines.groupBy(*group, "day").agg(F.sum("total_amount").cast("decimal(38,2)").alias("revenue")))
    first, last = daily.agg(F.min("day").cast("string"), F.max("day").cast("string")).first()
    last_day = F.lit(last).cast("date")
    periods = F.array(
        F.struct(F.lit("test").alias("part"), F.date_sub(last_day, HORIZON).alias("before")),
        F.struct(F.lit("future").alias("part"), last_day.alias("before")),
    )
    day = F.explode(F.sequence(F.date_add("before", 1), F.date_add("before", HORIZON))).alias("day")
    days = daily.select(*group).distinct().select(*group, F.inline(periods)).select(*group, "part", "before", day)

    # Every weekday of a period is made from as many values as weeks have passed, zeros included.
    since = F.floor((F.datediff("before", F.lit(first).cast("date")) + 1) / 7)
    weeks = F.greatest(F.least(since, F.lit(WEEKS)), F.lit(1)).cast("int")
    past = F.sequence(F.lit(1), weeks)
    week_ahead = F.ceil(F.datediff("day", "before") / 7).cast("int")
    # The same weekday, one week before the period, two weeks before it, and so on.
    asked = days.select(*group, "day", weeks.alias("weeks"), F.explode(F.transform(past, lambda w: F.date_sub("day", (w - 1 + week_ahead) * 7))).alias("then"))

    def same(a: str, b: str, on: str) -> F.Column:
        place = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in group]
        return place[0] & place[1] & (F.col(on) == F.col(f"{b}.day"))

    known = asked.alias("a").join(daily.alias("d"), same("a", "d", "a.then"), "left")
    made = known.groupBy(*[f"a.{c}" for c in group], "a.day").agg(
        F.greatest(F.median(F.coalesce("d.revenue", F.lit(0)).cast("double")), F.lit(0.0)).alias("forecast_revenue")
    )
    none = F.lit(0).cast("decimal(38,2)")
    return (
        days.withColumn("earlier", F.date_sub("day", HORIZON))
        .alias("a")
        .join(made.alias("m"), same("a", "m", "a.day"))
        .join(daily.alias("n"), same("a", "n", "a.day"), "left")
        .join(daily.alias("b"), same("a", "b", "a.earlier"), "left")
        .select(
            *[f"a.{c}" for c in group],
            "a.day",
            "a.part",
            F.when(F.col("a.part") == "test", F.coalesce("n.revenue", none)).alias("actual_revenue"),
            F.coalesce("b.revenue", none).alias("baseline_revenue"),
            "m.forecast_revenue",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Summed absolute errors of forecast and baseline over the tested days."""
    actual = F.col("actual_revenue").cast("double")
    return forecast.where("part = 'test'").agg(
        F.sum(F.abs(F.col("forecast_revenue") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline_revenue").cast("double") - actual)).alias("baseline_error"),
    )
