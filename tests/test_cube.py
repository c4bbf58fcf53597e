"""The revenue cube against exact figures for every level."""

import datetime as dt
from itertools import product

from pyspark.sql import functions as F

from tests.compare import duck
from tillroll.operators import cube
from tillroll.plans import queries, reference_sql

SALES = """WITH {{star}}
SELECT d.year, d.month, k.country_name, p.product_category, d.full_date, s.* FROM sales s
JOIN dim_date d USING (date_key) JOIN dim_country k USING (country_key) JOIN dim_product p USING (product_key)"""


def check(found, con, where="true"):
    con.execute(f"CREATE OR REPLACE TEMP TABLE s AS SELECT * FROM all_sales WHERE {where}")
    expected = {}
    parts = {"month": "year, month", "country": "country_name", "category": "product_category"}
    for used in product((True, False), repeat=3):
        names = [n for n, u in zip(parts, used) if u]
        columns = ", ".join(parts[n] if n in names else ", ".join(["NULL"] * (parts[n].count(",") + 1)) for n in parts)
        group = "GROUP BY " + ", ".join(parts[n] for n in names) if names else ""
        rows = con.sql(
            f"SELECT {columns}, sum(total_amount), sum(quantity), count(DISTINCT invoice_no), count(DISTINCT customer_key) FROM s {group}"
        ).fetchall()
        expected |= {("+".join(names) or "all", *r[:4]): r[4:] for r in rows}
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, (revenue, units, orders, customers) in expected.items():
        assert rows[key][:2] == (revenue, units)
        assert abs(rows[key][2] - orders) <= 0.05 * orders and abs(rows[key][3] - customers) <= 0.05 * customers


def test_every_level_and_any_period(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    con.execute(f"CREATE TEMP TABLE all_sales AS {reference_sql.render(SALES)}")
    check(queries.revenue_cube(spark, folder), con)
    summaries = cube.daily_summaries(queries.published_star(spark, folder))
    first, last = dt.date(2023, 3, 15), dt.date(2023, 5, 2)
    check(cube.revenue_cube(summaries, first, last), con, f"full_date BETWEEN '{first}' AND '{last}'")
    assert cube.revenue_cube(summaries.where(F.lit(False))).count() == 0
