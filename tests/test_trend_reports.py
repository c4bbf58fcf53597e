"""Repurchase intervals and quintile scores on a small star, against plain Python."""

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal

from tillroll.operators import cleaning, dimensions, facts, reports
from tillroll.operators.star import Star
from tillroll.schemas import RAW_SCHEMA


def _star(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clean = cleaning.clean_lines(raw)
    empty_kw = spark.createDataFrame([], "category string, keyword string, priority int")
    empty_regions = spark.createDataFrame([], "country_name string, region string")
    dims = facts.Dimensions(
        dimensions.dim_customer(clean),
        dimensions.dim_product(clean, empty_kw),
        dimensions.dim_date(clean),
        dimensions.dim_country(clean, empty_regions),
    )
    return Star(dims.customer, dims.product, dims.date, dims.country, facts.fact_sales(clean, dims))


def _rows():
    # Made-up customers with order days chosen to give odd and even gap
    # counts, repeated days (one gap, not two) and one-off buyers.
    start = dt.datetime(2011, 1, 1, 9, 0)
    plan = {
        1: [0, 3, 3, 10],          # two gaps: 3, 7
        2: [0, 1, 2, 4, 8],        # four gaps: 1, 1, 2, 4
        3: [5],                    # no gap
        4: [0, 30, 31],            # two gaps: 30, 1
        5: [2, 9, 20, 21, 40, 41], # five gaps
    }
    price = {1: "3000", 2: "10", 3: "1", 4: "400", 5: "100"}
    rows, order = [], 0
    for cust, days in plan.items():
        for j, d in enumerate(days):
            rows.append((order, f"{cust}{j:03d}", "P1", "ITEM", 2, start + dt.timedelta(days=d), Decimal(price[cust]), cust, "France"))
            order += 1
    return rows, plan


def test_repurchase_interval_matches_python(spark):
    rows, plan = _rows()
    star = _star(spark, rows)
    seg = {r["customer_id"]: r["customer_segment"] for r in star.dim_customer.collect()}
    gaps = defaultdict(list)
    custs = defaultdict(set)
    for cust, days in plan.items():
        ds = sorted(set(days))
        for a, b in zip(ds, ds[1:]):
            gaps[seg[cust]].append(b - a)
            custs[seg[cust]].add(cust)
    got = {r["customer_segment"]: r for r in reports.repurchase_interval(star).collect()}
    assert set(got) == set(gaps)
    for s, g in gaps.items():
        r = got[s]
        assert r["repeat_customers"] == len(custs[s])
        assert r["intervals"] == len(g)
        assert r["median_days"] == Decimal(str(statistics.median(g))).quantize(Decimal("0.1"))
        mean = (Decimal(sum(g)) / len(g)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r["mean_days"] == mean


def test_customer_rfm_scores_follow_ntile(spark):
    rows, plan = _rows()
    star = _star(spark, rows)
    out = {r["customer_id"]: r for r in reports.customer_rfm(star).collect()}
    assert set(out) == set(plan)
    n = len(plan)
    sizes = [n // 5 + (1 if t < n % 5 else 0) for t in range(5)]
    tiles = [t + 1 for t in range(5) for _ in range(sizes[t])]
    by_f = sorted(out, key=lambda c: (out[c]["frequency"], c))
    assert [out[c]["f_score"] for c in by_f] == tiles
    by_r = sorted(out, key=lambda c: (-out[c]["recency_days"], c))
    assert [out[c]["r_score"] for c in by_r] == tiles
    assert all(r["rfm_score"] == f"{r['r_score']}{r['f_score']}{r['m_score']}" for r in out.values())
