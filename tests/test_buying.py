"""Sequences, similar codes, forecasts and clusters against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from tests.compare import duck
from tillroll.operators import clusters, sequences
from tillroll.operators.star import Star
from tillroll.plans import queries, reference_sql

SALES = """WITH {{star}}
SELECT s.customer_key, d.full_date, p.stock_code, p.product_category, k.country_name, s.total_amount FROM sales s
JOIN dim_date d USING (date_key) JOIN dim_country k USING (country_key) JOIN dim_product p USING (product_key)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sold(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder).sql(reference_sql.render(SALES)).fetchall()


def test_sequences_have_all_their_customers(spark):
    rng = random.Random(1)
    codes = {1: "A", 2: "B", 3: "C", 4: None, 5: "D"}
    rows = {(c, rng.randint(1, 9), rng.choice([1, 1, 2, 3, 4, 5])) for c in range(30) for _ in range(rng.randint(1, 25))}
    fact = spark.createDataFrame([(*r, False) for r in rows] + [(99, 1, 1, True)], "customer_key long, date_key int, product_key long, is_return boolean")
    products = spark.createDataFrame(list(codes.items()), "product_key long, stock_code string")
    found = sequences.next_product_sequences(Star(None, products, None, None, fact), min_share=0.2).collect()

    days = defaultdict(lambda: defaultdict(set))
    for customer, day, product in rows:
        days[customer][day].add(codes[product])
    histories = [[bought for _, bought in sorted(by_day.items())] for by_day in days.values()]
    expected = {}
    for n in range(2, 10):
        for sequence in itertools.product("ABCD", repeat=n) if n == 2 or any(len(s) == n - 1 for s in expected) else ():
            if n > 2 and not (sequence[1:] in expected and sequence[:-1] in expected):
                continue
            buyers = sum(any(all(c in h[i + k] for k, c in enumerate(sequence)) for i in range(len(h) - n + 1)) for h in histories)
            if buyers >= 0.2 * len(histories):
                expected[sequence] = buyers
    assert max(map(len, expected)) > 3
    assert {r[0]: tuple(r)[1:] for r in found} == {" > ".join(s): (len(s), n, n / len(histories)) for s, n in expected.items()}


def test_similar_codes_are_all_found(spark, sold):
    folder, _ = sold
    products = [(r["stock_code"], r["description"]) for r in queries.published_star(spark, folder).dim_product.collect()]
    products = sorted((c, d, {d[i : i + 3] for i in range(max(1, len(d) - 2))}) for c, d in products if c is not None and d)
    expected = {}
    for i, (a, text, pieces) in enumerate(products):
        for b, other, more in products[i + 1 :]:
            both = len(pieces & more)
            if both >= 0.6 * (len(pieces) + len(more) - both):
                expected[a, b] = text, other, both / (len(pieces) + len(more) - both)
    found = queries.similar_product_codes(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 0


def test_forecast_is_made_from_the_past_and_beats_last_month(spark, sold):
    folder, rows = sold
    revenue = defaultdict(int)
    for _, day, _, category, country, amount in rows:
        revenue[category, country, day] += amount
    first, last = min(k[2] for k in revenue), max(k[2] for k in revenue)
    found = queries.category_forecast(spark, folder).collect()
    assert len(found) == 56 * len({k[:2] for k in revenue})
    week, errors = dt.timedelta(7), [0, 0]
    for category, country, day, part, actual, baseline, forecast in found:
        before = last if part == "future" else last - 4 * week
        assert before < day <= before + 4 * week
        assert actual == (None if part == "future" else revenue.get((category, country, day), 0))
        assert baseline == revenue.get((category, country, day - 4 * week), 0)
        while day > before:
            day -= week
        weeks = min(8, ((before - first).days + 1) // 7)
        assert forecast == pytest.approx(float(median(revenue.get((category, country, day - i * week), 0) for i in range(weeks))))
        if part == "test":
            errors[0] += abs(forecast - float(actual))
            errors[1] += abs(baseline - actual)
    assert errors[0] < errors[1]


def test_customers_are_in_the_nearest_of_four_good_clusters(spark, sold):
    folder, rows = sold
    revenue, last = defaultdict(int), {}
    for customer, day, *_, amount in rows:
        revenue[customer] += amount
        last[customer] = max(day, last.get(customer, day))
    star = queries.published_star(spark, folder)
    ids = {r["customer_key"]: r["customer_id"] for r in star.dim_customer.collect()}
    found = queries.customer_clusters(spark, folder).collect()
    latest = max(last.values())
    assert {(r["customer_id"], r["revenue"], r["days_since_order"]) for r in found} == {
        (ids[c], revenue[c], (latest - last[c]).days) for c in revenue
    }
    points = np.log1p(np.array([[r["days_since_order"], r["orders"], float(r["revenue"])] for r in found]))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = np.array([r["cluster"] for r in found])
    centres = np.array([points[own == i].mean(axis=0) for i in range(1, 5)])
    far = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (far.argmin(axis=1) + 1 != own).mean() <= 0.001
    rng = np.random.default_rng(5)
    for _ in range(30):
        other = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(40):
            side = ((points[:, None] - other) ** 2).sum(axis=2).argmin(axis=1)
            other = np.array([points[side == i].mean(axis=0) if (side == i).any() else other[i] for i in range(4)])
        assert far.min(axis=1).sum() <= 1.1 * ((points[:, None] - other) ** 2).sum(axis=2).min(axis=1).sum()
    means = [np.mean([float(r["revenue"]) for r in found if r["cluster"] == i]) for i in range(1, 5)]
    assert means == sorted(means, reverse=True)
    assert sorted(found) == sorted(clusters.customer_clusters(star).collect())
