"""Extract lines are appended to the star once, with old keys kept."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillroll.operators import cleaning
from tillroll.plans import appending, queries, star_build
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources import extracts, snapshots, tables


def rounded(value, places="0.01"):
    return value.quantize(Decimal(places), ROUND_HALF_UP)


def continued(old, new):
    """Keys of ``old`` members, and of ``new`` ones in order after them, null last."""
    last = max(old.values(), default=0)
    fresh = sorted(set(new) - set(old), key=lambda x: (x is None, x))
    return old | {x: last + i for i, x in enumerate(fresh, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_sales_are_appended(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    before = queries.published_star(spark, path)
    after = queries.append_extracts_to_star(spark, path)
    ingested = extracts.ingest_extract_lines(tables.extract_lines(spark, path))
    known = {tuple(r) for r in tables.invoice_lines(spark, path).select(RAW_COLUMNS).collect()}
    raw = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in cleaning.kept_extract_lines(ingested).collect()}
    lines = sorted(
        (r for r in cleaning.clean_extract_lines(ingested).collect() if raw[r["file_name"], r["line_no"]] not in known),
        key=lambda r: (r["file_name"], r["line_no"]),
    )
    code = lambda r: r["stock_code"] and r["stock_code"].strip()
    country = lambda r: r["country"] and r["country"].strip()
    products = continued({r["stock_code"]: r["product_key"] for r in before.dim_product.collect()}, map(code, lines))
    countries = continued({r["country_name"]: r["country_key"] for r in before.dim_country.collect()}, map(country, lines))
    buyers = {r["customer_id"] for r in lines if r["country"] is not None}
    customers = continued({r["customer_id"]: r["customer_key"] for r in before.dim_customer.collect()}, buyers)
    expected = [tuple(r)[:-1] for r in before.fact_sales.collect()]
    last = len(expected)
    for r in lines:
        if r["customer_id"] in customers:
            last += 1
            day = int(r["invoice_date"].strftime("%Y%m%d"))
            keys = customers[r["customer_id"]], products[code(r)], day, countries[country(r)]
            money = rounded(r["unit_price"]), rounded(r["total_amount"])
            expected.append((last, r["invoice_no"], *keys, r["quantity"], *money, False))
    assert lines and sorted(map(tuple, after.collect())) == sorted(expected)

    root = queries.warehouse_root(spark, path, "star-with-extracts")
    runs = snapshots.complete_runs(spark, root)
    assert sorted(map(tuple, queries.append_extracts_to_star(spark, path).collect())) == sorted(expected)
    assert snapshots.complete_runs(spark, root) == runs

    # Customers are described by the lines of both sources.
    star = star_build.read_star(spark, root, runs[0])
    spend, first, places = Counter(), {}, defaultdict(Counter)
    for r in [*cleaning.clean_lines(tables.invoice_lines(spark, path)).collect(), *lines]:
        who = r["customer_id"]
        spend[who] += r["total_amount"]
        if r["invoice_date"]:
            first[who] = min(first.get(who, r["invoice_date"]), r["invoice_date"])
        if r["country"] is not None:
            places[who][country(r)] += 1
    segment = lambda s: "VIP" if s >= 5000 else "High Value" if s >= 1000 else "Mid Value" if s >= 200 else "Low Value"
    found = {r["customer_id"]: (r["customer_key"], r["first_purchase_date"], r["country"], r["customer_segment"]) for r in star.dim_customer.collect()}
    assert found == {
        who: (key, first[who].date() if who in first else None, min(places[who], key=lambda c: (-places[who][c], c)), segment(spend[who]))
        for who, key in customers.items()
    }
    days = {r["full_date"] for r in star.dim_date.collect()}
    assert {r["full_date"] for r in before.dim_date.collect()} | {r["invoice_date"].date() for r in lines} <= days
    assert len(days) == (max(days) - min(days)).days + 1


def test_a_second_delivery_adds_only_its_new_lines(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.001"
    lines = extracts.ingest_extract_lines(tables.extract_lines(spark, path)).cache()
    inputs = tables.invoice_lines(spark, path), tables.country_regions(spark, path), tables.category_keywords(spark, path)
    base = queries._published_run(spark, path)
    name = lines.agg({"file_name": "max"}).first()[0]
    args = {"base": base, "root": str(tmp_path)}
    _, first = appending.append_lines(spark, lines.where(lines["file_name"] < name), *inputs, **args)
    _, second = appending.append_lines(spark, lines, *inputs, **args)
    whole = queries.append_extracts_to_star(spark, path).collect()
    split = star_build.read_star(spark, str(tmp_path), second)
    assert first != second and len(star_build.run_chain(spark, str(tmp_path), second)) == 3
    assert sorted(r["total_amount"] for r in split.fact_sales.collect()) == sorted(r["total_amount"] for r in whole)
    assert split.fact_sales.select("sales_id").distinct().count() == len(whole)
    assert split.dim_customer.select("customer_key").distinct().count() == split.dim_customer.count()
