"""Steps that keep more in memory than they read run in many small tasks."""

import itertools
import re

from tillroll.operators import keys, reports, sequences
from tillroll.operators.star import Star
from tillroll.plans.workspace import checkpointed


def test_invoices_of_products_are_counted_in_small_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    lines = [(i % 3, None if i % 40 == 0 else str(i % 70), i, 2, 1, False) for i in range(200)]
    fact = spark.createDataFrame(lines, "product_key long, invoice_no string, total_amount long, quantity int, unit_price long, is_return boolean")
    products = spark.createDataFrame([(i, f"P{i}", "box", "Boxes") for i in range(3)], "product_key long, stock_code string, description string, product_category string")
    sums = reports._product_sums(Star(None, products, None, None, fact))
    found = {r["product_key"]: (r["orders"], r["_sum"], r["_lines"]) for r in sums.collect()}
    for key in range(3):
        own = [x for x in lines if x[0] == key]
        assert found[key] == (len({x[1] for x in own} - {None}), sum(x[2] for x in own), len(own))
    sums.explain()
    assert re.search(r"hashpartitioning\(product_key#\w+, invoice_no#\w+, 4\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_pairs_of_products_are_counted_where_their_customer_lies(spark, monkeypatch):
    plans = []

    def saved(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(sequences, "checkpointed", saved)
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 20)
    rows = [(c, day, (day + k) % 5, False) for c in range(12) for day in range(1, 5) for k in range(2)]
    fact = spark.createDataFrame(rows, "customer_key long, date_key int, product_key long, is_return boolean")
    products = spark.createDataFrame([(i, f"P{i}") for i in range(5)], "product_key long, stock_code string")
    found = {r["sequence"]: r["customers"] for r in sequences.next_product_sequences(Star(None, products, None, None, fact)).collect()}
    days = [{f"P{(day + k) % 5}" for k in range(2)} for day in range(1, 5)]
    expected = {" > ".join(s) for n in (2, 3, 4) for i in range(5 - n) for s in itertools.product(*days[i : i + n])}
    assert found == dict.fromkeys(expected, 12)
    pairs = next(p for p in plans if "codes" in p)
    assert not re.search(r"hashpartitioning\(customer_key#\w+, codes", pairs)
