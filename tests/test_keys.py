"""Dense keys and ranks against a brute-force Python version."""

import random
from decimal import Decimal

import numpy as np

from tillroll.operators.keys import number_rows, quantiles, rank_rows, with_order_bucket


def _brute_rank(rows, group, value):
    out = {}
    for i, r in enumerate(rows):
        peers = [s for s in rows if s[group] == r[group] and s[value] is not None]
        if r[value] is None:
            ahead = len(peers)
        else:
            ahead = sum(1 for s in peers if s[value] > r[value])
        out[i] = ahead + 1
    return out


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(3)
    ids = rng.sample(range(1, 10**12), 3000)
    df = spark.createDataFrame([(x, f"v{x}") for x in ids], "k bigint, v string").repartition(7)
    got = {r["k"]: r["n"] for r in number_rows(df, ["k"], "n", buckets=9).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(ids))}
    assert got == expected


def test_number_rows_strings_with_null_last(spark):
    keys = ["b", "a", "ä", "A", "B ", None, "zz", "10A", "10a"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["n"] for r in number_rows(df, ["k"], "n", buckets=3).collect()}
    ordered = sorted(k for k in keys if k is not None)  # code-point order equals UTF-8 byte order
    expected = {k: i + 1 for i, k in enumerate(ordered)}
    expected[None] = len(keys)
    assert got == expected


def test_number_rows_is_repeatable_after_repartition(spark):
    df = spark.range(0, 20000).selectExpr("id * 7 % 20011 as k")
    a = {r["k"]: r["n"] for r in number_rows(df, ["k"], "n").collect()}
    b = {r["k"]: r["n"] for r in number_rows(df.repartition(13), ["k"], "n").collect()}
    assert a == b and sorted(a.values()) == list(range(1, 20001))


def test_rank_rows_ties_gaps_groups_and_nulls(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["x", "y", "z"]), None if rng.random() < 0.05 else Decimal(rng.randint(0, 40)) / 4)
        for _ in range(2500)
    ]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g string, v decimal(10,2)")
    got = {r["i"]: r["r"] for r in rank_rows(df, "v", "r", partition_by=["g"], buckets=6).collect()}
    expected = _brute_rank([{"g": g, "v": v} for g, v in rows], "g", "v")
    assert got == expected
    overall = {r["i"]: r["r"] for r in rank_rows(df, "v", "r", buckets=5).collect()}
    expected_all = _brute_rank([{"g": 0, "v": v} for _, v in rows], "g", "v")
    assert overall == expected_all


def _brute_ntile(n, tiles):
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


def test_ntile_matches_sql_tile_sizes(spark):
    from tillroll.operators.reports import ntile

    for n in [1, 3, 5, 6, 23, 1001]:
        rng = random.Random(n)
        values = [rng.randint(0, 9) for _ in range(n)]  # many ties, broken by id
        df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(3)
        got = {r["id"]: r["t"] for r in ntile(df, ["v", "id"], "t", 5, n).collect()}
        order = sorted(range(n), key=lambda i: (values[i], i))
        expected = dict(zip(order, _brute_ntile(n, 5)))
        assert got == expected


def test_rows_that_share_the_first_column_spread_over_buckets(spark):
    rng = random.Random(8)
    rows = [(None if rng.random() < 0.02 else 1 if rng.random() < 0.7 else rng.randint(2, 9), i) for i in range(20000)]
    df = spark.createDataFrame(rows, "v int, id int")
    sizes = [r["count"] for r in with_order_bucket(df, ["v", "id"], buckets=10).groupBy("_bucket").count().collect()]
    assert len(sizes) >= 9 and max(sizes) < 2.5 * len(rows) / 10
    got = {r["id"]: r["n"] for r in number_rows(df, ["v", "id"], "n", buckets=10).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert got == {i: n for n, (_, i) in enumerate(order, 1)}


def test_quantiles_match_interpolated_order_statistics(spark):
    rng = random.Random(9)
    for n in [1, 2, 4, 30001]:
        values = [rng.choice([7, rng.randint(-50, 10**6)]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint")
        assert np.allclose(quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0]), np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rtol=1e-12)
    assert quantiles(df.where("v is null"), "v", [0.5]) == [None]
