"""Approximate profiles lie near the exact ones and share their shape."""

from __future__ import annotations

import pytest

from tillroll.plans import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_lie_near_the_exact_ones(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact, near = queries.profile_numeric(spark, path), queries.profile_numeric_approx(spark, path)
    assert near.columns == exact.columns
    others = {r[0]: r.asDict() for r in exact.collect()}
    rows = near.collect()
    assert {r[0] for r in rows} == others.keys()
    for r in rows:
        for name, value in list(r.asDict().items())[1:]:
            assert value == pytest.approx(others[r[0]][name], rel=0.02, abs=0.02), (r[0], name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_lie_near_the_exact_ones(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact, near = (sorted(map(tuple, f(spark, path).collect())) for f in (queries.profile_cardinality, queries.profile_cardinality_approx))
    for a, b in zip(exact, near, strict=True):
        for x, y in zip(a, b, strict=True):
            assert x == y if isinstance(x, str) else abs(x - y) <= 0.05 * x
